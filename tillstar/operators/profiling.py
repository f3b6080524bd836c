"""Type inference and summary statistics for raw string columns.

Columns are unpivoted into (column, cell) rows and partially aggregated within each task, so a profile
shuffles only a few rows per task and its generated code does not grow with the number of columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.numbers import is_integer, is_number, parse_number
from tillstar.functions.text import null_if_missing, strip
from tillstar.operators.ordering import add_running_totals
from tillstar.operators.salting import with_group_totals
from tillstar.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# 2^14 buckets give a standard error of 0.8% in 8 KB per HyperLogLog sketch.
SKETCH_BITS = 14

_NUMERIC_TYPES = ["integer", "float"]


def unpivot_cells(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into (``column_name``, ``cell``) rows, converting missing-value markers to null."""
    return df.unpivot(list(keep), list(columns), "column_name", "cell").withColumn(
        "cell", null_if_missing("cell")
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer the narrowest type (integer, float, boolean or text) that fits every cell of each column.

    Only float and text columns can contain missing values.
    """
    classified_df = unpivot_cells(df, columns).withColumns(
        {"kind": _classify_cell(), "count": F.lit(1)}
    )
    return (
        _include_all_columns(
            columns, classified_df.groupBy("column_name").agg(*_cell_kind_counts())
        )
        .fillna(0)
        .withColumns(
            {"inferred_type": _inferred_type(), "is_text": _inferred_type() == "text"}
        )
        .select(
            "column_name", "inferred_type", "is_text", "missing_cells", "number_cells"
        )
    )


def profile_cells(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine ``infer_types`` and ``describe_numbers`` for any number of columns identified by ``keys``.

    ``cells_df`` must have ``cell`` and ``has_record`` columns and is scanned once. Columns with no
    records are inferred as text, and non-numeric columns get null statistics.
    """
    parsed_number = parse_number(F.col("cell"))
    counts_df = materialize(
        cells_df.withColumn("cell", null_if_missing("cell"))
        .withColumn("kind", _classify_cell())
        .withColumn("value", F.when(F.col("kind").isin(_NUMERIC_TYPES), parsed_number))
        .groupBy(*keys, "kind", "value")
        .agg(F.count_if("has_record").alias("count"))
    )
    kind_counts_df = counts_df.groupBy(*keys).agg(*_cell_kind_counts())
    types_df = kind_counts_df.withColumn(
        "inferred_type", F.when(F.col("cells") == 0, "text").otherwise(_inferred_type())
    )
    frequencies_df = (
        counts_df.where(F.abs("value") < float("inf"))
        .groupBy(*keys, "value")
        .agg(F.sum("count").alias("count"))
    )
    summary_df = _summarize_frequencies(frequencies_df, keys)
    is_numeric = F.col("inferred_type").isin(_NUMERIC_TYPES)
    statistics = [
        F.when(is_numeric, F.col(name)).alias(name)
        for name in summary_df.columns[len(keys) :]
    ]
    profile_df = types_df.join(summary_df, list(keys), "left").fillna(
        {"value_count": 0}
    )
    return profile_df.select(
        *keys,
        "inferred_type",
        F.col("cells").alias("record_count"),
        "missing_cells",
        *statistics,
    )


def apply_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each of ``columns`` to its inferred type, converting missing-value markers to null."""
    converters = {
        "integer": lambda cell: strip(cell).cast("bigint"),
        "float": parse_number,
        "boolean": lambda cell: cell.cast("boolean"),
        "text": lambda cell: cell,
    }
    types = _types_by_column(df, columns)
    return df.withColumns(
        {name: converters[types[name]](null_if_missing(name)) for name in columns}
    )


def describe_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of the numeric ``columns``."""
    numeric_cols = [
        name
        for name, inferred_type in _types_by_column(df, columns).items()
        if inferred_type in _NUMERIC_TYPES
    ]
    # If there are no numeric columns, use an empty DataFrame to preserve the output schema.
    cells_df = (
        unpivot_cells(df, numeric_cols)
        if numeric_cols
        else unpivot_cells(df, columns).where(F.lit(False))
    )
    values_df = cells_df.select(
        "column_name", parse_number(F.col("cell")).alias("value")
    )
    frequencies_df = (
        values_df.where(F.abs("value") < float("inf"))
        .groupBy("column_name", "value")
        .count()
    )
    return _include_all_columns(
        numeric_cols, _summarize_frequencies(frequencies_df, ["column_name"])
    ).fillna({"value_count": 0})


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, maximum length and approximate distinct count (HyperLogLog)."""
    profile_df = (
        unpivot_cells(df, columns)
        .groupBy("column_name")
        .agg(
            F.count("cell").alias("filled_cells"),
            F.max(F.length("cell")).alias("max_length"),
            F.hll_sketch_estimate(F.hll_sketch_agg("cell", SKETCH_BITS)).alias(
                "distinct_estimate"
            ),
        )
    )
    return _include_all_columns(columns, profile_df).fillna(
        {"filled_cells": 0, "distinct_estimate": 0}
    )


def _types_by_column(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    return dict(
        infer_types(df, columns).select("column_name", "inferred_type").collect()
    )


def _classify_cell() -> Column:
    cell = F.col("cell")
    return (
        F.when(cell.isNull(), "missing")
        .when(is_number(cell), F.when(is_integer(cell), "integer").otherwise("float"))
        .when(
            (F.octet_length(cell) <= 5) & cell.rlike(r"(?i)\A(true|false)\z"), "boolean"
        )
        .otherwise("text")
    )


def _cell_kind_counts() -> list[Column]:
    """Return aggregates for the total and per-kind cell counts, over rows with ``kind`` and ``count`` columns."""
    kind_groups = {
        "number": _NUMERIC_TYPES,
        **{name: [name] for name in ("missing", "integer", "boolean")},
    }
    group_counts = {
        name: F.when(F.col("kind").isin(kinds), F.col("count")).otherwise(0)
        for name, kinds in kind_groups.items()
    }
    return [
        F.sum("count").alias("cells"),
        *(F.sum(count).alias(f"{name}_cells") for name, count in group_counts.items()),
    ]


def _inferred_type() -> Column:
    return (
        F.when(F.col("integer_cells") == F.col("cells"), "integer")
        .when(F.col("number_cells") + F.col("missing_cells") == F.col("cells"), "float")
        .when(F.col("boolean_cells") == F.col("cells"), "boolean")
        .otherwise("text")
    )


def _summarize_frequencies(frequencies_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute statistics from value counts. Avoids ``percentile``, which gathers all of a column's values in one task."""
    value, count = F.col("value"), F.col("count")
    ranked_df = with_group_totals(
        add_running_totals(frequencies_df, [*keys, "value"], rank_end=count),
        keys,
        # Adjacent ranks share a salt, so small columns are not spread across partitions.
        F.shiftright("rank_end", 12),
        value_count=F.sum(count),
        mean=F.when(F.min(value) == F.max(value), F.min(value)).otherwise(
            F.sum(value * count) / F.sum(count)
        ),
        first_rank=F.min(F.col("rank_end") - count),
    )
    sum_of_squares = F.sum(F.pow(value - F.col("mean"), 2) * count)
    return (
        ranked_df.withColumn("rank_end", F.col("rank_end") - F.col("first_rank"))
        .groupBy(*keys, "value_count", "mean")
        .agg(
            F.sqrt(F.try_divide(sum_of_squares, F.col("value_count") - 1)).alias(
                "std_dev"
            ),
            F.min(value).alias("min_value"),
            *(
                _interpolated_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max(value).alias("max_value"),
        )
    )


def _interpolated_quantile(probability: float) -> Column:
    """Return a linearly interpolated quantile over distinct values, each covering the ranks up to ``rank_end`` (exclusive)."""
    position = (F.col("value_count") - 1) * probability
    lower, upper = (
        F.min(F.when(F.col("rank_end") > round_fn(position), F.col("value")))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * (position - F.floor(position))


def _include_all_columns(columns: Sequence[str], profile_df: DataFrame) -> DataFrame:
    """Return a row for every column, including those with no cells. ``profile_df`` has at most one row per column."""
    column_names = F.explode(F.lit(list(columns)).cast("array<string>")).alias(
        "column_name"
    )
    return (
        profile_df.sparkSession.range(0, 1, 1, 1)
        .select(column_names)
        .join(F.broadcast(profile_df), "column_name", "left")
    )
