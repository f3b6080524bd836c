"""Distributed row numbers, running totals and lag lookups that avoid single-task windows.

A plain window sends all rows of a key, or of the whole table, to one task. These operators instead
range-partition the rows into blocks of roughly equal size, which also splits hot keys across
blocks. Each block is processed independently, and one summary row per block propagates the
result across block boundaries.
"""

import json
from collections.abc import Sequence
from itertools import accumulate
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillstar.sources.scratch import materialize, materialize_with_metrics

SortOrder = Sequence[Column | str]

BLOCK, PLACE = "_block", "_place"
# Boundaries are approximate, so a block from ``assign_range_blocks`` can exceed the average size by up to this fraction.
BLOCK_TOLERANCE = 0.02
# ``monotonically_increasing_id`` stores the row index within a partition in its lowest 33 bits.
_ROW_COUNTER_MASK = (1 << 33) - 1


def add_row_numbers(
    rows: DataFrame, order_by: SortOrder, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``after + 1`` as ``output_col``. ``order_by`` must have no ties."""
    blocks_df = materialize_sorted_blocks(rows, order_by)
    (row_offset,) = _block_offsets(blocks_df, [F.lit(1)])
    return blocks_df.withColumn(
        output_col, row_offset + F.col(PLACE) + (after + 1)
    ).drop(BLOCK, PLACE)


def assign_range_blocks(
    rows: DataFrame, order_col: str, num_blocks: int, max_block_size: int
) -> DataFrame:
    """Add ``BLOCK`` by bucketing ``order_col`` into up to ``num_blocks`` ranges with similar row counts.

    The boundaries are computed eagerly, so every later scan of the materialised ``rows`` sees the same
    blocks. Numeric columns are bucketed as doubles, without shuffling the rows. If a block then exceeds
    ``max_block_size`` rows, or the column is not numeric, its values are first replaced with their ranks.
    """
    if isinstance(rows.schema[order_col].dataType, NumericType):
        blocks_df = _assign_quantile_blocks(rows, order_col, num_blocks)
        if all(
            size <= max_block_size
            for _, size in blocks_df.groupBy(BLOCK).count().collect()
        ):
            return blocks_df
    return _assign_quantile_blocks(
        add_row_numbers(rows, [order_col], order_col), order_col, num_blocks
    )


def row_number_from_blocks(
    blocks_df: DataFrame, order_col: str, after: int = 0
) -> Column:
    """Return a global row number expression that starts at ``after + 1``.

    ``order_col`` must be the column the blocks were assigned by. The expression is valid on any
    DataFrame with exactly the same rows as ``blocks_df``.
    """
    (row_offset,) = _block_offsets(blocks_df, [F.lit(1)])
    return (
        row_offset
        + F.row_number().over(Window.partitionBy(BLOCK).orderBy(order_col))
        + after
    )


def add_running_totals(
    rows: DataFrame, order_by: SortOrder, /, **amounts: Column
) -> DataFrame:
    """Add a cumulative sum column for each integer amount, including the current row."""
    blocks_df = materialize_sorted_blocks(rows, order_by)
    running_window = (
        Window.partitionBy(BLOCK)
        .orderBy(PLACE)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = _block_offsets(blocks_df, list(amounts.values()))
    totals = {
        name: offset + F.sum(amount).over(running_window)
        for (name, amount), offset in zip(amounts.items(), offsets)
    }
    return blocks_df.withColumns(totals).drop(BLOCK, PLACE)


def add_quantile_scores(
    rows: DataFrame, max_score: int, /, **measures: Column
) -> DataFrame:
    """Add a score for each integer measure, equal to ``ceil(max_score * cume_dist)``.

    Ties get the same score, so a few exact thresholds determine all scores. The thresholds are
    computed from the counts of distinct values, so the input rows are never sorted.
    """
    rows, metrics = materialize_with_metrics(rows, rows=F.count("*"))
    unpivoted_df = rows.select(
        F.posexplode(F.array(*measures.values())).alias("measure", "merit")
    )
    ranked_df = add_running_totals(
        unpivoted_df.groupBy("measure", "merit").count(),
        ["measure", "merit"],
        so_far=F.col("count"),
    )
    # The running count spans all measures, so subtract the full row count for each preceding measure.
    cumulative_count = (
        F.col("so_far") - F.col("measure").cast("bigint") * metrics["rows"]
    )
    above_cutoffs = (
        F.when(cumulative_count * max_score > metrics["rows"] * score, F.col("merit"))
        for score in range(1, max_score)
    )
    thresholds = {
        index: bounds
        for index, *bounds in ranked_df.groupBy("measure")
        .agg(*map(F.min, above_cutoffs))
        .collect()
    }
    scores = {
        name: sum(
            (
                (measure >= threshold).cast("int")
                for threshold in thresholds.get(index, ())
            ),
            F.lit(1),
        )
        for index, (name, measure) in enumerate(measures.items())
    }
    return rows.withColumns(scores)


def add_previous_non_null(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value`` from preceding rows with the same ``keys``.

    This is equivalent to ``lag`` if every row has a value, and to an as-of join if only some do.
    A descending ``order_by`` looks ahead instead.
    """
    blocks_df = materialize_sorted_blocks(rows, [*keys, *order_by])
    key = F.struct(*keys)
    preceding_window = (
        Window.partitionBy(BLOCK, *keys)
        .orderBy(PLACE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_value = F.when(F.col("_carry.key") == key, F.col("_carry.value"))
    return (
        blocks_df.withColumn(
            output_col, F.last(value, ignorenulls=True).over(preceding_window)
        )
        # Safe to broadcast: there is one carryover row per shuffle partition, regardless of row or key count.
        .join(F.broadcast(_block_carryover_values(blocks_df, key, value)), BLOCK)
        .withColumn(output_col, F.coalesce(output_col, carryover_value))
        .drop(BLOCK, PLACE, "_carry")
    )


def _block_carryover_values(
    blocks_df: DataFrame, key: Column, value: Column
) -> DataFrame:
    """Return ``_carry`` per block: its first key and that key's last non-null value in earlier blocks.

    Only a block's first key can have rows in earlier blocks.
    """
    first_key = F.min_by(key, PLACE)
    last_non_null = F.max_by(
        F.struct(key.alias("key"), value.alias("value")),
        F.when(value.isNotNull(), F.col(PLACE)),
    )
    boundaries = F.array(
        F.struct(first_key.alias("key"), F.lit(None).alias("value")), last_non_null
    )
    running_window = Window.partitionBy("border.key").orderBy(BLOCK, "is_end")
    carryover = F.struct(
        "border.key",
        F.last("border.value", ignorenulls=True).over(running_window).alias("value"),
    )
    return (
        blocks_df.groupBy(BLOCK)
        .agg(boundaries.alias("borders"))
        .select(BLOCK, F.posexplode("borders").alias("is_end", "border"))
        .withColumn("_carry", carryover)
        .where(F.col("is_end") == 0)
        .select(BLOCK, "_carry")
    )


def materialize_sorted_blocks(rows: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID as ``BLOCK`` and the zero-based index in it as ``PLACE``.

    Spark resamples the range boundaries for every job, so the result is materialised to ensure
    that all downstream steps and their retries see the same blocks.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_COUNTER_MASK)
    return materialize(
        sorted_df.withColumns({BLOCK: F.spark_partition_id(), PLACE: row_index})
    )


def _assign_quantile_blocks(
    rows: DataFrame, order_col: str, num_blocks: int
) -> DataFrame:
    numeric_df = rows.withColumn(
        PLACE, F.coalesce(F.col(order_col).cast("double"), F.lit(-inf))
    )
    probabilities = [block / num_blocks for block in range(1, num_blocks)]
    quantiles = (
        numeric_df.approxQuantile(
            PLACE, probabilities, BLOCK_TOLERANCE / (2 * num_blocks)
        )
        if probabilities
        else []
    )
    boundaries = sorted({-inf, *quantiles, inf})
    if len(boundaries) == 2:
        return rows.withColumn(BLOCK, F.lit(0))
    bucketed_df = Bucketizer(
        splits=boundaries, inputCol=PLACE, outputCol=BLOCK, handleInvalid="keep"
    ).transform(numeric_df)
    return bucketed_df.withColumn(BLOCK, F.col(BLOCK).cast("int")).drop(PLACE)


def _block_offsets(blocks_df: DataFrame, amounts: Sequence[Column]) -> list[Column]:
    """Return each amount's sum over all blocks preceding the current row's. Collects one row per block to the driver."""
    totals_by_block = {
        block: totals
        for block, *totals in blocks_df.groupBy(BLOCK)
        .agg(*map(F.sum, amounts))
        .collect()
    }
    ordered_totals = [
        totals_by_block.get(block, [0] * len(amounts))
        for block in range(max(totals_by_block, default=0) + 1)
    ]
    offset_arrays = (
        json.dumps(list(accumulate(totals, initial=0)))
        for totals in zip(*ordered_totals)
    )
    return [
        F.get(F.from_json(F.lit(array_json), "array<bigint>"), F.col(BLOCK))
        for array_json in offset_arrays
    ]
