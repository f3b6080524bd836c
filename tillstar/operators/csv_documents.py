"""Validate and parse CSV files stored one per DataFrame row, with their text in ``content``.

Each file has its own header and is validated independently. These operators work row by row, without
a shuffle, and pass through all columns except ``content``. A file that fits in a single value is small
enough for one task; files on disk are read by ``sources.csv_files``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import csv_text
from tillstar.functions.text import MISSING_MARKERS
from tillstar.schema import CELL_COLUMNS, EXTRA_CELLS

VERDICT_OK = "ok"


def validate_documents(documents: DataFrame, check_widths: bool = True) -> DataFrame:
    """Return one row per file with its verdict, missing and extra columns, and total, short and long record counts.

    The verdict is the first of ``empty``, ``open_quote``, ``long_record`` and ``missing_columns``
    that applies, or else ``ok``. The first two cannot be parsed, so their other results are null.
    Counting fields dominates the cost; disabling ``check_widths`` skips it, leaving short and long records undetected.
    """
    header = F.col("_header")
    diagnostics = {
        "missing_columns": F.array_sort(
            F.array_except(_required_column_names(), header)
        ),
        "extra_columns": F.filter(
            header, lambda name: ~F.array_contains(_required_column_names(), name)
        ),
        "record_count": (F.size("_records") - 1).cast("bigint"),
        "short_records": F.size(
            F.filter("_widths", lambda width: width < F.size(header))
        ).cast("bigint"),
        "long_records": F.size(
            F.filter("_widths", lambda width: width > F.size(header))
        ).cast("bigint"),
    }
    is_parseable = ~F.col("_verdict").isin("empty", "open_quote")
    return _parse_and_validate(documents, check_widths).select(
        *_metadata_columns(documents),
        F.col("_verdict").alias("verdict"),
        *(
            F.when(is_parseable, value).alias(name)
            for name, value in diagnostics.items()
        ),
    )


def read_documents(documents: DataFrame) -> DataFrame:
    """Return one row per data record of each ``ok`` file: ``record_no``, the 29 cells and ``extra_cells`` in header order.

    Columns are resolved by header name, using the first occurrence of a duplicate name. Short records
    are padded with nulls, and missing-value markers become null.
    """
    return _records_with_column_indexes(documents, F.posexplode).drop("verdict")


def read_documents_with_verdict(documents: DataFrame) -> DataFrame:
    """Like ``read_documents``, but include each file's ``verdict``. A file yielding no records gets one row of nulls."""
    return _records_with_column_indexes(documents, F.posexplode_outer)


def explode_document_cells(documents: DataFrame) -> DataFrame:
    """Return one row per cell of each well-formed file, regardless of header: ``column_no``, ``column_name``, ``cell``.

    A file without data records yields one row per column, with ``has_record`` set to false.
    """
    is_well_formed = F.col("_verdict").isin(VERDICT_OK, "missing_columns")
    well_formed_records = F.when(F.col("_header").isNotNull(), _data_records())
    metadata_cols = _metadata_columns(documents)
    return (
        _parse_and_validate(documents, check_widths=True)
        .select(
            *metadata_cols,
            F.when(is_well_formed, F.col("_header")).alias("_header"),
            "_records",
        )
        .select(
            *metadata_cols,
            "_header",
            F.explode_outer(well_formed_records).alias("_record"),
        )
        .withColumns(
            {
                "_fields": csv_text.split_fields(F.col("_record")),
                "has_record": F.col("_record").isNotNull(),
            }
        )
        .select(
            *metadata_cols,
            "has_record",
            F.inline(zip_header_with_fields(F.col("_header"), F.col("_fields"))),
        )
    )


def zip_header_with_fields(header: Column, fields: Column) -> Column:
    """Return one struct per header column: 1-based ``column_no``, ``column_name`` and ``cell`` (null if absent)."""
    return F.transform(
        header,
        lambda name, index: F.struct(
            (index + 1).alias("column_no"),
            name.alias("column_name"),
            F.get(fields, index).alias("cell"),
        ),
    )


def _records_with_column_indexes(
    documents: DataFrame, explode_fn: Callable[[Column], Column]
) -> DataFrame:
    header = F.col("_header")
    metadata_cols = _metadata_columns(documents)
    valid_records = explode_fn(
        F.when(F.col("_verdict") == VERDICT_OK, _data_records())
    ).alias("record_no", "_record")
    return (
        _parse_and_validate(documents, check_widths=True)
        .withColumn(
            "_bound",
            F.transform(
                _required_column_names(),
                lambda name: (F.array_position(header, name) - 1).cast("int"),
            ),
        )
        .withColumn(
            "_spare",
            F.array_except(F.transform(header, lambda _, index: index), "_bound"),
        )
        .select(*metadata_cols, "_verdict", "_bound", "_spare", valid_records)
        .withColumn("_fields", csv_text.split_fields(F.col("_record")))
        .withColumn("_cells", F.transform("_bound", _cell_at))
        .select(
            *metadata_cols,
            F.col("_verdict").alias("verdict"),
            (F.col("record_no").cast("bigint") + 1).alias("record_no"),
            *(
                F.expr(f"get(_cells, {index}) AS {name}")
                for index, name in enumerate(CELL_COLUMNS)
            ),
            F.transform("_spare", _cell_at).alias(EXTRA_CELLS),
        )
    )


def _parse_and_validate(documents: DataFrame, check_widths: bool) -> DataFrame:
    """Add columns for each file's records, header names, field count per data record and verdict."""
    verdict = (
        F.when(F.size("_records") == 0, "empty")
        .when(
            csv_text.ends_inside_quotes(F.try_element_at("_records", F.lit(-1))),
            "open_quote",
        )
        .when(F.array_max("_widths") > F.size("_header"), "long_record")
        .when(
            F.size(F.array_except(_required_column_names(), "_header")) > 0,
            "missing_columns",
        )
        .otherwise(VERDICT_OK)
    )
    field_counts = (
        F.transform(_data_records(), csv_text.count_fields)
        if check_widths
        else F.array().cast("array<int>")
    )
    return (
        documents.withColumn(
            "_records",
            csv_text.split_records(csv_text.without_byte_order_mark(F.col("content"))),
        )
        .withColumns(
            {
                "_header": csv_text.split_fields(F.get("_records", 0)),
                "_widths": field_counts,
            }
        )
        .withColumn("_verdict", verdict)
    )


def _cell_at(index: Column) -> Column:
    """Return the field at ``index``, or null if it is out of bounds or a missing-value marker."""
    field = F.get("_fields", index)
    return F.when(~field.isin(*MISSING_MARKERS), field)


def _data_records() -> Column:
    return F.slice("_records", 2, F.size("_records"))


def _required_column_names() -> Column:
    return F.split(F.lit(",".join(CELL_COLUMNS)), ",")


def _metadata_columns(documents: DataFrame) -> list[str]:
    return [name for name in documents.columns if name != "content"]
