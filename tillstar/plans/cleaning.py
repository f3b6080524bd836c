"""Cleaning jobs over ``raw_sales`` and data quality reports on how cleaning affects an export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import truncate_to_month, parse_date
from tillstar.functions.digests import tuple_hash
from tillstar.functions.money import from_hundredths, to_hundredths, revenue_cents
from tillstar.functions.numbers import is_number
from tillstar.functions.text import strip
from tillstar.operators import cleaning
from tillstar.operators.ordering import add_row_numbers
from tillstar.operators.profiling import unpivot_cells
from tillstar.schema import (
    CELL_COLUMNS,
    CLEAN_COLUMNS,
    DATE_COLUMNS,
    NUMBER_COLUMNS,
    POSITION_COLUMN,
    TEXT_COLUMNS,
)
from tillstar.sources.tables import read_raw_sales


def clean_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, standardise and type the raw sales lines, filling defaults and flagging refunds."""
    return cleaning.clean_lines(read_raw_sales(spark, data_dir))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lines and return each retained line's position, last occurrence and occurrence count."""
    normalized_df = cleaning.normalize_lines(
        cleaning.break_whole_stage_codegen(read_raw_sales(spark, data_dir))
    )
    deduplicated_df = cleaning.collapse_repeats(
        normalized_df,
        F.max(POSITION_COLUMN).alias("last_row_pos"),
        F.count("*").alias("copies"),
    )
    return deduplicated_df.select(POSITION_COLUMN, "last_row_pos", "copies")


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the text columns of every line, normalise the case of emails and names, and fill defaults."""
    return cleaning.standardize(
        cleaning.nullify_missing_values(read_raw_sales(spark, data_dir))
    ).select(POSITION_COLUMN, *TEXT_COLUMNS)


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both date columns of every line as day-first. Unparseable values become null."""
    return cleaning.read_dates(read_raw_sales(spark, data_dir)).select(
        POSITION_COLUMN, *DATE_COLUMNS
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the eight numeric columns and classify each line as a sale or refund. Unparseable values become null."""
    parsed_df = cleaning.complete_receipt(
        cleaning.parse_number_columns(read_raw_sales(spark, data_dir))
    )
    return parsed_df.select(POSITION_COLUMN, *NUMBER_COLUMNS, "transaction_type")


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells that cleaning trims, fills with a default or silently sets to null, per file and column."""
    column_name = F.col("column_name")
    cell = F.col("cell")
    counts_df = (
        _flag_unparseable_cells(read_raw_sales(spark, data_dir), CELL_COLUMNS)
        .groupBy("file_no", "column_name")
        .agg(
            F.count("*").alias("cell_count"),
            F.count_if(cell.isNull()).alias("missing_cells"),
            F.count_if(cell != strip(cell)).alias("padded_cells"),
            F.count_if("unreadable").alias("unreadable_cells"),
        )
    )
    null_count = F.col("missing_cells") + F.col("unreadable_cells")
    return counts_df.withColumn(
        "defaulted_cells",
        F.when(column_name.isin(*cleaning.DEFAULTS), null_count).otherwise(0),
    )


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date and number formats that cleaning cannot parse, so they can be fixed at the source.

    Values are grouped by ``shape``, a pattern that replaces each run of digits with 9: ``$5.00`` becomes ``$9.9``.
    """
    return (
        _flag_unparseable_cells(
            read_raw_sales(spark, data_dir), DATE_COLUMNS + NUMBER_COLUMNS
        )
        .where("unreadable")
        .groupBy(
            "column_name",
            F.regexp_replace(strip(F.col("cell")), "[0-9]+", "9").alias("shape"),
        )
        .agg(
            F.count("*").alias("cell_count"),
            F.min(POSITION_COLUMN).alias("first_row_pos"),
            F.min_by("cell", POSITION_COLUMN).alias("example"),
        )
    )


def misread_dates(
    spark: SparkSession, data_dir: str, tolerance_days: int = 10
) -> DataFrame:
    """Find lines with probable month-first dates, which day-first parsing assigns to the wrong month.

    Exports are roughly sorted by date, so a line is flagged if its date is more than ``tolerance_days`` from
    the median of nearby lines but falls within that tolerance once day and month are swapped.
    """
    # Positions may have gaps, so the median is computed over buckets of 128 lines by row number.
    dates_df = read_raw_sales(spark, data_dir).select(
        POSITION_COLUMN, F.col("transaction_date").alias("spelled")
    )
    bucket_window = Window.partitionBy(F.shiftright(F.col("rank") - 1, 7))
    parsed_date = F.col("read_as")
    corrected_date = F.col("probably_meant")
    median_date = F.col("neighbours_day")
    swapped_date = F.make_date(
        F.year(parsed_date), F.day(parsed_date), F.month(parsed_date)
    )
    is_ambiguous = strip(F.col("spelled")).rlike(r"\A\d\d?[/-]\d\d?[/-]\d{4}") & (
        F.day(parsed_date) <= 12
    )
    return (
        add_row_numbers(dates_df, [POSITION_COLUMN], "rank")
        .withColumn("read_as", parse_date(F.col("spelled")).cast("date"))
        .withColumn(
            "median",
            F.floor(F.median(F.unix_date(parsed_date)).over(bucket_window)).cast("int"),
        )
        .withColumn("probably_meant", F.when(is_ambiguous, swapped_date))
        .withColumn("neighbours_day", F.date_from_unix_date("median"))
        .where(F.abs(F.datediff(parsed_date, median_date)) > tolerance_days)
        .where(F.abs(F.datediff(corrected_date, median_date)) <= tolerance_days)
        .drop("rank", "median")
    )


def repeats_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate sales that survive deduplication due to formatting differences, and the excess revenue they add."""
    excess_cents = (F.col("copies") - 1) * F.coalesce(
        to_hundredths("line_amount"), F.lit(0)
    )
    blocking_key = tuple_hash([*cleaning.BLOCKING_COLUMNS, "transaction_amount"])
    candidates_df, _ = cleaning.split_duplicate_candidates(
        clean_sales_lines(spark, data_dir), blocking_key
    )
    return (
        candidates_df.groupBy(*CLEAN_COLUMNS)
        .agg(
            F.min(POSITION_COLUMN).alias("first_row_pos"), F.count("*").alias("copies")
        )
        .where(F.col("copies") > 1)
        .select(
            "first_row_pos",
            "copies",
            "sku",
            from_hundredths(excess_cents).alias("excess_revenue"),
        )
    )


def late_lines_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines and revenue each file adds per month, flagging months already reported by an earlier file."""
    month_window = Window.partitionBy("sale_month").orderBy("file_no")
    return (
        cleaning.clean_lines(read_raw_sales(spark, data_dir), carry=["file_no"])
        .groupBy(truncate_to_month("transaction_date").alias("sale_month"), "file_no")
        .agg(F.count("*").alias("line_count"), revenue_cents().alias("cents"))
        .select(
            "sale_month",
            "file_no",
            "line_count",
            from_hundredths("cents").alias("revenue"),
            from_hundredths(F.sum("cents").over(month_window)).alias("revenue_to_date"),
            (F.row_number().over(month_window) > 1).alias("is_restatement"),
        )
    )


def _flag_unparseable_cells(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per cell, with an ``unreadable`` flag for non-null values that fail to parse."""
    column_name = F.col("column_name")
    cell = F.col("cell")
    # Parse dates before unpivoting to keep the generated code that runs for every cell small.
    null_date_flags = {
        f"no_{name}": parse_date(F.col(name)).isNull() for name in DATE_COLUMNS
    }
    is_unparseable = column_name.isin(*NUMBER_COLUMNS) & ~is_number(cell)
    for name, flag in zip(DATE_COLUMNS, null_date_flags):
        is_unparseable |= (column_name == name) & F.col(flag)
    cells_df = unpivot_cells(
        raw_df.withColumns(null_date_flags),
        columns,
        keep=[POSITION_COLUMN, "file_no", *null_date_flags],
    )
    return cells_df.withColumn("unreadable", cell.isNotNull() & is_unparseable)
