"""Data profiling for a raw export before it is loaded. Duplicate lines are included."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import sum_or_zero
from tillstar.functions.text import null_if_missing, strip
from tillstar.operators.csv_documents import zip_header_with_fields
from tillstar.operators.profiling import (
    apply_inferred_types,
    describe_numbers,
    estimate_distinct,
    infer_types,
    profile_cells,
)
from tillstar.schema import CELL_COLUMNS
from tillstar.session import repartition_if_small
from tillstar.sources.csv_files import read_csv_files
from tillstar.sources.scratch import materialize_with_metrics
from tillstar.sources.tables import read_raw_sales


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type from all of its values. A single nonconforming value makes the column text."""
    return infer_types(
        repartition_if_small(read_raw_sales(spark, data_dir)), CELL_COLUMNS
    )


def typed_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncleaned export with each column cast to its inferred type, for ad-hoc analysis."""
    return apply_inferred_types(read_raw_sales(spark, data_dir), CELL_COLUMNS)


def profile_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for the fully numeric columns."""
    return describe_numbers(
        repartition_if_small(read_raw_sales(spark, data_dir)), CELL_COLUMNS
    )


def profile_csv_file(spark: SparkSession, location: str) -> DataFrame:
    """Infer column types and compute numeric summary statistics for a CSV file of any size and with any header.

    Multiple files are profiled as one dataset, with columns matched by both position and name.
    """
    files = read_csv_files(spark, location)
    headers = F.lit([list(header) for header in files.layouts])
    placeholder_rows = spark.range(len(files.layouts), numPartitions=1).select(
        F.col("id").cast("int").alias("layout")
    )
    cells = files.records.unionByName(
        placeholder_rows, allowMissingColumns=True
    ).select(
        F.coalesce(F.col("line_no") > 0, F.lit(False)).alias("has_record"),
        F.inline(
            zip_header_with_fields(F.get(headers, F.col("layout")), F.col("fields"))
        ),
    )
    with files.refusing_long_records():
        return profile_cells(cells, ["column_no", "column_name"])


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's completeness, length and approximate cardinality in one scan, without shuffling values."""
    return estimate_distinct(read_raw_sales(spark, data_dir), CELL_COLUMNS)


def approx_frequent_skus(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Return the SKUs that appear on at least ``min_share`` of the lines that have a SKU.

    The counts are exact. Only one column is read and each task does a partial aggregation, whereas
    the sketches from a very large scan would all have to be merged in a single task.
    """
    sku_counts, metrics = materialize_with_metrics(
        read_raw_sales(spark, data_dir)
        .groupBy(strip(null_if_missing("sku")).alias("sku"))
        .agg(F.count("*").alias("line_estimate"))
        .where(F.col("sku") != ""),
        lines=sum_or_zero("line_estimate"),
    )
    frequent_skus = sku_counts.where(
        F.col("line_estimate") >= ceil(Fraction(str(min_share)) * metrics["lines"])
    )
    return frequent_skus.withColumn(
        "total_lines", F.lit(metrics["lines"]).cast("bigint")
    )
