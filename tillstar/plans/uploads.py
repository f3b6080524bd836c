"""Jobs over the ``uploads`` table. All files share one query plan, but each file's result is independent."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.digests import tuple_digest
from tillstar.operators.cleaning import (
    clean_lines,
    clean_prepared_lines,
    collapse_repeats,
    normalize_lines,
)
from tillstar.operators.csv_documents import (
    VERDICT_OK,
    explode_document_cells,
    read_documents_with_verdict,
    read_documents,
    validate_documents,
)
from tillstar.operators.profiling import profile_cells
from tillstar.plans.refresh import COUNT_COLUMNS
from tillstar.schema import CELL_COLUMNS, DIMENSIONS, POSITION_COLUMN
from tillstar.sources.run_log import COMPLETED, FAILED
from tillstar.sources.tables import read_uploads


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each upload can be loaded and, if not, why."""
    return validate_documents(
        read_uploads(spark, data_dir).select("upload_id", "content")
    )


def upload_header_fixes(
    spark: SparkSession, data_dir: str, max_edits: int = 3
) -> DataFrame:
    """Suggest the closest header name, if any, for each required column missing from an upload.

    Names are lowercased, stripped of non-alphanumeric characters and compared by Levenshtein distance.
    The distance may not exceed ``max_edits`` or half the length of the normalized required name.
    """
    expected_name = _normalize_name(F.col("missing_column"))

    def with_edit_distance(name: Column) -> Column:
        return F.struct(
            F.levenshtein(expected_name, _normalize_name(name)).alias("edits"),
            name.alias("name"),
        )

    is_close_match = F.col("closest.edits") <= F.least(
        F.lit(max_edits), F.length(expected_name) / 2
    )
    return (
        validate_documents(read_uploads(spark, data_dir), check_widths=False)
        .select(
            "upload_id",
            "extra_columns",
            F.explode_outer("missing_columns").alias("missing_column"),
        )
        .where(F.col("missing_column").isNotNull())
        .withColumn(
            "closest", F.array_min(F.transform("extra_columns", with_edit_distance))
        )
        .select(
            "upload_id",
            "missing_column",
            F.when(is_close_match, F.col("closest.name")).alias("probably_named"),
        )
    )


def parse_uploaded_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid uploads into the 29-column export schema, regardless of each file's column layout."""
    return read_documents(read_uploads(spark, data_dir)).select(
        "upload_id", "record_no", *CELL_COLUMNS
    )


def clean_uploads(uploads: DataFrame) -> DataFrame:
    """Return the cleaned lines of all valid uploads, deduplicated within each file only."""
    records = read_documents(uploads.select("upload_id", "content"))
    return clean_lines(
        records.withColumnRenamed("record_no", POSITION_COLUMN), within=["upload_id"]
    )


def upload_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and six row counts that a full refresh from each individual upload would produce.

    Each upload is read once. After deduplication, dimension rows are counted by distinct attribute hash.
    """
    group_keys = ["upload_id", "file_name", "verdict"]
    records = read_documents_with_verdict(
        read_uploads(spark, data_dir)
    ).withColumnRenamed("record_no", POSITION_COLUMN)
    lines = clean_prepared_lines(
        collapse_repeats(
            normalize_lines(records),
            F.count(POSITION_COLUMN).alias("copies"),
            within=group_keys,
        )
    )
    has_record = F.col("copies") > 0
    # collect_set is bounded: each upload already fits in a single column value, and its hashes are smaller.
    dimension_counts = {
        dim.name: F.size(
            F.collect_set(F.when(has_record, tuple_digest(dim.attributes)))
        )
        for dim in DIMENSIONS
    }
    counts = {
        "rows": F.sum("copies"),
        **dimension_counts,
        "sales": F.count_if(has_record),
    }
    is_valid = F.col("verdict") == VERDICT_OK
    return (
        lines.groupBy(*group_keys)
        .agg(
            F.when(is_valid, COMPLETED).otherwise(FAILED).alias("status"),
            *(
                F.when(is_valid, counts[metric].cast("bigint")).alias(name)
                for metric, name in COUNT_COLUMNS.items()
            ),
        )
        .drop("verdict")
    )


def profile_any_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types and compute numeric summary statistics for each parseable upload, with any header."""
    cells = explode_document_cells(
        read_uploads(spark, data_dir).select("upload_id", "content")
    )
    return profile_cells(cells, ["upload_id", "column_no", "column_name"])


def _normalize_name(name: Column) -> Column:
    return F.regexp_replace(F.lower(name), "[^a-z0-9]+", "")
