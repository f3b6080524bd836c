"""Helpers for reading a corpus, building row keys and sampling training data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.session import repartition_if_small
from tillstar.sources.tables import table_path

# Replaces a null ``doc_id`` so that it sorts last.
NULL_ID_SENTINEL = (1 << 63) - 1

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "2m"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, and set an Arrow batch size suited to long texts unless one is already configured.

    Spark defaults to 64 MB, and each task holds several copies of a batch off-heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    return repartition_if_small(spark.read.parquet(table_path(data_dir, "documents")))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def row_key() -> Column:
    """Return a non-null struct key that sorts by ``doc_id`` and distinguishes different texts with the same id."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))
    return F.struct(
        doc_id.alias("id"), F.hash(F.coalesce("text", F.lit(""))).alias("variant")
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_documents`` labelled ids, sampled by a hash of the id.

    Labels other than 0 and 1 are ignored, and an id with both is labelled 1. The limit keeps the
    sampled ids small enough to broadcast, so the join does not shuffle the text.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col(label_col).cast("int").isin(0, 1)
    )
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.max(F.col(label_col).cast("int")).alias("label")
    )
    sampled_labels = labels_by_id.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
