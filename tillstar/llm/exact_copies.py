"""Exact deduplication by progressive refinement: compare lengths, then prefix hashes, then full-text hashes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.corpus import unique_column_name
from tillstar.llm.text_blocks import to_utf8_bytes
from tillstar.operators.key_filter import split_by_bloom_filter
from tillstar.operators.salting import salt
from tillstar.sources.scratch import materialize

PREFIX_BYTES = 256


def mark_exact_duplicates(
    documents: DataFrame, text: Column | str = "text", prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``. Among identical texts, the row with the largest ``doc_id`` is kept.

    ``text`` may be an expression that normalises the text. A document with a unique length, or a unique
    combination of length and first ``prefix_bytes``, is resolved without a shuffle. Only the remaining candidates
    are fully hashed with SHA-256 and shuffled. Large duplicate groups are salted across all tasks to avoid skew.

    Null and empty texts form one group, and texts are compared in full regardless of length. Exactly one
    row per group is kept, even if rows are duplicated or tie on the largest id. Null ids rank last.
    Empty input yields no rows, and existing columns with the output names are overwritten.
    """
    return _marked(
        documents, to_utf8_bytes(text), prefix_bytes, "keep_id", "group_size", "kept"
    )


def drop_exact_duplicates(
    documents: DataFrame, text: Column | str = "text", prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with all their columns unchanged."""
    keep_id_col, size_col, kept_col = (
        unique_column_name(documents, name)
        for name in ("keep_id", "group_size", "kept")
    )
    return (
        _marked(
            documents,
            to_utf8_bytes(text),
            prefix_bytes,
            keep_id_col,
            size_col,
            kept_col,
        )
        .where(kept_col)
        .drop(keep_id_col, size_col, kept_col)
    )


def _marked(
    documents: DataFrame,
    content: Column,
    prefix_bytes: int,
    keep_id_col: str,
    size_col: str,
    kept_col: str,
) -> DataFrame:
    candidates_df, unique_df = _split_by_length_and_prefix(
        documents, content, prefix_bytes
    )
    digest_col, salt_col, group_col = (
        unique_column_name(documents, name) for name in ("digest", "spread", "group")
    )
    hashed_df = candidates_df.withColumns(
        {digest_col: F.unhex(F.sha2(content, 256)), salt_col: salt(documents, "doc_id")}
    )
    group_stats = F.struct(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("size")
    ).alias(group_col)
    # Replicate each group's aggregates once per salt value used by its rows.
    groups_df = hashed_df.groupBy(digest_col).agg(
        group_stats, F.collect_set(salt_col).alias(salt_col)
    )
    joined_df = hashed_df.join(
        groups_df.withColumn(salt_col, F.explode(salt_col)), [digest_col, salt_col]
    )
    is_first = (
        F.row_number().over(
            Window.partitionBy(digest_col, salt_col).orderBy(
                F.desc_nulls_last("doc_id")
            )
        )
        == 1
    )
    keep_id = F.col(group_col)["keep_id"]
    marked_candidates_df = joined_df.withColumns(
        {
            keep_id_col: keep_id,
            size_col: F.col(group_col)["size"],
            kept_col: is_first & keep_id.eqNullSafe(F.col("doc_id")),
        }
    )
    marked_unique_df = unique_df.withColumns(
        {
            keep_id_col: F.col("doc_id"),
            size_col: F.lit(1).cast("bigint"),
            kept_col: F.lit(True),
        }
    )
    return marked_unique_df.unionByName(
        marked_candidates_df.drop(digest_col, salt_col, group_col)
    )


def _split_by_length_and_prefix(
    documents: DataFrame, content: Column, prefix_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into duplicate candidates and known unique rows. Both aggregations read one narrow table."""
    prefix = F.substring(content, 1, prefix_bytes)
    fingerprint = F.struct(
        F.length(content).alias("length"), F.xxhash64(prefix).alias("hash")
    )
    fingerprints_df = materialize(documents.select(fingerprint.alias("outline")))
    length = F.col("outline.length")
    same_length_df, _ = split_by_bloom_filter(
        fingerprints_df, length, _find_duplicate_keys(fingerprints_df, length)
    )
    return split_by_bloom_filter(
        documents, fingerprint, _find_duplicate_keys(same_length_df, F.col("outline"))
    )


def _find_duplicate_keys(df: DataFrame, key: Column) -> DataFrame:
    return df.groupBy(key.alias("key")).count().where(F.col("count") > 1).select("key")
