"""Fuzzy matching of strings at edit distance 1 or 2, without all-pairs comparison in large groups.

Each string gets signatures that act as blocking keys: two strings within two edits always share at
least one. Only strings with a common signature are compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.salting import with_group_totals
from tillstar.sources.scratch import materialize

MAX_EDITS = 2
# For groups up to this size, comparing all pairs is cheaper than generating signatures.
DIRECT_GROUP_SIZE = 32
# Deletion signatures are the most selective, but their number grows quadratically with string length.
MAX_DELETION_LENGTH = 48


def find_similar_pairs(
    df: DataFrame, group_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Find pairs of distinct strings at Levenshtein distance 1 or 2 within each group.

    Returns ``group_cols``, ``text_a``, ``text_b`` and ``distance``, with ``text_a`` < ``text_b``.
    """
    texts_df = df.select(*group_cols, F.col(text_col).alias("text")).distinct()
    candidates_df = materialize(
        with_group_totals(texts_df, group_cols, "text", size=F.count("*")).where(
            F.col("size") > 1
        )
    )
    text = F.col("text")
    length = F.length("text")
    empty_array = F.array().cast("array<bigint>")
    # The two length ranges overlap so that a pair spanning the threshold shares at least one signature scheme.
    signatures = F.when(
        F.col("size") <= DIRECT_GROUP_SIZE, F.array(F.lit(0))
    ).otherwise(
        F.array_union(
            F.when(
                length <= MAX_DELETION_LENGTH + MAX_EDITS, _deletion_signatures(text)
            ).otherwise(empty_array),
            F.when(length > MAX_DELETION_LENGTH, _segment_signatures(text)).otherwise(
                empty_array
            ),
        )
    )
    signatures_df = candidates_df.select(
        *group_cols, "text", F.explode(signatures).alias("signature")
    )
    # Force a sort-merge join: Spark estimates the signatures at their pre-explode size and might broadcast them.
    return (
        signatures_df.withColumnRenamed("text", "text_a")
        .join(
            signatures_df.withColumnRenamed("text", "text_b").hint("merge"),
            [*group_cols, "signature"],
        )
        .where(F.col("text_a") < F.col("text_b"))
        .select(
            *group_cols,
            "text_a",
            "text_b",
            F.levenshtein("text_a", "text_b", MAX_EDITS).alias("distance")
        )
        .where(F.col("distance") > 0)
        .distinct()
    )


def _deletion_signatures(text: Column) -> Column:
    """Hash every variant of the string with up to two characters deleted. Positions past the end delete nothing."""
    length = F.length(text)

    def hash_with_deletions(first_pos: Column, second_pos: Column) -> Column:
        middle = F.substr(text, first_pos + 1, second_pos - first_pos - 1)
        return F.xxhash64(
            F.concat(
                F.left(text, first_pos - 1), middle, F.substr(text, second_pos + 1)
            )
        )

    def hashes_for_position(first_pos: Column) -> Column:
        return F.transform(
            F.sequence(first_pos + 1, length + 2),
            lambda second_pos: hash_with_deletions(first_pos, second_pos),
        )

    return F.flatten(F.transform(F.sequence(F.lit(1), length + 1), hashes_for_position))


def _segment_signatures(text: Column) -> Column:
    """Hash the string's three segments and every substring that could match a segment of a slightly shorter string.

    Two edits leave at least one segment of the shorter string intact and shift it by at most two positions.
    """
    num_segments = MAX_EDITS + 1

    def hashes_for_segment(length: Column, segment: Column) -> Column:
        start, end = (
            (length * index / num_segments).cast("int")
            for index in (segment, segment + 1)
        )
        offsets = F.sequence(F.greatest(start - MAX_EDITS, F.lit(0)), start + MAX_EDITS)
        return F.transform(
            offsets,
            lambda offset: F.xxhash64(
                length, segment, F.substr(text, offset + 1, end - start)
            ),
        )

    def hashes_for_length(length: Column) -> Column:
        return F.flatten(
            F.transform(
                F.sequence(F.lit(0), F.lit(num_segments - 1)),
                lambda segment: hashes_for_segment(length, segment),
            )
        )

    return F.flatten(
        F.transform(
            F.sequence(F.length(text) - MAX_EDITS, F.length(text)), hashes_for_length
        )
    )
