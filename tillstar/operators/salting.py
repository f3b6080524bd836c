"""Salted joins and group aggregates for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.session import fits_broadcast

# Number of most frequent keys to salt. No remaining key can then hold more than 0.1% of the rows.
MAX_HOT_KEYS = 1000

_SALT_COLUMN = "_salt"
# Salts hash to arbitrary partitions, so an even distribution needs many salts per partition.
_SALTS_PER_PARTITION = 32
_SAMPLING_INTERVAL = 64


def salt(rows: DataFrame, spread_by: Column | str) -> Column:
    """Return a deterministic salt that distributes a key's rows across all shuffle partitions."""
    return F.pmod(F.xxhash64(spread_by), F.lit(_num_shuffle_partitions(rows)))


def salted_left_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``lookup_df`` on ``join_key``, salting hot keys unless it is small enough to broadcast.

    Hot keys are detected from a sample of ``rows`` or, if given, of ``like``: a DataFrame with the same
    keys that is cheaper to scan.
    """
    if fits_broadcast(lookup_df):
        return rows.join(lookup_df, join_key, "left")
    key_counts_df = (
        (like or rows)
        .where(F.pmod(F.hash(spread_by), F.lit(_SAMPLING_INTERVAL)) == 0)
        .groupBy(join_key)
        .count()
    )
    # Use at most one salt per sampled row, so replicated lookup rows stay far fewer than the rows they match.
    hot_key_salts = F.least(
        "count", F.lit(_SALTS_PER_PARTITION * _num_shuffle_partitions(rows))
    ).alias(_SALT_COLUMN)
    hot_keys_df = F.broadcast(
        key_counts_df.orderBy(F.desc("count"), join_key)
        .limit(MAX_HOT_KEYS)
        .select(join_key, hot_key_salts)
    )
    num_salts = F.coalesce(_SALT_COLUMN, F.lit(1))
    salted_df = rows.join(hot_keys_df, join_key, "left").withColumn(
        _SALT_COLUMN, F.pmod(F.xxhash64(spread_by), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, join_key, "left").withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, _SALT_COLUMN], "left").drop(
        _SALT_COLUMN
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    /,
    **aggregates: Column,
) -> DataFrame:
    """Add per-group aggregates to every row, grouping by ``keys``, which must all be non-null.

    A window would send each group to a single task. So would a plain join to the aggregate, because
    adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
    Instead, each group's aggregates are replicated once per salt the group uses and joined on key
    and salt. ``spread_by`` should vary within large groups.
    """
    salted_df = rows.withColumn(_SALT_COLUMN, salt(rows, spread_by))
    # DISTINCT makes Spark aggregate by key and salt first, which also distributes the merge step.
    salts = F.expr(f"collect_list(DISTINCT {_SALT_COLUMN})").alias(_SALT_COLUMN)
    aggregated_df = salted_df.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items()), salts
    )
    replicated_df = aggregated_df.withColumn(_SALT_COLUMN, F.explode(_SALT_COLUMN))
    return salted_df.join(replicated_df, [*keys, _SALT_COLUMN]).drop(_SALT_COLUMN)


def _num_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
