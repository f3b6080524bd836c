"""Exact co-occurrence counts for frequent item pairs, avoiding a full self-join of the largest baskets.

A pair that occurs in ``n`` baskets must occur in one that is not among the ``n - 1`` largest for both
items. Pair generation can therefore skip baskets that are among the largest for both items. These
deferred baskets are added to the count afterwards, from a list of ``n - 1`` baskets per item. As a
result, the cost of a single very large basket is linear in its size rather than quadratic.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.salting import with_group_totals
from tillstar.sources.scratch import materialize

# For the self-join, baskets are split into tiles of about this many items, each joined independently.
ITEMS_PER_TILE = 256


def frequent_pairs(
    items: DataFrame, min_baskets: int, tile_items: int = ITEMS_PER_TILE
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_baskets`` baskets.

    ``items`` must contain distinct (``basket``, ``item``) rows. The result has the pair's basket
    count in ``baskets`` and each item's basket count in ``baskets_a`` and ``baskets_b``.
    """
    items_with_size = materialize(
        with_group_totals(items, ["basket"], "item", size=F.count("*"))
    )
    item_stats = materialize(_frequent_item_stats(items_with_size, min_baskets))
    frequent_items = items_with_size.join(item_stats, "item").select(
        "basket",
        "item",
        F.array_contains("largest", F.col("basket")).alias("deferred"),
        F.ceil(F.col("size") / tile_items).alias("tiles"),
    )
    replicated_items = frequent_items.where(~F.col("deferred")).select(
        "basket",
        F.col("item").alias("seeker"),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
    )
    tiled_items = frequent_items.withColumn(
        "tile", F.pmod(F.xxhash64("item"), F.col("tiles"))
    )
    # Use a sort-merge join: a broadcast join would keep all tiles of a basket in the task that read it.
    return (
        replicated_items.join(tiled_items.hint("merge"), ["basket", "tile"])
        .where(F.col("deferred") | (F.col("seeker") < F.col("item")))
        .groupBy(
            F.least("seeker", "item").alias("item_a"),
            F.greatest("seeker", "item").alias("item_b"),
        )
        .count()
        .join(item_stats.toDF("item_a", "baskets_a", "largest_a"), "item_a")
        .join(item_stats.toDF("item_b", "baskets_b", "largest_b"), "item_b")
        .withColumn(
            "baskets",
            F.col("count") + F.size(F.array_intersect("largest_a", "largest_b")),
        )
        .where(F.col("baskets") >= min_baskets)
        .select("item_a", "item_b", "baskets", "baskets_a", "baskets_b")
    )


def _frequent_item_stats(items_with_size: DataFrame, min_baskets: int) -> DataFrame:
    """Return the ``baskets`` count and the ``largest`` baskets of each ``item`` in at least ``min_baskets`` baskets."""
    basket_counts = (
        items_with_size.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
    )
    # Spark applies the row number limit within each task, before the shuffle.
    size_rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    )
    largest_baskets = (
        items_with_size.withColumn("place", size_rank)
        .where(F.col("place") <= min_baskets)
        .groupBy("item")
        .agg(
            F.collect_list(F.when(F.col("place") < min_baskets, F.col("basket"))).alias(
                "largest"
            )
        )
    )
    return basket_counts.join(largest_baskets, "item")
