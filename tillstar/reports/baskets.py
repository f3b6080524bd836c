"""Market basket analysis. A basket is the set of distinct SKUs bought on one receipt."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import safe_divide
from tillstar.functions.nulls import is_positive
from tillstar.operators.cooccurrence import frequent_pairs
from tillstar.schema import BASKET_KEYS
from tillstar.sources.scratch import materialize, materialize_with_metrics
from tillstar.sources.tables import read_star
from tillstar.star import Star


def basket_pair_affinity(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Compute support, confidence and lift for SKU pairs that co-occur in at least ``min_baskets`` baskets."""
    items, total_baskets = _basket_items(read_star(spark, data_dir))
    pair_count = F.col("baskets")
    count_a = F.col("baskets_a")
    count_b = F.col("baskets_b")
    return frequent_pairs(items, min_baskets).select(
        F.col("item_a").alias("sku_a"),
        F.col("item_b").alias("sku_b"),
        pair_count.alias("basket_count"),
        safe_divide(pair_count, F.lit(total_baskets)).alias("support"),
        safe_divide(pair_count, count_a).alias("confidence_a_to_b"),
        safe_divide(pair_count, count_b).alias("confidence_b_to_a"),
        safe_divide(
            pair_count.cast("double") * total_baskets, count_a.cast("double") * count_b
        ).alias("lift"),
    )


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.002, min_baskets: int = 5
) -> DataFrame:
    """Find SKU itemsets of any size that occur in at least ``min_baskets`` baskets and meet ``min_support``.

    Infrequent SKUs are pruned before running FP-growth. At most (mean basket size / ``min_support``)
    SKUs can be frequent, which bounds the size of every pruned basket.
    """
    items, total_baskets = _basket_items(read_star(spark, data_dir))
    min_count = max(min_baskets, ceil(Fraction(str(min_support)) * total_baskets))
    frequent_items = materialize(
        items.groupBy("item").count().where(F.col("count") >= min_count)
    )
    pruned_baskets = (
        items.join(frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
    )
    baskets, metrics = materialize_with_metrics(
        pruned_baskets.select("items"), baskets=F.count("*")
    )
    # FP-growth's threshold is ceil(minSupport * basket count); subtract 0.5 so it rounds up to exactly ``min_count``.
    adjusted_support = (min_count - 0.5) / max(metrics["baskets"], min_count)
    return (
        FPGrowth(minSupport=adjusted_support)
        .fit(baskets)
        .freqItemsets.select(
            F.sort_array("items").alias("skus"),
            F.size("items").alias("set_size"),
            F.col("freq").alias("basket_count"),
            safe_divide(F.col("freq"), F.lit(total_baskets)).alias("support"),
        )
    )


def _basket_items(star: Star) -> tuple[DataFrame, int]:
    """Return the distinct (``basket``, ``item``) rows and the number of baskets."""
    purchases = (
        star.sales_having("sku")
        .where(is_positive("qty"))
        .select(*BASKET_KEYS, "sku")
        .distinct()
    )
    items = materialize(
        purchases.select(
            F.struct(*BASKET_KEYS).alias("basket"), F.col("sku").alias("item")
        )
    )
    return items, items.select("basket.*").distinct().count()
