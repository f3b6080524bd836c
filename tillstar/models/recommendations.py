"""Product recommendations based on SKU popularity and each shopper's category affinity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import start_of_day
from tillstar.functions.nulls import is_positive
from tillstar.operators.ordering import add_row_numbers
from tillstar.operators.salting import salted_left_join
from tillstar.operators.shoppers import SHOPPER_AND_DATE_COLUMNS, has_shopper_and_date
from tillstar.sources.scratch import materialize, materialize_with_metrics
from tillstar.sources.tables import read_star

# Weight of the global popularity prior, as a pseudo-count of SKUs purchased by the shopper.
POPULARITY_PRIOR_WEIGHT = 10.0

# Key of the ranking across all SKUs. Category keys are lowercase, so they cannot collide with it.
_OVERALL_RANKING = "ALL"


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 10, 1), top: int = 5
) -> DataFrame:
    """Recommend each shopper's ``top`` unpurchased SKUs, based on purchases before ``cutoff``.

    A SKU's score is its share of its category's buyers times the shopper's affinity for that
    category: the number of distinct SKUs they purchased in it, plus a global popularity prior.
    """
    purchases, metrics = materialize_with_metrics(
        read_star(spark, data_dir)
        .sales_with(*SHOPPER_AND_DATE_COLUMNS, "sku", "category")
        .where(is_positive("qty") & has_shopper_and_date() & F.col("sku").isNotNull())
        .where(F.col("transaction_date") < start_of_day(cutoff))
        .groupBy("customer_email", "sku")
        .agg(F.max("category").alias("category")),
        pairs=F.count("*"),
    )
    score = F.col("buyers") * (
        F.col("own_taste") + POPULARITY_PRIOR_WEIGHT / max(metrics["pairs"], 1)
    )
    score_window = Window.partitionBy("customer_email").orderBy(F.desc("score"), "sku")
    return (
        _generate_candidates(purchases, top)
        .join(purchases, ["customer_email", "sku"], "left_anti")
        .groupBy("customer_email", "sku")
        .agg(F.max(score).alias("score"))
        .withColumn("position", F.row_number().over(score_window))
        .where(F.col("position") <= top)
        .select("customer_email", "position", "sku", "score")
    )


def _generate_candidates(purchases: DataFrame, top_k: int) -> DataFrame:
    """Return candidate SKUs guaranteed to include each shopper's exact ``top_k``, with ``buyers`` and ``own_taste``.

    The ranking within a category is the same for all shoppers, so only its first ``n + top_k``
    SKUs are needed, where ``n`` is the number the shopper has purchased in it. The overall ranking
    covers categories the shopper has never purchased from in the same way. The cost therefore
    scales with the number of purchases rather than with shoppers times SKUs.
    """
    category = F.coalesce(F.lower(F.max("category")), F.lit(""))
    sku_stats = materialize(
        purchases.groupBy("sku").agg(
            F.count("*").alias("buyers"), category.alias("category")
        )
    )
    ranked_skus = add_row_numbers(
        _explode_ranking_scopes(sku_stats), ["chart", F.desc("buyers"), "sku"], "entry"
    )
    ranking_stats = materialize(
        ranked_skus.groupBy("chart").agg(
            F.min("entry").alias("first"),
            F.max("entry").alias("last"),
            F.sum("buyers").alias("all_buyers"),
        )
    )
    candidate_range = F.sequence(
        "first", F.least(F.col("first") + F.col("owned") + (top_k - 1), F.col("last"))
    )
    affinity = F.when(
        F.col("chart") != _OVERALL_RANKING, F.col("owned") / F.col("all_buyers")
    ).otherwise(0.0)

    def join_with_salt(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
        """Left join salted by shopper, since best sellers, the overall ranking and its top entries are hot keys."""
        return salted_left_join(left, right, join_key, spread_by="customer_email")

    scoped_purchases = _explode_ranking_scopes(
        join_with_salt(purchases.drop("category"), sku_stats, "sku")
    )
    purchase_counts = scoped_purchases.groupBy("customer_email", "chart").agg(
        F.count("*").alias("owned")
    )
    candidates = join_with_salt(purchase_counts, ranking_stats, "chart").select(
        "customer_email",
        affinity.alias("own_taste"),
        F.explode(candidate_range).alias("entry"),
    )
    return join_with_salt(candidates, ranked_skus, "entry")


def _explode_ranking_scopes(skus: DataFrame) -> DataFrame:
    """Emit each row twice, with ``chart`` set to its category and to the overall ranking key."""
    return skus.withColumn(
        "chart", F.explode(F.array("category", F.lit(_OVERALL_RANKING)))
    )
