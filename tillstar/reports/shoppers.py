"""Shopper behavior over time. A shopper is identified by email and may span several customer dimension rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import truncate_to_day, start_of_day, truncate_to_month
from tillstar.functions.money import from_hundredths, safe_divide
from tillstar.functions.nulls import all_not_null
from tillstar.functions.statistics import median_of_sorted
from tillstar.operators.ordering import add_previous_non_null, add_quantile_scores
from tillstar.operators.shoppers import (
    SHOPPER_AND_DATE_COLUMNS,
    has_shopper_and_date,
    purchase_days,
    purchase_receipts,
    compute_rfm_metrics,
)
from tillstar.sources.tables import read_star

TOP_SCORE = 5


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 1, 1)
) -> DataFrame:
    """Compute each shopper's recency, frequency and monetary value, with a quintile score for each (5 is best)."""
    rfm_metrics = compute_rfm_metrics(read_star(spark, data_dir), as_of)
    score_inputs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("cents"),
    }
    return add_quantile_scores(rfm_metrics, TOP_SCORE, **score_inputs).select(
        "customer_email",
        "recency_days",
        "frequency",
        from_hundredths("cents").alias("monetary"),
        *score_inputs
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention rates for shopper cohorts, defined by month of first purchase."""
    months_since = F.months_between("month", "cohort_month").cast("int")
    # Every shopper is active in their first month, so the maximum active count equals the cohort size.
    cohort_size = F.max("active_shoppers").over(Window.partitionBy("cohort_month"))
    return (
        purchase_receipts(read_star(spark, data_dir))
        .groupBy("customer_email")
        .agg(F.collect_set(truncate_to_month("transaction_date")).alias("months"))
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_shoppers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn(
            "retention", safe_divide(F.col("active_shoppers"), F.col("cohort_size"))
        )
    )


def lapsed_customers(
    spark: SparkSession, data_dir: str, inactive_since: date = date(2023, 7, 1)
) -> DataFrame:
    """Find win-back candidates: shoppers with purchases on at least two days but none since ``inactive_since``."""
    latest_tier = F.max_by(
        "customer_loyalty_tier", F.struct("transaction_date", "last_sale")
    )
    return (
        purchase_receipts(
            read_star(spark, data_dir),
            "customer_loyalty_tier",
            last_sale=F.max("sale_id"),
        )
        .groupBy("customer_email")
        .agg(
            F.min("transaction_date").alias("first_purchase_at"),
            F.max("transaction_date").alias("last_purchase_at"),
            latest_tier.alias("customer_loyalty_tier"),
            from_hundredths(F.sum("cents")).alias("spend"),
        )
        .where(
            truncate_to_day("first_purchase_at") < truncate_to_day("last_purchase_at")
        )
        .where(F.col("last_purchase_at") < start_of_day(inactive_since))
        .drop("first_purchase_at")
    )


def loyalty_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loyalty tier transitions per month by comparing each shopper's consecutive sales."""
    sales = (
        read_star(spark, data_dir)
        .sales_with(*SHOPPER_AND_DATE_COLUMNS, "customer_loyalty_tier")
        .where(has_shopper_and_date())
        .select(
            *SHOPPER_AND_DATE_COLUMNS,
            "sale_id",
            F.col("customer_loyalty_tier").alias("to_tier")
        )
    )
    return (
        add_previous_non_null(
            sales,
            ["customer_email"],
            ["transaction_date", "sale_id"],
            F.col("to_tier"),
            "from_tier",
        )
        .where(F.col("from_tier") != F.col("to_tier"))
        .groupBy(
            truncate_to_month("transaction_date").alias("change_month"),
            "from_tier",
            "to_tier",
        )
        .agg(
            F.count("*").alias("change_count"),
            F.count_distinct("customer_email").alias("shopper_count"),
        )
    )


def channel_overlap(
    spark: SparkSession, data_dir: str, online_store: str = "Online Store"
) -> DataFrame:
    """Count the shoppers per year who purchased only online, only in store, or through both channels."""
    is_online = F.col("store_name") == online_store
    bought_online = F.col("online")
    bought_in_store = F.col("in_shop")
    return (
        purchase_receipts(read_star(spark, data_dir), "store_name")
        .where(all_not_null("store_name"))
        .groupBy(
            F.year(truncate_to_day("transaction_date")).alias("sale_year"),
            "customer_email",
        )
        .agg(
            F.bool_or(is_online).alias("online"), F.bool_or(~is_online).alias("in_shop")
        )
        .groupBy("sale_year")
        .agg(
            F.count_if(~bought_in_store).alias("online_only"),
            F.count_if(~bought_online).alias("shops_only"),
            F.count_if(bought_online & bought_in_store).alias("both_channels"),
            F.count("*").alias("all_shoppers"),
        )
    )


def customer_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, longest and latest gap in days between purchase dates for each repeat shopper."""
    n_days = F.size("days")
    gaps = F.zip_with(
        F.slice("days", 2, n_days - 1),
        F.slice("days", 1, n_days - 1),
        lambda x, y: F.datediff(x, y),
    )
    return (
        purchase_days(read_star(spark, data_dir))
        .where(n_days > 1)
        .withColumn("gaps", gaps)
        .select(
            "customer_email",
            n_days.cast("bigint").alias("purchase_days"),
            F.array_min("days").alias("first_day"),
            F.array_max("days").alias("last_day"),
            median_of_sorted(F.sort_array("gaps")).alias("median_gap"),
            F.array_max("gaps").alias("longest_gap"),
            F.element_at("gaps", -1).alias("latest_gap"),
        )
    )
