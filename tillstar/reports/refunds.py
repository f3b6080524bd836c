"""Refund reports: refund rates by cashier and matching of refunds to their original sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import truncate_to_day
from tillstar.functions.money import exact_product, safe_divide
from tillstar.functions.nulls import all_not_null, is_positive
from tillstar.operators.cleaning import is_refund
from tillstar.operators.ordering import add_previous_non_null
from tillstar.sources.tables import read_star


def cashier_refund_rates(
    spark: SparkSession, data_dir: str, factor: int = 2, min_refunds: int = 3
) -> DataFrame:
    """Compute each cashier's refund rate and flag rates above ``factor`` times the store's rate."""
    per_cashier = (
        read_star(spark, data_dir)
        .totals_with("store_name", "cashier_name", "transaction_type")
        .where(all_not_null("store_name", "cashier_name"))
        .select(
            "store_name",
            "cashier_name",
            "transaction_id",
            is_refund().alias("is_refund"),
        )
        .distinct()
        .groupBy("store_name", "cashier_name")
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if("is_refund").alias("refund_count"),
        )
    )
    receipts = F.col("transaction_count")
    refunds = F.col("refund_count")
    store_receipts = F.col("store_receipts")
    store_refunds = F.col("store_refunds")
    per_store = per_cashier.groupBy("store_name").agg(
        F.sum(receipts).alias("store_receipts"), F.sum(refunds).alias("store_refunds")
    )
    # Cross-multiply so that rounding cannot flag a rate that is exactly at the threshold.
    exceeds_threshold = exact_product(refunds, store_receipts) > exact_product(
        store_refunds * factor, receipts
    )
    return per_cashier.join(per_store, "store_name").select(
        *per_cashier.columns,
        safe_divide(refunds, receipts).alias("refund_rate"),
        safe_divide(store_refunds, store_receipts).alias("store_rate"),
        ((refunds >= min_refunds) & exceeds_threshold).alias("flagged"),
    )


def match_refunds_to_sales(
    spark: SparkSession, data_dir: str, max_days: int = 90
) -> DataFrame:
    """Match each returned line to the shopper's latest purchase of that SKU in the preceding ``max_days`` days.

    This is an as-of join, implemented by forward-filling purchases over a combined timeline of
    purchases and returns to avoid generating candidate pairs.
    """
    is_return = F.col("qty") < 0
    is_candidate = (
        is_positive("qty")
        & (F.col("customer_email") != "")
        & all_not_null("sku", "transaction_date")
    )
    timeline = (
        read_star(spark, data_dir)
        .sales_with("customer_email", "sku", "transaction_date")
        .where(is_return | is_candidate)
        .select(
            "customer_email",
            "sku",
            "transaction_date",
            is_return.alias("is_return"),
            "sale_id",
        )
    )
    purchase = F.when(~F.col("is_return"), F.struct("sale_id", "transaction_date"))
    is_recent = F.col("original.transaction_date") >= F.col(
        "transaction_date"
    ) - F.make_dt_interval(F.lit(max_days))
    purchases_first = ["transaction_date", "is_return", "sale_id"]
    return (
        add_previous_non_null(
            timeline, ["customer_email", "sku"], purchases_first, purchase, "original"
        )
        .where("is_return")
        .withColumn("original", F.when(is_recent, F.col("original")))
        .select(
            F.col("sale_id").alias("refund_sale_id"),
            F.col("original.sale_id").alias("original_sale_id"),
            F.datediff(
                truncate_to_day("transaction_date"),
                truncate_to_day("original.transaction_date"),
            ).alias("days_between"),
        )
    )
