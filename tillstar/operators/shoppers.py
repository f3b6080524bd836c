"""Shopper-level purchase history and metrics.

Shoppers are identified by email address, because one person gets several customer dimension rows as
their tier or city changes. A purchase is a sale with a shopper, a date and a positive quantity.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import truncate_to_day, start_of_day
from tillstar.functions.nulls import all_not_null, is_positive
from tillstar.star import Star

SHOPPER_AND_DATE_COLUMNS = ("customer_email", "transaction_date")


def has_shopper_and_date() -> Column:
    return (F.col("customer_email") != "") & all_not_null("transaction_date")


def purchase_receipts(star: Star, *attributes: str, **aggregates: Column) -> DataFrame:
    """Aggregate purchases per receipt using ``Star.totals_with``, including the shopper and date."""
    receipts_df = star.where(is_positive("qty")).totals_with(
        *SHOPPER_AND_DATE_COLUMNS, *attributes, **aggregates
    )
    return receipts_df.where(has_shopper_and_date())


def purchase_days(star: Star) -> DataFrame:
    """Collect sorted, distinct purchase ``days`` per ``customer_email``. The array size is bounded by the calendar."""
    days = F.sort_array(F.collect_set(truncate_to_day("transaction_date")))
    return purchase_receipts(star).groupBy("customer_email").agg(days.alias("days"))


def compute_rfm_metrics(star: Star, as_of: date) -> DataFrame:
    """Compute each shopper's ``recency_days``, transaction ``frequency`` and spend in ``cents`` before ``as_of``."""
    return (
        purchase_receipts(star)
        .where(F.col("transaction_date") < start_of_day(as_of))
        .groupBy("customer_email")
        .agg(
            F.datediff(F.lit(as_of), F.max(truncate_to_day("transaction_date"))).alias(
                "recency_days"
            ),
            F.count_distinct("transaction_id").alias("frequency"),
            F.sum("cents").alias("cents"),
        )
    )
