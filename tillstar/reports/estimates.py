"""Approximate aggregations that use fixed-size, mergeable sketches to avoid shuffling every value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import truncate_to_month
from tillstar.functions.nulls import is_not_null_or_nan
from tillstar.operators.cleaning import SALE
from tillstar.operators.shoppers import SHOPPER_AND_DATE_COLUMNS, has_shopper_and_date
from tillstar.sources.tables import read_star

# A sketch with 2^14 entries is exact up to that many shoppers and has a standard error of 0.8% above that.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct shoppers per region and month, with subtotals (null keys) that do not double count.

    Sketches are built once and merged for the subtotals. A theta sketch depends only on the set
    of shoppers, so duplicates and row order do not affect the estimates.
    """
    return (
        read_star(spark, data_dir)
        .totals_having(*SHOPPER_AND_DATE_COLUMNS, "store_region")
        .where(has_shopper_and_date())
        .groupBy(
            "store_region", truncate_to_month("transaction_date").alias("sale_month")
        )
        .agg(
            F.sum("lines").alias("lines"),
            F.theta_sketch_agg("customer_email", SKETCH_BITS).alias("shoppers"),
        )
        .cube("store_region", "sale_month")
        .agg(
            F.sum("lines").alias("line_count"),
            F.theta_sketch_estimate(F.theta_union_agg("shoppers", SKETCH_BITS)).alias(
                "shopper_estimate"
            ),
        )
    )


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sale transaction amounts per payment method."""
    estimates = F.percentile_approx(
        "transaction_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = [estimates[index].alias(name) for index, name in enumerate(QUANTILES)]
    return (
        read_star(spark, data_dir)
        .transactions.where(
            (F.col("transaction_type") == SALE)
            & is_not_null_or_nan("transaction_amount")
        )
        .groupBy("payment_method")
        .agg(F.count("*").alias("transaction_count"), *quantiles)
    )
