"""Estimates of revenue lost to stockouts, by store and SKU."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import truncate_to_day
from tillstar.functions.money import (
    from_hundredths,
    to_hundredths,
    safe_divide,
    sum_or_zero,
)
from tillstar.functions.nulls import all_not_null, is_not_null_or_nan, is_positive
from tillstar.schema import STORE_SKU_KEYS
from tillstar.sources.scratch import materialize, materialize_with_metrics
from tillstar.sources.tables import read_star, read_stock_deliveries
from tillstar.star import Star

# Number of in-stock days at which a store-SKU pair's observed sales rate and its prior get equal weight.
RATE_PRIOR_DAYS = 90


def lost_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lost revenue and its upper bound for each store-SKU pair that had a stockout.

    Stock levels are only observed on sales. A pair with closing stock at or below zero is out of stock
    until its next delivery in ``stock_deliveries``, and at most until its next sale day, which gives
    ``days_out_at_most`` and ``lost_revenue_at_most``. Without a recorded delivery, the stockout lasts the
    whole interval if the next sale day is also out of stock, and otherwise the chain-wide mean restock time.

    Lost revenue is the expected revenue for the stockout days at the usual daily rate, minus their
    actual revenue. For pairs with little history, the rate is shrunk toward a prior: the SKU's
    chain-wide rate scaled by the store's share of total revenue.
    """
    is_out = F.col("is_out")
    restock_days = F.col("wait")
    gap_days = F.col("gap")
    intervals, restock_metrics = materialize_with_metrics(
        _compute_sale_intervals(
            read_star(spark, data_dir), read_stock_deliveries(spark, data_dir)
        ),
        mean=F.avg(F.when(is_out, restock_days)),
    )
    # ``least`` ignores nulls, so the full gap is used when there are no recorded deliveries.
    imputed_days = F.when(F.col("next_is_out"), gap_days).otherwise(
        F.least(gap_days, F.round(F.lit(restock_metrics["mean"])).cast("int"))
    )
    stockout_days = F.when(is_out, F.coalesce(restock_days, imputed_days)).otherwise(0)
    store_sku_stats, chain_metrics = materialize_with_metrics(
        intervals.groupBy(*STORE_SKU_KEYS).agg(
            F.count_if(is_out & ~F.col("was_out")).alias("stockouts"),
            F.sum(stockout_days).alias("days_out_of_stock"),
            F.sum(F.when(is_out, gap_days).otherwise(0)).alias("days_out_at_most"),
            sum_or_zero(F.when(stockout_days == gap_days, F.col("next_cents"))).alias(
                "cents_out"
            ),
            sum_or_zero(F.when(stockout_days < gap_days, F.col("next_cents"))).alias(
                "cents_in"
            ),
            F.sum("cents").alias("cents"),
            F.min("day").alias("first_day"),
            F.sum(gap_days).alias("days"),
        ),
        cent_days=F.sum("cents").cast("double")
        * (F.max(F.col("first_day") + F.col("days")) - F.min("first_day") + 1),
    )
    sku_totals = store_sku_stats.groupBy("sku").agg(F.sum("cents").alias("sku_cents"))
    store_totals = store_sku_stats.groupBy("store_name").agg(
        F.sum("cents").alias("store_cents")
    )
    prior_rate = F.zeroifnull(
        F.col("sku_cents")
        * safe_divide(F.col("store_cents"), F.lit(chain_metrics["cent_days"]))
    )
    in_stock_days = F.col("days") - F.col("days_out_of_stock")
    daily_rate = (F.col("cents_in") + prior_rate * RATE_PRIOR_DAYS) / (
        in_stock_days + RATE_PRIOR_DAYS
    )

    def estimate_lost_revenue(days_col: str) -> Column:
        return from_hundredths(
            F.greatest(
                F.round(daily_rate * F.col(days_col)) - F.col("cents_out"), F.lit(0)
            )
        )

    return (
        store_sku_stats.where(F.col("stockouts") > 0)
        .join(sku_totals, "sku")
        .join(store_totals, "store_name")
        .select(
            *STORE_SKU_KEYS,
            "stockouts",
            "days_out_of_stock",
            (daily_rate / 100).alias("usual_daily_revenue"),
            from_hundredths("cents_out").alias("revenue_while_out"),
            estimate_lost_revenue("days_out_of_stock").alias("lost_revenue"),
            "days_out_at_most",
            estimate_lost_revenue("days_out_at_most").alias("lost_revenue_at_most"),
        )
    )


def _compute_sale_intervals(star: Star, deliveries: DataFrame) -> DataFrame:
    """Return one row per store, SKU and sale day, with the days until the next sale and delivery.

    ``gap`` is the number of days to the next sale day, or to the store's last sale day if there is none.
    ``wait`` is the number of days to the next delivery within that gap, if any.
    The windows run over daily aggregates, so partition size is bounded by the date range.
    """
    stock_reading = F.when(
        is_not_null_or_nan("stock_on_hand"),
        F.struct("transaction_date", "sale_id", "stock_on_hand"),
    )
    sales = (
        star.sales_having(*STORE_SKU_KEYS, "transaction_date")
        .where(is_positive("qty"))
        .select(
            *STORE_SKU_KEYS,
            _epoch_day("transaction_date"),
            F.zeroifnull(to_hundredths("line_amount")).alias("cents"),
            stock_reading.alias("reading"),
        )
    )
    valid_deliveries = deliveries.where(
        is_positive("units") & all_not_null(*STORE_SKU_KEYS, "delivered_at")
    )
    daily_activity = materialize(
        sales.unionByName(
            valid_deliveries.select(*STORE_SKU_KEYS, _epoch_day("delivered_at")),
            allowMissingColumns=True,
        )
        .groupBy(*STORE_SKU_KEYS, "day")
        .agg(
            F.sum("cents").alias("cents"),
            F.max("reading")["stock_on_hand"].alias("closing_stock"),
            F.bool_or(F.col("cents").isNull()).alias("has_delivery"),
        )
    )
    day = F.col("day")
    has_sale = F.col("cents").isNotNull()
    day_window = Window.partitionBy(*STORE_SKU_KEYS).orderBy(day)
    lookahead_window = (
        Window.partitionBy(*STORE_SKU_KEYS)
        .orderBy(day.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_activity.join(
            daily_activity.where(has_sale)
            .groupBy("store_name")
            .agg(F.max(day).alias("store_last_day")),
            "store_name",
        )
        .withColumn(
            "wait",
            F.min(F.when(F.col("has_delivery"), day)).over(lookahead_window) - day,
        )
        .where(has_sale)
        .withColumn(
            "is_out",
            (
                F.last("closing_stock", ignorenulls=True).over(day_window) <= 0
            ).eqNullSafe(True),
        )
        .withColumns(
            {
                "was_out": F.lag("is_out", default=False).over(day_window),
                "next_is_out": F.lead("is_out", default=False).over(day_window),
                "next_cents": F.lead("cents").over(day_window),
                "gap": F.coalesce(F.lead(day).over(day_window), "store_last_day") - day,
            }
        )
        .withColumn("wait", F.when(F.col("wait") <= F.col("gap"), F.col("wait")))
    )


def _epoch_day(timestamp_col: str) -> Column:
    return F.unix_date(truncate_to_day(timestamp_col)).alias("day")
