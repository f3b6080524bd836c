"""Inventory reports, derived from the stock reading that each sale records for its store and SKU."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import truncate_to_day, start_of_day, truncate_to_month
from tillstar.functions.money import (
    exact_product,
    from_hundredths,
    from_ten_thousandths,
    to_hundredths,
    is_plausible,
    sum_or_zero,
)
from tillstar.functions.nulls import all_not_null, is_not_null_or_nan
from tillstar.operators.ordering import add_previous_non_null
from tillstar.schema import STORE_SKU_KEYS
from tillstar.sources.tables import read_star


def reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store-SKU pairs whose latest stock reading is at or below the reorder threshold.

    Each row includes the units sold in the 28 days up to that reading. Sales are pre-aggregated to
    one row per store, SKU and day, so window partition size is bounded by the number of days.
    """
    has_reading = is_not_null_or_nan("stock_on_hand") & is_not_null_or_nan(
        "reorder_threshold"
    )
    reading = F.struct(
        "transaction_date", "sale_id", "stock_on_hand", "reorder_threshold", "supplier"
    )
    store_sku_window = Window.partitionBy(*STORE_SKU_KEYS)
    trailing_28d_window = store_sku_window.orderBy("day").rangeBetween(
        -27, Window.currentRow
    )
    return (
        read_star(spark, data_dir)
        .sales_with(*STORE_SKU_KEYS, "transaction_date", "supplier")
        .where(all_not_null(*STORE_SKU_KEYS, "transaction_date"))
        .groupBy(
            *STORE_SKU_KEYS,
            F.unix_date(truncate_to_day("transaction_date")).alias("day"),
        )
        .agg(
            F.max(F.when(has_reading, reading)).alias("reading"),
            sum_or_zero(to_hundredths("qty")).alias("units"),
        )
        .withColumn(
            "units_28d", from_hundredths(F.sum("units").over(trailing_28d_window))
        )
        .withColumn(
            "last_read",
            F.max(F.when(all_not_null("reading"), F.col("day"))).over(store_sku_window),
        )
        .where(F.col("day") == F.col("last_read"))
        .where(F.col("reading.stock_on_hand") <= F.col("reading.reorder_threshold"))
        .select(
            *STORE_SKU_KEYS,
            F.col("reading.transaction_date").alias("read_at"),
            "reading.stock_on_hand",
            "reading.reorder_threshold",
            "reading.supplier",
            "units_28d",
        )
    )


def low_stock_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive low-stock readings per store and SKU, with its recovery time.

    This is a gaps-and-islands query: low readings belong to the same run if they share their next normal reading.
    """
    readings = (
        read_star(spark, data_dir)
        .sales_having(*STORE_SKU_KEYS, "transaction_date")
        .where(
            is_not_null_or_nan("stock_on_hand")
            & is_not_null_or_nan("reorder_threshold")
        )
        .withColumn("is_low", F.col("stock_on_hand") <= F.col("reorder_threshold"))
        .select(
            *STORE_SKU_KEYS, "transaction_date", "sale_id", "stock_on_hand", "is_low"
        )
    )
    event_key = F.struct("transaction_date", "sale_id")
    newest_first = [F.desc("transaction_date"), F.desc("sale_id")]
    return (
        add_previous_non_null(
            readings,
            STORE_SKU_KEYS,
            newest_first,
            F.when(~F.col("is_low"), event_key),
            "recovery",
        )
        .where("is_low")
        .groupBy(*STORE_SKU_KEYS, "recovery")
        .agg(
            F.min(event_key).alias("start"),
            F.count("*").alias("reading_count"),
            F.min("stock_on_hand").alias("lowest_stock"),
        )
        .select(
            F.col("start.sale_id").alias("first_sale_id"),
            *STORE_SKU_KEYS,
            F.col("start.transaction_date").alias("started_at"),
            F.col("recovery.transaction_date").alias("recovered_at"),
            "reading_count",
            "lowest_stock",
        )
    )


def month_end_stock_value(
    spark: SparkSession, data_dir: str, first_year: int = 2022, last_year: int = 2023
) -> DataFrame:
    """Compute each store's month-end stock value at cost, carrying forward the last reading of each SKU.

    Monthly deltas are accumulated to avoid expanding every store-SKU pair into every month.
    Negative stock is treated as zero.
    """
    month = F.greatest(
        truncate_to_month("transaction_date"), F.lit(date(first_year, 1, 1))
    )
    closing_stock = (
        read_star(spark, data_dir)
        .sales_having(*STORE_SKU_KEYS, "transaction_date", "cost_price")
        .where(is_plausible("stock_on_hand") & is_plausible("cost_price"))
        .where(F.col("transaction_date") < start_of_day(date(last_year + 1, 1, 1)))
        .withColumns(
            {
                "stock": to_hundredths("stock_on_hand"),
                "cost": to_hundredths("cost_price"),
            }
        )
        .groupBy(*STORE_SKU_KEYS, month.alias("month"))
        .agg(
            F.max(F.struct("transaction_date", "sale_id", "stock", "cost")).alias(
                "reading"
            )
        )
        .withColumn("units", F.greatest("reading.stock", F.lit(0)))
        .withColumns(
            {
                "skus": F.lit(1),
                "value": exact_product(F.col("units"), F.col("reading.cost")),
            }
        )
    )
    metrics = ("skus", "units", "value")
    month_window = Window.partitionBy(*STORE_SKU_KEYS).orderBy("month")
    remaining_months = F.sequence(
        "month", F.lit(date(last_year, 12, 1)), F.expr("INTERVAL 1 MONTH")
    )
    return (
        closing_stock.withColumns(
            {
                name: F.col(name) - F.lag(name, default=0).over(month_window)
                for name in metrics
            }
        )
        .groupBy("store_name", "month")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumn("month", F.explode(remaining_months))
        .groupBy("store_name", F.last_day("month").alias("month_end"))
        .agg(
            F.sum("skus").alias("sku_count"),
            from_hundredths(F.sum("units")).alias("units"),
            from_ten_thousandths(F.sum("value")).alias("stock_value"),
        )
    )
