"""Streaming dashboard tables: daily revenue, stock levels and refund alerts.

Each micro-batch's aggregates are merged into the target table. No job uses a watermark: late lines must
still update their day, and a line misdated far in the future must not cause others to be dropped. The
``stream_`` functions replay a stored table through a job into a scratch warehouse and return the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.dates import truncate_to_day
from tillstar.functions.money import (
    from_hundredths,
    to_hundredths,
    revenue_cents,
    sum_or_zero,
)
from tillstar.functions.nulls import all_not_null
from tillstar.operators.cleaning import clean_prepared_lines, normalize_lines, is_refund
from tillstar.schema import RAW_SALES_SCHEMA, STORE_SKU_KEYS, STAR_SCHEMAS
from tillstar.sources.scratch import materialize
from tillstar.sources.warehouse import Publication, Warehouse, get_schema_ddl
from tillstar.streaming.feed import Feed, publish_batches, replay, table_feed
from tillstar.streaming.lines import publish_line_batches, deduplicate_batch

DAILY_REVENUE = "daily_store_revenue"
CURRENT_STOCK = "current_stock"
REFUND_ALERTS = "refund_alerts"

_REVENUE_SCHEMA = "store_name string, sale_day date, line_count bigint, refund_lines bigint, revenue decimal(18,2)"


def start_daily_revenue(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that aggregates raw sales into line count, refund count and net revenue per store and day."""

    def merge_daily_totals(batch: DataFrame, publication: Publication) -> None:
        lines = deduplicate_batch(batch, publication, f"{DAILY_REVENUE}_seen").where(
            all_not_null("transaction_date")
        )
        batch_totals = lines.groupBy(
            "store_name", truncate_to_day("transaction_date")
        ).agg(F.count("*"), F.count_if(is_refund()), from_hundredths(revenue_cents()))
        existing = publication.table(DAILY_REVENUE)
        sums = [
            F.sum(name).cast(dtype).alias(name) for name, dtype in existing.dtypes[2:]
        ]
        publication.rewrite(
            DAILY_REVENUE,
            existing.union(batch_totals).groupBy("store_name", "sale_day").agg(*sums),
        )

    warehouse.declare({DAILY_REVENUE: _REVENUE_SCHEMA})
    return publish_line_batches(feed, warehouse, DAILY_REVENUE, merge_daily_totals)


def start_current_stock(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that upserts the latest stock reading per store and SKU from raw sales lines.

    Timestamp ties are broken by lowest stock on hand, then by highest reorder threshold.
    """
    has_reading = all_not_null("transaction_date", "stock_on_hand", "reorder_threshold")
    tiebreaker = (-F.col("stock_on_hand")).alias("scarcity")
    reading = F.struct(
        F.col("transaction_date").alias("read_at"),
        tiebreaker,
        "reorder_threshold",
        "stock_on_hand",
    )
    latest_stock = (
        clean_prepared_lines(
            normalize_lines(feed.read(warehouse.spark, RAW_SALES_SCHEMA))
        )
        .groupBy(*STORE_SKU_KEYS)
        .agg(F.max(F.when(has_reading, reading)).alias("latest"))
        .where(all_not_null(*STORE_SKU_KEYS, "latest"))
        .select(
            *STORE_SKU_KEYS,
            "latest.read_at",
            "latest.stock_on_hand",
            "latest.reorder_threshold",
        )
        .withColumn(
            "needs_reorder", F.col("stock_on_hand") <= F.col("reorder_threshold")
        )
    )
    return _start_upsert_stream(
        latest_stock, feed, warehouse, CURRENT_STOCK, keys=STORE_SKU_KEYS
    )


def start_refund_alerts(
    feed: Feed, warehouse: Warehouse, min_refunds: int = 3, days: int = 7
) -> StreamingQuery:
    """Start a stream that flags cashiers with at least ``min_refunds`` refunds in a sliding window of ``days`` days."""
    alerts = (
        feed.read(warehouse.spark, STAR_SCHEMAS["transactions"])
        .where(is_refund() & all_not_null("cashier_name", "transaction_date"))
        .groupBy("cashier_name", F.window("transaction_date", f"{days} days", "1 day"))
        .agg(
            F.count("*").alias("refund_count"),
            from_hundredths(-sum_or_zero(to_hundredths("transaction_amount"))).alias(
                "refunded"
            ),
        )
        .where(F.col("refund_count") >= min_refunds)
        .select(
            "cashier_name",
            truncate_to_day("window.start").alias("window_start"),
            "refund_count",
            "refunded",
        )
    )
    return _start_upsert_stream(
        alerts, feed, warehouse, REFUND_ALERTS, keys=["cashier_name", "window_start"]
    )


def stream_daily_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``raw_sales`` as a stream and return the daily revenue table."""
    return replay(
        spark, start_daily_revenue, table_feed(spark, data_dir, "raw_sales")
    ).table(DAILY_REVENUE)


def stream_latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``raw_sales`` as a stream and return the current stock table."""
    return replay(
        spark, start_current_stock, table_feed(spark, data_dir, "raw_sales")
    ).table(CURRENT_STOCK)


def stream_refund_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``dim_transactions`` as a stream and return the refund alerts table."""
    return replay(
        spark, start_refund_alerts, table_feed(spark, data_dir, "dim_transactions")
    ).table(REFUND_ALERTS)


def _start_upsert_stream(
    updates: DataFrame,
    feed: Feed,
    warehouse: Warehouse,
    table: str,
    keys: Sequence[str],
) -> StreamingQuery:
    def upsert_batch(batch: DataFrame, publication: Publication) -> None:
        publication.upsert(table, materialize(batch), keys)

    warehouse.declare({table: get_schema_ddl(updates)})
    return publish_batches(updates, feed, warehouse, table, upsert_batch)
