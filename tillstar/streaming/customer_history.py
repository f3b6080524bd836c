"""Maintain an SCD Type 2 customer dimension from raw sales lines that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.dates import truncate_to_day
from tillstar.operators.cleaning import clean_prepared_lines, normalize_lines
from tillstar.schema import CUSTOMERS, POSITION_COLUMN, RAW_SALES_SCHEMA
from tillstar.sources.scratch import materialize
from tillstar.sources.warehouse import Publication, Warehouse, get_schema_ddl
from tillstar.streaming.feed import Feed, publish_batches, replay, table_feed

CUSTOMER_HISTORY = "customer_history"
CUSTOMER_DAYS = "customer_days"

_EMAIL_COLUMN = "customer_email"


def start_customer_history(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Start a query that maintains each email's attribute history, with ``version_no``, ``valid_from`` and ``valid_to``.

    Each daily snapshot takes its attributes from that day's latest line, with ties broken by highest
    position. A new version starts whenever they differ from the previous snapshot. Late-arriving data
    can split, shift or merge versions, so the snapshots are also stored, and each micro-batch recomputes
    the full history of only the emails it contains.
    """
    latest_details = F.max_by(
        F.struct(*CUSTOMERS.attributes), F.struct("transaction_date", POSITION_COLUMN)
    ).alias("details")
    daily_updates_df = (
        clean_prepared_lines(
            normalize_lines(feed.read(warehouse.spark, RAW_SALES_SCHEMA))
        )
        .where((F.col(_EMAIL_COLUMN) != "") & F.col("transaction_date").isNotNull())
        .groupBy(_EMAIL_COLUMN, truncate_to_day("transaction_date").alias("day"))
        .agg(latest_details)
    )
    warehouse.declare({CUSTOMER_DAYS: get_schema_ddl(daily_updates_df)})
    warehouse.declare(
        {CUSTOMER_HISTORY: get_schema_ddl(_versions(warehouse.table(CUSTOMER_DAYS)))}
    )
    return publish_batches(
        daily_updates_df, feed, warehouse, CUSTOMER_HISTORY, _upsert_history_batch
    )


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all of ``raw_sales`` as a stream and return the resulting customer history."""
    return replay(
        spark, start_customer_history, table_feed(spark, data_dir, "raw_sales")
    ).table(CUSTOMER_HISTORY)


def _upsert_history_batch(batch: DataFrame, publication: Publication) -> None:
    updates_df = materialize(batch)
    publication.upsert(CUSTOMER_DAYS, updates_df, [_EMAIL_COLUMN, "day"])
    affected_snapshots_df = publication.table(CUSTOMER_DAYS).join(
        updates_df, _EMAIL_COLUMN, "left_semi"
    )
    publication.upsert(
        CUSTOMER_HISTORY, materialize(_versions(affected_snapshots_df)), [_EMAIL_COLUMN]
    )


def _versions(snapshots_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from daily snapshots. Window partitions are bounded at one row per day."""
    customer_window = Window.partitionBy(_EMAIL_COLUMN).orderBy("day")
    return (
        snapshots_df.withColumn(
            "is_change",
            ~F.col("details").eqNullSafe(F.lag("details").over(customer_window)),
        )
        .where("is_change")
        .select(
            *(
                F.col("details")[name].alias(name) if name != _EMAIL_COLUMN else name
                for name in CUSTOMERS.attributes
            ),
            F.row_number().over(customer_window).alias("version_no"),
            F.col("day").alias("valid_from"),
            F.date_sub(F.lead("day").over(customer_window), 1).alias("valid_to"),
        )
    )
