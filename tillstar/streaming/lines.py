"""Streaming cleaning and deduplication of raw sales lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.cleaning import (
    clean_prepared_lines,
    deduplicate_lines,
    line_digest,
)
from tillstar.operators.key_filter import split_by_bloom_filter
from tillstar.operators.modelling import matching_months_filter, sort_partitions_by_date
from tillstar.schema import (
    CLEAN_COLUMNS,
    CLEAN_SCHEMA,
    POSITION_COLUMN,
    RAW_SALES_SCHEMA,
)
from tillstar.sources.scratch import materialize
from tillstar.sources.warehouse import Publication, Warehouse
from tillstar.streaming.feed import Feed, publish_batches, replay, table_feed

CLEAN_LINES = "clean_lines"

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def deduplicate_batch(
    batch: DataFrame, publication: Publication, seen_table: str
) -> DataFrame:
    """Return the batch's cleaned lines, deduplicated within the batch and against earlier batches.

    Partial aggregation removes duplicates within the batch before the shuffle, so a heavily duplicated line
    does not cause skew. Duplicates can arrive at any time, so one digest per line is retained indefinitely in
    ``seen_table``, which is published atomically with the job's output. A duplicate has the same date as its
    original, so only the months present in the batch are read from that table. A Bloom filter limits the
    anti-join shuffle to possible duplicates.
    """
    cleaned = clean_prepared_lines(
        deduplicate_lines(batch).withColumn("digest", line_digest())
    )
    lines = materialize(cleaned.select("digest", POSITION_COLUMN, *CLEAN_COLUMNS))
    if seen_table in publication.draft.tables:
        seen_digests = publication.table(seen_table).where(
            matching_months_filter(lines)
        )
        duplicate_digests = materialize(
            lines.select("digest").join(seen_digests, "digest", "left_semi")
        )
        possible_duplicates, new_lines = split_by_bloom_filter(
            lines, F.col("digest"), duplicate_digests
        )
        lines = new_lines.unionByName(
            materialize(
                possible_duplicates.join(duplicate_digests, "digest", "left_anti")
            )
        )
    publication.load(
        seen_table,
        sort_partitions_by_date(lines.select("digest", "transaction_date")),
        mode="append",
    )
    return lines.drop("digest")


def publish_line_batches(
    feed: Feed,
    warehouse: Warehouse,
    table: str,
    batch_fn: Callable[[DataFrame, Publication], None],
) -> StreamingQuery:
    """Run ``publish_batches`` on a feed of raw sales lines, with at least one shuffle partition per input split.

    A backlog arrives as one batch. Scaling the partition count limits each task to about one split's lines.
    """

    def run_with_scaled_partitions(batch: DataFrame, publication: Publication) -> None:
        # The batch uses the query's cloned session, so this change does not affect other jobs.
        conf = batch.sparkSession.conf
        original_partitions = int(conf.get(_SHUFFLE_PARTITIONS_SETTING))
        conf.set(
            _SHUFFLE_PARTITIONS_SETTING,
            max(original_partitions, batch.rdd.getNumPartitions()),
        )
        batch_fn(batch, publication)
        conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)

    return publish_batches(
        feed.read(warehouse.spark, RAW_SALES_SCHEMA),
        feed,
        warehouse,
        table,
        run_with_scaled_partitions,
    )


def start_clean_lines(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that appends the feed's cleaned, deduplicated lines to the ``clean_lines`` table."""

    def append_batch(batch: DataFrame, publication: Publication) -> None:
        lines = deduplicate_batch(batch, publication, f"{CLEAN_LINES}_seen")
        publication.load(CLEAN_LINES, lines.drop(POSITION_COLUMN), mode="append")

    warehouse.declare({CLEAN_LINES: CLEAN_SCHEMA})
    return publish_line_batches(feed, warehouse, CLEAN_LINES, append_batch)


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``raw_sales`` as a stream and return the ``clean_lines`` table."""
    return replay(
        spark, start_clean_lines, table_feed(spark, data_dir, "raw_sales")
    ).table(CLEAN_LINES)
