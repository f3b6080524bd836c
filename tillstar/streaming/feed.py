"""Streaming file source with exactly-once micro-batch writes to a warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstar.session import CODEGEN_SETTINGS, default_settings, is_single_machine
from tillstar.sources.folders import Folder, escape_glob
from tillstar.sources.scratch import scratch_scope
from tillstar.sources.warehouse import Publication, Warehouse

# State is unbounded without a watermark, so store it in RocksDB rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default Spark ignores a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Feed:
    """A streaming file source over a directory or glob, read oldest first. Files must be added by atomic rename.

    With ``poll_seconds`` the query runs continuously. Otherwise it processes the available files and stops,
    resuming from its checkpoint on the next run. ``files_per_batch``, if set, overrides ``bytes_per_batch``.
    Avoid brackets and other glob characters in file paths: Spark rereads the batch once for each such file.
    """

    location: str
    poll_seconds: int | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 256 << 30

    def read(
        self, spark: SparkSession, schema: str, file_format: str = "parquet"
    ) -> DataFrame:
        reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        return reader.load(self.location, file_format, schema)

    def start(
        self, writer: DataStreamWriter, warehouse: Warehouse, job_name: str
    ) -> StreamingQuery:
        """Start the query, checkpointing inside the warehouse so that the checkpoint stays with its tables."""
        spark = warehouse.spark
        defaults = _STATE_SETTINGS | CODEGEN_SETTINGS
        if is_single_machine(spark):
            # Each shuffle partition has its own state store, and the default of 200 is too many for one machine.
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        # A query copies the session's settings when it starts.
        with default_settings(spark, defaults):
            return writer.trigger(**trigger).start(
                checkpointLocation=warehouse.folder.path(f"_checkpoints/{job_name}")
            )


def publish_batches(
    stream: DataFrame,
    feed: Feed,
    warehouse: Warehouse,
    table: str,
    batch_fn: Callable[[DataFrame, Publication], None],
) -> StreamingQuery:
    """Start a job that publishes one warehouse version per micro-batch, identified by its main ``table``.

    Spark retries a batch if the job stops before committing it to the checkpoint. The batch ID is
    published atomically with the batch's rows, which makes retries idempotent.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark), warehouse.publishing() as publication:
            if publication.claim(table, "stream", batch_id):
                batch_fn(batch, publication)
            else:
                # The batch is already published, but it must still be computed to update the state store.
                batch.write.format("noop").mode("append").save()

    return feed.start(
        stream.writeStream.outputMode("update").foreachBatch(publish_batch),
        warehouse,
        table,
    )


def replay(
    spark: SparkSession,
    start_job: Callable[[Feed, Warehouse], StreamingQuery],
    feed: Feed,
) -> Warehouse:
    """Run a job over all files currently in the feed and return the scratch warehouse it wrote to."""
    warehouse = Warehouse.in_scratch(spark)
    start_job(feed, warehouse).awaitTermination()
    return warehouse


def table_feed(spark: SparkSession, data_dir: str, table_name: str) -> Feed:
    """Return a feed over an input table stored as either a single file or a directory."""
    folder = Folder(spark, data_dir)
    file_name = f"{table_name}.parquet"
    if escape_glob(folder.location) != folder.location:
        raise ValueError(
            f"Cannot stream from {data_dir}, because its path has glob characters"
        )
    if not folder.holds(file_name):
        raise FileNotFoundError(folder.path(file_name))
    # Spark streams from directories and globs but not single files, so wrap the name in braces to make it a glob.
    return Feed(folder.path(f"{{{file_name}}}"))
