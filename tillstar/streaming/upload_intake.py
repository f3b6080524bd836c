"""Streaming ingestion of uploads: load valid files, skip duplicates and quarantine invalid files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.money import from_hundredths, revenue_cents
from tillstar.operators.csv_documents import VERDICT_OK, validate_documents
from tillstar.plans.uploads import clean_uploads
from tillstar.schema import CLEAN_SCHEMA, POSITION_COLUMN, UPLOADS_SCHEMA
from tillstar.sources.scratch import materialize
from tillstar.sources.warehouse import Publication, Warehouse
from tillstar.streaming.feed import Feed, publish_batches

LEDGER = "upload_ledger"
QUARANTINE = "quarantine"
UPLOADED_LINES = "uploaded_lines"

_SCHEMAS = {
    LEDGER: "upload_id bigint, digest binary, verdict string, outcome string",
    QUARANTINE: f"{UPLOADS_SCHEMA}, verdict string",
    UPLOADED_LINES: f"upload_id bigint, {POSITION_COLUMN} bigint, {CLEAN_SCHEMA}",
}


def start_upload_intake(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that appends the cleaned lines of each new, valid upload and records all outcomes in a ledger.

    A valid file is marked ``resent`` if the same content arrived in an earlier batch or under a lower
    ``upload_id`` in the same batch. File names do not affect deduplication and are never used as paths.
    """
    warehouse.declare(_SCHEMAS)
    return publish_batches(
        feed.read(warehouse.spark, UPLOADS_SCHEMA),
        feed,
        warehouse,
        LEDGER,
        _ingest_uploads,
    )


def build_intake_report(warehouse: Warehouse) -> DataFrame:
    """Return each upload's validation verdict and outcome, with its loaded line count and revenue."""
    lines = warehouse.table(UPLOADED_LINES)
    upload_totals = lines.groupBy("upload_id").agg(
        F.count("*").alias("line_count"), revenue_cents().alias("cents")
    )
    return (
        warehouse.table(LEDGER)
        .join(upload_totals, "upload_id", "left")
        .fillna(0)
        .select(
            "upload_id",
            "verdict",
            "outcome",
            "line_count",
            from_hundredths("cents").alias("revenue"),
        )
    )


def _ingest_uploads(uploads: DataFrame, publication: Publication) -> None:
    hashed = uploads.select(
        "upload_id", F.unhex(F.sha2("content", 256)).alias("digest"), "content"
    )
    validated = materialize(
        validate_documents(hashed).select("upload_id", "digest", "verdict")
    )
    is_valid = F.col("verdict") == VERDICT_OK
    new_uploads = materialize(
        validated.where(is_valid)
        .groupBy("digest")
        .agg(F.min("upload_id").alias("upload_id"))
        .join(
            publication.table(LEDGER).where(F.col("outcome") == "loaded"),
            "digest",
            "left_anti",
        )
        .select("upload_id", F.lit("loaded").alias("outcome"))
    )
    outcome = F.coalesce("outcome", F.when(is_valid, "resent").otherwise("quarantined"))
    rows_by_table = {
        LEDGER: validated.join(new_uploads, "upload_id", "left").withColumn(
            "outcome", outcome
        ),
        QUARANTINE: uploads.join(
            validated.where(~is_valid).drop("digest"), "upload_id"
        ),
        UPLOADED_LINES: clean_uploads(
            uploads.join(new_uploads, "upload_id", "left_semi")
        ),
    }
    publication.load_all(rows_by_table, mode="append")
