"""Incremental loading of exports into the star schema, preserving existing surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.modelling import build_star_increment
from tillstar.schema import POSITION_COLUMN, STAR_SCHEMAS
from tillstar.sources.warehouse import Publication, Warehouse
from tillstar.streaming.feed import Feed
from tillstar.streaming.lines import publish_line_batches, deduplicate_batch

SEEN_LINES = "seen_lines"


def start_star_append(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that appends raw sales lines to the star schema as new dimension and fact rows.

    Lines must arrive in ``file_no`` order. Surrogate keys are assigned by first occurrence; duplicates are ignored.
    """
    warehouse.declare(STAR_SCHEMAS)
    return publish_line_batches(feed, warehouse, "sales", _append_batch)


def _append_batch(batch: DataFrame, publication: Publication) -> None:
    # Pack file number and position into one numeric sort key; a struct would force sort-based aggregation.
    with_sort_key = batch.withColumn(
        POSITION_COLUMN, F.expr(f"file_no * {2**64} + {POSITION_COLUMN}")
    )
    lines = deduplicate_batch(with_sort_key, publication, SEEN_LINES)
    publication.load_all(
        build_star_increment(
            lines, publication.star(), publication.highest_keys()
        ).tables(),
        mode="append",
    )
