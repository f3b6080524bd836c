"""Incremental warehouse loads: append, create if missing, merge and upsert."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.modelling import build_star_increment
from tillstar.schema import CUSTOMERS, POSITION_COLUMN, STAR_SCHEMAS
from tillstar.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from tillstar.sources.warehouse import TableExistsError, Warehouse
from tillstar.star import Star

CUSTOMER_MASTER = "customer_master"

_EMAIL_COLUMN = "customer_email"


def load_tables(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], mode: str = "replace"
) -> dict[str, int]:
    """Publish the tables atomically and return the number of rows written to each.

    Append mode does not deduplicate rows or reassign surrogate keys, so the keys of a newly built
    star schema collide with existing ones. Use ``merge_lines`` to avoid this.
    """
    with warehouse.publishing() as publication:
        return publication.load_all(tables, mode)


def load_missing_tables(warehouse: Warehouse, star: Star) -> dict[str, str]:
    """Write the tables that do not exist yet. Return ``written`` or, if it already exists, ``refused`` for each."""
    outcomes = {}
    with warehouse.publishing() as publication:
        for name, df in star.tables().items():
            try:
                publication.load(name, df, mode="fail")
                outcomes[name] = "written"
            except TableExistsError:
                outcomes[name] = "refused"
    return outcomes


def merge_lines(
    warehouse: Warehouse, lines: DataFrame, load_id: str | None = None
) -> dict[str, int]:
    """Append cleaned lines as new sales, reusing existing dimension keys, and return the rows added per table.

    The load is idempotent. The idempotency key is ``load_id`` or, if omitted, a checksum of the
    lines. Pass distinct IDs if two loads can legitimately contain identical lines.
    """
    warehouse.declare(STAR_SCHEMAS)
    with scratch_scope(warehouse.spark), warehouse.publishing() as publication:
        # xxhash64 skips nulls, so hash a null indicator for each column as well.
        checksum = F.bit_xor(F.xxhash64(*lines.columns, *map(F.isnull, lines.columns)))
        staged_lines, metrics = materialize_with_metrics(
            lines, lines=F.count("*"), checksum=checksum
        )
        idempotency_key = (
            f"load-{load_id}"
            if load_id
            else "export-{lines}-{checksum}".format(**metrics)
        )
        if not publication.claim("sales", idempotency_key):
            return dict.fromkeys(STAR_SCHEMAS, 0)
        increment = build_star_increment(
            staged_lines, publication.star(), publication.highest_keys()
        )
        return publication.load_all(increment.tables(), mode="append")


def initialize_customer_master(warehouse: Warehouse, customers: DataFrame) -> None:
    """Overwrite the customer master with the latest dimension row (highest surrogate key) for each email."""
    latest = F.max_by(F.struct(*CUSTOMERS.attributes), CUSTOMERS.key).alias("record")
    warehouse.load(
        CUSTOMER_MASTER,
        customers.where(F.col(_EMAIL_COLUMN) != "")
        .groupBy(_EMAIL_COLUMN)
        .agg(latest)
        .select("record.*"),
    )


def update_customer_master(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert customer attributes from the latest cleaned line for each email, and return the changed records.

    The ``action`` column is ``inserted`` or ``updated``. Lines with a null date are treated as the oldest.
    """
    record = F.struct(*CUSTOMERS.attributes)
    latest = F.max_by(record, F.struct("transaction_date", POSITION_COLUMN)).alias(
        "new"
    )
    incoming = (
        lines.where(F.col(_EMAIL_COLUMN) != "").groupBy(_EMAIL_COLUMN).agg(latest)
    )
    with warehouse.publishing() as publication:
        master = publication.table(CUSTOMER_MASTER).select(
            _EMAIL_COLUMN, record.alias("old")
        )
        changes = materialize(
            incoming.join(master, _EMAIL_COLUMN, "left")
            .where(~F.col("new").eqNullSafe(F.col("old")))
            .select(
                "new.*",
                F.when(F.col("old").isNull(), "inserted")
                .otherwise("updated")
                .alias("action"),
            )
        )
        publication.upsert(
            CUSTOMER_MASTER, changes.drop("action"), keys=[_EMAIL_COLUMN]
        )
    return changes
