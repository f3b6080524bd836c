"""Streaming jobs match their batch SQL definitions regardless of micro-batch boundaries and restarts."""

import os
from itertools import count
from pathlib import Path

import pytest

from tests.support import made_up, plain_csv
from tests.support.compare import assert_same_rows, run_sql
from tests.support.made_up import make_line
from tillstar.functions.money import from_hundredths, revenue_cents
from tillstar.plans.uploads import clean_uploads, upload_run_counts
from tillstar.sources.tables import read_star, read_uploads
from tillstar.sources.warehouse import Warehouse
from tillstar.sql_definitions import get_definition
from tillstar.streaming import customer_history, dashboards, lines, upload_intake
from tillstar.streaming.feed import Feed
from tillstar.streaming.star_append import start_star_append

_arrival_times = count(1_700_000_000)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def set_next_arrival_time(path):
    os.utime(path, (next(_arrival_times),) * 2)


def delete_last_checkpoint_commit(warehouse):
    """Simulate a crash after a micro-batch is published but before Spark commits it to the checkpoint."""
    (commits_dir,) = Path(warehouse.folder.location).glob("_checkpoints/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_with_crash_and_restart(start_query, warehouse, inbox, table_name, rows):
    """Stream the rows as three files, one per micro-batch, with a crash and restart after the second."""
    rows_per_file = len(rows) // 3 + 1
    for i in range(3):
        made_up.write_table(
            inbox / f"{i}.parquet",
            table_name,
            rows[i * rows_per_file : (i + 1) * rows_per_file],
        )
        set_next_arrival_time(inbox / f"{i}.parquet")
        if i > 0:
            start_query(
                Feed(str(inbox), files_per_batch=1), warehouse
            ).awaitTermination()
        if i == 1:
            delete_last_checkpoint_commit(warehouse)


@pytest.mark.parametrize(
    ("start", "source", "table", "defined"),
    [
        (lines.start_clean_lines, "raw_sales", lines.CLEAN_LINES, "stream_clean_lines"),
        (
            dashboards.start_daily_revenue,
            "raw_sales",
            dashboards.DAILY_REVENUE,
            "stream_daily_store_revenue",
        ),
        (
            dashboards.start_current_stock,
            "raw_sales",
            dashboards.CURRENT_STOCK,
            "stream_latest_stock",
        ),
        (
            dashboards.start_refund_alerts,
            "dim_transactions",
            dashboards.REFUND_ALERTS,
            "stream_refund_alerts",
        ),
        (
            customer_history.start_customer_history,
            "raw_sales",
            "customer_history",
            "stream_customer_history",
        ),
    ],
)
def test_unordered_input_matches_batch_after_crash(
    warehouse, inbox, awkward_dir, start, source, table, defined
):
    run_with_crash_and_restart(
        start, warehouse, inbox, source, made_up.read_table(awkward_dir, source)
    )
    assert_same_rows(
        warehouse.table(table), run_sql(get_definition(defined), awkward_dir)
    )


def test_polling_query_is_active_in_session_and_preserves_spark_conf(
    spark, warehouse, inbox
):
    original_conf = spark.conf.getAll
    made_up.write_table(
        inbox / "lines.parquet",
        "raw_sales",
        made_up.add_row_positions([make_line(stock_on_hand="3")]),
    )
    query = dashboards.start_current_stock(Feed(str(inbox), poll_seconds=1), warehouse)
    try:
        assert spark.conf.getAll == original_conf
        assert query.id in [active_query.id for active_query in spark.streams.active]
        query.processAllAvailable()
        state_operator = next(
            progress for progress in query.recentProgress if progress.numInputRows
        ).stateOperators[0]
    finally:
        query.stop()
    assert any("rocksdb" in metric for metric in state_operator.customMetrics)
    assert warehouse.table(dashboards.CURRENT_STOCK).select(
        "stock_on_hand", "needs_reorder"
    ).collect() == [(3, True)]


def test_streams_table_stored_as_directory(spark, tmp_path, awkward_dir):
    data_dir = tmp_path / "tables 2024"
    read_star(spark, awkward_dir).transactions.repartition(3).write.parquet(
        f"{data_dir}/dim_transactions.parquet"
    )
    alerts_df = dashboards.stream_refund_alerts(spark, str(data_dir))
    assert_same_rows(
        alerts_df, run_sql(get_definition("stream_refund_alerts"), awkward_dir)
    )


def test_rejects_missing_table_and_glob_characters_in_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        dashboards.stream_refund_alerts(spark, str(tmp_path))
    with pytest.raises(ValueError, match="glob characters"):
        dashboards.stream_refund_alerts(
            spark, made_up.write_tables(tmp_path / "tables [2024]")
        )


def test_incremental_star_schema_matches_full_build(
    warehouse, inbox, tmp_path, awkward_dir
):
    input_rows = sorted(
        made_up.read_table(awkward_dir, "raw_sales"),
        key=lambda row: (row["file_no"], row["row_pos"]),
    )
    run_with_crash_and_restart(
        start_star_append, warehouse, inbox, "raw_sales", input_rows
    )
    renumbered_rows = [
        {**row, "row_pos": position} for position, row in enumerate(input_rows)
    ]
    data_dir = made_up.write_tables(tmp_path / "tables", raw_sales=renumbered_rows)
    for name, df in warehouse.star().tables().items():
        definition_name = (
            "build_sales_fact" if name == "sales" else f"build_{name[:-1]}_dimension"
        )
        assert_same_rows(df, run_sql(get_definition(definition_name), data_dir))


def test_uploads_are_loaded_skipped_or_quarantined(
    spark, warehouse, inbox, awkward_dir
):
    uploads = sorted(
        made_up.read_table(awkward_dir, "uploads"),
        key=lambda upload: upload["upload_id"],
    )
    run_with_crash_and_restart(
        upload_intake.start_upload_intake, warehouse, inbox, "uploads", uploads
    )

    sale_counts = dict(
        upload_run_counts(spark, awkward_dir).select("upload_id", "sale_rows").collect()
    )
    cleaned_df = clean_uploads(read_uploads(spark, awkward_dir))
    revenue_by_upload = dict(
        cleaned_df.groupBy("upload_id").agg(from_hundredths(revenue_cents())).collect()
    )
    expected_report = []
    expected_quarantine = []
    seen_contents = set()
    for upload in uploads:
        upload_id = upload["upload_id"]
        verdict = plain_csv.validate_content(upload["content"])["verdict"]
        outcome = (
            "quarantined"
            if verdict != "ok"
            else "resent" if upload["content"] in seen_contents else "loaded"
        )
        totals = (
            (sale_counts[upload_id], revenue_by_upload.get(upload_id, 0))
            if outcome == "loaded"
            else (0, 0)
        )
        expected_report.append((upload_id, verdict, outcome, *totals))
        expected_quarantine += (
            [{**upload, "verdict": verdict}] if outcome == "quarantined" else []
        )
        seen_contents.add(upload["content"])
    assert {row[2] for row in expected_report} == {"loaded", "resent", "quarantined"}
    assert (
        sorted(upload_intake.build_intake_report(warehouse).collect())
        == expected_report
    )
    assert_same_rows(warehouse.table(upload_intake.QUARANTINE), expected_quarantine)
