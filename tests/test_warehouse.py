"""Tests for load modes, publishing, merges and exports. All customer data is synthetic."""

import time
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import made_up
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.made_up import make_df, make_line
from tillstar.operators.cleaning import clean_lines
from tillstar.plans import loads, withdrawal
from tillstar.plans.exports import (
    FLAT_SALES,
    RECEIPTS,
    denormalized_sales_export,
    receipt_documents,
)
from tillstar.schema import RAW_SALES_SCHEMA, SALE_KEYS
from tillstar.sources import folders
from tillstar.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from tillstar.sources.tables import read_star
from tillstar.sources.warehouse import ConcurrentLoadError, TableExistsError, Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def pairs(spark, *rows):
    return make_df(spark, "key string, value int", list(rows))


def collect_sorted_rows(warehouse, table_name="pairs"):
    return sorted(map(tuple, warehouse.table(table_name).collect()), key=repr)


def test_replace_overwrites_schema_and_rows_and_deletes_old_files_after_grace_period(
    spark, warehouse
):
    warehouse.grace_seconds = 5
    warehouse.load("pairs", pairs(spark, ("a", 1)))
    old_df = warehouse.table("pairs")
    old_paths = warehouse.paths("pairs")
    warehouse.load("pairs", spark.range(2))
    assert warehouse.superseded_paths() == old_paths
    assert old_df.collect() == [("a", 1)]
    assert collect_sorted_rows(warehouse) == [(0,), (1,)]
    deadline = time.monotonic() + 30
    while warehouse.superseded_paths():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_files_from_another_application_are_listed_but_never_deleted(
    spark, warehouse, monkeypatch
):
    def write_export():
        with warehouse.folder.replacing("export") as staging_path:
            spark.range(3).write.parquet(staging_path)

    warehouse.load("pairs", pairs(spark, ("a", 1)))
    write_export()
    old_paths = warehouse.paths("pairs")
    monkeypatch.setattr(folders, "_own_paths", set())
    for _ in range(2):
        warehouse.load("pairs", pairs(spark, ("b", 2)))
        write_export()
    assert warehouse.superseded_paths() == old_paths
    (old_export_dir,) = Path(warehouse.folder.location).glob("_[!v]*")
    assert spark.read.parquet(f"{old_export_dir}/*.parquet").count() == 3


def test_version_file_is_never_overwritten(warehouse):
    warehouse.folder.create_text("a b/1.json", "first")
    with pytest.raises(FileExistsError):
        warehouse.folder.create_text("a b/1.json", "second")
    assert warehouse.folder.read_text("a b/1.json") == "first"


def test_append_creates_table_and_matches_columns_by_name(spark, warehouse):
    assert warehouse.load("pairs", pairs(spark, ("a", 1)), "append") == 1
    previous_version = warehouse.version()
    assert (
        warehouse.load(
            "pairs", pairs(spark, ("a", 1), ("b", 2)).select("value", "key"), "append"
        )
        == 2
    )
    assert collect_sorted_rows(warehouse) == [("a", 1), ("a", 1), ("b", 2)]
    assert warehouse.appended_since(previous_version, "pairs").count() == 2
    with pytest.raises(ValueError, match="Table pairs holds"):
        warehouse.load("pairs", spark.range(1), "append")


def test_fail_mode_raises_even_if_existing_table_is_empty(spark, warehouse):
    warehouse.load("pairs", pairs(spark), "fail")
    with pytest.raises(TableExistsError):
        warehouse.load("pairs", pairs(spark, ("a", 1)), "fail")
    assert collect_sorted_rows(warehouse) == []


def test_error_message_names_unknown_table_or_mode(spark, warehouse):
    with pytest.raises(LookupError, match="no table pairs"):
        warehouse.table("pairs")
    with pytest.raises(ValueError, match="overwrite"):
        warehouse.load("pairs", pairs(spark), "overwrite")


def test_concurrent_loads_of_same_table_reject_later_commit(spark, warehouse):
    with pytest.raises(ConcurrentLoadError), warehouse.publishing() as slow_publication:
        slow_publication.load("pairs", pairs(spark, ("slow", 1)))
        warehouse.load("pairs", pairs(spark, ("quick", 2)))
    assert collect_sorted_rows(warehouse) == [("quick", 2)]


def test_concurrent_loads_of_different_tables_both_commit(spark, warehouse):
    with warehouse.publishing() as slow_publication:
        slow_publication.load("pairs", pairs(spark, ("slow", 1)))
        Warehouse(spark, warehouse.folder.location).load(
            "others", pairs(spark, ("quick", 2))
        )
    assert (
        collect_sorted_rows(warehouse),
        collect_sorted_rows(warehouse, "others"),
    ) == ([("slow", 1)], [("quick", 2)])


def test_upserts_replace_by_key_and_leave_one_folder(spark, warehouse):
    expected = {None: 0, **{str(i): 0 for i in range(100)}}
    warehouse.load("pairs", pairs(spark, *expected.items()))
    for step in range(1, 4):
        changes = {None: step, str(step * 40): None}
        with warehouse.publishing() as publication:
            publication.upsert("pairs", pairs(spark, *changes.items()), ["key"])
        expected |= changes
    assert collect_sorted_rows(warehouse) == sorted(expected.items(), key=repr)
    assert (len(warehouse.paths("pairs")), warehouse.superseded_paths()) == (1, [])


def test_merge_distinguishes_loads_by_null_position_and_load_id(spark, warehouse):
    def merge_line(stock, threshold, load_id=None):
        lines_df = clean_lines(
            made_up.make_raw_sales_df(
                spark, [make_line(stock_on_hand=stock, reorder_threshold=threshold)]
            )
        )
        return loads.merge_lines(warehouse, lines_df, load_id)["sales"]

    assert [merge_line("10", None), merge_line(None, "10"), merge_line(None, "10")] == [
        1,
        1,
        0,
    ]
    assert [merge_line(None, "10", "again"), merge_line("3", "4", "again")] == [1, 0]


def test_withdraw_file_preserves_other_keys_and_is_idempotent(spark, warehouse):
    first_rows = made_up.add_row_positions(
        [make_line(sku="only here"), make_line(sku="repeated")], file_no=1
    )
    second_rows = made_up.add_row_positions(
        [make_line(sku="repeated"), make_line(sku="last", store_name="Hill")],
        file_no=2,
        start=10,
    )
    withdrawal.load_with_file_lineage(
        warehouse, make_df(spark, RAW_SALES_SCHEMA, first_rows + second_rows)
    )
    assert withdrawal.withdraw_file(warehouse, 1)
    assert sorted(
        warehouse.star().flatten().select("sale_id", "product_id", "sku").collect()
    ) == [
        (2, 2, "repeated"),
        (3, 3, "last"),
    ]
    version = warehouse.version()
    assert not withdrawal.withdraw_file(warehouse, 1) and warehouse.version() == version
    assert (
        withdrawal.withdraw_file(warehouse, 2)
        and withdrawal.read_primary_keys(warehouse).count() == 0
    )
    assert warehouse.version().tables["sales"].highest_key == 3
    loads.load_tables(warehouse, warehouse.star().tables())
    with pytest.raises(LookupError, match="which files"):
        withdrawal.withdraw_file(warehouse, 2)


def test_merge_preserves_existing_keys_and_is_idempotent(spark, warehouse):
    first_df = clean_lines(
        made_up.make_raw_sales_df(
            spark, [make_line(), make_line(sku="B", transaction_date=None)]
        )
    )
    second_rows = [
        make_line(sku="C", transaction_date=None),
        make_line(sku="B"),
        make_line(transaction_date="1/1/2025"),
    ]
    second_df = clean_lines(made_up.make_raw_sales_df(spark, second_rows))
    loads.merge_lines(warehouse, first_df)
    assert loads.merge_lines(warehouse, second_df) == {
        "customers": 0,
        "stores": 0,
        "products": 1,
        "transactions": 1,
        "sales": 3,
    }
    assert not any(loads.merge_lines(warehouse, second_df.repartition(3)).values())
    keys = sorted(warehouse.table("sales").select(*SALE_KEYS).collect())
    assert keys == [
        (1, 1, 1, 1, 1),
        (2, 2, 1, 1, 2),
        (3, 2, 1, 1, 3),
        (4, 1, 1, 1, 2),
        (5, 3, 1, 1, 1),
    ]


def test_merge_can_be_reapplied_after_tables_are_replaced(spark, warehouse, empty_dir):
    lines_df = clean_lines(made_up.make_raw_sales_df(spark, [make_line()]))
    loads.merge_lines(warehouse, lines_df)
    loads.load_tables(warehouse, read_star(spark, empty_dir).tables())
    loads.merge_lines(warehouse, lines_df)
    assert warehouse.table("sales").select(*SALE_KEYS).collect() == [(1, 1, 1, 1, 1)]


def test_customer_upsert_is_idempotent(spark, warehouse, awkward_dir):
    lines_df = clean_lines(
        made_up.make_raw_sales_df(
            spark,
            [
                make_line(),
                make_line(customer_email="buyer1@example.com", customer_city=None),
            ],
        )
    )
    loads.initialize_customer_master(warehouse, read_star(spark, awkward_dir).customers)
    changes_df = loads.update_customer_master(warehouse, lines_df).select(
        "customer_email", "action"
    )
    assert sorted(changes_df.collect()) == [
        ("anne@example.com", "inserted"),
        ("buyer1@example.com", "updated"),
    ]
    rows_after_first_upsert = collect_rows(warehouse.table(loads.CUSTOMER_MASTER))
    assert loads.update_customer_master(warehouse, lines_df).count() == 0
    assert_same_rows(warehouse.table(loads.CUSTOMER_MASTER), rows_after_first_upsert)


def test_export_is_idempotent_and_partitioned_by_month(spark, warehouse, awkward_dir):
    for _ in range(2):
        export_df = denormalized_sales_export(
            spark, awkward_dir, warehouse.folder.location
        )
    assert export_df.count() == len(made_up.read_table(awkward_dir, "fact_sales"))
    export_dir = warehouse.folder.path(FLAT_SALES)
    parquet_files = Path(warehouse.folder.location).rglob("*.parquet")
    assert (
        sum(pq.read_metadata(file).num_rows for file in parquet_files)
        == export_df.count()
    )
    expected_partitions = {
        f"sale_month={row.sale_month}"
        for row in export_df.select("sale_month").distinct().collect()
    }
    assert (
        {path.name for path in Path(export_dir).glob("sale_month=*")}
        == expected_partitions
        > {"sale_month=unknown"}
    )


def test_receipts_are_exported_as_json_lines(spark, warehouse, awkward_dir):
    receipts_df = receipt_documents(spark, awkward_dir, warehouse.folder.location)
    assert (
        spark.read.text(warehouse.folder.path(RECEIPTS)).count() == receipts_df.count()
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def materialize_to_file(df):
        return Path(materialize(df).inputFiles()[0].removeprefix("file://"))

    unscoped_file = materialize_to_file(spark.range(3))
    with scratch_scope(spark):
        scoped_file = materialize_to_file(spark.range(3))
        assert scoped_file.exists()
    assert scoped_file.is_relative_to(
        get_checkpoint_folder(spark).removeprefix("file:")
    )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
