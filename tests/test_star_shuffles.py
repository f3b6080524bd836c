"""Tests for shuffles in full and incremental star schema builds. All data is synthetic."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support.made_up import make_line, make_raw_sales_df
from tillstar.operators import key_filter, modelling
from tillstar.operators.cleaning import clean_lines
from tillstar.schema import SALE_KEYS, STAR_KEYS
from tillstar.sources.scratch import materialize
from tillstar.star import Star

STATIC_PLAN_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def count_shuffles_with_column(column, df):
    """Count the shuffles in the physical plan of ``df`` that include ``column``."""

    def count_exchanges(node):
        children = node.children()
        shuffles_column = (
            node.nodeName() == "Exchange" and column in node.schema().fieldNames()
        )
        return shuffles_column + sum(
            count_exchanges(children.apply(index)) for index in range(children.size())
        )

    return count_exchanges(df._jdf.queryExecution().executedPlan())


@pytest.fixture(scope="module")
def lines(spark):
    """Return 600 lines that cycle through 7 cashiers, 11 customers, 2 stores and 13 products."""
    cardinalities = {
        "cashier_name": 7,
        "customer_email": 11,
        "store_name": 2,
        "sku": 13,
    }
    single_line_df = materialize(clean_lines(make_raw_sales_df(spark, [make_line()])))
    replicated_df = single_line_df.withColumn(
        "row_pos", F.explode(F.sequence(F.lit(0), F.lit(599)))
    )
    return materialize(
        replicated_df.withColumns(
            {
                name: F.expr(f"string(row_pos % {n})")
                for name, n in cardinalities.items()
            }
        )
    )


@pytest.mark.parametrize("collide", [False, True])
def test_sales_are_shuffled_once_for_all_large_dimensions(
    lines, settings, monkeypatch, collide
):
    settings(STATIC_PLAN_CONFIG)
    if collide:
        monkeypatch.setattr(
            modelling, "tuple_hash", lambda columns: F.lit(7).cast("bigint")
        )
    sales_df = modelling.build_star(lines, broadcast_members=2).sales
    expected = [
        (n + 1, n % 7 + 1, n % 11 + 1, n % 2 + 1, n % 13 + 1) for n in range(600)
    ]
    assert sorted(sales_df.select(*SALE_KEYS).collect()) == expected
    assert count_shuffles_with_column("line_amount", sales_df) == 1


def test_lookup_partition_size_is_bounded_with_few_shuffle_partitions(
    lines, settings, monkeypatch
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    monkeypatch.setattr(modelling, "SALES_PER_STRETCH", 70)
    sales_df = modelling.build_star(lines, broadcast_members=2).sales
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in sales_df.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 600 and max(partition_sizes.values()) <= 70


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written during the test."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def capture_write(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_write)
    return written_dfs


@pytest.mark.parametrize("words", [1, key_filter.BITMAP_WORDS])
def test_merge_shuffles_dimension_rows_once_to_match_and_once_to_assign_keys(
    lines, settings, monkeypatch, written, words
):
    settings(STATIC_PLAN_CONFIG)
    monkeypatch.setattr(key_filter, "BITMAP_WORDS", words)
    monkeypatch.setattr(modelling, "BROADCAST_MEMBERS", 2)
    keyed_df = lines.withColumns(dict.fromkeys(SALE_KEYS, F.col("row_pos") + 1))
    # SKUs 5 to 304 each exist under two surrogate keys; the incoming lines reference SKUs 0 to 12.
    products_df = materialize(
        keyed_df.withColumn("sku", F.expr("string(row_pos % 300 + 5)")).drop("row_pos")
    )
    empty_df = products_df.limit(0)
    existing = Star(**dict.fromkeys(STAR_KEYS, empty_df) | {"products": products_df})
    increment = modelling.build_star_increment(
        lines, existing, dict.fromkeys(STAR_KEYS, 1000)
    )
    expected_keys = [*range(1001, 1006), *range(1, 9)]
    assert sorted(increment.products.select("product_id", "sku").collect()) == [
        (expected_keys[n], str(n)) for n in range(5)
    ]
    sale_rows = sorted(increment.sales.select("sale_id", "product_id").collect())
    assert sale_rows == [(1001 + n, expected_keys[n % 13]) for n in range(600)]
    assert sum(count_shuffles_with_column("sku", df) for df in written) == 2


@pytest.mark.parametrize("broadcast_members", [2, 1000])
def test_sale_id_assignment_and_lookups_share_one_shuffle_without_materializing(
    lines, settings, written, broadcast_members
):
    settings(STATIC_PLAN_CONFIG)
    sales_df = modelling.build_star(lines, broadcast_members).sales
    assert not any("line_amount" in df.columns for df in written)
    assert count_shuffles_with_column("line_amount", sales_df) == 1


@pytest.mark.parametrize(
    "position",
    [
        "nullif(row_pos, 0)",
        "row_pos + shiftleft(1L, 62)",
        "struct(row_pos div 7, row_pos % 7)",
    ],
)
def test_sale_ids_are_assigned_in_bounded_partitions_for_any_orderable_position(
    lines, settings, monkeypatch, position
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(modelling, "SALES_PER_STRETCH", 100)
    shuffled_df = materialize(
        lines.withColumns(
            {"row_pos": F.expr(position), "qty": F.col("row_pos")}
        ).repartition(3)
    )
    sales_df = modelling.build_star(shuffled_df, broadcast_members=12).sales
    assert sorted(sales_df.select("sale_id", "qty").collect()) == [
        (n + 1, n) for n in range(600)
    ]
    assert (
        max(Counter(sales_df.select(F.spark_partition_id()).collect()).values()) <= 100
    )
