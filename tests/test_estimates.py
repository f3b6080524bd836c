"""Tests for column profiling on synthetic data, and for sketch accuracy against exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_rows, run_sql
from tests.support.made_up import make_df
from tillstar.operators.profiling import (
    apply_inferred_types,
    describe_numbers,
    estimate_distinct,
    infer_types,
)
from tillstar.plans.profiling import (
    approx_frequent_skus,
    approx_raw_profile,
    typed_raw_sales,
)
from tillstar.reports.estimates import (
    approx_basket_quantiles,
    approx_distinct_customers,
)

COLUMNS = {
    "whole": (["1", " 2", "+3\t", "04"], "integer"),
    "too_large": (["1", "1", "1", str(2**63)], "float"),
    "gappy": (["7", "NA", "inf", None], "float"),
    "absent": ([None, "", "n/a", "NULL"], "float"),
    "flags": (["true", "FALSE", "True", "false"], "boolean"),
    "gappy_flags": (["true", "false", "true", None], "text"),
    "padded_flags": (["true", "false", "true", "true\n"], "text"),
    "one_blank": (["1", "2", "3", " "], "text"),
}


@pytest.fixture
def cells(spark):
    return make_df(
        spark,
        ", ".join(f"{name} string" for name in COLUMNS),
        list(zip(*(c for c, _ in COLUMNS.values()))),
    )


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_single_nonconforming_value_changes_inferred_type(cells):
    inferred_df = infer_types(cells, list(COLUMNS)).select(
        "column_name", "inferred_type"
    )
    assert dict(inferred_df.collect()) == {
        name: expected_type for name, (_, expected_type) in COLUMNS.items()
    }


def test_columns_are_cast_to_inferred_types(cells):
    typed_df = apply_inferred_types(cells, list(COLUMNS))
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        *["double"] * 3,
        "boolean",
        *["string"] * 3,
    ]
    values = typed_df.toArrow().to_pydict()
    assert values["whole"] == [1, 2, 3, 4]
    assert values["gappy"] == [7.0, None, float("inf"), None]
    assert values["flags"] == [True, False, True, False]


def test_typed_raw_sales_preserves_all_values(spark, data_dir):
    cells_sql = """
        -- uses: parsed_cells, infer_column_types
        SELECT row_pos, column_name, is_text, cell, number FROM parsed_cells JOIN infer_column_types USING (column_name)
    """
    typed_rows = {
        row["row_pos"]: row for row in collect_rows(typed_raw_sales(spark, data_dir))
    }
    for expected in run_sql(cells_sql, data_dir):
        assert (
            typed_rows[expected["row_pos"]][expected["column_name"]]
            == expected["cell" if expected["is_text"] else "number"]
        )


def test_quartiles_are_interpolated_over_finite_values(cells):
    profile = {
        name: tuple(stats)
        for name, *stats in describe_numbers(cells, list(COLUMNS)).collect()
    }
    assert set(profile) == {"whole", "too_large", "gappy", "absent"}
    assert profile["whole"] == pytest.approx(
        (4, 2.5, (5 / 3) ** 0.5, 1, 1.75, 2.5, 3.25, 4)
    )
    assert profile["gappy"] == (1, 7, None, 7, 7, 7, 7, 7)
    assert profile["absent"] == (0, *[None] * 7)
    assert describe_numbers(cells, ["flags"]).count() == 0


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_sql = """
        -- uses: parsed_cells
        SELECT column_name, count(cell) AS filled, max(length(cell)) AS longest, count(DISTINCT cell) AS different
        FROM parsed_cells GROUP BY ALL
    """
    expected = {row["column_name"]: row for row in run_sql(exact_sql, data_dir)}
    for name, non_null_count, max_length, estimate in approx_raw_profile(
        spark, data_dir
    ).collect():
        column_stats = expected.pop(name)
        assert (non_null_count, max_length) == (
            column_stats["filled"],
            column_stats["longest"],
        )
        assert is_close(estimate, column_stats["different"])
    assert not expected


def test_distinct_sketch_is_within_tolerance_at_high_cardinality(spark):
    values_df = spark.range(1_000_000).select(
        (F.col("id") % 400_000).cast("string").alias("value")
    )
    assert is_close(
        estimate_distinct(values_df, ["value"]).first().distinct_estimate, 400_000
    )


def test_approx_distinct_customers_are_within_tolerance_at_every_cube_level(
    spark, data_dir
):
    exact_sql = """
        -- uses: sale_details
        SELECT store_region, sale_month, count(*) AS lines, count(DISTINCT customer_email) AS shoppers FROM sale_details
        WHERE customer_email <> '' AND store_region IS NOT NULL AND sale_month IS NOT NULL
        GROUP BY CUBE (store_region, sale_month)
    """
    expected = {
        (row["store_region"], row["sale_month"]): row
        for row in run_sql(exact_sql, data_dir)
    }
    for region, month, line_count, estimate in approx_distinct_customers(
        spark, data_dir
    ).collect():
        group_stats = expected.pop((region, month))
        assert line_count == group_stats["lines"] and is_close(
            estimate, group_stats["shoppers"]
        )
    assert not expected


def test_approx_basket_quantiles_are_observed_amounts_within_rank_error(
    spark, data_dir
):
    exact_sql = """
        SELECT payment_method, list(transaction_amount ORDER BY transaction_amount) AS amounts FROM dim_transactions
        WHERE transaction_type = 'Sale' AND NOT isnan(transaction_amount) GROUP BY ALL
    """
    amounts_by_method = {
        row["payment_method"]: row["amounts"] for row in run_sql(exact_sql, data_dir)
    }
    for method, count, *estimates in approx_basket_quantiles(spark, data_dir).collect():
        amounts = amounts_by_method.pop(method)
        assert count == len(amounts)
        for probability, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.002 * count + 1 for rank in ranks
            )
    assert not amounts_by_method


def test_approx_frequent_skus_finds_all_heavy_hitters(spark, data_dir):
    exact_sql = "-- uses: stripped_cells\nSELECT sku, count(*) AS lines FROM stripped_cells WHERE sku <> '' GROUP BY sku"
    exact_counts = {row["sku"]: row["lines"] for row in run_sql(exact_sql, data_dir)}
    total = sum(exact_counts.values())
    actual = {
        row["sku"]: row for row in collect_rows(approx_frequent_skus(spark, data_dir))
    }
    assert {
        sku for sku, line_count in exact_counts.items() if line_count >= 0.01 * total
    } <= set(actual)
    for sku, row in actual.items():
        assert exact_counts[sku] >= 0.008 * total and row["total_lines"] == total
        assert abs(row["line_estimate"] - exact_counts[sku]) <= 0.001 * total
