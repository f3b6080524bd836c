"""Tests for the physical plan properties that determine whether a job scales to 1000x the data."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tillstar.catalog import jobs
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize
from tillstar.star import Star

JOBS = jobs()
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_all_jobs_handle_empty_tables_and_avoid_cross_joins_and_python_udfs(
    spark, monkeypatch, empty_dir
):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    run_concurrently(
        spark,
        lambda job: job(spark, empty_dir).write.format("noop").mode("append").save(),
        JOBS.values(),
    )
    assert len(plans) > len(JOBS)
    assert not UNSCALABLE_OPERATORS.findall("\n".join(plans))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("standardize_text", 0),
        ("parse_mixed_dates", 0),
        ("parse_amounts", 0),
        ("validate_uploads", 0),
        ("parse_uploaded_csv", 0),
        ("clean_sales_lines", 1),
    ],
)
def test_cleaning_shuffles_only_for_deduplication(spark, sample_dir, name, shuffles):
    assert (
        get_physical_plan(JOBS[name](spark, sample_dir)).count("Exchange") == shuffles
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, settings, sample_dir):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(JOBS["search_sales_lines"](spark, sample_dir))
    for pushed_filter in (
        "GreaterThanOrEqual(qty,2.0)",
        "In(payment_method",
        "LessThan(transaction_date,2024-01-01",
    ):
        assert pushed_filter in plan
    assert "dim_customers" not in plan and "stock_on_hand" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "clean_sales_lines",
        "late_lines_by_file",
        "cleaning_loss_report",
        "upload_run_counts",
        "pricing_exceptions",
    ],
)
def test_codegen_methods_stay_within_jit_size_limit_in_untuned_session(
    spark, settings, capsys, sample_dir, name
):
    settings({"spark.sql.adaptive.enabled": "false"})
    JOBS[name](spark, sample_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_hot_join_key_is_split_when_dimension_is_too_large_to_broadcast(
    spark, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    row_id = F.col("id")
    customer_id = (
        F.when(row_id % 3 == 0, 0).otherwise(row_id % 5001).alias("customer_id")
    )
    sales_df = materialize(
        spark.range(300_000, numPartitions=8).select(
            F.xxhash64(row_id).alias("sale_id"), customer_id
        )
    )
    customers_df = materialize(
        spark.range(5000).select(
            row_id.alias("customer_id"), F.hex(row_id).alias("customer_city")
        )
    )
    joined_df = Star(customers_df, None, None, None, sales_df).sales_with(
        "customer_city"
    )
    is_correct = F.col("customer_city").eqNullSafe(
        F.when(F.col("customer_id") < 5000, F.hex("customer_id"))
    )
    partition_counts = dict(
        joined_df.groupBy(F.spark_partition_id()).agg(F.count_if(is_correct)).collect()
    ).values()
    assert (
        sum(partition_counts) == 300_000 and max(partition_counts) < 1.2 * 300_000 / 8
    )
