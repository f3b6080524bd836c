"""Tests for building the star schema at scale and parsing additional date formats."""

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support.made_up import make_df, make_line, make_raw_sales_df
from tillstar.functions.date_patterns import parse_by_pattern
from tillstar.operators import modelling
from tillstar.operators.cleaning import clean_lines, read_dates
from tillstar.operators.modelling import build_star, matching_months_filter
from tillstar.schema import TEXT_COLUMNS
from tillstar.sources.scratch import materialize

POS_DATE_FORMATS = (
    "d/M/yyyy h:mm a",
    "M/d/yyyy h:mm a",
    "MMM d, yyyy h:mm:ss a",
    "d-MMM-yy",
)
EXTRA_DATE_FORMATS = (*POS_DATE_FORMATS, "M/d/yyyy", "dd MM yyyy'h'HH")


def test_lookups_shuffle_no_text_columns_and_avoid_null_customer_skew_without_aqe(
    spark, settings
):
    single_line_df = materialize(clean_lines(make_raw_sales_df(spark, [make_line()])))
    position = F.col("row_pos")
    lines_df = materialize(
        single_line_df.withColumn(
            "row_pos", F.explode(F.sequence(F.lit(0), F.lit(5999)))
        ).withColumn(
            "customer_email", F.when(position % 3 > 0, position.cast("string"))
        )
    )
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    sales_df = build_star(lines_df, broadcast_members=100).sales
    rows = sorted(
        sales_df.select("sale_id", "customer_id", F.spark_partition_id()).collect()
    )
    assert [row.customer_id for row in rows] == [
        1 if n % 3 == 0 else n - n // 3 + 1 for n in range(6000)
    ]
    partition_sizes = Counter(row[2] for row in rows)
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 1.2 * 6000 / 8
    plan = re.sub(
        r"substring\(.* AS ",
        "",
        sales_df._jdf.queryExecution().executedPlan().toString(),
    )
    shuffled_columns = re.findall(
        r"Exchange hashpartitioning.*\n.*Project \[(.*)\]", plan
    )
    assert shuffled_columns and not any(
        name in columns for columns in shuffled_columns for name in TEXT_COLUMNS
    )


@pytest.mark.parametrize("collide", [False, True])
def test_lookups_use_sha2_only_on_hash_collision(spark, monkeypatch, collide):
    if collide:
        monkeypatch.setattr(
            modelling, "tuple_hash", lambda columns: F.lit(7).cast("bigint")
        )
    raw_df = make_raw_sales_df(
        spark, [make_line(sku=sku, qty=str(qty)) for qty, sku in enumerate("ABACAA")]
    )
    sales_df = build_star(materialize(clean_lines(raw_df)), broadcast_members=2).sales
    assert sorted(sales_df.select("sale_id", "product_id").collect()) == list(
        enumerate([1, 2, 1, 3, 1, 1], 1)
    )
    assert (
        "sha2" in sales_df._jdf.queryExecution().executedPlan().toString()
    ) == collide


def test_outlier_date_adds_only_its_own_month_to_history_scan(spark):
    def make_dates_df(*timestamps):
        return make_df(
            spark, "transaction_date timestamp_ntz", [(ts,) for ts in timestamps]
        )

    month_starts = [datetime(2024, month, 1) for month in range(2, 13)]
    history_df = materialize(
        make_dates_df(None, datetime(2024, 1, 31, 23, 59), *month_starts)
    )
    filtered_df = history_df.where(
        matching_months_filter(
            make_dates_df(
                datetime(2024, 1, 5),
                datetime(2024, 11, 30),
                datetime(9999, 12, 31),
                None,
            )
        )
    )
    assert {ts and ts.month for (ts,) in filtered_df.collect()} == {None, 1, 11}
    assert (
        "PushedFilters: [Or("
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_extra_date_formats_are_tried_in_order_after_defaults(spark):
    expected = {
        "05/06/2025 2:30 PM": datetime(2025, 6, 5, 14, 30),
        " 6/25/2025 02:30 pm\n": datetime(2025, 6, 25, 14, 30),
        "jun 5, 2025 12:30:15 AM": datetime(2025, 6, 5, 0, 30, 15),
        "9/3/2025 12:00 PM": datetime(2025, 3, 9, 12),
        "9/3/2025 2:30 AM": datetime(2025, 3, 9, 2, 30),
        "05-JUN-68": datetime(2068, 6, 5),
        "5-jun-69": datetime(1969, 6, 5),
        "3/4/2024": datetime(2024, 4, 3),
        "01 02 2025h23": datetime(2025, 2, 1, 23),
        **dict.fromkeys(
            [
                "31/4/2025 1:00 PM",
                "1/1/2025 0:30 AM",
                "1/1/2025 13:00 PM",
                "01 02 2025h24",
            ]
        ),
        **dict.fromkeys(["05-JUN-25 1:00", None]),
    }
    schema = "text string, transaction_date string, customer_since string"
    raw_df = make_df(spark, schema, [(text,) * 3 for text in expected])
    assert (
        dict(
            read_dates(raw_df, EXTRA_DATE_FORMATS)
            .select("text", "customer_since")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "pattern", ["d/M", "d/M/yyyy h:mm", "d/M/yyyy z", "d/d/M/yyyy"]
)
def test_ambiguous_or_unsupported_date_format_is_rejected(spark, pattern):
    with pytest.raises(ValueError, match="date spelling"):
        parse_by_pattern(F.col("text"), pattern)
