"""Test that deduplication is exact and avoids shuffling unique lines. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support import made_up
from tests.support.made_up import make_line
from tillstar.catalog import jobs
from tillstar.operators import key_filter
from tillstar.operators.cleaning import clean_lines, split_duplicate_candidates

DISTINCT_LINES = [make_line(sku=f"ITEM-{number}") for number in range(200)]
LINES_WITH_DUPLICATES = [*DISTINCT_LINES, *DISTINCT_LINES[:3]]
CLEANING_JOBS = [
    "withdraw_export_file",
    "incremental_star_load",
    "warehouse_append_load",
    "warehouse_load_if_absent",
    "build_sales_fact",
    "clean_sales_lines",
    "stream_clean_lines",
    "stream_daily_store_revenue",
    "repeats_after_cleaning",
    "raw_to_revenue_report",
]


@pytest.mark.parametrize("words", [1, key_filter.BITMAP_WORDS])
def test_deduplication_is_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "BITMAP_WORDS", words)
    unique_lines = [
        make_line(),
        make_line(customer_email=None),
        make_line(qty="3"),
        make_line(qty="tbc"),
        make_line(qty="5d"),
        *DISTINCT_LINES,
    ]
    duplicates = [
        make_line(transaction_amount="1e2"),
        make_line(customer_email="N/A"),
        make_line(qty="tbc"),
        *DISTINCT_LINES[:50],
    ]
    raw_df = made_up.make_raw_sales_df(spark, unique_lines + duplicates)
    deduplicated_rows = (
        clean_lines(raw_df.union(raw_df.where("row_pos = 200")))
        .select("row_pos")
        .collect()
    )
    assert sorted(position for (position,) in deduplicated_rows) == list(
        range(1, len(unique_lines) + 1)
    )


@pytest.mark.parametrize("name", CLEANING_JOBS)
def test_job_groups_only_duplicate_candidates(spark, tmp_path, grouped_lines, name):
    jobs()[name](
        spark,
        made_up.write_tables(
            tmp_path, raw_sales=made_up.add_row_positions(LINES_WITH_DUPLICATES)
        ),
    )
    assert max(grouped_lines) == 6


def test_false_positive_rate_stays_low_when_candidates_outnumber_bitmap_words(
    spark, monkeypatch
):
    monkeypatch.setattr(key_filter, "BITMAP_WORDS", 1024)
    is_duplicate = F.col("id") < 6000
    dedup_key = F.when(is_duplicate, F.col("id") % 3000).otherwise(F.col("id"))
    candidates_df, unique_df = split_duplicate_candidates(
        spark.range(106_000), dedup_key
    )
    assert (
        candidates_df.where(is_duplicate).count() == 6000
        and candidates_df.count() + unique_df.count() == 106_000
    )
    assert candidates_df.where(~is_duplicate).count() < 1000
