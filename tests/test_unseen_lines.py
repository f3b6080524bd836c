"""Tests for deduplication across micro-batches. All sales lines are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support.made_up import make_line, make_raw_sales_df
from tillstar.operators import cleaning
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.dashboards import start_daily_revenue
from tillstar.streaming.feed import Feed
from tillstar.streaming.lines import start_clean_lines, deduplicate_batch


def test_joins_full_rows_to_history_only_for_previously_seen_lines(spark, monkeypatch):
    warehouse = Warehouse.in_scratch(spark)
    df_class = type(spark.range(0))
    joined_row_counts = []
    original_join = df_class.join

    def spy_join(df, other, on=None, how=None):
        if "sku" in df.columns and "digest" in other.columns:
            joined_row_counts.append(df.count())
        return original_join(df, other, on, how)

    def deduplicate_skus(skus):
        with warehouse.publishing() as publication:
            deduped_df = deduplicate_batch(
                make_raw_sales_df(spark, [make_line(sku=str(sku)) for sku in skus]),
                publication,
                "seen",
            )
            return sorted(int(sku) for (sku,) in deduped_df.select("sku").collect())

    monkeypatch.setattr(df_class, "join", spy_join)
    assert deduplicate_skus(range(10)) == list(range(10))
    assert deduplicate_skus([*range(7, 100), 8, 99]) == list(range(10, 100))
    assert joined_row_counts == [3]


@pytest.mark.parametrize("start", [start_clean_lines, start_daily_revenue])
def test_backlog_deduplication_parallelism_scales_with_input_splits(
    spark, settings, monkeypatch, tmp_path, start
):
    make_raw_sales_df(
        spark, [make_line(sku=str(sku)) for sku in range(300)] * 2
    ).repartition(6).write.parquet(f"{tmp_path}/feed")
    settings(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.files.maxPartitionBytes": "4m"}
    )
    original_collapse = cleaning.collapse_repeats
    partition_sizes = []

    def spy_collapse(*args):
        deduped_df = original_collapse(*args)
        partition_sizes.extend(
            Counter(
                partition_id
                for (partition_id,) in deduped_df.select(
                    F.spark_partition_id()
                ).collect()
            ).values()
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
        return deduped_df

    monkeypatch.setattr(cleaning, "collapse_repeats", spy_collapse)
    start(Feed(f"{tmp_path}/feed"), Warehouse.in_scratch(spark)).awaitTermination()
    assert sum(partition_sizes) == 300 and max(partition_sizes) <= 100
