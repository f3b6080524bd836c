"""Tests for the physical plan properties that determine whether an operator scales to 1000x the data."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import corpus
from tillstar.llm.corpus import read_benchmark
from tillstar.llm.decontamination import drop_contaminated
from tillstar.llm.exact_copies import mark_exact_duplicates
from tillstar.llm.mixing import round_robin_weights, plan_mix
from tillstar.llm.quality import Condition, RuleEnsemble, drop_low_quality
from tillstar.llm.queries import exact_copy_groups
from tillstar.llm.secret_scan import redact_secrets

RULES = RuleEnsemble(
    1.0, {(Condition("words", False, 3), Condition("symbol_share", True, 0.1)): -2.0}
)


@pytest.fixture
def no_adaptive_help(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


def largest_task_share(df):
    partition_sizes = Counter(
        partition_id
        for partition_id, *_ in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_filters_use_single_udf_pass_without_shuffle(spark, sample_dir):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    benchmark_df = read_benchmark(spark, sample_dir)
    for result_df in (
        drop_low_quality(documents, RULES),
        drop_contaminated(documents, benchmark_df),
        redact_secrets(documents),
    ):
        plan = result_df.select("text")._jdf.queryExecution().executedPlan().toString()
        assert re.findall("Exchange|ArrowEvalPython|BatchEvalPython", plan) == [
            "ArrowEvalPython"
        ]
        assert "ReadSchema: struct<text:string>" in plan


def test_exact_duplicate_report_does_not_shuffle_text_column(
    spark, no_adaptive_help, capsys, tmp_path
):
    corpus(spark, [(1, "same"), (2, "same"), (3, "other")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    exact_copy_groups(spark, str(tmp_path)).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )


def test_large_duplicate_group_does_not_skew_partitions(spark, no_adaptive_help):
    assert (
        largest_task_share(
            mark_exact_duplicates(corpus(spark, [(i, "same") for i in range(4000)]))
        )
        < 0.55
    )


def test_single_source_does_not_skew_partitions(spark, no_adaptive_help):
    documents = corpus(spark, [(i, "same", "only") for i in range(4000)])
    assert (
        largest_task_share(
            plan_mix(documents, round_robin_weights([1]), total_share=0.5)
        )
        < 0.55
    )
