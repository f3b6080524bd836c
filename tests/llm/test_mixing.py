import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import (
    assert_columns_preserved,
    row_multiset,
    corpus,
    edge_case_rows,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows
from tillstar.llm.mixing import (
    round_robin_weights,
    mix_sources,
    weights_by_source,
    plan_mix,
)
from tillstar.llm.queries import source_mix

RNG = random.Random(2)
ROWS = [
    (i, " " + random_text(RNG, RNG.randrange(900)), RNG.choice("aaabbZc"))
    for i in range(150)
] + edge_case_rows()


def words(text):
    return (text or "").encode().split()


def sum_by_key(rows, key_col, value_col):
    totals = Counter()
    for row in rows:
        totals[row[key_col]] += row[value_col]
    return totals


def assert_valid_mix_plan(plan, rows):
    """Validate a mix plan for weights (3, 1, 2), a budget of 1.5x the corpus size and at most two epochs."""
    doc_sizes = [
        {"doc_id": doc_id, "size": len(words(text)), "source": source}
        for doc_id, text, source in rows
    ]
    assert row_multiset(plan, "doc_id", "size", "source") == row_multiset(
        doc_sizes, "doc_id", "size", "source"
    )
    source_sizes = sum_by_key(doc_sizes, "source", "size")
    weights = {
        source: (3, 1, 2)[rank % 3]
        for rank, source in enumerate(
            sorted(source_sizes, key=lambda s: (s is None, s))
        )
    }
    capped = {}
    while True:
        remaining_budget, uncapped = (
            Fraction(3, 2) * source_sizes.total() - sum(capped.values()),
            source_sizes.keys() - capped,
        )
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        } | capped
        if not (
            newly_capped := {
                source: 2 * size
                for source, size in source_sizes.items()
                if targets[source] > 2 * size
            }
        ):
            break
        capped |= newly_capped
    for row in plan:
        assert (row["source_size"], row["target"]) == (
            source_sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        full_epochs = targets[row["source"]] // max(row["source_size"], 1)
        assert (
            full_epochs * row["size"]
            <= row["taken"]
            <= min(full_epochs + 1, 2) * row["size"]
        )
    assert all(
        abs(taken - targets[source]) <= 0.5
        for source, taken in sum_by_key(plan, "source", "taken").items()
    )
    assert (
        max(
            Counter(
                row["source"]
                for row in plan
                if row["size"] and row["taken"] % row["size"]
            ).values()
        )
        == 1
    )


def test_budgets_are_met_exactly_regardless_of_partitioning(spark, settings):
    rows = [*ROWS, (999, "", "no words")]
    plan = collect_rows(
        plan_mix(
            with_conflicting_columns(corpus(spark, rows)),
            round_robin_weights((3, 1, 2)),
            1.5,
            2,
        )
    )
    assert_valid_mix_plan(plan, rows)

    settings({"spark.sql.shuffle.partitions": "3"})
    mixed_rows = collect_rows(
        mix_sources(
            with_conflicting_columns(corpus(spark, rows[::-1])),
            round_robin_weights((3, 1, 2)),
            1.5,
            2,
        )
    )
    assert sum_by_key(mixed_rows, "doc_id", "n_words") == sum_by_key(
        plan, "doc_id", "taken"
    )
    assert {row["epoch"] for row in mixed_rows} == {0, 1}
    for row in mixed_rows:
        assert len(words(row["text"])) == row["n_words"] > 0
        assert any(
            text.startswith(row["text"])
            for doc_id, text, _ in rows
            if doc_id == row["doc_id"]
        )
    assert_columns_preserved(mixed_rows, replaced=["n_words"])


def test_oversized_budget_is_capped_at_max_epochs(spark):
    documents = corpus(
        spark, [(1, "abcd", "a"), (2, "ab", None), (3, "abc", "unwanted")]
    )
    weights = weights_by_source({"a": 0.5, None: 2})
    plan = plan_mix(
        documents, weights, total_share=10, max_epochs=2.5, size=F.length("text")
    )
    assert row_multiset(plan, "doc_id", "target", "taken") == Counter(
        [(1, 10, 10), (2, 5, 5), (3, 0, 0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(corpus(spark, []), round_robin_weights([1])).count() == 0


def test_query_returns_valid_mix_plan(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_valid_mix_plan(collect_rows(source_mix(spark, sample_dir)), rows)
