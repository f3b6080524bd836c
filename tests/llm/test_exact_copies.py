from collections import Counter

from pyspark.sql import functions as F

from tests.llm.made_up import (
    assert_columns_preserved,
    row_multiset,
    corpus,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tillstar.llm.exact_copies import drop_exact_duplicates, mark_exact_duplicates
from tillstar.llm.queries import exact_copy_groups
from tillstar.operators import key_filter
from tillstar.sql_definitions import get_definition

LONG = "x" * 5000
ROWS = [
    *[(1, "same"), (2, "same"), (None, "same"), (3, "Same"), (4, "same ")],
    *[(5, LONG + "a"), (6, LONG + "b"), (7, LONG + "a")],
    *((100 + i, "a third of all rows") for i in range(9)),
    *edge_case_rows(),
]


def test_keeps_one_row_with_largest_id_per_duplicate_group(spark):
    expected, seen = Counter(), set()
    for doc_id, text, *_ in ROWS:
        group_ids = [row[0] for row in ROWS if (row[1] or "") == (text or "")]
        keep_id = max(
            (member_id for member_id in group_ids if member_id is not None),
            default=None,
        )
        expected[
            doc_id,
            keep_id,
            len(group_ids),
            doc_id == keep_id and (doc_id, text) not in seen,
        ] += 1
        seen.add((doc_id, text))
    marked_rows = collect_rows(
        mark_exact_duplicates(with_conflicting_columns(corpus(spark, ROWS)))
    )
    assert (
        row_multiset(marked_rows, "doc_id", "keep_id", "group_size", "kept") == expected
    )
    assert_columns_preserved(marked_rows, replaced=("keep_id", "group_size", "kept"))


def test_deduplicates_on_normalised_text_and_preserves_columns(spark):
    deduped_rows = collect_rows(
        drop_exact_duplicates(
            with_conflicting_columns(corpus(spark, ROWS)), F.lower(F.trim("text"))
        )
    )
    expected = [4, 6, 7, 108, 9002, 9003, 9004, 9005, 9006, 9006, None, -7]
    assert Counter(row["doc_id"] for row in deduped_rows) == Counter(expected)
    assert_columns_preserved(deduped_rows)


def test_undersized_bloom_filter_has_no_false_negatives_or_lost_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(key_filter, "BITMAP_WORDS", 1)
    splits = key_filter.split_by_bloom_filter(
        spark.range(500), F.col("id"), spark.range(0, 500, 10)
    )
    candidate_ids, unmatched_ids = ([row.id for row in df.collect()] for df in splits)
    assert set(candidate_ids) > set(range(0, 500, 10)) and unmatched_ids
    assert sorted(candidate_ids + unmatched_ids) == list(range(500))


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(corpus(spark, [])).count() == 0


def test_query_matches_sql_definition(spark, sample_dir):
    assert_same_rows(
        exact_copy_groups(spark, sample_dir),
        run_sql(get_definition("exact_copy_groups"), sample_dir),
    )
