import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.llm.made_up import (
    assert_columns_preserved,
    row_multiset,
    corpus,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tillstar.llm.decontamination import (
    ContaminationThresholds,
    drop_contaminated,
    find_contamination,
    remove_contamination,
)
from tillstar.llm.queries import benchmark_overlap
from tillstar.llm.suffix_automaton import SuffixAutomaton
from tillstar.sql_definitions import get_definition


def benchmark(spark, items):
    return corpus(spark, items).withColumnRenamed("doc_id", "item_id")


def words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def find_expected_matches(tokens, items):
    """Return the token positions covered by matching windows and the ids of the matched items."""
    ids_by_window = defaultdict(set)
    covered_positions = set()
    matched_ids = set()
    for item_id, item, window_size in items:
        for start in range(len(item) - window_size + 1):
            ids_by_window[item[start : start + window_size]].add(item_id)
    for window_size in set(map(len, ids_by_window)):
        for start in range(len(tokens) - window_size + 1):
            if tokens[start : start + window_size] in ids_by_window:
                covered_positions |= set(range(start, start + window_size))
                matched_ids |= ids_by_window[tokens[start : start + window_size]]
    return covered_positions, matched_ids


@examples(max_examples=500)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=12), st.integers(1, 6)),
        max_size=5,
    ),
    st.text("aabbcd"),
)
def test_suffix_automaton_matches_all_item_substrings(item_specs, text):
    items = [
        (item_id, item, min(window_size, len(item)))
        for item_id, (item, window_size) in enumerate(item_specs)
    ]
    automaton = SuffixAutomaton(items)
    assert automaton.matching_lengths(text) == [
        max(
            (
                n
                for n in range(end + 1)
                for _, item, _ in items
                if text[end - n : end] in item
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    spans, matched_ids = automaton.find_windows(text)
    expected_positions, expected_ids = find_expected_matches(text, items)
    assert ([pos for span in spans for pos in range(*span)], matched_ids) == (
        sorted(expected_positions),
        expected_ids,
    )


@pytest.mark.parametrize(
    "limits, automaton_bytes",
    [(ContaminationThresholds(), 1 << 20), (ContaminationThresholds(6, 0.7), 500)],
)
def test_single_and_multi_pass_results_match_brute_force(
    spark, limits, automaton_bytes
):
    rng = random.Random(6)
    items = [
        (i, random_text(rng, length))
        for i, length in zip(range(6, 14), (1, 3, 9, 10, 11, 25, 30, 40))
    ]
    items += [
        (100, " ".join(items[-1][1].split()[20:]) + " and more"),
        items[4],
        (None, "no id"),
        (1, None),
        (2, "?!"),
    ]

    def sample_passage():
        item_words = (rng.choice(items)[1] or "").split()
        return (
            rng.choice([" ", ", ", "\n"])
            .join(item_words[rng.choice([0, 0, 1, 5]) :])
            .replace("k", "K")
        )

    rows = [
        (i, f"{sample_passage()} {random_text(rng, i % 3)} {sample_passage()}")
        for i in range(150)
    ]
    rows += [
        (200, items[3][1].rsplit(" ", 5)[0]),
        (201, items[3][1].split(" ", 5)[-1]),
        *edge_case_rows(),
    ]
    tokenized_items = [
        (item_id, words(text), limits.window(len(words(text))))
        for item_id, text in items
        if words(text)
    ]
    expected = Counter()
    for doc_id, text, *_ in rows:
        covered_positions, matched_ids = find_expected_matches(
            words(text), tokenized_items
        )
        expected[
            doc_id,
            len(words(text)),
            len(covered_positions),
            tuple(sorted(map(str, matched_ids - {None}))),
        ] += 1
    documents = with_conflicting_columns(corpus(spark, rows))
    result_rows = collect_rows(
        find_contamination(documents, benchmark(spark, items), limits, automaton_bytes)
    )
    assert (
        Counter(
            (row["doc_id"], row["n_words"], row["n_hit"], tuple(row["item_ids"]))
            for row in result_rows
        )
        == expected
    )
    assert_columns_preserved(
        result_rows, replaced=("n_words", "n_hit", "spans", "item_ids")
    )


def test_removes_contaminated_passages_or_drops_documents(spark):
    documents = corpus(
        spark, [(1, "é <The ÉND, is near> ok"), (2, "the énd is near"), (3, None)]
    )
    benchmark_df = benchmark(spark, [(1, "the Énd is near")])
    expected = Counter([(1, "é <> ok"), (2, "the énd is near"), (3, None)])
    assert (
        row_multiset(remove_contamination(documents, benchmark_df), "doc_id", "text")
        == expected
    )
    assert row_multiset(
        drop_contaminated(documents, benchmark_df), "doc_id"
    ) == Counter([(2,), (3,)])


def test_empty_corpus_or_benchmark_has_no_matches(spark):
    result_df = find_contamination(
        corpus(spark, [(1, "two words")]), benchmark(spark, [])
    )
    assert row_multiset(result_df, "n_words", "n_hit") == Counter([(2, 0)])
    assert (
        collect_rows(
            find_contamination(corpus(spark, []), benchmark(spark, [(1, "word")]))
        )
        == []
    )


def test_query_matches_sql_definition(spark, sample_dir):
    assert_same_rows(
        benchmark_overlap(spark, sample_dir),
        run_sql(get_definition("benchmark_overlap"), sample_dir),
    )
