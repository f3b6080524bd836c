import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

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
from tillstar.llm import near_copies
from tillstar.llm.count_tree import CountTree, meets_jaccard_threshold
from tillstar.llm.near_copies import (
    JaccardJoin,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillstar.llm.queries import near_copy_groups
from tillstar.llm.shingles import SIZE_CLASSES, ShingleSets, max_prunable_signatures
from tillstar.llm.text_blocks import TextBlock


def brute_force_near_duplicates(rows, join, count_links=False):
    shingle_sets = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - join.shingle_words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + join.shingle_words]) for start in starts}
        )
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    threshold = join.fraction
    for left, right in combinations(
        sorted(range(len(rows)), key=lambda i: len(shingle_sets[i])), 2
    ):
        if shingle_sets[left] and len(
            shingle_sets[left]
        ) >= 0.99 * join.threshold * len(shingle_sets[right]):
            overlap = len(shingle_sets[left] & shingle_sets[right])
            if (
                overlap
                and Fraction(
                    overlap,
                    len(shingle_sets[left]) + len(shingle_sets[right]) - overlap,
                )
                >= threshold
            ):
                degrees.update([left, right])
                for member in (merged := components[left] | components[right]):
                    components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    results = [
        (rows[i][0], len(shingle_sets[i]), component_ids[i], degrees[i])
        for i in range(len(rows))
    ]
    return Counter(result if count_links else result[:3] for result in results)


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
def test_sets_at_threshold_share_more_signatures_than_can_be_pruned(threshold):
    rng = random.Random(3)
    for union_size in [*range(1, 300), 1000, 5000]:
        diff_size = int(union_size * (1 - threshold))
        num_left_only = rng.choice([0, rng.randint(0, diff_size)])
        texts = [
            numbered_words(union_size, 2 * union_size - diff_size + num_left_only),
            numbered_words(union_size + num_left_only, 2 * union_size),
        ]
        signatures, offsets = ShingleSets.of(
            TextBlock.of([text.encode() for text in texts]), 1
        ).signatures(threshold)
        shared_counts = Counter(
            np.intersect1d(signatures[: offsets[1]], signatures[offsets[1] :])
            % SIZE_CLASSES
        )
        assert any(
            count > max_prunable_signatures(size_class, threshold)
            for size_class, count in shared_counts.items()
        )


def test_count_tree_returns_exactly_the_points_within_jaccard_bound():
    points = np.random.default_rng(0).poisson(6, (700, 8))
    threshold = Fraction(4, 5)
    tree = CountTree(points)
    for point in points[:50]:
        expected_mask = meets_jaccard_threshold(
            threshold,
            np.minimum(points, point).sum(axis=1),
            points.sum(axis=1) + point.sum(),
        )
        assert (
            sorted(tree.search(point, threshold))
            == np.flatnonzero(expected_mask).tolist()
        )


@pytest.mark.parametrize(
    "join, count_links",
    [
        (JaccardJoin(4, 0.85, block_sets=9), False),
        (JaccardJoin(5, 0.8, block_sets=7), True),
    ],
)
def test_edges_and_components_match_brute_force_with_oversized_buckets(
    spark, join, count_links
):
    rng = random.Random(5)
    base_texts = [random_text(rng, num_words) for num_words in (20, 66, 130, 260)]
    boilerplate = random_text(rng, 40)
    texts = [
        apply_random_edits(rng, base_text, rng.randint(0, 5))
        for base_text in base_texts
        for _ in range(60)
    ]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(0, 25))}" for _ in range(30)
    ]
    texts += [numbered_words(start, start + 100) for start in range(0, 60, 6)]
    texts += ["one two", "ONE\ttwo ", "one", "two one", "É", "é"]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *edge_case_rows(),
        (None, base_texts[0]),
        (9100, edge_case_rows()[3][1] + " more"),
    ]
    result_df = find_near_duplicates(
        with_conflicting_columns(corpus(spark, rows)), join, count_links
    )
    assert row_multiset(result_df, *result_df.columns) == brute_force_near_duplicates(
        rows, join, count_links
    )


def test_work_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    rows_processed = spark.sparkContext.accumulator(0)
    original_link_tile = near_copies._link_tile

    def counting_link_tile(tile, *args):
        rows_processed.add(len(tile))
        return original_link_tile(tile, *args)

    monkeypatch.setattr(near_copies, "_link_tile", counting_link_tile)
    rows = [(i, f"{numbered_words(0, 100)} page{i}") for i in range(3000)]
    result_df = find_near_duplicates(corpus(spark, rows), JaccardJoin(block_sets=50))
    assert row_multiset(result_df, "component_id") == {(0,): len(rows)}
    assert rows_processed.value < 5 * len(rows)


def test_keeps_one_row_per_cluster(spark):
    at_threshold = [numbered_words(0, 20), numbered_words(0, 24)]
    below_threshold = [numbered_words(100, 120), numbered_words(100, 125)]
    rows = [*enumerate(at_threshold + below_threshold), *edge_case_rows()]
    deduped_rows = collect_rows(
        drop_near_duplicates(with_conflicting_columns(corpus(spark, rows)))
    )
    expected = [0, 2, 3, 9001, 9002, 9003, 9004, 9005, 9006, 9006, None, -7]
    assert Counter(row["doc_id"] for row in deduped_rows) == Counter(expected)
    assert_columns_preserved(deduped_rows)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(corpus(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_near_duplicates(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"),
        JaccardJoin(4, 0.85),
    )
    assert (
        row_multiset(
            near_copy_groups(spark, sample_dir), "doc_id", "n_shingles", "component_id"
        )
        == expected
    )
