import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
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
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows
from tillstar.llm.queries import repeated_passage_removal
from tillstar.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tillstar.llm.suffix_array import longest_previous_factors


def brute_force_repeated_passages(rows, width, keep_first):
    """Yield each row's id, repeated spans and remaining bytes, using a hash table of all sliding windows."""
    encoded_docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    counts, first_seen = Counter(), {}
    for _, rank, data in encoded_docs:
        for pos in range(len(data) - width + 1):
            window_hash = hash(data[pos : pos + width])
            counts[window_hash] += 1
            if keep_first:
                first_seen[window_hash] = min(
                    first_seen.get(window_hash, (rank, pos)), (rank, pos)
                )
    for doc_id, rank, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - width + 1):
            window_hash = hash(data[pos : pos + width])
            if (
                first_seen[window_hash] < (rank, pos)
                if keep_first
                else counts[window_hash] > 1
            ):
                removal_mask[pos : pos + width] = b"\1" * width
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        yield doc_id, tuple((run[0], run[-1] + 1) for run in runs), bytes(
            b for b, is_removed in zip(data, removal_mask) if not is_removed
        )


def to_result_multiset(rows):
    return Counter(
        (
            row["doc_id"],
            tuple(tuple(span.values()) for span in row["spans"]),
            row["kept"],
        )
        for row in rows
    )


@examples(max_examples=300)
@given(st.text("ab\0", min_size=6, max_size=60), st.integers(1, 6))
def test_longest_previous_factors_match_brute_force(text, depth):
    data = text.encode()
    starts = np.arange(len(text) - depth + 1)

    def lcp_length(left, right):
        return len(
            os.path.commonprefix(
                [data[left : left + depth], data[right : right + depth]]
            )
        )

    lengths, sources = longest_previous_factors(
        np.frombuffer(data, np.uint8), starts, depth
    )
    assert lengths.tolist() == [
        max((lcp_length(pos, prev_pos) for prev_pos in range(pos)), default=0)
        for pos in starts
    ]
    assert all(
        sources[pos] < pos and lcp_length(pos, sources[pos]) == lengths[pos]
        for pos in starts[lengths > 0]
    )


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("width, bucket_segments", [(40, 512), (13, 3)])
def test_spans_match_brute_force(spark, keep_first, width, bucket_segments):
    rng = random.Random(width)
    passage = random_text(rng, 30)
    duplicate_text = random_text(rng, 80)
    rows = [
        (
            i,
            f"{random_text(rng, 5)} {passage[rng.randrange(40):]} {random_text(rng, 5)}",
        )
        for i in range(30)
    ]
    rows += [
        (40, duplicate_text),
        (41, duplicate_text),
        (42, duplicate_text[:200] + "!" + duplicate_text[200:]),
        (None, passage),
    ]
    rows += [
        (50, "a" * 500),
        (51, "b" * width),
        (52, "c" * (width + 1)),
        (53, "xy" + "The " * 60 + "z"),
    ]
    rows += [(60 + i, "".join(rng.choices("01", k=300))) for i in range(4)]
    rows += (
        edge_case_rows()
        if width == 40
        else [row for row in edge_case_rows() if row[0] != 9004]
    )
    result_rows = collect_rows(
        find_repeated_passages(
            with_conflicting_columns(corpus(spark, rows)),
            width,
            keep_first,
            bucket_segments,
        )
    )
    assert to_result_multiset(result_rows) == Counter(
        brute_force_repeated_passages(rows, width, keep_first)
    )
    assert_columns_preserved(result_rows, replaced=("spans", "kept"))


def test_removal_keeps_first_occurrence_and_respects_utf8_boundaries(spark):
    # In UTF-8, é and è share their first byte, and é and © their second.
    rows = [(2, "x©0123456789èy"), (1, "é0123456789é"), (3, None), (4, "012345678")]
    cleaned_df = remove_repeated_passages(corpus(spark, rows), min_bytes=10)
    assert row_multiset(cleaned_df, "doc_id", "text") == Counter(
        [(1, "é0123456789é"), (2, "x©y"), (3, None), (4, "012345678")]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(corpus(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = Counter(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, spans, remaining_bytes in brute_force_repeated_passages(
            rows, 200, keep_first=False
        )
    )
    result_df = repeated_passage_removal(spark, sample_dir)
    assert (
        row_multiset(
            result_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )
