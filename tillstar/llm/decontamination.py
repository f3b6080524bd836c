"""Detect and remove benchmark contamination by streaming documents through a suffix automaton of benchmark items.

Items and documents are normalised the same way: A-Z is lower-cased, and a word is a run of ASCII
letters, digits and non-ASCII characters. The corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import parent_indices, find_true_runs
from tillstar.llm.byte_spans import remove_spans
from tillstar.llm.corpus import unique_column_name
from tillstar.llm.suffix_automaton import SuffixAutomaton
from tillstar.llm.text_blocks import (
    ALPHANUMERIC,
    TextBlock,
    map_text_blocks,
    to_utf8_bytes,
)
from tillstar.operators.ordering import add_running_totals
from tillstar.sources.scratch import materialize

# Bytes of benchmark text per automaton. The automaton uses about 100 times this much memory in each task.
AUTOMATON_BYTES = 2 << 20

_SPANS_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: int, end: int>>"
)
_MATCH_SCHEMA = f"n_words bigint, spans {_SPANS_TYPE}, item_ids array<string>"


@dataclass(frozen=True)
class ContaminationThresholds:
    """A passage is contaminated if it matches ``words`` consecutive words of an item, or a ``coverage`` fraction."""

    words: int = 10
    coverage: float = 1.0

    def __post_init__(self):
        if self.words < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "words must be positive, and coverage above 0 and at most 1"
            )

    def window(self, item_word_count: int) -> int:
        return min(
            self.words, math.ceil(Fraction(str(self.coverage)) * item_word_count)
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (contaminated word count), ``spans`` and ``item_ids`` (sorted, as strings).

    ``benchmark`` must have ``item_id`` and ``text`` columns. A span is a maximal run of matched words,
    covering words ``[first_word, end_word)`` and bytes ``[start, end)``. A benchmark larger than
    ``automaton_bytes`` is processed in multiple passes, with the same result.

    Each row is scanned in full and independently, so duplicate rows and null ids need no special handling.
    A null or empty text has no words, and a null or empty item matches nothing. A duplicate item is listed
    once; an item with a null id still matches but is omitted from ``item_ids``. An empty benchmark yields no
    matches, and an empty corpus yields no rows. Existing columns with the output names are overwritten.
    """
    matched_df, matches_col = _match_benchmark(
        documents, benchmark, thresholds, automaton_bytes
    )
    matches = F.col(matches_col)
    lengths = F.transform(
        matches["spans"], lambda span: span["end_word"] - span["first_word"]
    )
    n_hit = F.aggregate(
        lengths, F.lit(0).cast("bigint"), lambda total, length: total + length
    )
    results = {
        "n_words": matches["n_words"],
        "n_hit": n_hit,
        "spans": matches["spans"],
        "item_ids": matches["item_ids"],
    }
    return matched_df.withColumns(results).drop(matches_col)


def remove_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Remove the spans detected by ``find_contamination`` from ``text``, leaving everything else unchanged."""
    matched_df, matches_col = _match_benchmark(
        documents, benchmark, thresholds, automaton_bytes
    )
    spans = F.col(matches_col)["spans"]
    cleaned = remove_spans(to_utf8_bytes("text"), spans["start"], spans["end"]).cast(
        "string"
    )
    return matched_df.withColumn(
        "text", F.when(F.size(spans) > 0, cleaned).otherwise(F.col("text"))
    ).drop(matches_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Drop documents in which ``find_contamination`` detects a match, and return the rest unchanged."""
    matched_df, matches_col = _match_benchmark(
        documents, benchmark, thresholds, automaton_bytes
    )
    return matched_df.where(F.size(F.col(matches_col)["spans"]) == 0).drop(matches_col)


class _BenchmarkMatcher:
    """Matches text against a batch of benchmark items, using a suffix automaton over their token ids."""

    def __init__(
        self,
        item_ids: list[str | None],
        texts: list[bytes],
        thresholds: ContaminationThresholds,
    ):
        block = TextBlock.of(texts).lower()
        words = block.runs(ALPHANUMERIC)
        vocabulary, tokens = np.unique(block.hashes(words), return_inverse=True)
        items = [
            (item_id, item_tokens.tolist(), thresholds.window(len(item_tokens)))
            for item_id, item_tokens in zip(
                item_ids, np.split(tokens, words.offsets[1:-1])
            )
            if len(item_tokens)
        ]
        self._vocabulary = pd.Index(vocabulary)
        self._shortest_window = min((window for _, _, window in items), default=1)
        self._automaton = SuffixAutomaton(items)

    def __call__(self, block: TextBlock) -> dict:
        block = block.lower()
        words = block.runs(ALPHANUMERIC)
        word_to_doc = parent_indices(words.offsets)
        # Out-of-vocabulary words and the separator after each document are both -1, which resets the automaton.
        tokens = np.full(len(word_to_doc) + len(block), -1)
        tokens[np.arange(len(word_to_doc)) + word_to_doc] = (
            self._vocabulary.get_indexer(block.hashes(words))
        )
        starts, ends = find_true_runs(tokens >= 0)
        long_enough = ends - starts >= self._shortest_window
        starts = starts[long_enough]
        ends = ends[long_enough]
        doc_indices = (
            np.searchsorted(words.offsets + np.arange(len(block) + 1), starts, "right")
            - 1
        )

        spans = [[] for _ in range(len(block))]
        matched_ids = [set() for _ in range(len(block))]
        for doc_idx, start, end in zip(
            doc_indices.tolist(), starts.tolist(), ends.tolist()
        ):
            matched_ranges, item_ids = self._automaton.find_windows(
                tokens[start:end].tolist()
            )
            matched_ids[doc_idx] |= item_ids
            for first_word, end_word in matched_ranges:
                first_word = first_word + start - doc_idx
                end_word = end_word + start - doc_idx
                word_offset = words.offsets[doc_idx]
                byte_offset = block.offsets[doc_idx]
                byte_range = (
                    words.starts[first_word] - byte_offset,
                    words.ends[end_word - 1] - byte_offset,
                )
                spans[doc_idx].append(
                    (first_word - word_offset, end_word - word_offset, *byte_range)
                )
        return {
            "n_words": words.counts,
            "spans": spans,
            "item_ids": [sorted(ids - {None}) for ids in matched_ids],
        }


def _match_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds,
    automaton_bytes: int,
) -> tuple[DataFrame, str]:
    """Add a struct column of benchmark matches, and return the DataFrame and that column's name."""
    matches_col = unique_column_name(documents, "findings")
    batch_col = unique_column_name(documents, "latest")
    for batch_idx, batch_df in enumerate(_split_benchmark(benchmark, automaton_bytes)):
        items = batch_df.toArrow()
        matcher = _BenchmarkMatcher(
            items["item_id"].to_pylist(), items["text"].to_pylist(), thresholds
        )
        matches = map_text_blocks("text", matcher, _MATCH_SCHEMA)
        if batch_idx == 0:
            documents = documents.withColumn(matches_col, matches)
        else:
            # Materialize the previous pass so that each task holds only one automaton in memory at a time.
            combined_df = materialize(documents).withColumn(batch_col, matches)
            documents = combined_df.withColumn(
                matches_col, _merge_matches(F.col(matches_col), F.col(batch_col))
            ).drop(batch_col)
    return documents, matches_col


def _split_benchmark(benchmark: DataFrame, batch_bytes: int) -> Iterator[DataFrame]:
    """Yield the items in one or more batches, each exceeding ``batch_bytes`` by at most one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    )
    item_bytes = F.length("text").cast("bigint") + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= batch_bytes:
        yield items
        return
    items_with_offsets = add_running_totals(
        items, ["item_id", F.xxhash64("text")], end=item_bytes
    )
    for start in range(0, total_bytes, batch_bytes):
        yield items_with_offsets.where(
            F.col("end").between(start + 1, start + batch_bytes)
        )


def _merge_matches(previous: Column, current: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField(
            "end_word", F.greatest(last["end_word"], span["end_word"])
        )
        extended = extended.withField("end", F.greatest(last["end"], span["end"]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span["first_word"] <= last["end_word"], merged).otherwise(
            F.array_append(acc, span)
        )

    spans = F.aggregate(
        F.sort_array(F.concat(previous["spans"], current["spans"])),
        F.array().cast(_SPANS_TYPE),
        merge_span,
    )
    item_ids = F.sort_array(F.array_union(previous["item_ids"], current["item_ids"]))
    return F.struct(
        current["n_words"].alias("n_words"),
        spans.alias("spans"),
        item_ids.alias("item_ids"),
    )
