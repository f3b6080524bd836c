"""Exact substring deduplication using suffix arrays and longest-previous-factor (LPF) arrays.

A window is a substring of ``min_bytes`` bytes. It repeats an earlier window if the LPF of its suffix
is at least that long, and it is a duplicate if it is either such a repeat or the source of one.

Sorting every suffix would shuffle many times the size of the corpus. Instead, the suffix array is
built per bucket, and only for suffixes that could have a long enough match:

1. A window's anchor (minimizer) is the minimum hash of its half-length substrings. Identical windows
   have the same anchor, as do most adjacent windows, which are grouped into a single segment.
2. Segment metadata, without the content, is range-partitioned and sorted by anchor. Segments with a
   unique anchor are dropped, and the rest are assigned to buckets of bounded size.
3. Each bucket is joined with its segments' content, sorts the suffixes and computes the LPF array.
4. An anchor too frequent for one bucket is split across several. Each of these emits a 128-bit digest
   for its first occurrence of each window, and the digests are compared across buckets.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.arrays import (
    mix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from tillstar.llm.byte_spans import (
    align_to_char_boundaries,
    byte_slices,
    merge_spans,
    remove_spans,
)
from tillstar.llm.corpus import row_key, unique_column_name
from tillstar.llm.suffix_array import longest_previous_factors
from tillstar.llm.text_blocks import TextBlock, map_text_blocks, to_utf8_bytes
from tillstar.operators.key_filter import split_by_bloom_filter
from tillstar.sources.scratch import materialize, materialize_with_cleanup

MIN_BYTES = 200
# A bucket holds fewer than twice this many segments, each with at most about ``min_bytes / 2`` windows.
BUCKET_SEGMENTS = 512

_SCAN_BYTES = 1 << 16
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_SEGMENTS_SCHEMA = "segments array<struct<anchor: bigint, start: int, windows: int, periodic: boolean>>"
_CANDIDATES_SCHEMA = (
    "bucket bigint, id bigint, variant int, start int, windows int, is_cut boolean"
)
_MATCHES_SCHEMA = "id bigint, variant int, start int, end int, digest binary"


def find_repeated_passages(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    bucket_segments: int = BUCKET_SEGMENTS,
) -> DataFrame:
    """Add ``spans``, the maximal repeated byte ranges (``start``, exclusive ``end``), and ``kept``, the remaining bytes.

    A byte is repeated if it lies in a window of ``min_bytes`` UTF-8 bytes that also occurs earlier in
    the corpus, ordered by ``doc_id`` and then position. If ``keep_first`` is false, any other occurrence
    counts, so the first occurrence is removed too. Occurrences may overlap, never cross document
    boundaries, and are detected on the original input.

    Null and short texts have no spans, and long texts are not truncated. Null ids sort last. Rows with
    the same id and text are duplicates of each other, but none counts as earlier. Empty input gives
    empty output, and existing ``spans`` and ``kept`` columns are overwritten.
    """
    annotated, spans_col = _with_spans(
        documents, min_bytes, keep_first, bucket_segments
    )
    spans = F.col(spans_col)
    content = to_utf8_bytes("text")
    remaining_bytes = F.when(
        F.size(spans) > 0, remove_spans(content, spans.start, spans.end)
    ).otherwise(content)
    return annotated.withColumns({"spans": spans, "kept": remaining_bytes}).drop(
        spans_col
    )


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    bucket_segments: int = BUCKET_SEGMENTS,
) -> DataFrame:
    """Remove every character whose first byte is in a ``find_repeated_passages`` span. Null texts stay null."""
    annotated, spans_col = _with_spans(
        documents, min_bytes, keep_first, bucket_segments
    )
    spans = F.col(spans_col)
    content = to_utf8_bytes("text")
    remaining_bytes = remove_spans(
        content,
        align_to_char_boundaries(content, spans.start),
        align_to_char_boundaries(content, spans.end),
    )
    return annotated.withColumn(
        "text",
        F.when(F.size(spans) > 0, remaining_bytes.cast("string")).otherwise(
            F.col("text")
        ),
    ).drop(spans_col)


def _with_spans(
    documents: DataFrame, width: int, keep_first: bool, bucket_segments: int
) -> tuple[DataFrame, str]:
    """Return the documents with an added spans column, and the name of that column.

    Only documents with candidate segments are shuffled.
    """
    if width < 1 or bucket_segments < 1:
        raise ValueError("min_bytes and bucket_segments must be positive")
    key = row_key()
    temp_col = unique_column_name(documents, "spans")
    candidates = materialize_with_cleanup(
        documents.sparkSession,
        partial(_find_candidate_segments, documents, width, bucket_segments),
    )
    candidate_docs, unmatched_docs = split_by_bloom_filter(
        documents, key, candidates.select(F.struct("id", "variant"))
    )

    def join_to_documents(
        per_document: DataFrame, value: Column, how: str
    ) -> DataFrame:
        # Both joins shuffle the same rows by the same expressions, so Spark can reuse the exchange.
        packed = per_document.select(
            F.struct("id", "variant", value.alias("value")).alias(temp_col)
        )
        join_condition = (F.col(temp_col).id == key.id) & (
            F.col(temp_col).variant == key.variant
        )
        return candidate_docs.join(packed, join_condition, how).withColumn(
            temp_col, F.col(temp_col).value
        )

    segments_agg = F.collect_set(
        F.struct("bucket", "start", "windows", "is_cut")
    ).alias("segments")
    with_segments = join_to_documents(
        candidates.groupBy("id", "variant").agg(segments_agg),
        F.col("segments"),
        "inner",
    )
    ends = F.transform(
        temp_col, lambda segment: segment.start + segment.windows + width - 1
    )
    contents = byte_slices(to_utf8_bytes("text"), F.col(temp_col).start, ends)
    content_segments = F.zip_with(
        temp_col,
        contents,
        lambda segment, content: segment.withField("content", content),
    )
    # Attach the key inside the array so that each text is hashed once rather than once per segment.
    keyed_segments = F.transform(
        F.array(key),
        lambda row: F.transform(
            content_segments, lambda segment: segment.withField("row", row)
        ),
    )
    segment_rows = with_segments.select(F.inline(keyed_segments[0])).select(
        "bucket", "row.*", "start", "is_cut", "content"
    )
    buckets = segment_rows.groupBy("bucket")
    matches = buckets.applyInArrow(
        lambda bucket: _match_bucket(bucket, width, keep_first), _MATCHES_SCHEMA
    )

    matches_by_doc = _confirm_across_buckets(matches, keep_first).groupBy(
        "id", "variant"
    )
    bounds = matches_by_doc.agg(
        *(
            F.sort_array(F.collect_list(column)).alias(column)
            for column in ("start", "end")
        )
    )
    annotated = join_to_documents(
        bounds, merge_spans(F.col("start"), F.col("end")), "left"
    )
    empty_spans = F.array().cast(_SPANS_TYPE)
    return (
        annotated.withColumn(temp_col, F.coalesce(temp_col, empty_spans)).unionByName(
            unmatched_docs.withColumn(temp_col, empty_spans)
        ),
        temp_col,
    )


def _find_candidate_segments(
    documents: DataFrame, width: int, bucket_segments: int
) -> DataFrame:
    """Return the segments that may contain a repeated window, with their bucket ids."""
    # Range partitioning reads its input twice (first to sample it), so materialize the segments.
    per_document = map_text_blocks(
        "text", partial(_list_segments, width), _SEGMENTS_SCHEMA, _SCAN_BYTES
    ).alias("of_text")
    doc_segments = materialize(documents.select(row_key().alias("row"), per_document))
    sort_cols = ["anchor", "id", "variant", "start"]
    segments = doc_segments.select(
        "row.*", F.inline("of_text.segments")
    ).repartitionByRange(*sort_cols)
    return segments.sortWithinPartitions(*sort_cols).mapInArrow(
        partial(_assign_buckets, bucket_segments), _CANDIDATES_SCHEMA
    )


def _confirm_across_buckets(matches: DataFrame, keep_first: bool) -> DataFrame:
    """Keep the spans resolved within a bucket and the windows whose digest also appears in another bucket."""
    is_resolved = F.col("digest").isNull()
    position = F.struct("id", "variant", "start")
    # A bucket emits each distinct window only once, regardless of how often it occurs.
    digest_window = Window.partitionBy(
        "digest", F.when(is_resolved, F.xxhash64("id", "variant"))
    )
    is_confirmed = (
        position > F.min(position).over(digest_window)
        if keep_first
        else F.count("*").over(digest_window) > 1
    )
    return matches.withColumn("confirmed", is_confirmed).where(
        is_resolved | F.col("confirmed")
    )


def _list_segments(width: int, block: TextBlock) -> dict:
    if block.lengths.max() < width:
        return {"segments": [[]] * len(block)}
    anchors, periodic_anchors = _window_anchors(block.data, width)
    text_indices, starts, window_counts = _split_into_segments(block, anchors, width)
    segments = pa.record_batch(
        {
            "anchor": anchors[starts].view(np.int64),
            "start": (starts - block.offsets[text_indices]).astype(np.int32),
            "windows": window_counts.astype(np.int32),
            "periodic": np.isin(anchors[starts], periodic_anchors),
        }
    )
    offsets = counts_to_offsets(np.bincount(text_indices, minlength=len(block)))
    return {"segments": pa.ListArray.from_arrays(offsets, segments.to_struct_array())}


def _window_anchors(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor, and the periodic anchors, which recur closely enough to repeat within a segment."""
    hashes_per_window = width // 2 + 1

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left ^ left >> 29) * np.uint64(0xBF58476D1CE4E5B9) + right

    hashes = _sliding_reduce(
        mix64(np.arange(256))[data], width - hashes_per_window + 1, combine_hashes
    )
    anchors = _sliding_reduce(hashes, hashes_per_window, np.minimum)
    anchor_positions = np.flatnonzero(
        hashes
        == _sliding_reduce(
            np.pad(anchors, hashes_per_window - 1), hashes_per_window, np.maximum
        )
    )
    anchor_positions = anchor_positions[
        np.argsort(hashes[anchor_positions], kind="stable")
    ]
    is_periodic = ~run_start_mask(hashes[anchor_positions])[1:] & (
        np.diff(anchor_positions) < hashes_per_window
    )
    return anchors, hashes[anchor_positions[1:][is_periodic]]


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The two halves of the last step may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _split_into_segments(
    block: TextBlock, anchors: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start offset and window count of each run of windows that share an anchor."""
    text_starts = block.offsets[:-1]
    window_start_limits = text_starts + np.maximum(block.lengths - width + 1, 0)
    boundaries = np.sort(
        np.concatenate(
            [np.flatnonzero(run_start_mask(anchors)), text_starts, window_start_limits]
        )
    )
    text_indices = np.searchsorted(text_starts, boundaries[:-1], "right") - 1
    max_windows = width // 2 + 1
    segment_counts = np.where(
        boundaries[:-1] < window_start_limits[text_indices],
        -(-np.diff(boundaries) // max_windows),
        0,
    )
    starts = (
        np.repeat(boundaries[:-1], segment_counts)
        + concat_ranges(0, segment_counts) * max_windows
    )
    return (
        np.repeat(text_indices, segment_counts),
        starts,
        np.minimum(np.repeat(boundaries[1:], segment_counts) - starts, max_windows),
    )


def _assign_buckets(
    bucket_segments: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter anchor-sorted segments to those that may repeat and assign each to a bucket.

    The first and last anchors of a batch are always kept, since they may span batch boundaries.
    """
    for batch in filter(len, batches):
        anchors = batch["anchor"].to_numpy()
        group_ids = np.cumsum(run_start_mask(anchors)) - 1
        group_sizes = np.bincount(group_ids)[group_ids]
        is_split = (
            (group_sizes > bucket_segments)
            | (group_ids == 0)
            | (group_ids == group_ids[-1])
        )
        rows = np.flatnonzero(
            is_split
            | (group_sizes > 1)
            | batch["periodic"].to_numpy(zero_copy_only=False)
        )
        positions = np.where(
            is_split[rows],
            np.arange(len(rows)),
            np.searchsorted(group_ids[rows], group_ids[rows]),
        )
        batch_id = np.uint64(
            xxhash.xxh3_64_intdigest(repr(batch[:1].to_pylist()).encode())
        )
        bucket_ids = pa.array(
            mix64((positions // bucket_segments).astype(np.uint64) + batch_id).view(
                np.int64
            )
        )
        candidates = batch.select(["id", "variant", "start", "windows"]).take(rows)
        yield candidates.add_column(0, "bucket", bucket_ids).append_column(
            "is_cut", pa.array(is_split[rows])
        )


def _match_bucket(bucket: pa.Table, width: int, keep_first: bool) -> pa.Table:
    """Return the bucket's repeated spans, plus a digest for each first occurrence that may also be in another bucket."""
    bucket = bucket.sort_by(
        [(column, "ascending") for column in ("id", "variant", "start")]
    )
    ids, variants, starts, is_split = (
        bucket[column].to_numpy() for column in ("id", "variant", "start", "is_cut")
    )
    # Identical segments have identical suffixes, so only the earliest is added to the suffix array.
    encoded = pc.dictionary_encode(bucket["content"].combine_chunks())
    codes = encoded.indices.to_numpy()
    distinct = TextBlock.of(encoded.dictionary.to_pylist())
    _, first_rows, occurrences = np.unique(codes, return_index=True, return_counts=True)
    window_counts = distinct.lengths - width + 1
    suffix_offsets = counts_to_offsets(window_counts)
    suffixes = concat_ranges(distinct.offsets[:-1], window_counts)
    factors, sources = longest_previous_factors(
        distinct.data, suffixes, depth=width, shortest=width
    )

    is_repeat = factors >= width
    drop_window = is_repeat.copy()
    if keep_first:
        position = np.cumsum(run_start_mask(ids, variants, starts))
        drop_segment = position > position[first_rows][codes]
    else:
        drop_window[sources[is_repeat]] = True
        drop_segment = occurrences[codes] > 1

    suffix_codes = parent_indices(suffix_offsets)
    run_starts = np.flatnonzero(run_start_mask(drop_window, suffix_codes))
    run_lengths = np.diff(run_starts, append=len(drop_window))[drop_window[run_starts]]
    run_starts = run_starts[drop_window[run_starts]]
    is_partial = ~drop_segment[first_rows[suffix_codes[run_starts]]]
    unresolved = np.flatnonzero(~is_repeat & is_split[first_rows][suffix_codes])
    digests = [
        xxhash.xxh3_128_digest(distinct.raw[offset : offset + width])
        for offset in suffixes[unresolved].tolist()
    ]

    dropped_rows = np.flatnonzero(drop_segment)
    start_suffixes = np.concatenate([run_starts[is_partial], unresolved])
    span_rows = np.concatenate([dropped_rows, first_rows[suffix_codes[start_suffixes]]])
    span_starts = starts[span_rows] + np.pad(
        start_suffixes - suffix_offsets[suffix_codes[start_suffixes]],
        (len(dropped_rows), 0),
    )
    span_windows = np.concatenate(
        [
            window_counts[codes[dropped_rows]],
            run_lengths[is_partial],
            np.ones(len(digests), int),
        ]
    )
    return pa.table(
        {
            "id": ids[span_rows],
            "variant": variants[span_rows],
            "start": span_starts.astype(np.int32),
            "end": (span_starts + span_windows + width - 1).astype(np.int32),
            "digest": pa.array(
                [None] * (len(span_rows) - len(digests)) + digests, pa.binary()
            ),
        }
    )
