"""Assemble multiline CSV records from a splittable text scan without a full shuffle.

In multiline mode, Spark's CSV source reads each file in a single task, because a reader that starts
mid-file cannot tell whether it is inside a quoted field. This module uses two passes instead. The
first summarizes each split for both possible starting states. Chaining the summaries resolves each
split's actual state and record offset, so the second can assemble and number records within each split.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.session import CODEGEN_SETTINGS, create_isolated_session

# Pickle this module by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps (file, split offset) to: whether the split starts inside quotes, the number of preceding records in the
# file (including the header), whether to keep its last line even though it looks blank, the number of data
# records in all earlier files, and the layout ID of the file's header.
SplitStarts = Mapping[tuple[str, int], tuple[bool, int, bool, int, int]]

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_SPLIT_SUMMARY_SCHEMA = (
    "file string, start bigint, file_size bigint, bytes bigint, records array<bigint>, ends_inside array<boolean>, "
    "ends_with_return boolean, ends_blank boolean, first_line binary"
)
_RECORD_SCHEMA = "file string, record_no bigint, line_no bigint, layout bigint, fragment bigint, record binary"


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line, with its split metadata and an ``is_blank`` flag."""
    # Pin the partition count so both passes get identical splits, even if executors are added or removed in between.
    min_partitions = spark.conf.get(_MIN_PARTITIONS_SETTING, None) or str(
        spark.sparkContext.defaultParallelism
    )
    line = F.col("value")
    return (
        create_isolated_session(
            spark, {_MIN_PARTITIONS_SETTING: min_partitions, **CODEGEN_SETTINGS}
        )
        .read.text(path, lineSep="\n")
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.col("_metadata.file_size").alias("file_size"),
            line.cast("binary").alias("text"),
            F.ltrim(line, F.lit(" \t")).isin("", "\r").alias("is_blank"),
        )
    )


def summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Return one summary row per split.

    ``records`` and ``ends_inside`` each hold two values: the first assumes the split starts outside quotes,
    the second inside. ``first_line`` is populated only when the file's first line is a complete record.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, chunks in _group_by_split(batches):
            record_counts, in_quotes, size_bytes, first_row = (
                [0, 0],
                [False, True],
                0,
                None,
            )
            for chunk in chunks:
                first_row = first_row or chunk[:1].to_pylist()[0] | {
                    "opens": _quote_states(chunk[:1], False)[-1]
                }
                last_row = chunk[-1:].to_pylist()[0]
                size_bytes += pc.sum(pc.binary_length(chunk["text"])).as_py() + len(
                    chunk
                )
                states_by_initial = {
                    state: _quote_states(chunk, state) for state in set(in_quotes)
                }
                for case in (0, 1):
                    states = states_by_initial[in_quotes[case]]
                    record_counts[case] += int(
                        np.sum(~states[:-1] & ~_column_to_numpy(chunk, "is_blank"))
                    )
                    in_quotes[case] = bool(states[-1])
            is_header = (
                first_row["start"] == 0
                and not first_row["opens"]
                and not first_row["is_blank"]
            )
            summary = {
                name: first_row[name] for name in ("file", "start", "file_size")
            } | {
                "bytes": size_bytes,
                "records": record_counts,
                "ends_inside": in_quotes,
                "ends_with_return": last_row["text"].endswith(b"\r"),
                "ends_blank": last_row["is_blank"],
                "first_line": first_row["text"] if is_header else b"",
            }
            yield pa.RecordBatch.from_pylist([summary])

    return lines_df.mapInArrow(summarize_partition, _SPLIT_SUMMARY_SCHEMA)


def assemble_records(lines_df: DataFrame, split_starts: SplitStarts) -> DataFrame:
    """Return each ``record`` with its per-file ``record_no`` (0 for the header), global ``line_no`` and ``layout``.

    ``file`` is set only on header rows. Only fragments of records that cross a split boundary are shuffled.
    """
    # One entry per split, so this scales like Spark's own split list.
    broadcast_starts = lines_df.sparkSession.sparkContext.broadcast(split_starts)

    def number_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start), chunks in _group_by_split(batches):
            in_quotes, record_offset, keep_last_line, line_offset, layout = (
                broadcast_starts.value[file, start]
            )
            next_record_no = record_offset - in_quotes
            for records, is_incomplete in _assemble_split_records(
                chunks, in_quotes, keep_last_line
            ):
                record_numbers = next_record_no + np.arange(len(records))
                next_record_no += len(records)
                is_complete = (record_numbers >= record_offset) & (not is_incomplete)
                yield pa.record_batch(
                    {
                        "file": pc.if_else(record_numbers == 0, file, None),
                        "record_no": record_numbers,
                        "line_no": record_numbers + line_offset,
                        "layout": np.full(len(records), layout),
                        "fragment": pa.array(
                            np.full(len(records), start), mask=is_complete
                        ),
                        "record": records,
                    }
                )

    def build_records(df: DataFrame) -> DataFrame:
        return df.mapInArrow(number_records, _RECORD_SCHEMA).withColumn(
            "record", F.col("record").cast("string")
        )

    complete_df = (
        build_records(lines_df).where(F.col("fragment").isNull()).drop("fragment")
    )
    fragmented_files = {
        file for (file, _), (in_quotes, *_) in split_starts.items() if in_quotes
    }
    if not fragmented_files:
        return complete_df
    # Splits are ordered, so one that starts inside quotes continues a record from the previous split.
    boundary_offsets = {
        split[1]
        for pair in pairwise(split_starts)
        if split_starts[pair[1]][0]
        for split in pair
    }
    boundary_lines_df = lines_df.where(
        F.col("file").isin(fragmented_files) & F.col("start").isin(boundary_offsets)
    )
    fragments_df = build_records(boundary_lines_df).where(F.col("fragment").isNotNull())
    merged_record = F.array_join(
        F.sort_array(F.collect_list(F.struct("fragment", "record")))["record"], "\n"
    )
    return complete_df.union(
        fragments_df.groupBy(*complete_df.columns[:-1]).agg(merged_record)
    )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[pa.RecordBatch]]]:
    """Group a partition's lines by split. Spark packs small splits into one task, so a batch can span several."""

    def iter_chunks() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_new_split = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in ("file", "start")
                )
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(is_new_split) + 1, len(batch)]
            ):
                yield batch[start:end]

    return groupby(
        iter_chunks(),
        lambda chunk: (chunk["file"][0].as_py(), chunk["start"][0].as_py()),
    )


def _quote_states(chunk: pa.RecordBatch, in_quotes: bool) -> np.ndarray:
    """Return whether each line starts inside quotes, followed by whether the last line ends inside quotes.

    An even-length run of quotes leaves the state unchanged. An odd-length run toggles it after a comma or at
    the start of a line, and otherwise resets it to unquoted. Only the runs since the last reset therefore matter.
    """
    lines = chunk["text"].cast(pa.large_binary())
    _, offsets_buffer, data = lines.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(lines) + 1, 8 * lines.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    quote_positions = np.flatnonzero(data == ord('"'))
    prev_bytes = np.where(
        offsets[np.searchsorted(offsets, quote_positions)] == quote_positions,
        ord(","),
        data[quote_positions - 1],
    )
    run_starts = np.flatnonzero(prev_bytes != ord('"'))
    odd_runs = run_starts[np.diff(run_starts, append=len(quote_positions)) % 2 == 1]
    runs_seen = np.arange(len(odd_runs) + 1)
    last_reset = np.maximum.accumulate(
        np.where(
            np.append(False, prev_bytes[odd_runs] != ord(",")),
            runs_seen,
            -int(in_quotes),
        )
    )
    return ((runs_seen - last_reset) % 2 == 1)[
        np.searchsorted(quote_positions[odd_runs], offsets)
    ]


def _assemble_split_records(
    chunks: Iterable[pa.RecordBatch], in_quotes: bool, keep_last_line: bool
) -> Iterator[tuple[pa.Array, bool]]:
    """Yield ``(records, is_incomplete)`` for a split, flagging a record that continues past the end of the split."""
    pending_lines = []
    for chunk in chunks:
        states = _quote_states(chunk, in_quotes)
        keep_mask = states[:-1] | ~_column_to_numpy(chunk, "is_blank")
        in_quotes = states[-1]
        record_ends = (
            np.flatnonzero(~states[1:][keep_mask]) + 1 + sum(map(len, pending_lines))
        )
        pending_lines.append(chunk["text"].filter(keep_mask))
        if len(record_ends):
            lines = pa.concat_arrays(pending_lines)
            yield pc.binary_join(
                pa.ListArray.from_arrays(np.append(0, record_ends), lines), b"\n"
            ), False
            pending_lines = [lines[record_ends[-1] :]]
    if in_quotes:
        yield pa.array([b"\n".join(pa.concat_arrays(pending_lines).to_pylist())]), True
    elif keep_last_line:
        yield chunk["text"][-1:], False


def _column_to_numpy(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)
