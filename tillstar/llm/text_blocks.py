"""Vectorized column functions that process many texts as one contiguous byte buffer.

Spark passes each task Arrow batches of thousands of texts. These are split into blocks that fit in the
CPU cache, so a task's working memory scales with the longest single text rather than the batch size.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillstar.llm.arrays import (
    list_sums,
    mix64,
    counts_to_offsets,
    concat_ranges,
    find_true_runs,
)

BLOCK_BYTES = 1 << 18
# Masks for the lowest 0 to 8 bytes of a 64-bit value.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# In UTF-8, every byte of a non-ASCII character is 0x80 or higher.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Spans:
    """Byte ranges within a block. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class TextBlock:
    """Concatenated UTF-8 texts, each terminated by a newline so that no word spans two texts."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "TextBlock":
        return cls(
            b"\n".join([*texts, b""]),
            counts_to_offsets([len(text) + 1 for text in texts]),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets) - 1

    def strings(self) -> list[str]:
        return [
            self.raw[start : end - 1].decode(errors="replace")
            for start, end in pairwise(self.offsets.tolist())
        ]

    def lower(self) -> "TextBlock":
        """Return a copy with A-Z lowercased. Byte offsets are unchanged."""
        return TextBlock(self.raw.lower(), self.offsets)

    def flags(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.raw.translate(class_table), bool)

    def runs(self, class_table: bytes) -> Spans:
        """Return the maximal runs of bytes in a ``byte_class``, such as words or lines. It must exclude newline."""
        starts, ends = find_true_runs(self.flags(class_table))
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span, reading eight bytes at a time."""
        chunks = np.ndarray(len(self.raw), "<u8", self.raw + bytes(8), strides=1)
        lengths = spans.ends - spans.starts
        hashes = mix64(
            chunks[spans.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) // 8
        tail_offsets = 8 * concat_ranges(1, tail_counts)
        tail_lengths = np.minimum(
            np.repeat(lengths[long_spans], tail_counts) - tail_offsets, 8
        )
        tails = (
            chunks[np.repeat(spans.starts[long_spans], tail_counts) + tail_offsets]
            & LOW_BYTE_MASKS[tail_lengths]
        )
        hashes[long_spans] += list_sums(
            mix64(mix64(tails) + tail_offsets.astype(np.uint64)),
            counts_to_offsets(tail_counts),
        )
        return mix64(hashes)


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, TextBlock]]:
    """Split a batch of ``to_utf8_bytes`` values into blocks of whole texts, yielding ``(row slice, block)`` pairs."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    _, block_starts = np.unique(
        counts_to_offsets(sizes)[:-1] // block_bytes, return_index=True
    )
    for start, end in pairwise([*block_starts.tolist(), len(texts)]):
        yield slice(start, end), TextBlock.of(texts[start:end].to_pylist())


def map_text_blocks(
    text: Column | str,
    compute: Callable[[TextBlock], Mapping[str, Any]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``compute`` to blocks of texts and return a struct column with the DDL ``schema``.

    ``compute`` returns a mapping from each field name to its values, one per text in the block.
    """
    result_type = DataType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(result_type))

    def process_block(block: TextBlock) -> pa.Array:
        values = compute(block)
        columns = [pa.array(values[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(columns, fields=arrow_fields)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            process_block(block) for _, block in iter_text_blocks(texts, block_bytes)
        ]
        return pa.chunked_array(results, pa.struct(arrow_fields)).combine_chunks()

    # The UDF is deterministic, but marking it otherwise stops the optimizer from duplicating it in pushed-down filters.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()(
        to_utf8_bytes(text)
    )
