"""Column expressions for byte spans, given as arrays of zero-based start offsets and exclusive end offsets."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def byte_slices(content: Column, starts: Column, ends: Column) -> Column:
    """Return an array with the bytes of each span."""

    def extract_slices(data: Column) -> Column:
        return F.zip_with(
            starts, ends, lambda start, end: F.substr(data, start + 1, end - start)
        )

    # Bind the content to a lambda variable, because Spark copies a binary column on every read.
    return F.transform(F.array(content), extract_slices)[0]


def remove_spans(content: Column, starts: Column, ends: Column) -> Column:
    """Remove the spans from ``content``. The spans must be sorted and non-overlapping."""
    gaps = byte_slices(
        content, F.array_prepend(ends, 0), F.array_append(starts, F.length(content))
    )
    return F.array_join(gaps.cast("array<string>"), "").cast("binary")


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans into ``(start, end)`` structs. Both arrays must be sorted."""
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def align_to_char_boundaries(content: Column, offsets: Column) -> Column:
    """Advance each byte offset that falls inside a UTF-8 character to the next character boundary."""
    lookaheads = byte_slices(
        content, offsets, F.transform(offsets, lambda offset: offset + 3)
    )

    def skip_continuation_bytes(offset: Column, lookahead: Column) -> Column:
        return offset + F.shiftright(
            F.length(F.regexp_extract(F.hex(lookahead), "^(?:[89AB].)*", 0)), 1
        )

    return F.zip_with(offsets, lookaheads, skip_continuation_bytes)
