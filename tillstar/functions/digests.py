"""Null-safe hashes over multiple columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.schema import NUMBER_COLUMNS


def tuple_digest(columns: Sequence[str]) -> Column:
    """Return the SHA-256 digest of the columns. Digests match only for tuples that are null-safe equal."""
    # Adding zero normalises -0.0 to 0.0; they compare equal but have different string representations.
    value_exprs = (
        f"string(`{name}` + 0)" if name in NUMBER_COLUMNS else f"string(`{name}`)"
        for name in columns
    )
    # Bytes FF and FE never occur in valid UTF-8, so they are safe as the delimiter and null sentinel.
    serialized = F.expr(
        f"array_join(array({', '.join(value_exprs)}), string(X'FF'), string(X'FE'))"
    )
    return F.unhex(F.sha2(serialized, 256))


def tuple_hash(columns: Sequence[str]) -> Column:
    """Return a fast 64-bit hash of the columns. Null-safe equal tuples hash alike; rare collisions are possible."""
    # xxhash64 skips nulls, so include a null flag for each column.
    return F.expr(
        f"xxhash64({', '.join(f'`{name}`, isnull(`{name}`)' for name in columns)})"
    )
