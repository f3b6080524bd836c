"""Bloom filter that separates out rows with no possible join match, to avoid shuffling their string columns."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.sources.scratch import materialize

# Maximum bitmap size in 64-bit words, regardless of the number of keys.
BITMAP_WORDS = 1 << 20

_MAX_BITS_PER_KEY = 4


def split_by_bloom_filter(
    rows: DataFrame, key: Column, keys: DataFrame, key_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in the single-column ``keys`` and those where it definitely is not.

    The keys are hashed into a fixed-size bitmap, which is broadcast. False positives increase as the
    bitmap fills up, but there are no false negatives. If ``key_count`` is given, each key sets as many
    bits as the bitmap's capacity allows, which greatly reduces the false positive rate.
    """
    bits_per_key = (
        max(1, min(_MAX_BITS_PER_KEY, 32 * BITMAP_WORDS // key_count))
        if key_count
        else 1
    )
    build_word, build_mask = _word_index_and_mask(keys[0], bits_per_key)
    bitmap = materialize(
        keys.groupBy(build_word.alias("_word")).agg(F.bit_or(build_mask).alias("_bits"))
    )
    probe_word, probe_mask = _word_index_and_mask(key, bits_per_key)
    might_contain = (bitmap["_word"] == probe_word) & (
        F.bitwise_not(bitmap["_bits"]).bitwiseAND(probe_mask) == 0
    )
    return rows.join(F.broadcast(bitmap), might_contain, "left_semi"), rows.join(
        F.broadcast(bitmap), might_contain, "left_anti"
    )


def _word_index_and_mask(key: Column, bits_per_key: int) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key)
    # Shifts only use the low six bits of the distance, so each position comes from a different slice of the hash.
    bit_positions = (
        F.shiftrightunsigned(key_hash, 58 - 6 * index).cast("int")
        for index in range(bits_per_key)
    )
    mask = reduce(lambda acc, x: acc.bitwiseOR(x), map(_bit_mask, bit_positions))
    return F.pmod(key_hash, F.lit(BITMAP_WORDS)), mask


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
