"""Language-independent text statistics: length, character class ratios and repetition."""

import numpy as np
from pyspark.sql import Column

from tillstar.llm.arrays import list_sums, mix64, parent_indices, run_start_mask
from tillstar.llm.text_blocks import NOT_SPACE, TextBlock, byte_class, map_text_blocks

_BYTE_SHARE_CLASSES = {
    "letter_share": byte_class(rb"[A-Za-z\x80-\xFF]"),
    "capital_share": byte_class(rb"[A-Z]"),
    "digit_share": byte_class(rb"[0-9]"),
    "punctuation_share": byte_class(rb"[.,;:?'\"()-]"),
    "symbol_share": byte_class(rb"[!#$%&*+/<=>@\[\\\]^_`{|}~]"),
}
STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    *_BYTE_SHARE_CLASSES,
    "repeated_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "finished_line_share",
)

_NOT_NEWLINE = byte_class(rb"[^\r\n]")
_ENDS_SENTENCE = byte_class(rb"[.?!\"]")
# A text's index within its block always fits in this many bits.
_TEXT_BITS = 20


def text_statistics(text: Column | str) -> Column:
    """Return a struct of ``STATISTICS`` computed over the full text. All fields are 0 for null or empty text."""
    return map_text_blocks(
        text,
        _compute_block_statistics,
        ", ".join(f"{name} double" for name in STATISTICS),
    )


def _compute_block_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    words = block.runs(NOT_SPACE)
    lines = block.runs(_NOT_NEWLINE)
    word_bytes = list_sums(words.ends - words.starts, words.offsets)
    hashes = block.lower().hashes(words)
    text_ids = parent_indices(words.offsets)
    trigrams = mix64(mix64(mix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:])
    in_same_text = text_ids[:-2] == text_ids[2:]

    def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def count_duplicates(values: np.ndarray, value_text_ids: np.ndarray) -> np.ndarray:
        """Count, per text, the values that duplicate an earlier value in the same text."""
        keys = np.sort(
            value_text_ids.astype(np.uint64) << 64 - _TEXT_BITS | values >> _TEXT_BITS
        )
        return np.bincount(value_text_ids[~run_start_mask(keys)], minlength=len(block))

    ends_sentence = block.flags(_ENDS_SENTENCE)[lines.ends - 1]
    return {
        "words": words.counts.astype(float),
        "word_length": safe_ratio(word_bytes, words.counts),
        "words_per_line": safe_ratio(words.counts, lines.counts),
        **{
            name: safe_ratio(
                list_sums(block.flags(class_table), block.offsets, np.int32), word_bytes
            )
            for name, class_table in _BYTE_SHARE_CLASSES.items()
        },
        "repeated_word_share": safe_ratio(
            count_duplicates(hashes, text_ids), words.counts
        ),
        "doubled_word_share": safe_ratio(
            list_sums(~run_start_mask(hashes, text_ids), words.offsets, np.int64),
            words.counts,
        ),
        "repeated_trigram_share": safe_ratio(
            count_duplicates(trigrams[in_same_text], text_ids[2:][in_same_text]),
            words.counts - 2,
        ),
        "repeated_line_share": safe_ratio(
            count_duplicates(block.hashes(lines), parent_indices(lines.offsets)),
            lines.counts,
        ),
        "finished_line_share": safe_ratio(
            list_sums(ends_sentence, lines.offsets, np.int64), lines.counts
        ),
    }
