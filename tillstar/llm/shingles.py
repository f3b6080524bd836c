"""Word shingle sets, and signatures that any two similar sets are guaranteed to share."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from tillstar.llm.arrays import (
    list_sums,
    mix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from tillstar.llm.text_blocks import NOT_SPACE, TextBlock

# The low bits of a signature store its size class: floor(log2(size)) of the smaller set in a pair.
SIZE_CLASSES = 32


@dataclass(frozen=True)
class ShingleSets:
    """The sorted 64-bit hashes of each text's distinct shingles."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block: TextBlock, width: int) -> "ShingleSets":
        """Build the set of ``width``-word shingles for each text in the block.

        Texts are split on ASCII whitespace, with A-Z lowercased. A text with at least one word but
        fewer than ``width`` yields a single shingle.
        """
        block = block.lower()
        words = block.runs(NOT_SPACE)
        text_starts = words.offsets[:-1] + width * np.arange(len(block))
        padded = np.zeros(len(words.starts) + width * len(block), np.uint64)
        padded[concat_ranges(text_starts, words.counts)] = block.hashes(words)
        window_hashes = padded[:-width]
        for shift in range(1, width):
            window_hashes = (
                window_hashes * np.uint64(0xD1342543DE82EF95)
                + padded[shift : shift - width]
            )
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        values = mix64(window_hashes[concat_ranges(text_starts, counts)])
        offsets = counts_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        distinct_mask = run_start_mask(values, parent_indices(offsets))
        return cls(
            values[distinct_mask],
            counts_to_offsets(list_sums(distinct_mask, offsets, np.int64)),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 128-bit fingerprint of each set, as two int64 arrays."""
        return tuple(
            list_sums(values, self.offsets).view(np.int64)
            for values in (self.values, mix64(self.values))
        )

    def group_counts(self, num_groups: np.ndarray) -> np.ndarray:
        """Hash-partition set ``i`` into ``num_groups[i]`` groups and return the group sizes, concatenated by set."""
        group_ids = (
            (self.values >> 32) * np.repeat(num_groups, self.sizes).astype(np.uint64)
            >> 32
        ).astype(np.int64)
        return np.bincount(
            group_ids + np.repeat(counts_to_offsets(num_groups)[:-1], self.sizes),
            minlength=num_groups.sum(),
        )

    def signatures(self, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of each set as values and offsets.

        Two sets whose Jaccard similarity is at least ``threshold`` share more than
        ``max_prunable_signatures`` signatures in one size class.

        A signature is a hash of all the shingles in one group. Two sets that differ in d shingles
        differ in at most d groups, so if each emits its d + k largest groups, at least k are shared.
        """
        sizes = self.sizes
        min_match_sizes = -(-sizes * threshold.numerator // threshold.denominator)
        min_class, max_class = (
            np.frexp(size)[1].astype(np.int64) - 1 for size in (min_match_sizes, sizes)
        )
        classes_per_set = np.where(sizes > 0, max_class - min_class + 1, 0)
        set_ids = parent_indices(counts_to_offsets(classes_per_set))
        classes = concat_ranges(min_class, classes_per_set)
        class_max_diff = _max_symmetric_difference((2 << classes) - 1, threshold)
        num_groups = class_max_diff + class_max_diff // 4 + 8
        max_diff = np.minimum(
            _max_symmetric_difference(sizes[set_ids], threshold), class_max_diff
        )
        num_signatures = max_diff + max_prunable_signatures(classes, threshold) + 1

        per_class = ShingleSets(
            self.values[concat_ranges(self.offsets[set_ids], sizes[set_ids])],
            counts_to_offsets(sizes[set_ids]),
        )
        counts = per_class.group_counts(num_groups)
        group_offsets = counts_to_offsets(num_groups)
        group_hashes = list_sums(per_class.values, counts_to_offsets(counts))
        largest_first = np.argsort(
            parent_indices(group_offsets) * 256 - np.minimum(counts, 255), kind="stable"
        )
        selected = largest_first[concat_ranges(group_offsets[:-1], num_signatures)]
        hashed = mix64(
            group_hashes[selected]
            + (selected - np.repeat(group_offsets[:-1], num_signatures)).astype(
                np.uint64
            )
        ).view(np.int64)
        values = hashed & -SIZE_CLASSES | np.repeat(classes, num_signatures)
        return (
            values,
            counts_to_offsets(num_signatures)[counts_to_offsets(classes_per_set)],
        )


def max_prunable_signatures(size_class, threshold: Fraction):
    """Return how many signatures of a size class a set can drop, provided all sets prune in the same global order."""
    return _max_symmetric_difference((2 << size_class) - 1, threshold) // 8 + 2


def _max_symmetric_difference(size, threshold: Fraction):
    """Return the largest symmetric difference between a set of ``size`` and any set matching it at ``threshold``."""
    return size * (threshold.denominator - threshold.numerator) // threshold.numerator
