"""A linear classifier over the mean embedding of a text's hashed subwords.

Based on the fastText model from Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillstar.llm.arrays import (
    list_sums,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)
from tillstar.llm.text_blocks import TextBlock, byte_class

BUCKET_BITS = 16
DIMENSIONS = 16

_LETTER = byte_class(rb"[A-Za-z\x80-\xFF]")
# (bit mask, odd hash multiplier) for 2-, 3- and 4-byte n-grams.
_SUBWORD_HASHES = (
    (0xFFFF, 0x9E3779B1),
    (0xFFFFFF, 0x85EBCA6B),
    (0xFFFFFFFF, 0xC2B2AE35),
)
_SNIPPETS_PER_STEP = 32
_SNIPPET_SUBWORDS = (8, 600)
_SUBWORD_BATCH_SIZE = 1 << 16


def hash_subwords(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hash the 2- to 4-byte n-grams of each word, including its boundaries, and return buckets and per-text offsets."""
    symbols = block.lower().data * block.flags(_LETTER)
    # Each byte is the second byte of its three n-grams, so no n-gram is assigned to the previous text.
    windows = np.ndarray(
        len(symbols), "<u4", bytes(1) + symbols.tobytes() + bytes(2), strides=1
    ).copy()
    letter_mask = np.pad(symbols > 0, 1)
    prev_is_letter = letter_mask[:-2]
    is_letter = letter_mask[1:-1]
    next_is_letter = letter_mask[2:]
    hashed = np.empty((len(symbols), 3), np.uint16)
    valid = np.column_stack(
        [prev_is_letter | is_letter, is_letter, is_letter & next_is_letter]
    )
    for column, (mask, multiplier) in enumerate(_SUBWORD_HASHES):
        hashed[:, column] = (windows & np.uint32(mask)) * np.uint32(
            multiplier
        ) >> 32 - BUCKET_BITS
    return hashed[valid], counts_to_offsets(
        list_sums(valid.ravel(), 3 * block.offsets, np.int64)
    )


def sample_snippet_lengths(count: int, rng: np.random.Generator) -> np.ndarray:
    """Sample log-uniform snippet lengths in subwords, ranging from about one word to a few sentences."""
    return np.exp(rng.uniform(*np.log(_SNIPPET_SUBWORDS), count)).astype(np.int64)


@dataclass(frozen=True)
class SubwordModel:
    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(cls, num_classes: int, rng: np.random.Generator) -> "SubwordModel":
        output = rng.normal(0, 0.5, (DIMENSIONS, num_classes)).astype(np.float32)
        return cls(np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32), output)

    @classmethod
    def mean(cls, models: Sequence["SubwordModel"]) -> "SubwordModel":
        return cls(
            sum(m.embeddings for m in models) / len(models),
            sum(m.output for m in models) / len(models),
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "SubwordModel":
        embeddings, output = np.split(
            np.frombuffer(content, np.float32), [DIMENSIONS << BUCKET_BITS]
        )
        return cls(embeddings.reshape(-1, DIMENSIONS), output.reshape(DIMENSIONS, -1))

    def to_bytes(self) -> bytes:
        return self.embeddings.tobytes() + self.output.tobytes()

    def logits(self, buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return logits with one row per text and one column per class. Texts without subwords get zeros."""
        table, output = self._narrowest_form
        sums = np.zeros((len(offsets) - 1, table.shape[1]))
        for start in range(0, len(buckets), _SUBWORD_BATCH_SIZE):
            batch = buckets[start : start + _SUBWORD_BATCH_SIZE]
            sums += list_sums(
                table.take(batch, axis=0), np.clip(offsets - start, 0, len(batch))
            )
        return sums / np.maximum(np.diff(offsets), 1)[:, None] @ output

    def after_epoch(
        self,
        buckets: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> "SubwordModel":
        """Return a new model trained for one epoch of minibatch AdaGrad on the texts, split into snippets.

        Whole documents are too easy to classify; training on snippets also helps the model handle short texts.
        """
        boundaries = np.cumsum(
            sample_snippet_lengths(len(buckets) // _SNIPPET_SUBWORDS[0], rng)
        )
        boundaries = np.union1d(boundaries[boundaries < len(buckets)], offsets)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        targets = np.eye(self.output.shape[1], dtype=np.float32)[
            labels[np.searchsorted(offsets, starts, "right") - 1]
        ]
        embeddings = self.embeddings.copy()
        output = self.output.copy()
        embedding_accum = np.full((len(embeddings), 1), 1e-3, np.float32)
        output_accum = np.ones_like(output)
        order = rng.permutation(len(starts))
        for batch_start in range(0, len(order), _SNIPPETS_PER_STEP):
            batch = order[batch_start : batch_start + _SNIPPETS_PER_STEP]
            active_buckets, columns = np.unique(
                buckets[concat_ranges(starts[batch], lengths[batch])],
                return_inverse=True,
            )
            flat_indices = (
                parent_indices(counts_to_offsets(lengths[batch])) * len(active_buckets)
                + columns
            )
            counts = np.bincount(
                flat_indices, minlength=len(batch) * len(active_buckets)
            )
            frequencies = counts.reshape(len(batch), -1).astype(np.float32) / lengths[
                batch, None
            ].astype(np.float32)
            means = frequencies @ embeddings[active_buckets]
            errors = softmax(means @ output) - targets[batch]
            embedding_gradient = frequencies.T @ (errors @ output.T)
            output_gradient = means.T @ errors
            embedding_accum[active_buckets] += np.square(embedding_gradient).mean(
                axis=1, keepdims=True
            )
            output_accum += np.square(output_gradient)
            embeddings[active_buckets] -= (
                learning_rate
                * embedding_gradient
                / np.sqrt(embedding_accum[active_buckets])
            )
            output -= learning_rate * output_gradient / np.sqrt(output_accum)
        return SubwordModel(embeddings, output)

    @cached_property
    def _narrowest_form(self) -> tuple[np.ndarray, np.ndarray]:
        """The lookup table and output matrix used for inference.

        The model is linear, so with few classes it is cheaper to fold the output layer into the table.
        The table is quantized to fixed point so that sums do not depend on batch boundaries.
        """
        num_classes = self.output.shape[1]
        table, output = (self.embeddings, self.output)
        if num_classes < DIMENSIONS:
            table = table @ output
            output = np.eye(num_classes)
        return np.round(table * 2.0**20).astype(np.int64), output / 2.0**20


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
