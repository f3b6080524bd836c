"""Two class-conditional Kneser-Ney models over byte n-grams that back off to a shared model.

An n-gram is encoded as an integer with its last byte least significant. With discount D,

    P(byte | context, class) = max(count - D, 0) / total + backoff_weight * shared(byte | context)

where ``count`` and ``total`` are the per-class counts of the n-gram and its context. Per-class counts are
used only for discriminative n-grams: those whose class distribution is unlikely to be due to chance. All
others, including all rare ones, are pooled in ``shared``, an interpolated Kneser-Ney model whose lower
orders use continuation counts (the number of distinct bytes that precede an n-gram).
"""

import numpy as np
import pandas as pd

DISCOUNT = 0.75


class SharedModel:
    """Interpolated Kneser-Ney model. An n-gram with a count of 0 contributes only to the continuation counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels = []
        for length in range(order, 0, -1):
            contexts, context_indices = np.unique(ngrams >> 8, return_inverse=True)
            totals = np.maximum(np.bincount(context_indices, counts, len(contexts)), 1)
            discounted_probs = (
                np.maximum(counts - DISCOUNT, 0) / totals[context_indices]
            )
            backoff_weights = 1 - np.bincount(
                context_indices, discounted_probs, len(contexts)
            )
            self._levels.insert(
                0, (length, ngrams, discounted_probs, contexts, backoff_weights)
            )
            ngrams, counts = np.unique(
                _ngram_suffixes(ngrams, length - 1), return_counts=True
            )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last byte given its preceding bytes."""
        probs = np.full(len(ngrams), 1 / 256)
        for (
            length,
            known_ngrams,
            discounted_probs,
            contexts,
            backoff_weights,
        ) in self._levels:
            suffixes = _ngram_suffixes(ngrams, length)
            backoff = _lookup_or_default(
                pd.Index(contexts), backoff_weights, suffixes >> 8, 1
            )
            probs = (
                _lookup_or_default(
                    pd.Index(known_ngrams), discounted_probs, suffixes, 0
                )
                + backoff * probs
            )
        return probs


class ClassModels:
    """Models for classes 0 and 1, built from per-class n-gram ``counts`` and an ``is_discriminative`` mask."""

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        is_discriminative: np.ndarray,
        order: int,
    ):
        self._shared = SharedModel(
            ngrams, np.where(is_discriminative, 0, counts.sum(axis=1)), order
        )
        self._grams = ngrams[is_discriminative]
        self._contexts, context_indices = np.unique(
            self._grams >> 8, return_inverse=True
        )
        all_context_indices = pd.Index(self._contexts).get_indexer(ngrams >> 8)
        totals = np.zeros((len(self._contexts), 2))
        self._left = np.ones((len(self._contexts), 2))
        np.add.at(
            totals,
            all_context_indices[all_context_indices >= 0],
            counts[all_context_indices >= 0],
        )
        self._kept = np.maximum(counts[is_discriminative] - DISCOUNT, 0) / np.maximum(
            totals[context_indices], 1
        )
        np.subtract.at(self._left, context_indices, self._kept)

    def probabilities(self, ngrams: np.ndarray, label: int) -> np.ndarray:
        backoff_weights = _lookup_or_default(
            pd.Index(self._contexts), self._left[:, label], ngrams >> 8, 1
        )
        discounted_probs = _lookup_or_default(
            pd.Index(self._grams), self._kept[:, label], ngrams, 0
        )
        return discounted_probs + backoff_weights * self._shared.probabilities(ngrams)

    def log_ratios(self) -> "LogRatios":
        ngram_ratios = np.log(
            self.probabilities(self._grams, 1) / self.probabilities(self._grams, 0)
        )
        return LogRatios(
            self._grams,
            ngram_ratios,
            self._contexts,
            np.log(self._left[:, 1] / self._left[:, 0]),
        )


class LogRatios:
    """Log-likelihood ratios of class 1 to class 0. The shared model cancels out except for discriminative n-grams."""

    def __init__(
        self,
        ngrams: np.ndarray,
        ngram_ratios: np.ndarray,
        contexts: np.ndarray,
        context_ratios: np.ndarray,
    ):
        self._grams = pd.Index(ngrams)
        self._of_grams = ngram_ratios
        self._contexts = pd.Index(contexts)
        self._of_contexts = context_ratios

    def __call__(self, ngrams: np.ndarray) -> np.ndarray:
        ratios = np.zeros(len(ngrams))
        context_indices = self._contexts.get_indexer(ngrams >> 8)
        matched = np.flatnonzero(context_indices >= 0)
        ngram_indices = self._grams.get_indexer(ngrams[matched])
        ratios[matched] = np.where(
            ngram_indices >= 0,
            self._of_grams[ngram_indices],
            self._of_contexts[context_indices[matched]],
        )
        return ratios


def select_discriminative_ngrams(
    counts: np.ndarray, min_g_statistic: float
) -> np.ndarray:
    """Return a mask of rows whose G statistic is positive and reaches ``min_g_statistic`` or half the maximum."""
    g_stats = g_statistics(counts)
    return (g_stats > 0) & (g_stats >= min(min_g_statistic, g_stats.max(initial=0) / 2))


def g_statistics(counts: np.ndarray) -> np.ndarray:
    """Return the G-test statistic of each row of two class counts against the overall class distribution."""
    expected = counts.sum(axis=1, keepdims=True) * (
        counts.sum(axis=0) / max(counts.sum(), 1)
    )
    return 2 * (
        counts
        * np.log(
            np.divide(counts, expected, out=np.ones(counts.shape), where=counts > 0)
        )
    ).sum(axis=1)


def _ngram_suffixes(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & (1 << 8 * length) - 1


def _lookup_or_default(
    keys: pd.Index, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    return np.append(values, default)[keys.get_indexer(query_keys)]
