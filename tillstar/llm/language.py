"""Language identification with calibrated confidence scores, trained on the corpus's own labels.

A bounded sample is split into shards. Each task runs one epoch of stochastic gradient descent on a shard,
and the models are averaged before the next epoch. Part of the sample is held out to calibrate the scores.
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import counts_to_offsets, concat_ranges
from tillstar.llm.corpus import unique_column_name
from tillstar.llm.subword_model import (
    SubwordModel,
    sample_snippet_lengths,
    softmax,
    hash_subwords,
)
from tillstar.llm.text_blocks import TextBlock, map_text_blocks, to_utf8_bytes
from tillstar.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_SHARD_BYTES = 2 << 20
_MAX_SHARDS = 32
_CALIBRATION_DIVISOR = 8
_SNIPPETS_PER_TEXT = 4
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class Calibration:
    """Scales logits by ``scale * subword_count ** power``, since a mean over more subwords is more reliable.

    ``noise`` is the label noise rate: the fraction of labels unrelated to their text. Without it, a few
    long mislabelled texts would flatten the scores of all others.
    """

    scale: float = 1.0
    power: float = 0.0
    noise: float = 0.0

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        probs = softmax(
            logits * (self.scale * np.maximum(subword_counts, 1) ** self.power)[:, None]
        )
        return (1 - self.noise) * probs + self.noise / logits.shape[1]

    @classmethod
    def fit(
        cls, logits: np.ndarray, subword_counts: np.ndarray, labels: np.ndarray
    ) -> "Calibration":
        """Find the maximum-likelihood calibration by grid search."""
        noise_rates = np.geomspace(1e-4, 0.3, 15)
        candidates = []
        for scale, power in product(
            np.geomspace(0.02, 5, 25).tolist(), (0, 0.25, 0.5, 0.75, 1)
        ):
            label_probs = cls(scale, power).probabilities(logits, subword_counts)[
                np.arange(len(labels)), labels
            ]
            losses = -np.log(
                np.outer(label_probs, 1 - noise_rates) + noise_rates / logits.shape[1]
            ).sum(axis=0)
            candidates.append(
                (losses.min(), scale, power, noise_rates[losses.argmin()].item())
            )
        return cls(*min(candidates)[1:])


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    classifier: SubwordModel
    calibration: Calibration


def train_language_id(
    documents: DataFrame, max_documents: int = 4000, epochs: int = 3, seed: int = 0
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from about ``max_documents`` rows, sampled evenly across languages.

    Rows with a null ``lang`` are ignored, and texts are deduplicated within each language. If no row
    is labelled, the returned model has no languages.
    """
    labelled_df = documents.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), "text"
    )
    counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = tuple(sorted(counts))
    classifier = SubwordModel.untrained(
        max(len(languages), 1), np.random.default_rng(seed)
    )
    if not languages:
        return LanguageModel(languages, classifier, Calibration())

    label = (F.array_position(F.lit(list(languages)), F.col("lang")) - 1).cast("int")
    sampling_rates = F.lit(
        [max_documents / len(languages) / counts[language] for language in languages]
    )
    stratified_df = labelled_df.where(
        F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 52)) / (1 << 52)
        < F.get(sampling_rates, label)
    )
    with scratch_scope(documents.sparkSession):
        sample_df = materialize(
            stratified_df.select(
                label.alias("label"), to_utf8_bytes("text").alias("content")
            ).distinct()
        )
        num_texts, total_bytes = sample_df.agg(
            F.count("*"), F.sum(F.length("content"))
        ).first()
        num_shards = min(_MAX_SHARDS, math.ceil((total_bytes or 1) / _SHARD_BYTES))
        sample_df = sample_df.withColumn(
            "shard", F.pmod(F.hash("content"), F.lit(num_shards))
        )
        # Skip the holdout set when there are too few texts per language.
        use_holdout = num_texts >= 2 * _CALIBRATION_DIVISOR * len(languages)
        is_holdout = F.lit(use_holdout) & (
            F.crc32("content") % _CALIBRATION_DIVISOR == 0
        )
        for epoch in range(epochs):
            classifier = _run_epoch(
                sample_df.where(~is_holdout),
                classifier,
                _LEARNING_RATE / (1 + epoch),
                (seed, epoch),
            )
        return LanguageModel(
            languages,
            classifier,
            _calibrate(sample_df.where(is_holdout), classifier, seed),
        )


def identify_language(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.9
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its calibrated ``score``, and ``rejected`` (score below ``min_score``).

    A text that is null or contains no letters is labelled ``und`` with score 0 and rejected, as is every
    text if the model has no languages. Ties are broken by language name. Each prediction depends only on
    the row's full text, so duplicate rows get the same result. Empty input yields no rows, and existing
    columns with the output names are overwritten.
    """

    def predict(block: TextBlock) -> dict:
        buckets, offsets = hash_subwords(block)
        probs = model.calibration.probabilities(
            model.classifier.logits(buckets, offsets), np.diff(offsets)
        )
        return {"label": probs.argmax(axis=1), "score": probs.max(axis=1)}

    prediction_col = unique_column_name(documents, "prediction")
    prediction = F.col(prediction_col)
    is_classifiable = F.lit(bool(model.languages)) & F.col("text").rlike(r"\p{L}")
    language = F.get(F.lit([*model.languages, UNDETERMINED]), prediction.label)
    results = {
        "lang_pred": F.when(is_classifiable, language).otherwise(UNDETERMINED),
        "score": F.when(is_classifiable, prediction.score).otherwise(0.0),
        "rejected": F.when(is_classifiable, prediction.score < min_score).otherwise(
            True
        ),
    }
    predictions_df = documents.withColumn(
        prediction_col, map_text_blocks("text", predict, "label int, score double")
    )
    return predictions_df.withColumns(results).drop(prediction_col)


def _read_shard(
    shard: pa.Table, *seeds: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.random.Generator]:
    """Return the shard's subword buckets, offsets, labels and a seeded RNG, all deterministic across task retries."""
    shard = shard.sort_by([("content", "ascending"), ("label", "ascending")])
    rng = np.random.default_rng([*seeds, shard["shard"][0].as_py()])
    return (
        *hash_subwords(TextBlock.of(shard["content"].to_pylist())),
        shard["label"].to_numpy(),
        rng,
    )


def _run_epoch(
    train_df: DataFrame,
    classifier: SubwordModel,
    learning_rate: float,
    seeds: tuple[int, int],
) -> SubwordModel:
    def train_shard(shard: pa.Table) -> pa.Table:
        buckets, offsets, labels, rng = _read_shard(shard, *seeds)
        trained = classifier.after_epoch(buckets, offsets, labels, learning_rate, rng)
        return pa.table({"shard": shard["shard"][:1], "model": [trained.to_bytes()]})

    results = sorted(
        train_df.groupBy("shard")
        .applyInArrow(train_shard, "shard int, model binary")
        .collect()
    )
    return SubwordModel.mean(
        [SubwordModel.from_bytes(model_bytes) for _, model_bytes in results]
        or [classifier]
    )


def _calibrate(
    holdout_df: DataFrame, classifier: SubwordModel, seed: int
) -> Calibration:
    def score_shard(shard: pa.Table) -> pa.Table:
        """Compute logits for each full text and for a few random snippets of it."""
        buckets, offsets, labels, rng = _read_shard(shard, seed)
        text_indices = np.tile(np.arange(len(labels)), _SNIPPETS_PER_TEXT + 1)
        full_sizes = np.diff(offsets)[text_indices]
        sizes = np.minimum(full_sizes, sample_snippet_lengths(len(text_indices), rng))
        sizes[: len(labels)] = full_sizes[: len(labels)]
        starts = offsets[text_indices] + rng.integers(full_sizes - sizes + 1)
        logits = classifier.logits(
            buckets[concat_ranges(starts, sizes)], counts_to_offsets(sizes)
        )
        return pa.table(
            {"label": labels[text_indices], "size": sizes, "logits": logits.tolist()}
        ).filter(sizes > 0)

    scored_df = holdout_df.groupBy("shard").applyInArrow(
        score_shard, "label int, size bigint, logits array<double>"
    )
    scored_rows = sorted(scored_df.collect())
    if not scored_rows:
        return Calibration()
    labels, sizes, logits = map(np.array, zip(*scored_rows))
    return Calibration.fit(logits, sizes, labels)
