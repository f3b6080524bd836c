"""Tests for the toxicity, quality and language models. The toxic text, junk text and languages are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import (
    assert_columns_preserved,
    corpus,
    edge_case_rows,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows
from tests.support.made_up import make_df
from tillstar.llm import queries
from tillstar.llm.corpus import sample_labelled_documents
from tillstar.llm.kneser_ney import DISCOUNT, ClassModels, SharedModel
from tillstar.llm.language import identify_language, train_language_id
from tillstar.llm.quality import (
    Condition,
    drop_low_quality,
    fit_lasso_logistic,
    score_quality,
    train_quality,
    extract_tree_rules,
)
from tillstar.llm.text_statistics import text_statistics

LEARNED, ALL = 300, 400


def labels(spark, label_col, values):
    """Build labels for the training ids, plus a duplicate row, a null label, an invalid label and a null id."""
    rows = list(enumerate(values[:LEARNED]))
    return make_df(
        spark,
        f"doc_id bigint, {label_col} int",
        [*rows, *rows[:1], (9001, None), (9002, 7), (None, 1)],
    )


def assert_edge_case_rows_are_scored(rows):
    scores = {row["doc_id"]: row["score"] for row in rows}
    assert len(rows) == ALL + len(edge_case_rows())
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert scores[9001] == scores[9002]
    assert {row["score"] for row in rows if row["doc_id"] == 9005} == {scores[9005]}


def get_holdout_outcomes(
    predictions_df, true_labels, prediction_col, holdout_fold, num_folds
):
    rows = collect_rows(predictions_df)
    assert all(
        row["held_out"]
        == (zlib.crc32(str(row["doc_id"]).encode()) % num_folds == holdout_fold)
        for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    holdout_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in true_labels
    ]
    return np.array(
        [(true_labels[row["doc_id"]], row[prediction_col]) for row in holdout_rows]
    ).T


def test_training_sample_respects_size_limit(spark):
    documents = corpus(spark, [(i, str(i)) for i in range(ALL)])
    assert (
        sample_labelled_documents(
            documents, labels(spark, "toxic", [0, 1] * 100), "toxic", 25
        ).count()
        == 25
    )


def test_kneser_ney_lower_orders_use_continuation_counts():
    ab, cb, cd, unseen_context = (
        int.from_bytes(ngram) for ngram in (b"ab", b"cb", b"cd", b"xd")
    )
    model = SharedModel(np.array([ab, cb, cd]), np.array([1, 1, 100]), order=2)
    continuation_prob = (1 - DISCOUNT) / 3 + 2 * DISCOUNT / 3 / 256
    expected = [
        continuation_prob,
        (100 - DISCOUNT) / 101 + 2 * DISCOUNT / 101 * continuation_prob,
    ]
    assert model.probabilities(np.array([unseen_context, cd])) == pytest.approx(
        expected
    )


def test_class_probabilities_sum_to_one_and_match_compiled_log_ratios():
    rng = np.random.default_rng(0)
    ngrams = np.unique(rng.integers(1, 5, (40, 3)) @ [1 << 16, 1 << 8, 1])
    models = ClassModels(
        ngrams,
        rng.integers(0, 9, (len(ngrams), 2)),
        rng.random(len(ngrams)) < 0.3,
        order=3,
    )
    for context in [*np.unique(ngrams >> 8), 0x0901]:
        continuations = context << 8 | np.arange(256)
        non_toxic_probs, toxic_probs = (
            models.probabilities(continuations, label) for label in (0, 1)
        )
        assert (non_toxic_probs.sum(), toxic_probs.sum()) == pytest.approx((1, 1))
        assert models.log_ratios()(continuations) == pytest.approx(
            np.log(toxic_probs / non_toxic_probs)
        )


def test_text_statistics_on_short_text(spark):
    (row,) = collect_rows(
        corpus(spark, [(1, "Ab ab 1#.\nAb ab 1#.\nab")]).select(
            text_statistics("text").alias("all")
        )
    )
    assert row["all"] == pytest.approx(
        {
            "words": 7,
            "word_length": 16 / 7,
            "words_per_line": 7 / 3,
            "letter_share": 10 / 16,
            **dict.fromkeys(
                ["capital_share", "digit_share", "punctuation_share", "symbol_share"],
                2 / 16,
            ),
            "repeated_word_share": 5 / 7,
            "doubled_word_share": 2 / 7,
            "repeated_trigram_share": 2 / 5,
            "repeated_line_share": 1 / 3,
            "finished_line_share": 2 / 3,
        }
    )


def test_extracts_one_rule_per_tree_path():
    tree = " If (feature 0 <= 9.5)\n  If (feature 0 <= 2.0E-1)\n  Else (feature 0 > 2.0E-1)\n Else (feature 0 > 9.5)\n"
    le_high, gt_high, le_low, gt_low = (
        Condition("words", above, threshold)
        for threshold in (9.5, 0.2)
        for above in (False, True)
    )
    assert list(extract_tree_rules(tree)) == [
        (le_high,),
        (le_low,),
        (le_high, gt_low),
        (gt_high,),
    ]


def test_lasso_converges_and_zeroes_uninformative_rules():
    rng, penalty = np.random.default_rng(1), 0.02
    features = rng.random((600, 12)) < 0.4
    counts = rng.integers(1, 4, 600)
    is_good = rng.random(600) < np.where(
        features[:, 0], 0.9, np.where(features[:, 1], 0.05, 0.5)
    )
    intercept, weights = fit_lasso_logistic(features, is_good, counts, penalty)
    residuals = (
        (1 / (1 + np.exp(-intercept - features @ weights)) - is_good)
        * counts
        / counts.sum()
    )
    gradient = residuals @ features
    is_active = weights != 0
    assert weights[0] > 0 > weights[1] and is_active.sum() < 5
    assert gradient[is_active] == pytest.approx(-penalty * np.sign(weights[is_active]))
    assert residuals.sum() == pytest.approx(0, abs=1e-9) and all(
        abs(gradient[~is_active]) <= penalty
    )


def test_quality_model_filters_low_quality_text_with_few_rules(spark):
    rng = random.Random(8)
    transforms = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: f"{text.split()[0]} " * 50,
        *[str] * 5,
    ]
    texts = [
        transforms[i % 8](random_text(rng, rng.randrange(20, 90))) for i in range(ALL)
    ]
    is_good = [int(i % 8 > 2) for i in range(ALL)]
    documents = with_conflicting_columns(
        corpus(spark, [*enumerate(texts), *edge_case_rows()])
    )
    model = train_quality(documents, labels(spark, "quality", is_good))
    assert 0 < len(model.weights) < 40 and " if " in str(model)
    assert_edge_case_rows_are_scored(collect_rows(score_quality(documents, model)))
    filtered_rows = collect_rows(drop_low_quality(documents, model))
    assert {row["doc_id"] for row in filtered_rows} & set(range(ALL)) == {
        i for i in range(ALL) if is_good[i]
    }
    assert_columns_preserved(filtered_rows)


def test_identifies_languages_and_rejects_ambiguous_text(spark):
    rng = random.Random(9)
    syllables = {
        "aa": "ka lo mi ne su".split(),
        "bb": "tru wyx bég hod".split(),
        "cc": "да ни мо ру".split(),
    }
    langs = [sorted(syllables)[i % 3] for i in range(ALL)]
    texts = [
        f"{random_text(rng, 20, syllables[lang])} {random_text(rng, 20, ['zef', 'qip'])}"
        for lang in langs
    ]
    texts[-2:] = ["zefqip qip", "12 + 3 € \U0001f600"]
    lang_label = F.when(
        F.col("doc_id").between(0, LEARNED),
        F.get(F.lit(langs), F.col("doc_id").cast("int")),
    )
    documents = with_conflicting_columns(
        corpus(spark, [*enumerate(texts), *edge_case_rows()])
    ).withColumn("lang", lang_label)
    rows = collect_rows(identify_language(documents, train_language_id(documents)))
    predictions = {row["doc_id"]: (row["lang_pred"], row["rejected"]) for row in rows}
    assert [predictions[i] for i in range(ALL - 2)] == [
        (lang, False) for lang in langs[:-2]
    ]
    assert predictions[ALL - 2] in [(lang, True) for lang in syllables]
    assert {predictions[i] for i in (ALL - 1, 9001, 9002, 9003)} == {("und", True)}
    assert_edge_case_rows_are_scored(rows)
    assert_columns_preserved(rows, replaced=("score", "lang_pred", "rejected"))


@pytest.mark.parametrize(
    "train, score, name", [(train_quality, score_quality, "quality")]
)
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(
    spark, train, score, name
):
    documents = corpus(spark, [(0, "one"), (1, "two words"), (2, None)])
    empty_df = corpus(spark, [])
    for train_df, expected in ((documents, 1 / 5), (empty_df, 1 / 2)):
        model = train(train_df, labels(spark, name, [0, 0, 0]))
        assert [
            row["score"] for row in collect_rows(score(documents, model))
        ] == pytest.approx([expected] * 3, abs=0.01)
    assert collect_rows(score(empty_df, model)) == []


def test_language_id_handles_zero_or_one_training_language(spark):
    documents = corpus(spark, [(0, "one"), (1, None)]).withColumn("lang", F.lit("aa"))
    for train_df, expected in (
        (documents, ["aa", "und"]),
        (documents.limit(0), ["und", "und"]),
    ):
        model = train_language_id(train_df, epochs=1)
        assert (
            sorted(
                row["lang_pred"]
                for row in collect_rows(identify_language(documents, model))
            )
            == expected
        )
    assert collect_rows(identify_language(documents.limit(0), model)) == []


def test_quality_holdout_accuracy(spark, large_sample_dir):
    true_labels = dict(
        read_stored_rows(large_sample_dir, "labels", "doc_id", "quality")
    )
    y_true, y_pred = get_holdout_outcomes(
        queries.quality_scores(spark, large_sample_dir), true_labels, "predicted", 1, 3
    )
    assert y_pred[y_true == 1].mean() > 0.99 and y_pred[y_true == 0].mean() < 0.05


def test_language_id_holdout_accuracy(spark, large_sample_dir):
    true_labels = dict(
        read_stored_rows(large_sample_dir, "documents", "doc_id", "lang")
    )
    predictions_df = queries.language_predictions(spark, large_sample_dir)
    y_true, y_pred = get_holdout_outcomes(
        predictions_df, true_labels, "lang_pred", 2, 4
    )
    assert (y_true == y_pred).mean() > 0.98
