import math
import os
import random
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from tests.llm.made_up import (
    row_multiset,
    corpus,
    edge_case_rows,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tillstar.llm.queries import token_length_histogram
from tillstar.llm.token_counts import (
    Tokenizer,
    length_histogram,
    length_quantiles,
    truncated_totals,
)


def vocabulary(filename):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def reference_token_counts(texts):
    """Count tokens independently with the ``tokenizers`` library and its own copy of the default vocabulary."""
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def brute_force_histogram(lengths):
    return [
        {
            "n_tokens": length,
            "n_docs": count,
            "docs_at_least": sum(other >= length for other in lengths),
            "tokens_at_least": sum(other for other in lengths if other >= length),
            "share_at_most": sum(other <= length for other in lengths) / len(lengths),
            "truncated_tokens": sum(min(other, length) for other in lengths),
            "total_docs": len(lengths),
            "total_tokens": sum(lengths),
        }
        for length, count in Counter(lengths).items()
    ]


def test_histogram_quantiles_and_truncated_totals_match_brute_force(spark):
    rng = random.Random(0)
    rows = [
        *((i, random_text(rng, i % 9)) for i in range(40)),
        (50, "a<|endoftext|>b"),
        *edge_case_rows(),
    ]
    lengths = sorted(reference_token_counts(row[1] for row in rows))
    histogram_df = length_histogram(
        with_conflicting_columns(corpus(spark, rows)), Tokenizer()
    )
    assert_same_rows(histogram_df, brute_force_histogram(lengths))

    probabilities = (0, 0.25, 0.5, 0.99, 1)
    limits = (0, 1, lengths[20], 2048, lengths[-1], 10**9)
    expected_quantiles = Counter(
        (p, lengths[max(math.ceil(p * len(lengths)) - 1, 0)]) for p in probabilities
    )
    assert (
        row_multiset(length_quantiles(histogram_df, probabilities), "share", "n_tokens")
        == expected_quantiles
    )
    assert row_multiset(
        truncated_totals(histogram_df, limits),
        "context_limit",
        "docs_cut",
        "tokens_kept",
    ) == Counter(
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    )


def test_long_whitespace_run_matches_reference_token_count():
    text = "It's 1" + " " * 1_100_000 + "word\n\n"
    assert [Tokenizer().count(text)] == reference_token_counts([text])


def test_loads_supported_vocabulary_formats_and_rejects_others():
    text = "Ünï \U0001f600 <|endoftext|> words"
    model_path = vocabulary("piece_bpe_32k.model")
    assert Tokenizer(model_path).count(text) == len(
        sentencepiece.SentencePieceProcessor(model_file=model_path).encode(text)
    )
    assert Tokenizer(vocabulary("byte_bpe_50k.json")).count(text) == Tokenizer().count(
        text
    )
    with pytest.raises(ValueError, match="vocabulary file"):
        Tokenizer("words.txt")


def test_empty_input_returns_no_rows(spark):
    assert length_histogram(corpus(spark, []), Tokenizer()).count() == 0


def test_histogram_query_matches_brute_force(spark, sample_dir):
    lengths = reference_token_counts(
        text for (text,) in read_stored_rows(sample_dir, "documents", "text")
    )
    assert_same_rows(
        token_length_histogram(spark, sample_dir), brute_force_histogram(lengths)
    )
