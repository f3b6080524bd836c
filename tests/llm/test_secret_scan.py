"""Tests for secret detection and redaction. All credentials are fake."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tests.llm.made_up import (
    assert_columns_preserved,
    row_multiset,
    corpus,
    edge_case_rows,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows
from tillstar.llm.queries import secret_findings
from tillstar.llm.secret_scan import DEFAULT_RULES, find_secrets, redact_secrets
from tillstar.llm.text_blocks import TextBlock
from tillstar.llm.trigrams import MATCH_ALL, TrigramIndex, build_trigram_query

# Maps each base secret kind to (regex, capture group to check, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def brute_force_secrets(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def search_candidates(pattern, texts):
    query = build_trigram_query(re.compile(pattern))
    return (
        TrigramIndex(TextBlock.of([text.encode() for text in texts]), query.trigrams())
        .search(query)
        .tolist()
    )


@pytest.mark.parametrize(
    "pattern",
    "abc a(bc|é)a ab?cab (ab){2,}c a[bc]{2}a (?i)ABK (?i)aÉb a(?i:bk)a (?a)(?i:abk) ab.*ca ab|cab (abc)?k "
    r"(abc|)a a(?=bca)b (?<!a)bca\b (ab)\1c a[^b]cab (ab+c)+a a{4}b (?:ab){0}cab".split(),
)
def test_trigram_index_has_no_false_negatives(pattern):
    rng = random.Random(pattern)
    texts = [
        "".join(rng.choices("aaabbbccAkéÉ \N{KELVIN SIGN}", k=rng.randrange(25)))
        for _ in range(4000)
    ]
    matching_indices = {
        index for index, text in enumerate(texts) if re.search(pattern, text)
    }
    assert matching_indices and matching_indices <= set(
        search_candidates(pattern, texts)
    )


def test_trigram_index_prunes_candidates_unless_rule_has_no_required_trigram():
    assert search_candidates(
        "(?ai)(api_?key|token)=.+", ["API_KEY=1", "api key", "broken", "", "a token= b"]
    ) == [0, 4]
    assert [
        rule.kind
        for rule in DEFAULT_RULES
        if build_trigram_query(rule.expression) == MATCH_ALL
    ] == ["hex"]


def test_secret_spans_match_brute_force(spark):
    rng = random.Random(4)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ApiKey",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "é\U0001f600",
        "AKIA",
    ]
    fragments += ["MADEUP00", "0123456789ab", "x"]
    rows = [
        *((i, "".join(rng.choices(fragments, k=40))) for i in range(1500)),
        *edge_case_rows(),
    ]
    expected = Counter((doc_id, brute_force_secrets(text)) for doc_id, text, *_ in rows)
    assert {span[0] for _, spans in expected for span in spans} == set(REFERENCE_RULES)
    actual = collect_rows(find_secrets(with_conflicting_columns(corpus(spark, rows))))
    assert (
        Counter(
            (row["doc_id"], tuple(tuple(span.values()) for span in row["secrets"]))
            for row in actual
        )
        == expected
    )
    assert_columns_preserved(actual, replaced=["secrets"])


def test_redaction_masks_overlapping_matches_once(spark):
    cases = {
        f"é token = {'ab' * 15}, and AKIA{'X' * 16}": "é [secret], and [secret]",
        f"ghp_{'Z' * 36} xoxb-made-up-for-tests": "[secret] [secret]",
        "see db://someone:made-up@host": "see db[secret]host",
        "-----BEGIN RSA PRIVATE KEY-----\nMADEUP\n-----END RSA PRIVATE KEY-----!": "[secret]!",
        "eyJmadeup123.eyJmadeup123.madeup123": "[secret]",
        "nothing": "nothing",
        None: None,
    }
    redacted_df = redact_secrets(corpus(spark, list(enumerate(cases))))
    assert row_multiset(redacted_df, "doc_id", "text") == Counter(
        enumerate(cases.values())
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_secrets(corpus(spark, []))) == []


def test_secret_findings_query_matches_brute_force(spark, sample_dir):
    expected = Counter()
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        spans = brute_force_secrets(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected[
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES),
            digest,
        ] += 1
    assert (
        row_multiset(
            secret_findings(spark, sample_dir),
            "doc_id",
            "n_assign",
            "n_access",
            "n_hex",
            "base_sha256",
        )
        == expected
    )


def test_redacts_all_secrets_in_large_document(spark):
    # The keys are synthetic test data.
    text = "".join(f"clé {i:032x}\n" for i in range(100_000))
    (row,) = redact_secrets(corpus(spark, [(1, text)]), mask="*").collect()
    assert row.text == "clé *\n" * 100_000
