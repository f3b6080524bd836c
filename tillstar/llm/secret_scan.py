"""Credential scanning with regular expressions, prefiltered by a trigram index.

The index is partitioned by document, as in a search engine: each shard of the corpus is indexed and
searched in the task that reads it. This avoids a shuffle, so frequent trigrams cannot become hot keys.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.text_blocks import TextBlock, map_text_blocks
from tillstar.llm.trigrams import TrigramIndex, build_trigram_query

SHARD_BYTES = 2 << 20

# A match, as (kind, start, exclusive end).
Span = tuple[str, int, int]


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret.

    Finds the leftmost non-overlapping matches of ``pattern``, using ASCII character classes and case folding.
    A match is discarded if capture group ``value_group`` has fewer than ``min_value_length`` characters.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_value_length: int = 1

    @property
    def expression(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in self.expression.finditer(text):
            if len(match[self.value_group] or "") >= self.min_value_length:
                yield match.span()


# Assignments to credential-like names, cloud access key ids and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_value_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]*-----END [A-Z ]{0,31}-----)?",
    ),
    Rule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]{1,128}:[^\s/@]{3,256}@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Add a ``secrets`` column with each full match's ``kind``, ``start`` and exclusive ``end``.

    Matches are sorted by start and then by rule order, and positions are zero-based code point offsets.
    A rule runs only on texts that satisfy its trigram query, or on all texts if it has no required
    trigrams. Matches from different rules may overlap.

    Each row is scanned in full and independently, and only ``text`` is read, so duplicate rows get the
    same result. Null and empty texts have no secrets, empty input gives empty output, and an existing
    ``secrets`` column is overwritten.
    """
    scan = _build_scanner(rules)
    schema = "secrets array<struct<kind: string, start: int, end: int>>"
    scan_result = map_text_blocks(
        "text",
        lambda shard: {"secrets": [spans for _, spans in scan(shard)]},
        schema,
        SHARD_BYTES,
    )
    return documents.withColumn("secrets", scan_result["secrets"])


def redact_secrets(
    documents: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, mask: str = "[secret]"
) -> DataFrame:
    """Replace each match, or each run of overlapping matches, with ``mask``. Null texts stay null."""
    scan = _build_scanner(rules)

    def redact(shard: TextBlock) -> dict[str, list]:
        # Return only modified texts; nulls are coalesced with the original below.
        return {
            "text": [
                _mask_spans(text, spans, mask) if spans else None
                for text, spans in scan(shard)
            ]
        }

    return documents.withColumn(
        "text",
        F.coalesce(
            map_text_blocks("text", redact, "text string", SHARD_BYTES).text, "text"
        ),
    )


def _build_scanner(
    rules: Sequence[Rule],
) -> Callable[[TextBlock], list[tuple[str, list[Span]]]]:
    """Build a function that indexes a shard and returns each text with its matches, sorted by start."""
    queries = [build_trigram_query(rule.expression) for rule in rules]
    trigrams = set().union(*(query.trigrams() for query in queries))

    def scan(shard: TextBlock) -> list[tuple[str, list[Span]]]:
        index = TrigramIndex(shard, trigrams)
        texts = shard.strings()
        spans_by_text = [[] for _ in texts]
        for rule, query in zip(rules, queries):
            for candidate in index.search(query).tolist():
                spans_by_text[candidate] += [
                    (rule.kind, *span) for span in rule.spans(texts[candidate])
                ]
        return [
            (text, sorted(spans, key=lambda span: span[1]))
            for text, spans in zip(texts, spans_by_text)
        ]

    return scan


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
