"""Token count statistics derived from an exact histogram of document lengths.

The corpus is tokenized once. A corpus of N tokens has at most sqrt(2N) + 1 distinct lengths, so the
histogram stays small, and its suffix sums answer any quantile or context limit query without another pass.
"""

import base64
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.text_blocks import map_text_blocks
from tillstar.operators.ordering import add_running_totals
from tillstar.sources.scratch import materialize

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE vocabularies apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's regex engine overflows its stack on a million-character piece, so long texts are pre-split.
_LONGEST_UNSPLIT_TEXT = 500_000

TokenCounter = Callable[[str], int]


class Tokenizer:
    """Counts tokens with a public ``.tiktoken``, ``.json`` (tokenizers) or ``.model`` (SentencePiece) vocabulary.

    The file is read on the driver and its contents are serialized to the executors. Special tokens
    in the input are encoded as ordinary text, and none are added.
    """

    def __init__(self, path: str | Path | None = None):
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        if path.suffix not in _LOADERS:
            raise ValueError(
                f"A vocabulary file ends in one of {', '.join(_LOADERS)}, unlike {path}"
            )
        self._load = _LOADERS[path.suffix]
        self._content = path.read_bytes()
        self._counter: TokenCounter | None = None

    def count(self, text: str) -> int:
        self._counter = self._counter or self._load(self._content)
        return self._counter(text)

    def __getstate__(self) -> dict:
        return {**vars(self), "_counter": None}


def token_count(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Return the number of tokens in the full text, or 0 if it is null or empty."""
    result = map_text_blocks(
        text,
        lambda block: {"tokens": list(map(tokenizer.count, block.strings()))},
        "tokens bigint",
    )
    return result["tokens"]


def length_histogram(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Build a histogram with one row per distinct document length ``n_tokens``.

    - ``n_docs``: number of documents of exactly this length.
    - ``docs_at_least``, ``tokens_at_least``: suffix sums over this length and all longer ones.
    - ``share_at_most``: fraction of documents of this length or shorter.
    - ``truncated_tokens``: total tokens if every document is truncated to this length.
    - ``total_docs``, ``total_tokens``: corpus totals.

    Rows are not deduplicated, and only the ``text`` column is read. Null or empty texts have length
    0, long texts are encoded in full, and an empty input produces no rows.
    """
    lengths = documents.select(token_count("text", tokenizer).alias("n_tokens"))
    histogram = materialize(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    )
    length = F.col("n_tokens")
    n_docs = F.col("n_docs")
    totals = histogram.agg(F.sum(n_docs), F.sum(length * n_docs)).first()
    total_docs, total_tokens = (F.lit(total or 0).cast("bigint") for total in totals)
    cumulative = add_running_totals(
        histogram,
        [length.desc()],
        docs_at_least=n_docs,
        tokens_at_least=length * n_docs,
    )
    return cumulative.withColumns(
        {
            "share_at_most": F.try_divide(
                total_docs - F.col("docs_at_least") + n_docs, total_docs
            ),
            "truncated_tokens": total_tokens
            - F.col("tokens_at_least")
            + length * F.col("docs_at_least"),
            "total_docs": total_docs,
            "total_tokens": total_tokens,
        }
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return, for each quantile ``share``, the smallest ``n_tokens`` whose cumulative document fraction reaches it."""
    exploded = histogram.withColumn(
        "share", F.explode(F.lit([float(quantile) for quantile in quantiles]))
    )
    candidates = exploded.where(F.col("share_at_most") >= F.col("share"))
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def truncated_totals(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_kept`` and ``tokens_lost`` when truncating documents to each ``context_limit``."""
    limit = F.col("context_limit")
    exploded = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(context_limits)).cast("array<bigint>"))
    )

    def total_over_limit(suffix_sum_col: str) -> Column:
        return F.max(
            F.when(F.col("n_tokens") > limit, F.col(suffix_sum_col)).otherwise(0)
        )

    tokens_lost = total_over_limit("tokens_at_least") - limit * total_over_limit(
        "docs_at_least"
    )
    return exploded.groupBy(limit).agg(
        total_over_limit("docs_at_least").alias("docs_cut"),
        (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )


def _load_tiktoken(content: bytes) -> TokenCounter:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encodings: dict[str, tiktoken.Encoding] = {}

    def encode(text: str, pattern: str) -> list[int]:
        if pattern not in encodings:
            encodings[pattern] = tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
        return encodings[pattern].encode_ordinary(text)

    def count_tokens(text: str) -> int:
        if len(text) <= _LONGEST_UNSPLIT_TEXT:
            return len(encode(text, SPLIT_PATTERN))
        return sum(
            len(encode(piece[0], "(?s).+"))
            for piece in regex.finditer(SPLIT_PATTERN, text)
        )

    return count_tokens


def _load_tokenizers_json(content: bytes) -> TokenCounter:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece(content: bytes) -> TokenCounter:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_tokenizers_json,
    ".model": _load_sentencepiece,
}
