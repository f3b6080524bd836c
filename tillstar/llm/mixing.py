"""Mix sources according to target weights, with exact token budgets.

Each source is range-sorted by a hash to give a pseudo-random order. Prefix sums of the token counts, carried
across blocks, then locate the cutoff for its budget. A budget larger than the source is filled with
full epochs first. Neither documents nor sources are ever collected to the driver or a single partition.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.corpus import row_key, unique_column_name
from tillstar.llm.text_blocks import NOT_SPACE, map_text_blocks
from tillstar.operators.ordering import (
    BLOCK,
    PLACE,
    add_row_numbers,
    materialize_sorted_blocks,
)
from tillstar.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame that has one row per ``source``, with its ``source_size``.
WeightsFn = Callable[[DataFrame], DataFrame]

_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def weights_by_source(
    weights: Mapping[str | None, float], default_weight: float = 0
) -> WeightsFn:
    """Assign weights by source name. The ``None`` key applies to documents with a null source."""
    _validate_weights([*weights.values(), default_weight])
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default_weight)))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightsFn:
    """Assign ``weights`` round-robin to the sources in code point order, with the null source last."""
    _validate_weights(weights)
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        ((F.col("rank") - 1) % len(weights)).cast("int"),
    )
    return lambda sources: add_row_numbers(
        sources, [F.asc_nulls_last("source")], "rank"
    ).withColumn("weight", weight)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for a null text."""
    return map_text_blocks(
        text, lambda block: {"words": block.runs(NOT_SPACE).counts}, "words bigint"
    )["words"]


def plan_mix(
    documents: DataFrame,
    weights_fn: WeightsFn,
    total_share: float = 1.0,
    max_epochs: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for each document.

    A budget of ``total_share`` times the corpus size is split among the sources by weight. Each ``target`` is
    capped at ``max_epochs`` times its source size, and the excess is redistributed by weight while any source has
    capacity. The tokens ``taken`` from a source, including repeats, sum to its target rounded to an
    integer, so at most one of its documents is truncated. ``size`` is the token count and defaults to the word count.

    A null source is treated as a separate source. A null or empty text has size 0 and contributes nothing.
    Duplicate rows and null ids are treated like any other row. The result is deterministic for the same rows
    and ``seed``, regardless of partitioning. Empty input yields no rows. Other columns are not read.
    """
    plan = _build_mix_plan(
        documents,
        weights_fn,
        total_share,
        max_epochs,
        word_count("text") if size is None else size,
        seed,
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def mix_sources(
    documents: DataFrame,
    weights_fn: WeightsFn,
    total_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Apply the word-based plan from ``plan_mix``, returning one row per document and ``epoch`` that uses it.

    ``n_words`` is the number of words used in that epoch. If it is less than the document length, ``text`` is
    truncated to that many words. Existing ``epoch`` and ``n_words`` columns are overwritten; all others pass through.
    """
    id_col, variant_col, allocation_col, quota_col = (
        unique_column_name(documents, name)
        for name in ("id", "variant", "share", "due")
    )

    def add_join_keys(df: DataFrame, key: Column) -> DataFrame:
        return df.withColumns(
            {id_col: key.id, variant_col: F.xxhash64(key.variant, "source")}
        )

    plan = _build_mix_plan(
        documents, weights_fn, total_share, max_epochs, word_count("text"), seed
    )
    totals = F.struct(
        F.max("size").alias("size"),
        F.sum("taken").alias("taken"),
        F.count("*").alias("rows"),
    )
    allocations_df = (
        add_join_keys(plan, F.col("row"))
        .groupBy(id_col, variant_col)
        .agg(totals.alias(allocation_col))
    )
    size, allocated_tokens, row_count = (
        F.col(allocation_col)[field] for field in ("size", "taken", "rows")
    )
    # Rows with the same id, text and source share one allocation, which is split the same way as a source's budget.
    preceding_rows = (
        F.row_number().over(Window.partitionBy(id_col, variant_col).orderBy(id_col)) - 1
    )
    epochs = F.when(
        F.col(quota_col) > 0,
        F.sequence(
            F.lit(0), F.call_function("div", F.col(quota_col) - 1, size).cast("int")
        ),
    )
    n_words = F.col("n_words").cast("int")
    truncated_text = F.array_join(
        F.slice(F.split("text", F.lit(_WORD_END_PATTERN), n_words + 1), 1, n_words), ""
    )
    return (
        add_join_keys(documents, row_key())
        .join(allocations_df.where(allocated_tokens > 0), [id_col, variant_col])
        .withColumn(
            quota_col,
            _allocate_document_tokens(
                allocated_tokens, size * row_count, size * preceding_rows, size
            ),
        )
        .withColumn("epoch", F.explode(epochs))
        .withColumn("n_words", F.least(size, F.col(quota_col) - F.col("epoch") * size))
        .withColumn(
            "text",
            F.when(F.col("n_words") < size, truncated_text).otherwise(F.col("text")),
        )
        .drop(id_col, variant_col, allocation_col, quota_col)
    )


def _build_mix_plan(
    documents: DataFrame,
    weights_fn: WeightsFn,
    total_share: float,
    max_epochs: float,
    size: Column,
    seed: int,
) -> DataFrame:
    if total_share < 0 or max_epochs < 0:
        raise ValueError("total_share and max_epochs cannot be negative")
    token_count = F.greatest(size.cast("bigint"), F.lit(0))
    sizes_df = materialize(
        documents.select(
            "doc_id", "source", row_key().alias("row"), token_count.alias("size")
        )
    )
    hashed_df = sizes_df.withColumn("random", F.xxhash64(F.lit(seed), "row"))
    blocks = materialize_sorted_blocks(hashed_df, ["source", "random", "row", "size"])
    # A segment is the rows of one source within one block. Wrapping the source in a struct makes the joins null-safe.
    blocks = blocks.withColumn("origin", F.struct("source"))
    segments = blocks.groupBy("origin", BLOCK).agg(F.sum("size").alias("stretch_size"))
    sources = materialize(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = _with_source_targets(weights_fn(sources), total_share, max_epochs)
    segment_offset = F.sum("stretch_size").over(
        Window.partitionBy("origin").orderBy(BLOCK)
    ) - F.col("stretch_size")
    segments = segments.withColumn("carried", segment_offset).join(
        targets.select(F.struct("source").alias("origin"), "source_size", "target"),
        "origin",
    )

    segment_window = (
        Window.partitionBy("origin", BLOCK)
        .orderBy(PLACE)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    token_offset = F.col("carried") + F.sum("size").over(segment_window) - F.col("size")
    allocated_tokens = _allocate_document_tokens(
        F.round("target").cast("bigint"),
        F.col("source_size"),
        token_offset,
        F.col("size"),
    )
    return blocks.join(segments, ["origin", BLOCK]).withColumn(
        "taken", allocated_tokens
    )


def _allocate_document_tokens(
    budget: Column, epoch_size: Column, token_offset: Column, size: Column
) -> Column:
    """Return the tokens taken from the document at ``token_offset``: all per full epoch, plus its part of the last."""
    epoch_size = F.greatest(epoch_size, F.lit(1))
    last_epoch_tokens = F.least(
        size, F.greatest(budget % epoch_size - token_offset, F.lit(0))
    )
    return F.call_function("div", budget, epoch_size) * size + last_epoch_tokens


def _with_source_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by water-filling: raise the tokens per unit weight until uncapped sources absorb the remainder."""
    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * tokens_per_weight
        remaining_budget = F.sum("source_size") * float(total_share) - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        (next_tokens_per_weight,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            return sources.withColumn(
                "target", F.least(capacity, weight * tokens_per_weight)
            )
        tokens_per_weight = next_tokens_per_weight


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("Give at least one weight, and no negative one")
