"""Near-duplicate detection: an exact Jaccard self-join on word shingles, followed by connected components.

The join uses R-trees of count vectors. A single tree over the whole corpus would not fit in a task,
so the shingle sets are first partitioned into cells such that any two matching sets share a cell:

1. Documents with identical shingle sets are deduplicated, regardless of how many there are.
2. Shingles are hashed into groups. Matching sets agree on several whole groups (their signatures), and
   still share one after each set's most frequent signatures are pruned. This filters out boilerplate.
3. For each remaining signature, a set is assigned to the cell identified by the minimum set key with
   that signature (the ``hub``). Only the texts of these sets are shuffled.
4. Within a cell, the group counts are indexed as points in an R-tree, where the sum of coordinate-wise
   minima bounds the overlap. Candidate pairs are then verified on their shingles. A task returns one
   row per set, never one per pair.

A cell too large for one task is salted into blocks, with the same few pivots replicated to every block.
The sets connected to the best pivot form the cell's core and need no further comparison with each other,
so a large cluster of near duplicates takes linear time. Only sets outside the core are then compared
with the other blocks, one block pair (tile) at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.arrays import (
    list_sums,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
)
from tillstar.llm.corpus import NULL_ID_SENTINEL, row_key, unique_column_name
from tillstar.llm.count_tree import CountTree, meets_jaccard_threshold
from tillstar.llm.shingles import SIZE_CLASSES, ShingleSets, max_prunable_signatures
from tillstar.llm.text_blocks import TextBlock, map_text_blocks, to_utf8_bytes
from tillstar.operators.components import connected_components
from tillstar.operators.key_filter import split_by_bloom_filter
from tillstar.operators.salting import salt, with_group_totals
from tillstar.sources.scratch import materialize, materialize_with_metrics

_COORDINATES = 128
_SET_KEY_COLUMNS = ["key", "check"]
_PIVOTS = 12
_NODE_TYPE = "struct<id: bigint, variant: int>"
_EDGES_SCHEMA = f"hub bigint, node {_NODE_TYPE}, root {_NODE_TYPE}, links bigint"


@dataclass(frozen=True)
class JaccardJoin:
    """Configuration for the Jaccard similarity self-join.

    Two documents match if their sets of ``shingle_words``-word shingles have a similarity of at least
    ``threshold``. Each block of a cell is limited to roughly ``block_sets`` sets or ``block_shingles``
    shingles. These limits bound task memory and never affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_sets: int = 512
    block_shingles: int = 400_000

    def __post_init__(self):
        if (
            min(self.shingle_words, self.block_sets, self.block_shingles) < 1
            or not 0 < self.fraction <= 1
        ):
            raise ValueError(
                "The sizes must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_near_duplicates(
    documents: DataFrame, join: JaccardJoin = JaccardJoin(), count_links: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links``, ``n_links`` for each document.

    ``component_id`` is the minimum id in the document's connected component, including its own.
    ``n_links`` is the number of other rows it matches directly; computing it requires verifying every
    match, including those within a core. Text is split on ASCII whitespace with A-Z lowercased, and a
    text with too few words is treated as a single shingle.

    Null texts and texts without words have no shingles and match nothing. Long texts are not truncated.
    The threshold is inclusive, and duplicate rows match each other. Rows with a null id are matched as
    usual but never supply a component id. Empty input gives empty output. Other columns are not read.
    """
    component_id = F.nullif(F.col("root.id"), F.lit(NULL_ID_SENTINEL)).alias(
        "component_id"
    )
    result = _assign_components(documents, join, count_links).select(
        "doc_id", "n_shingles", component_id, "n_links"
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component: the one with the smallest id, unchanged."""
    key_col, is_root_col, row_num_col = (
        unique_column_name(documents, name) for name in ("key", "leads", "place")
    )
    linked = _assign_components(documents, join, count_links=False).where(
        F.col("n_links") > 0
    )
    root_flags = materialize(
        linked.select(
            F.col("row").alias(key_col), (linked.row == linked.root).alias(is_root_col)
        ).distinct()
    )
    candidates, unmatched = split_by_bloom_filter(
        documents, row_key(), root_flags.select(key_col)
    )
    flagged = candidates.withColumn(key_col, row_key()).join(
        root_flags, key_col, "left"
    )
    numbered = flagged.withColumn(
        row_num_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(is_root_col)),
    )
    deduplicated = numbered.where(
        F.col(is_root_col).isNull() | F.col(is_root_col) & (F.col(row_num_col) == 1)
    )
    return unmatched.unionByName(deduplicated.drop(key_col, is_root_col, row_num_col))


def _assign_components(
    documents: DataFrame, join: JaccardJoin, count_links: bool
) -> DataFrame:
    """Return each document's ``doc_id``, ``row`` key, component ``root`` key, ``n_shingles`` and ``n_links``.

    Unless ``count_links`` is set, ``n_links`` only indicates whether the document has any matches.
    """
    profiles = materialize(_profile_shingle_sets(documents, join)).withColumn(
        "salt", salt(documents, "row")
    )
    sets = materialize(
        profiles.groupBy(*_SET_KEY_COLUMNS, "n_shingles").agg(
            F.min("row").alias("node"),
            F.count("*").alias("copies"),
            F.collect_set("salt").alias("salts"),
        )
    )
    links = _find_edges(
        _assign_sets_to_cells(documents, sets, _cells(profiles, join), join),
        join,
        count_links,
    )
    edges = links.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    roots = connected_components(edges.where(F.col("node") != F.col("root")))
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    per_set = sets.join(roots, "node", "left").join(link_counts, "node", "left")
    per_salt = (
        per_set.drop("n_shingles").withColumn("salt", F.explode("salts")).drop("salts")
    )
    has_words = F.col("n_shingles") > 0
    return profiles.join(per_salt, [*_SET_KEY_COLUMNS, "salt"]).select(
        "doc_id",
        "row",
        "n_shingles",
        F.when(has_words, F.coalesce("root", "node"))
        .otherwise(F.col("row"))
        .alias("root"),
        F.when(has_words, F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
        .otherwise(0)
        .alias("n_links"),
    )


def _profile_shingle_sets(documents: DataFrame, join: JaccardJoin) -> DataFrame:
    def profile_block(block: TextBlock) -> dict:
        sets = ShingleSets.of(block, join.shingle_words)
        (key, check), (values, offsets) = sets.fingerprints(), sets.signatures(
            join.fraction
        )
        signatures = pa.ListArray.from_arrays(offsets, values)
        return {
            "n_shingles": sets.sizes,
            "key": key,
            "check": check,
            "signatures": signatures,
        }

    profile = map_text_blocks(
        "text",
        profile_block,
        "n_shingles bigint, key bigint, check bigint, signatures array<bigint>",
    )
    return documents.select(
        "doc_id", row_key().alias("row"), profile.alias("set")
    ).select("doc_id", "row", "set.*")


def _cells(profiles: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return the cell ids (``hubs``) for each set ``key`` that may have a match."""
    postings = profiles.select(F.explode("signatures").alias("signature"), "key")
    sorted_postings = postings.repartitionByRange(
        "signature", "key"
    ).sortWithinPartitions("signature", "key")
    shared_postings = materialize(
        sorted_postings.mapInArrow(_drop_unique_signatures, postings.schema)
    )
    with_totals = with_group_totals(
        shared_postings,
        ["signature"],
        "key",
        hub=F.min("key"),
        last=F.max("key"),
        sets=F.count("*"),
    )
    size_class = F.col("signature").bitwiseAND(SIZE_CLASSES - 1).cast("int")
    prune_limits = F.lit(
        max_prunable_signatures(np.arange(SIZE_CLASSES), join.fraction)
    )
    frequency_window = Window.partitionBy("key", size_class).orderBy(
        F.desc("sets"), "signature"
    )
    return (
        with_totals.where(F.col("hub") != F.col("last"))
        .repartition("key")
        .withColumn("rank", F.row_number().over(frequency_window))
        .where(F.col("rank") > F.get(prune_limits, size_class))
        .groupBy("key")
        .agg(F.collect_set("hub").alias("hubs"))
    )


def _drop_unique_signatures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Filter sorted postings to signatures shared by at least two sets.

    The first and last signatures of a batch are always kept, since they may span batch boundaries.
    """
    for batch in filter(len, batches):
        batch = batch.filter(
            run_start_mask(batch["signature"].to_numpy(), batch["key"].to_numpy())
        )
        group_ids = np.cumsum(run_start_mask(batch["signature"].to_numpy())) - 1
        yield batch.filter(
            (np.bincount(group_ids)[group_ids] > 1)
            | (group_ids == 0)
            | (group_ids == group_ids[-1])
        )


def _assign_sets_to_cells(
    documents: DataFrame, sets: DataFrame, cells: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Return one text per (set, cell) pair, with the cell's ``hub`` and its ``sets`` and ``blocks`` counts."""
    members = materialize(
        sets.join(cells, "key").select("node", "copies", "n_shingles", "hubs")
    )
    blocks_needed = F.greatest(
        F.count("*") / join.block_sets, F.sum("n_shingles") / join.block_shingles
    )
    assignments = members.withColumn("hub", F.explode("hubs"))
    assignments = with_group_totals(
        assignments,
        ["hub"],
        "node",
        blocks=F.least(F.ceil(blocks_needed), F.count("*")),
        sets=F.count("*"),
    )

    candidates, _ = split_by_bloom_filter(
        documents.select("doc_id", "text"), row_key(), members.select("node")
    )
    texts = candidates.select(
        row_key().alias("node"), to_utf8_bytes("text").alias("content")
    )
    # Spark also applies this window limit before the shuffle, so a heavily duplicated row does not become a hot key.
    row_num = F.row_number().over(
        Window.partitionBy("node").orderBy(F.length("content"))
    )
    return (
        assignments.where(F.col("sets") > 1)
        .join(texts.withColumn("place", row_num).where(F.col("place") == 1), "node")
        .withColumn("earlier_hubs", F.filter("hubs", lambda hub: hub < F.col("hub")))
        .select("hub", "sets", "blocks", "node", "copies", "earlier_hubs", "content")
    )


def _find_edges(
    assignments: DataFrame, join: JaccardJoin, count_links: bool
) -> DataFrame:
    """Return a set's match count (``links``) and local component ``root`` for each block pair where it has matches."""
    blocks = F.col("blocks")
    assignments, metrics = materialize_with_metrics(
        assignments.withColumn("is_pivot", F.lit(False)), blocks=F.max(blocks)
    )
    if count_links:
        return _compare_block_pairs(
            assignments.withColumn("block", _hash_block_id(blocks)),
            _all_block_ids(blocks),
            join,
            count_links,
        )

    with_pivots = assignments.withColumn(
        "is_pivot", (blocks > 1) & (F.pmod(F.xxhash64("hub", "node"), "sets") < _PIVOTS)
    )
    assigned_blocks = F.when(F.col("is_pivot"), _all_block_ids(blocks)).otherwise(
        F.array(_hash_block_id(blocks))
    )
    # A multi-block cell needs all of its edges to find its core, including those also found in an earlier cell.
    earlier_hubs = F.when(blocks == 1, F.col("earlier_hubs")).otherwise(F.array())
    salted = with_pivots.withColumn("earlier_hubs", earlier_hubs).withColumn(
        "block", F.explode(assigned_blocks)
    )
    intra_block_edges = _compare_block_pairs(
        salted, F.array("block"), join, count_links
    )
    if (metrics["blocks"] or 0) <= 1:
        return intra_block_edges
    reblocked = _reblock_around_cores(assignments.where(blocks > 1), intra_block_edges)
    return intra_block_edges.union(
        _compare_block_pairs(
            reblocked, _all_block_ids(F.col("blocks_to_meet")), join, count_links
        )
    )


def _reblock_around_cores(assignments: DataFrame, links: DataFrame) -> DataFrame:
    """Reassign blocks in cells that have sets outside their core (largest component).

    Non-core blocks are numbered first and compared with every block. Core blocks follow and are
    compared only with non-core blocks.
    """
    blocks, sets = F.col("blocks"), F.col("sets")
    with_roots = assignments.join(
        links.groupBy("hub", "node").agg(F.min("root").alias("root")),
        ["hub", "node"],
        "left",
    )
    cores = (
        with_roots.groupBy("hub", blocks, "root")
        .agg(F.count("root").alias("size"))
        .groupBy("hub", blocks)
        .agg(F.max(F.struct("size", "root")).alias("core"))
        .select("hub", "core", F.explode(_all_block_ids(blocks)).alias("salt"))
    )
    in_core = F.col("root") == F.col("core.root")
    core_size = F.col("core.size")
    core_blocks = F.ceil(blocks * core_size / sets)
    non_core_blocks = F.ceil(blocks * (sets - core_size) / sets)
    return (
        with_roots.withColumn("salt", _hash_block_id(blocks))
        .join(cores, ["hub", "salt"])
        .where(non_core_blocks > 0)
        .withColumn(
            "block",
            F.when(in_core, non_core_blocks + _hash_block_id(core_blocks)).otherwise(
                _hash_block_id(non_core_blocks)
            ),
        )
        .withColumn(
            "blocks_to_meet",
            non_core_blocks + F.when(in_core, 0).otherwise(core_blocks),
        )
    )


def _compare_block_pairs(
    assignments: DataFrame, other_blocks: Column, join: JaccardJoin, count_links: bool
) -> DataFrame:
    """Match the sets in each ``block`` of a cell against those in ``other_blocks``, one block pair at a time."""
    pair_cols = F.least("block", "other").alias("low"), F.greatest(
        "block", "other"
    ).alias("high")
    payload_cols = "block", "is_pivot", "node", "copies", "earlier_hubs", "content"
    tiles = assignments.withColumn("other", F.explode(other_blocks)).select(
        "hub", *pair_cols, *payload_cols
    )
    grouped = tiles.groupBy("hub", "low", "high")
    return materialize(
        grouped.applyInArrow(
            lambda tile: _link_tile(tile, join, count_links), _EDGES_SCHEMA
        )
    )


def _hash_block_id(blocks: Column) -> Column:
    return F.pmod(F.hash("node"), blocks)


def _all_block_ids(blocks: Column) -> Column:
    return F.sequence(F.lit(0), blocks - 1)


class _OverlapCounter:
    """Computes the intersection sizes between one list and a selection of other lists."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        distinct, self._numbers = np.unique(values, return_inverse=True)
        self._offsets = offsets
        self._sizes = np.diff(offsets)
        self._marked = np.zeros(len(distinct), bool)

    def count(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_codes = self._numbers[self._offsets[probe] : self._offsets[probe + 1]]
        self._marked[probe_codes] = True
        is_shared = self._marked[
            self._numbers[
                concat_ranges(self._offsets[candidates], self._sizes[candidates])
            ]
        ]
        self._marked[probe_codes] = False
        return list_sums(
            is_shared, counts_to_offsets(self._sizes[candidates]), np.int64
        )


def _link_tile(tile: pa.Table, join: JaccardJoin, count_links: bool) -> pa.Table:
    """Return the component root and matching row count for each set with a match in the tile.

    The root is the first set in the tile-local component, ordering pivots first and then by node.
    """
    node_sort_keys = [
        (pc.field("node", field), "ascending") for field in ("id", "variant")
    ]
    tile = tile.sort_by([("is_pivot", "descending"), *node_sort_keys])
    blocks = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    sets = ShingleSets.of(TextBlock.of(tile["content"].to_pylist()), join.shingle_words)
    sizes, threshold = sets.sizes, join.fraction
    points = (
        sets.group_counts(np.full(len(tile), _COORDINATES))
        .reshape(-1, _COORDINATES)
        .astype(np.int32)
    )
    indexed_rows = np.flatnonzero(blocks == low)
    tree = CountTree(points[indexed_rows])
    shingle_overlap = _OverlapCounter(sets.values, sets.offsets)
    earlier_hubs = tile["earlier_hubs"].combine_chunks()
    earlier_cell_overlap = _OverlapCounter(
        earlier_hubs.flatten().to_numpy(),
        counts_to_offsets(earlier_hubs.value_lengths().to_numpy()),
    )
    roots = np.arange(len(tile))
    links = np.zeros(len(tile), np.int64)

    def verify_and_merge(probe: int, neighbors: np.ndarray) -> None:
        if not len(neighbors):
            return
        # A pair that shares several cells is verified only in the first one.
        neighbors = neighbors[earlier_cell_overlap.count(probe, neighbors) == 0]
        neighbors = neighbors[
            meets_jaccard_threshold(
                threshold,
                shingle_overlap.count(probe, neighbors),
                sizes[probe] + sizes[neighbors],
            )
        ]
        links[neighbors] += copies[probe]
        links[probe] += copies[neighbors].sum()
        merge_mask = np.zeros(len(tile), bool)
        merge_mask[roots[np.append(neighbors, probe)]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()

    for probe in np.flatnonzero(blocks == high):
        candidates = indexed_rows[tree.search(points[probe], threshold)]
        if low == high:
            candidates = candidates[candidates < probe]
        if not count_links:
            # One edge is enough to join a component, so try one candidate from each component first.
            _, representatives = np.unique(roots[candidates], return_index=True)
            verify_and_merge(probe, candidates[representatives])
            candidates = np.delete(candidates, representatives)
            candidates = candidates[roots[candidates] != roots[probe]]
        verify_and_merge(probe, candidates)
    columns = {
        "hub": tile["hub"],
        "node": tile["node"],
        "root": tile["node"].take(roots),
        "links": links,
    }
    return pa.table(columns).filter(links > 0)
