"""Compare the generic operators with brute-force results on skewed synthetic data (one key has a third of the rows)."""

import random
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tests.support.made_up import make_df
from tillstar.operators.components import _large_star, connected_components
from tillstar.operators.cooccurrence import frequent_pairs
from tillstar.operators.ordering import (
    add_previous_non_null,
    add_row_numbers,
    add_running_totals,
)
from tillstar.operators.salting import with_group_totals
from tillstar.operators.similarity import MAX_DELETION_LENGTH, find_similar_pairs


@pytest.fixture
def events():
    """Return unordered (key, moment, value) tuples. The hot key's values are so sparse that whole blocks are null."""
    rng = random.Random(1)
    timestamps = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**15), 10**15), 1500)]
    keys = rng.choices(
        ["hot", None, *map(str, range(40))], [20, *[1] * 41], k=len(timestamps)
    )
    non_null_rates = {"hot": 0.004}
    return [
        (
            key,
            ts,
            (
                rng.randrange(-5, 99)
                if rng.random() < non_null_rates.get(key, 0.5)
                else None
            ),
        )
        for key, ts in zip(keys, timestamps)
    ]


def make_events_df(spark, events):
    return make_df(
        spark, "key string, moment bigint, value bigint", events
    ).repartition(5)


def test_row_numbers_are_consecutive(spark, events):
    numbered_df = add_row_numbers(
        make_events_df(spark, events), [F.desc("moment")], "number", after=2**40
    )
    expected = {
        ts: row_number
        for row_number, ts in enumerate(
            sorted((e[1] for e in events), reverse=True), 2**40 + 1
        )
    }
    assert dict(numbered_df.select("moment", "number").collect()) == expected


def test_running_totals_carry_across_blocks(spark, events):
    totals_df = add_running_totals(
        make_events_df(spark, events),
        ["moment"],
        rows=F.lit(1),
        total=F.zeroifnull("value"),
    )
    values = [value or 0 for _, _, value in sorted(events, key=lambda event: event[1])]
    assert sorted(totals_df.select("rows", "total").collect()) == list(
        enumerate(accumulate(values), 1)
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_previous_non_null_returns_nearest_value_per_key(spark, events, backwards):
    expected, latest = {}, {}
    for key, ts, value in sorted(events, key=lambda event: event[1], reverse=backwards):
        expected[ts] = latest.get(key)
        latest[key] = latest.get(key) if value is None else value
    order_by = [F.desc("moment") if backwards else "moment"]
    result_df = add_previous_non_null(
        make_events_df(spark, events), ["key"], order_by, F.col("value"), "earlier"
    )
    assert dict(result_df.select("moment", "earlier").collect()) == expected


def test_ordering_operators_handle_empty_input(spark):
    empty_df = make_events_df(spark, [])
    assert add_row_numbers(empty_df, ["moment"], "number").count() == 0
    assert add_running_totals(empty_df, ["moment"], rows=F.lit(1)).count() == 0
    assert (
        add_previous_non_null(
            empty_df, ["key"], ["moment"], F.col("value"), "earlier"
        ).count()
        == 0
    )


def test_group_totals_are_added_to_every_row_and_hot_key_is_salted(
    spark, settings, events
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keyed_events = [event for event in events if event[0]]
    group_sizes = Counter(key for key, _, _ in keyed_events)
    result_df = with_group_totals(
        make_events_df(spark, keyed_events), ["key"], "moment", size=F.count("*")
    )
    rows = result_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((row.moment, row.size) for row in rows) == sorted(
        (ts, group_sizes[key]) for key, ts, _ in keyed_events
    )
    assert (
        max(Counter(row.task for row in rows if row.key == "hot").values())
        < group_sizes["hot"] / 2
    )


def test_connected_components_handle_long_chains_and_large_hubs(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(-5000, 5000), 700)
    chain = nodes[:300]
    hub = nodes[300:650]
    ring = nodes[650:]
    edges = [
        *zip(chain, chain[1:]),
        *((hub[0], node) for node in hub[1:]),
        *zip(ring, ring[1:] + ring[:1]),
    ] * 2
    edges_df = make_df(
        spark, "node bigint, root bigint", [(max(edge), min(edge)) for edge in edges]
    )
    expected = [
        (node, min(component))
        for component in (chain, hub, ring)
        for node in component
        if node != min(component)
    ]
    assert sorted(connected_components(edges_df).collect()) == sorted(expected)


def test_large_star_distributes_hub_edges_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    row_id = F.col("id")
    root = F.when(row_id % 3 == 0, 1).otherwise(row_id - 1)
    edges_df = spark.range(2, 120_002).select(
        F.struct(row_id).alias("node"), F.struct(root.alias("id")).alias("root")
    )
    result_df = _large_star(edges_df, edges_df.toDF("id", "smallest"))
    node = F.col("node.id")
    is_correct = F.col("root.id") == F.when((node % 3 < 2) | (node == 2), 1).otherwise(
        node - 2
    )
    partition_counts = dict(
        result_df.groupBy(F.spark_partition_id()).agg(F.count_if(is_correct)).collect()
    ).values()
    assert (
        sum(partition_counts) == 120_000 and max(partition_counts) < 1.3 * 120_000 / 8
    )


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        diagonal, costs[0] = costs[0], row
        for column, right_char in enumerate(right, 1):
            min_cost = min(
                diagonal + (left_char != right_char),
                costs[column] + 1,
                costs[column - 1] + 1,
            )
            diagonal, costs[column] = costs[column], min_cost
    return costs[-1]


def test_finds_all_similar_pairs_across_string_lengths_and_group_sizes(spark):
    rng = random.Random(3)
    alphabet = "abé\U0001d49c"

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randrange(2) :]
            )
        return text

    lengths = [1, 3, 9, *range(MAX_DELETION_LENGTH - 1, MAX_DELETION_LENGTH + 4), 120]
    originals = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    groups = {
        "large": {add_typos(text) for text in originals * 12},
        "small": {add_typos(originals[2]) for _ in range(10)},
    }
    candidates = (
        (group, a, b)
        for group, texts in groups.items()
        for a, b in combinations(sorted(texts), 2)
    )
    scored_pairs = (
        (group, a, b, edit_distance(a, b))
        for group, a, b in candidates
        if abs(len(a) - len(b)) <= 2
    )
    names_df = make_df(
        spark,
        "group string, name string",
        [(group, text) for group, texts in groups.items() for text in texts] * 2,
    )
    assert sorted(find_similar_pairs(names_df, ["group"], "name").collect()) == sorted(
        pair for pair in scored_pairs if pair[3] <= 2
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_pair_counts_are_exact_when_baskets_are_tiled(spark, min_baskets):
    rng = random.Random(4)
    baskets = [
        rng.sample(range(60), size)
        for size in [60, 55, 55, 40, *rng.choices(range(1, 6), k=150)]
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    items_df = make_df(
        spark,
        "basket int, item int",
        [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
    )
    assert sorted(
        frequent_pairs(items_df, min_baskets, tile_items=7).collect()
    ) == sorted(expected)


def test_oversized_baskets_are_counted_without_pair_explosion(spark):
    # Generating every item pair for these two baskets would produce 90 billion rows.
    oversized_df = spark.range(600_000).select(
        (F.col("id") % 2).alias("basket"), F.shiftright("id", 1).alias("item")
    )
    small_df = make_df(
        spark, "basket bigint, item bigint", [(2, 10), (2, 20), (3, 20), (3, 30)]
    )
    assert sorted(frequent_pairs(oversized_df.union(small_df), 3).collect()) == [
        (10, 20, 3, 3, 4),
        (20, 30, 3, 4, 3),
    ]
