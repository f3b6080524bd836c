"""Build a star schema of four dimensions and a fact table from cleaned sales lines.

Surrogate keys are consecutive and assigned in order of first appearance in the export, so they
depend only on ``row_pos`` and never on how the input is partitioned.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import truncate_to_month
from tillstar.functions.digests import tuple_digest, tuple_hash
from tillstar.functions.nulls import nan_to_null
from tillstar.operators.key_filter import split_by_bloom_filter
from tillstar.operators.ordering import (
    BLOCK,
    BLOCK_TOLERANCE,
    assign_range_blocks,
    row_number_from_blocks,
    add_row_numbers,
)
from tillstar.schema import (
    DIMENSIONS,
    MEASURE_COLUMNS,
    NUMBER_COLUMNS,
    POSITION_COLUMN,
    STAR_COLUMNS,
    Dimension,
)
from tillstar.session import run_concurrently, fits_broadcast
from tillstar.star import Star

# Dimensions with up to this many members (at most 24 bytes each) are broadcast regardless of the session's threshold.
BROADCAST_MEMBERS = 200_000
# Maximum sales rows per task in the dimension key lookup, even if the session has few shuffle partitions.
SALES_PER_STRETCH = 1_000_000

_DIGEST_BYTES = 16
_MIN_SALES_PER_TASK = 20_000
_HASH_COLUMN = "_hash"


@dataclass(frozen=True)
class _MaterializedDimension:
    """A materialised dimension with surrogate keys and the number of ``lines`` that reference each member."""

    dimension: Dimension
    rows: DataFrame
    size: int
    lines: int
    hashes: int

    @property
    def have_own_hashes(self) -> bool:
        return self.hashes == self.size

    def mark(self) -> Column:
        """Return the join key: the hash of a member's attributes, or their digest if any hashes collide."""
        return (
            tuple_hash(self.dimension.attributes)
            if self.have_own_hashes
            else _attribute_digest(self.dimension)
        )

    def keys_by_mark(self) -> DataFrame:
        join_key = F.col(_HASH_COLUMN) if self.have_own_hashes else self.mark()
        return self.rows.select(join_key.alias(self.dimension.name), self.dimension.key)


def build_star(lines: DataFrame, broadcast_members: int = BROADCAST_MEMBERS) -> Star:
    """Build the star schema from ``lines``. The input is scanned several times, so pass a materialised DataFrame."""
    dim_dfs, sales_df = _split_dimensions_and_facts(
        lines, lambda dimension: _build_members(lines, dimension), 0, broadcast_members
    )
    return Star(*(dim_df.drop("lines") for dim_df in dim_dfs), sales=sales_df)


def build_star_increment(
    lines: DataFrame, existing: Star, highest_keys: Mapping[str, int]
) -> Star:
    """Return the rows to append to each table of an existing star schema for ``lines``.

    Existing members keep their surrogate keys. Keys for new members and sales continue from their table's highest key.
    """
    existing_tables = replace(
        existing,
        transactions=existing.transactions.where(matching_months_filter(lines)),
    ).tables()

    def resolve_dimension(dimension: Dimension) -> DataFrame:
        return _resolve_members(
            lines,
            dimension,
            existing_tables[dimension.name],
            highest_keys[dimension.name],
        )

    dim_dfs, sales_df = _split_dimensions_and_facts(
        lines, resolve_dimension, highest_keys["sales"], BROADCAST_MEMBERS
    )
    increment = Star(
        *(dim_df.where("is_new").drop("is_new", "lines") for dim_df in dim_dfs),
        sales=sales_df,
    )
    return replace(
        increment, transactions=sort_partitions_by_date(increment.transactions)
    )


def build_dimension(lines: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per distinct attribute tuple, with surrogate keys 1..N."""
    return _build_members(lines, dimension).drop("lines", _HASH_COLUMN)


def join_on_attributes(
    left: DataFrame, right: DataFrame, dimension: Dimension, how: str
) -> DataFrame:
    """Join on all dimension attributes with null-safe equality, keeping the left side's attribute columns."""
    right_aliases = {name: f"_their_{name}" for name in dimension.attributes}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def normalize_stored_dimension(dim_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Replace NaN with null before matching, since another loader may have written NaN for a missing number."""
    return dim_df.withColumns(
        {
            name: nan_to_null(name)
            for name in dimension.attributes
            if name in NUMBER_COLUMNS
        }
    )


def matching_months_filter(lines: DataFrame) -> Column:
    """Build a predicate for stored rows whose date is null or falls in a month present in ``lines``.

    The predicate is pushed down to the Parquet scan, which skips other months if the table was written
    with ``sort_partitions_by_date``. A misdated line adds only its own month. The number of months
    collected is bounded by the calendar.
    """
    transaction_date = F.col("transaction_date")
    months = (
        lines.select(truncate_to_month("transaction_date"))
        .distinct()
        .dropna()
        .collect()
    )

    def is_in_month(month: date) -> Column:
        start = F.lit(month.isoformat()).cast("date")
        return (transaction_date >= start.cast("timestamp_ntz")) & (
            transaction_date < F.add_months(start, 1).cast("timestamp_ntz")
        )

    def any_of(predicates: list[Column]) -> Column:
        mid = len(predicates) // 2
        return (
            any_of(predicates[:mid]) | any_of(predicates[mid:])
            if mid
            else predicates[0]
        )

    return any_of(
        [
            transaction_date.isNull(),
            *(is_in_month(month) for (month,) in sorted(months)),
        ]
    )


def sort_partitions_by_date(rows: DataFrame) -> DataFrame:
    """Sort each partition by date so that Parquet statistics can prune row groups and pages by month."""
    return rows.sortWithinPartitions("transaction_date")


def _split_dimensions_and_facts(
    lines: DataFrame,
    get_members: Callable[[Dimension], DataFrame],
    last_sale: int,
    broadcast_members: int,
) -> tuple[list[DataFrame], DataFrame]:
    """Return the dimension tables and one fact row per line. Joins use hashed keys to avoid shuffling text."""

    def materialize_dimension(dimension: Dimension) -> _MaterializedDimension:
        dim_df = get_members(dimension)
        return _MaterializedDimension(
            dimension,
            dim_df,
            *dim_df.agg(
                F.count("*"), F.sum("lines"), F.count_distinct(_HASH_COLUMN)
            ).first(),
        )

    dims = run_concurrently(lines.sparkSession, materialize_dimension, DIMENSIONS)
    projected_df = lines.select(
        POSITION_COLUMN,
        *MEASURE_COLUMNS,
        *(dim.mark().alias(dim.dimension.name) for dim in dims),
    )
    sales_df = _assign_sales_keys(projected_df, dims, last_sale, broadcast_members)
    return [dim.rows.drop(_HASH_COLUMN) for dim in dims], sales_df.select(
        *STAR_COLUMNS["sales"]
    )


def _assign_sales_keys(
    lines: DataFrame,
    dims: list[_MaterializedDimension],
    last_sale: int,
    broadcast_members: int,
) -> DataFrame:
    """Assign sale IDs after ``last_sale`` to the materialised lines and add each dimension's foreign key.

    The sales are shuffled only once, into evenly sized blocks of consecutive rows. Small dimensions are
    broadcast. For large dimensions, each block receives only the keys of the members it references.
    No task therefore holds more keys than its block has rows, and the anonymous customer causes no skew.
    """
    small_dims, large_dims = [], []
    for dim in dims:
        (
            small_dims
            if dim.size <= broadcast_members or fits_broadcast(dim.keys_by_mark())
            else large_dims
        ).append(dim)
    row_count = dims[0].lines or 0
    num_tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not large_dims:
        num_tasks = min(num_tasks, 2 + row_count // _MIN_SALES_PER_TASK)
    num_blocks = max(
        num_tasks, ceil(row_count * (1 + BLOCK_TOLERANCE) / SALES_PER_STRETCH)
    )

    sales_df = blocks_df = assign_range_blocks(
        lines, POSITION_COLUMN, num_blocks, SALES_PER_STRETCH
    )
    for dim in small_dims:
        sales_df = sales_df.join(
            F.broadcast(dim.keys_by_mark()), dim.dimension.name, "left"
        )
    sales_df = sales_df.repartitionById(num_blocks, BLOCK).withColumn(
        "sale_id", row_number_from_blocks(blocks_df, POSITION_COLUMN, last_sale)
    )
    for dim in large_dims:
        join_key = dim.dimension.name
        lookup_df = (
            blocks_df.select(BLOCK, join_key)
            .distinct()
            .join(dim.keys_by_mark(), join_key)
            .repartitionById(num_blocks, BLOCK)
        )
        sales_df = sales_df.join(
            lookup_df.hint("shuffle_hash"), [BLOCK, join_key], "left"
        )
    return sales_df


def _attribute_digest(dimension: Dimension) -> Column:
    return F.substring(tuple_digest(dimension.attributes), 1, _DIGEST_BYTES)


def _deduplicate_members(lines: DataFrame, dimension: Dimension) -> DataFrame:
    return lines.groupBy(*dimension.attributes).agg(
        F.min(POSITION_COLUMN).alias(POSITION_COLUMN), F.count("*").alias("lines")
    )


def _build_members(lines: DataFrame, dimension: Dimension) -> DataFrame:
    members_df = _deduplicate_members(lines, dimension).withColumn(
        _HASH_COLUMN, tuple_hash(dimension.attributes)
    )
    return add_row_numbers(members_df, [POSITION_COLUMN], dimension.key).select(
        dimension.key, *dimension.attributes, "lines", _HASH_COLUMN
    )


def _resolve_members(
    lines: DataFrame, dimension: Dimension, existing_df: DataFrame, highest_key: int
) -> DataFrame:
    """Return the members referenced by ``lines``, with their existing or new key, ``lines`` count and ``is_new`` flag.

    Lines are matched to existing members in a single aggregation. A Bloom filter prunes unreferenced
    members before the shuffle.
    """
    row_hash = tuple_hash(dimension.attributes)
    candidates_df, _ = split_by_bloom_filter(
        normalize_stored_dimension(existing_df, dimension),
        row_hash,
        lines.select(row_hash.alias(_HASH_COLUMN)),
    )
    members_df = (
        lines.select(
            POSITION_COLUMN, *dimension.attributes, F.lit(True).alias("is_line")
        )
        .unionByName(candidates_df, allowMissingColumns=True)
        .groupBy(*dimension.attributes)
        .agg(
            F.min(POSITION_COLUMN).alias(POSITION_COLUMN),
            F.count("is_line").alias("lines"),
            F.min(dimension.key).alias("known_key"),
        )
        .where(F.col("lines") > 0)
        .withColumns(
            {
                "is_new": F.col("known_key").isNull(),
                _HASH_COLUMN: tuple_hash(dimension.attributes),
            }
        )
    )
    numbered_df = add_row_numbers(
        members_df, [F.desc("is_new"), POSITION_COLUMN], "next_key", after=highest_key
    )
    surrogate_key = F.coalesce("known_key", "next_key").alias(dimension.key)
    return numbered_df.select(
        surrogate_key, *dimension.attributes, "lines", "is_new", _HASH_COLUMN
    )
