"""Convert the raw string cells of an export into typed, standardized sales lines.

Invalid lines are never filtered out: unparseable values become null and the line is kept. Columns
other than the export's cells pass through unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.date_patterns import parse_by_pattern
from tillstar.functions.dates import parse_date
from tillstar.functions.digests import tuple_digest
from tillstar.functions.numbers import parse_number
from tillstar.functions.text import null_if_missing, strip, title_case
from tillstar.operators.key_filter import split_by_bloom_filter
from tillstar.schema import (
    CELL_COLUMNS,
    CLEAN_COLUMNS,
    DATE_COLUMNS,
    EXTRA_CELLS,
    EXTRA_NAMES,
    NUMBER_COLUMNS,
    POSITION_COLUMN,
    TEXT_COLUMNS,
    require_cell_columns,
)
from tillstar.sources.scratch import materialize, materialize_with_metrics

# Defaults for values missing from an export.
UNKNOWN_NAME = "unknown"
DEFAULTS = {
    "customer_first_name": UNKNOWN_NAME,
    "customer_last_name": UNKNOWN_NAME,
    "customer_loyalty_tier": "Bronze",
    "transaction_discount": 0.0,
}
SALE, REFUND = "Sale", "Refund"

_CASE_NORMALIZERS = {
    "customer_email": F.lower,
    "customer_first_name": title_case,
    "customer_last_name": title_case,
}
_UNPARSED_COLUMNS = {name: f"{name}_unreadable" for name in NUMBER_COLUMNS}
# Blocking key for deduplication. Together with the transaction amount, these columns distinguish most lines.
BLOCKING_COLUMNS = (
    "transaction_date",
    "store_name",
    "cashier_name",
    "customer_last_name",
    "customer_email",
    "sku",
)


def clean_lines(
    raw: DataFrame,
    within: Sequence[str] = (),
    carry: Sequence[str] = (),
    date_spellings: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate and clean lines, returning ``row_pos`` and the 30 clean columns.

    Deduplication only runs before cleaning, so lines that differ only in case, whitespace or date
    format are all kept. Lines are duplicates only if their ``within`` columns also match.
    The ``carry`` columns are taken from the first occurrence. For ``date_spellings``, see ``read_dates``.
    With ``within``, ``raw`` is scanned once, so it can be parsed on the fly; otherwise see ``deduplicate_lines``.
    """
    if within:
        deduplicated = collapse_repeats(
            normalize_lines(raw), *map(_first_occurrence_value, carry), within=within
        )
    else:
        deduplicated = deduplicate_lines(raw, carry)
    return clean_prepared_lines(deduplicated, date_spellings).select(
        *within, POSITION_COLUMN, *carry, *CLEAN_COLUMNS
    )


def deduplicate_lines(
    raw: DataFrame, carry: Sequence[str] = (), gather: Sequence[str] = ()
) -> DataFrame:
    """Return the first occurrence of each line, normalized. ``raw`` is scanned three times, so materialize it first.

    Only hashes and duplicate candidates are shuffled. The candidates are then compared cell by cell.
    ``carry`` columns come from the first occurrence, and each ``gather`` column becomes a set of all duplicates' values.
    """
    require_cell_columns(raw.columns)
    blocking_key = F.xxhash64(
        *map(null_if_missing, BLOCKING_COLUMNS),
        parse_number(F.col("transaction_amount")),
    )
    candidates, unique_lines = (
        normalize_lines(break_whole_stage_codegen(df))
        for df in split_duplicate_candidates(raw, blocking_key)
    )
    aggregates = [
        *map(_first_occurrence_value, carry),
        *(F.collect_set(name).alias(name) for name in gather),
    ]
    deduplicated = materialize(
        collapse_repeats(candidates, *aggregates).drop(EXTRA_CELLS)
    )
    singleton_sets = {
        name: F.when(F.col(name).isNull(), F.array()).otherwise(F.array(name))
        for name in gather
    }
    return (
        unique_lines.withColumns(singleton_sets)
        .select(*deduplicated.columns)
        .union(deduplicated)
    )


def split_duplicate_candidates(
    lines: DataFrame, blocking_key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split lines into possible duplicates and definitely unique lines by ``blocking_key``, shuffling only the keys."""
    hashed = lines.withColumn("_likeness", blocking_key)
    duplicate_keys = (
        hashed.groupBy("_likeness")
        .count()
        .where(F.col("count") > 1)
        .select("_likeness")
    )
    duplicate_keys, metrics = materialize_with_metrics(
        duplicate_keys, keys=F.count("*")
    )
    candidates, unique_lines = split_by_bloom_filter(
        hashed, F.col("_likeness"), duplicate_keys, metrics["keys"]
    )
    return candidates.drop("_likeness"), unique_lines.drop("_likeness")


def normalize_lines(raw: DataFrame) -> DataFrame:
    """Normalize lines so that duplicates compare equal.

    Missing-value markers become null and numbers are parsed, so 50 equals 50.00. The raw text of an
    unparseable number is kept in a separate column, so it still distinguishes lines.
    """
    require_cell_columns(raw.columns)
    raw_numbers = {
        unparsed_col: F.col(name) for name, unparsed_col in _UNPARSED_COLUMNS.items()
    }
    parsed = parse_number_columns(
        nullify_missing_values(raw, TEXT_COLUMNS + DATE_COLUMNS).withColumns(
            raw_numbers
        )
    )
    return parsed.withColumns(
        {
            unparsed_col: F.when(F.col(name).isNull(), null_if_missing(unparsed_col))
            for name, unparsed_col in _UNPARSED_COLUMNS.items()
        }
    )


def collapse_repeats(
    comparable: DataFrame, *aggregates: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group of duplicate lines, with its first position and any additional ``aggregates``.

    Uses an aggregation rather than a window, so heavily duplicated lines are combined map-side before the shuffle.
    """
    extra_keys = [EXTRA_CELLS] if EXTRA_CELLS in comparable.columns else []
    if EXTRA_NAMES in comparable.columns:
        # Across files, compare extra cells by column name and treat an absent column as a missing value.
        non_null_pairs = F.filter(
            F.arrays_zip(EXTRA_NAMES, EXTRA_CELLS),
            lambda pair: pair[EXTRA_CELLS].isNotNull(),
        )
        sorted_pairs = F.array_sort(
            non_null_pairs,
            lambda left, right: _compare(left[EXTRA_NAMES], right[EXTRA_NAMES]),
        )
        extra_keys = [sorted_pairs.alias(EXTRA_CELLS)]
    grouped = comparable.groupBy(
        *within, *CELL_COLUMNS, *_UNPARSED_COLUMNS.values(), *extra_keys
    )
    return grouped.agg(F.min(POSITION_COLUMN).alias(POSITION_COLUMN), *aggregates)


def line_digest() -> Column:
    """Return a 32-byte digest of a normalized line's 29 cells, for use as a compact deduplication key."""
    return tuple_digest([*CELL_COLUMNS, *_UNPARSED_COLUMNS.values()])


def clean_prepared_lines(
    comparable: DataFrame, date_spellings: Sequence[str] = ()
) -> DataFrame:
    """Apply the remaining cleaning steps to the output of ``normalize_lines``."""
    return (
        comparable.transform(standardize)
        .transform(read_dates, date_spellings)
        .transform(complete_receipt)
    )


def nullify_missing_values(
    lines: DataFrame, columns: Sequence[str] = CELL_COLUMNS
) -> DataFrame:
    return lines.withColumns({name: null_if_missing(name) for name in columns})


def standardize(lines: DataFrame) -> DataFrame:
    """Strip text columns and normalize the case of emails and names, then fill in defaults."""
    stripped = {name: strip(F.col(name)) for name in TEXT_COLUMNS}
    # Sharing a projection with the higher-order function in ``title_case`` splits the generated code into short methods.
    case_normalized = lines.withColumns(
        stripped
        | {
            name: normalize(stripped[name])
            for name, normalize in _CASE_NORMALIZERS.items()
        }
    )
    return _fill_defaults(case_normalized, TEXT_COLUMNS)


def read_dates(lines: DataFrame, added_spellings: Sequence[str] = ()) -> DataFrame:
    """Parse date columns with the default formats, falling back to the first of ``added_spellings`` that succeeds."""

    def parse(text: Column) -> Column:
        return F.coalesce(
            parse_date(text),
            *(parse_by_pattern(text, pattern) for pattern in added_spellings),
        )

    return lines.withColumns({name: parse(F.col(name)) for name in DATE_COLUMNS})


def parse_number_columns(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {name: parse_number(F.col(name)) for name in NUMBER_COLUMNS}
    )


def complete_receipt(lines: DataFrame) -> DataFrame:
    """Fill in the default discount and derive ``transaction_type``, classifying negative amounts as refunds."""
    transaction_type = F.when(F.col("transaction_amount") < 0, REFUND).otherwise(SALE)
    return _fill_defaults(lines, NUMBER_COLUMNS).withColumn(
        "transaction_type", transaction_type
    )


def is_refund() -> Column:
    return F.col("transaction_type") == REFUND


def break_whole_stage_codegen(lines: DataFrame) -> DataFrame:
    """Exclude the next projection from whole-stage codegen by adding a no-op higher-order function.

    Otherwise it is fused with the scan and a join or aggregate into one method too large for the JVM to compile.
    """
    return lines.withColumn(
        POSITION_COLUMN,
        F.transform(F.array(POSITION_COLUMN), lambda position: position)[0],
    )


def _first_occurrence_value(name: str) -> Column:
    return F.min_by(name, POSITION_COLUMN).alias(name)


def _compare(left: Column, right: Column) -> Column:
    return (left > right).cast("int") - (left < right).cast("int")


def _fill_defaults(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    return lines.withColumns(
        {
            name: F.coalesce(name, F.lit(DEFAULTS[name]))
            for name in columns
            if name in DEFAULTS
        }
    )
