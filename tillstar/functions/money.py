"""Exact fixed-point arithmetic on amounts and quantities stored as doubles.

Values are rounded once to integer hundredths and summed as 64-bit integers. That makes totals
independent of partitioning, and is cheaper to aggregate and shuffle than decimals.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# No real amount or quantity is this large; such values are treated as missing, like NaN.
PLAUSIBLE_VALUE_LIMIT = 1e12


def is_plausible(col_name: str) -> Column:
    """Check whether ``to_hundredths`` would be non-null. Supports Parquet predicate pushdown."""
    return (F.col(col_name) > -PLAUSIBLE_VALUE_LIMIT) & (
        F.col(col_name) < PLAUSIBLE_VALUE_LIMIT
    )


def rounds_above_zero(col_name: str) -> Column:
    """Check whether ``to_hundredths`` would be positive. Supports Parquet predicate pushdown."""
    return (F.col(col_name) >= 0.005) & (F.col(col_name) < PLAUSIBLE_VALUE_LIMIT)


def to_hundredths(col_name: str) -> Column:
    """Convert the column to integer hundredths, rounding its decimal representation half away from zero.

    For example, 1.005 becomes 101 even though the double is slightly below 1.005. This only matters
    near a rounding tie, so only those values incur the cost of a decimal cast.
    """
    value = F.col(col_name)
    scaled = value * 100
    nearest = F.rint(scaled)
    decimal_rounded = (value.try_cast("decimal(15,2)") * 100).cast("bigint")
    rounded = F.when(F.abs(scaled - nearest) < 0.4, nearest.cast("bigint")).otherwise(
        decimal_rounded
    )
    return F.when(is_plausible(col_name), rounded)


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def revenue_cents() -> Column:
    """Aggregate ``line_amount`` into net revenue in cents. Refunds are subtracted and missing amounts are ignored."""
    return sum_or_zero(to_hundredths("line_amount"))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two 64-bit integers as decimals to avoid overflow."""
    return left.cast("decimal(19,0)") * right.cast("decimal(19,0)")


def from_hundredths(value: Column | str) -> Column:
    """Convert integer hundredths to a decimal with scale 2."""
    value = F.col(value) if isinstance(value, str) else value
    return (value.cast("decimal(19,0)") * Decimal("0.01")).cast("decimal(18,2)")


def from_ten_thousandths(value: Column) -> Column:
    """Convert integer ten-thousandths, such as a product of two values in hundredths, to a decimal with scale 4."""
    return (value.cast("decimal(30,0)") * Decimal("0.0001")).cast("decimal(24,4)")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
