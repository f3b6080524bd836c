"""Missing-value checks that support Parquet predicate pushdown. Both null and NaN count as missing."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*col_names: str) -> Column:
    return reduce(and_, (F.col(col_name).isNotNull() for col_name in col_names))


def is_not_null_or_nan(col_name: str) -> Column:
    """Check whether a double is neither null nor NaN."""
    return F.col(col_name).isNotNull() & ~F.isnan(col_name)


def is_positive(col_name: str) -> Column:
    """Check whether a double is positive. Spark orders NaN above every number, so it is excluded explicitly."""
    return (F.col(col_name) > 0) & ~F.isnan(col_name)


def nan_to_null(col_name: str) -> Column:
    return F.when(~F.isnan(col_name), F.col(col_name))
