"""Statistics of the values in an array column."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def median_of_sorted(values: Column) -> Column:
    """The middle value, or the mean of the middle two. Unlike ``median``, this keeps decimals exact."""
    lower = F.shiftright(F.size(values) - 1, 1)
    upper = F.shiftright(F.size(values), 1)
    return (F.get(values, lower) + F.get(values, upper)) / 2
