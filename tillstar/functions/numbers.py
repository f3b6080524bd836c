"""Numeric parsing and validation for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.text import WHITE_SPACE

_PADDING = f"[{WHITE_SPACE}]*+"
_NUMBER_PATTERN = rf"(?i)\A{_PADDING}([+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+|inf(?:inity)?+)){_PADDING}\z"
_INTEGER_PATTERN = rf"\A{_PADDING}([+-]?+\d++){_PADDING}\z"


def is_number(text: Column) -> Column:
    """Check whether the trimmed text is a decimal number with an optional exponent, or infinity."""
    # Fast path: most strings start with a letter other than the "i" of "inf", and comparisons
    # reject those much faster than the regex.
    has_non_numeric_prefix = (
        text.between("A", "I") | text.between("J", "i") | text.between("j", "~")
    )
    return ~has_non_numeric_prefix & text.rlike(_NUMBER_PATTERN)


def is_integer(text: Column) -> Column:
    """Check whether the trimmed text is a signed 64-bit integer."""
    return (
        text.rlike(_INTEGER_PATTERN)
        & F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint").isNotNull()
    )


def parse_number(text: Column) -> Column:
    """Parse the text as a double, or return null. A plain cast would also accept ``2d``, ``0x1p3`` and ``NaN``."""
    # Fast path: most numbers contain only digits and a decimal point, which the cast validates without the regex.
    is_plain_decimal = (text != "") & (F.ltrim(text, F.lit("0123456789.")) == "")
    numeric_text = F.when(is_plain_decimal, text).when(
        text.rlike(_NUMBER_PATTERN), F.regexp_extract(text, _NUMBER_PATTERN, 1)
    )
    return numeric_text.try_cast("double")
