"""Mixed-format date parsing and calendar helpers, independent of the session time zone."""

import re
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.text import WHITE_SPACE

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Each field has one capture group. For month names, it captures the first three letters.
_FIELD_PATTERNS = {
    "year": r"((?!0000)\d{4})",
    "short_year": r"(\d\d)",
    "month": r"(1[0-2]|0?[1-9])",
    "month_name": "(?=([A-Za-z]{3}))(?i:" + "|".join(MONTH_NAMES) + "|[a-z]{3})",
    "month_abbreviation": "([A-Za-z]{3})",
    "day": r"(\d\d?)",
    "time": r"( \d\d?:\d\d(?::\d\d(?:\.\d{1,6})?)?)?",
    "iso_time": r"([ T]\d\d?:\d\d(?::\d\d(?:\.\d{1,6})?)?)?",
}
# Supported formats in priority order. The month field only matches 1 to 12, so month-first
# formats apply only when day-first is impossible.
DATE_FORMATS = (
    "{day}/{month}/{year}{time}",
    "{year}-{month}-{day}{iso_time}",
    "{day}-{month}-{year}{time}",
    "{day}[.]{month}[.]{year}{time}",
    "{year}/{month}/{day}{time}",
    r"{year}(?=\d\d\d\d){month}{day}",
    "{month}/{day}/{year}{time}",
    "{month}-{day}-{year}{time}",
    "{day} {month_name} {year}{time}",
    "{day}-{month_abbreviation}-{year}{time}",
    "{month_name} {day}, {year}{time}",
    "{day}/{month}/{short_year}{time}",
)
# Two-digit years map to 1969-2068.
TWO_DIGIT_YEAR_PIVOT = "69"
# Fast paths for the common case: the first two formats, zero-padded and without surrounding whitespace.
_PADDED_DAY_FIRST_PATTERN = r"\A\d\d/(?:0[1-9]|1[0-2])/{year}{time}\z".format(
    **_FIELD_PATTERNS
)
_PADDED_ISO_PATTERN = r"\A{year}-(?:0[1-9]|1[0-2])-\d\d{iso_time}\z".format(
    **_FIELD_PATTERNS
)


def parse_date(text: Column) -> Column:
    """Parse trimmed text as ``timestamp_ntz``, preferring day-first formats. Invalid dates become null.

    A single regex reorders the fields to year-month-day, and a single cast validates them. Trying one formatter
    per format would throw and catch an exception on every mismatch, and convert through the session time zone.
    The most common formats have fixed field offsets and skip the full regex.
    """
    day, month, year = (
        F.substring(text, start, width) for start, width in ((1, 2), (4, 2), (7, 4))
    )
    iso_text = (
        F.when(
            text.rlike(_PADDED_DAY_FIRST_PATTERN),
            F.concat(F.concat_ws("-", year, month, day), F.substr(text, F.lit(11))),
        )
        .when(text.rlike(_PADDED_ISO_PATTERN), text)
        .otherwise(F.regexp_replace(text, *_build_reorder_regex()))
    )
    century = (
        F.when(F.substring(iso_text, 3, 1) != "-", "")
        .when(iso_text >= TWO_DIGIT_YEAR_PIVOT, "19")
        .otherwise("20")
    )
    month_number = F.find_in_set(
        F.lower(F.substring(iso_text, 6, 3)),
        F.lit(",".join(name[:3] for name in MONTH_NAMES)),
    )
    has_month_name = (F.substring(iso_text, 6, 1) >= "A") & (month_number > 0)
    numeric_text = F.when(
        has_month_name, F.overlay(iso_text, month_number.cast("string"), 6, 3)
    ).otherwise(iso_text)
    return F.concat(century, numeric_text).try_cast("timestamp_ntz")


def _build_reorder_regex() -> tuple[str, str]:
    """Return a regex that matches any text, and its year-month-day replacement. Unmatched groups expand to nothing."""
    formats = "|".join(DATE_FORMATS)
    groups = list(enumerate(re.findall(r"\{(\w+)\}", formats), 1))

    def join_group_refs(part: str) -> str:
        return "".join(
            f"${group_index}" for group_index, field in groups if part in field
        )

    padding = f"[{WHITE_SPACE}]*+"
    pattern = (
        rf"\A(?:{padding}(?:{formats.format(**_FIELD_PATTERNS)}){padding}|(?s:.*))\z"
    )
    return (
        pattern,
        f"{join_group_refs('year')}-{join_group_refs('month')}-{join_group_refs('day')}{join_group_refs('time')}",
    )


def truncate_to_day(col_name: str) -> Column:
    return F.col(col_name).cast("date")


def truncate_to_month(col_name: str) -> Column:
    """Return the first day of the month."""
    return F.trunc(truncate_to_day(col_name), "month")


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal. Comparisons with it are pushed down to Parquet."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def within_days(col_name: str, first_day: date, last_day: date) -> Column:
    """Check whether the timestamp falls between ``first_day`` and ``last_day``, inclusive."""
    return (F.col(col_name) >= start_of_day(first_day)) & (
        F.col(col_name) < start_of_day(last_day + timedelta(days=1))
    )


def within_years(col_name: str, first_year: int, last_year: int) -> Column:
    return within_days(col_name, date(first_year, 1, 1), date(last_year, 12, 31))
