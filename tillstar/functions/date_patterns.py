"""Reading dates by a caller's pattern, such as ``d/M/yyyy h:mm a``, free of the session's time zone."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.dates import TWO_DIGIT_YEAR_PIVOT, MONTH_NAMES
from tillstar.functions.text import WHITE_SPACE

_MONTH_ABBREVIATIONS = [name[:3] for name in MONTH_NAMES]
# Maps each pattern token to its field name and regex.
_PATTERN_FIELDS = {
    "yyyy": ("year", r"(?!0000)\d{4}"),
    "yy": ("year", r"\d\d"),
    "M": ("month", r"\d\d?"),
    "MM": ("month", r"\d\d"),
    "MMM": ("month", f"(?i:{'|'.join(_MONTH_ABBREVIATIONS)})"),
    "MMMM": ("month", f"(?i:{'|'.join(MONTH_NAMES)})"),
    "d": ("day", r"\d\d?"),
    "dd": ("day", r"\d\d"),
    "H": ("hour", r"\d\d?"),
    "HH": ("hour", r"\d\d"),
    "h": ("clock_hour", "1[0-2]|0?[1-9]"),
    "hh": ("clock_hour", "1[0-2]|0[1-9]"),
    "a": ("half", "(?i:am|pm)"),
    "mm": ("minute", r"[0-5]\d"),
    "ss": ("second", r"[0-5]\d"),
}


def parse_by_pattern(text: Column, pattern: str) -> Column:
    """Parse trimmed text as ``timestamp_ntz``, or return null unless it fully matches ``pattern`` and is a valid date.

    Tokens follow Spark's datetime patterns, and single-quoted text is matched literally.
    Month names and AM/PM are case-insensitive. Two-digit years map to 1969-2068.
    """
    regex, field_tokens = _pattern_to_regex(pattern)

    def extract_field(field: str) -> Column:
        return F.regexp_extract(text, regex, list(field_tokens).index(field) + 1)

    def extract_int(field: str) -> Column:
        return extract_field(field).cast("int") if field in field_tokens else F.lit(0)

    year = extract_int("year")
    month = extract_int("month")
    hour = extract_int("hour")
    if field_tokens["year"] == "yy":
        year = (
            F.pmod(year - int(TWO_DIGIT_YEAR_PIVOT), F.lit(100))
            + 1900
            + int(TWO_DIGIT_YEAR_PIVOT)
        )
    if field_tokens["month"].startswith("MMM"):
        month = F.find_in_set(
            F.lower(F.substring(extract_field("month"), 1, 3)),
            F.lit(",".join(_MONTH_ABBREVIATIONS)),
        )
    if "half" in field_tokens:
        hour = extract_int("clock_hour") % 12 + F.when(
            F.lower(extract_field("half")) == "pm", 12
        ).otherwise(0)
    timestamp = F.try_make_timestamp_ntz(
        year,
        month,
        extract_int("day"),
        hour,
        extract_int("minute"),
        extract_int("second"),
    )
    return F.when(text.rlike(regex), timestamp)


def _pattern_to_regex(pattern: str) -> tuple[str, dict[str, str]]:
    """Return a regex with one capture group per field, and a field-to-token mapping in group order."""
    regex, field_tokens = "", {}
    for quoted, token, _, literal in re.findall(
        r"'([^']*)'|(([A-Za-z])\3*)|(.)", pattern
    ):
        if not token:
            regex += re.escape(quoted or literal)
        elif token in _PATTERN_FIELDS and _PATTERN_FIELDS[token][0] not in field_tokens:
            field, field_regex = _PATTERN_FIELDS[token]
            regex, field_tokens[field] = f"{regex}({field_regex})", token
        else:
            raise ValueError(
                f"In the date spelling {pattern}, {token} is repeated or not one of {', '.join(_PATTERN_FIELDS)}"
            )
    if not {"year", "month", "day"} <= field_tokens.keys() or (
        "half" in field_tokens
    ) != ("clock_hour" in field_tokens):
        raise ValueError(
            f"The date spelling {pattern} needs a year, a month and a day, and has h and a only together"
        )
    return rf"\A[{WHITE_SPACE}]*+{regex}[{WHITE_SPACE}]*+\z", field_tokens
