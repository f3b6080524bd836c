"""String helpers for missing-value markers, whitespace trimming and case conversion."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as null. Matching is exact: case and whitespace matter.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Body of a regex character class: Unicode whitespace and the separators U+001C to U+001F.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"


def null_if_missing(name: str) -> Column:
    """Replace missing-value markers in the column with null."""
    # A SQL expression takes one JVM call; ``isin`` would make one per marker for each of 29 columns.
    return F.expr(f"CASE WHEN `{name}` NOT IN {MISSING_MARKERS} THEN `{name}` END")


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace. ``trim`` alone would leave tabs, line breaks and non-breaking spaces."""
    # Fast path: most strings start and end with a visible ASCII character, which comparisons
    # detect much faster than a regex.
    is_trimmed = text.between("!", "~") & F.substring(
        text.cast("binary"), -1, 1
    ).between(b"!", b"~")
    stripped = F.regexp_extract(text, f"(?s)[^{WHITE_SPACE}](?:.*[^{WHITE_SPACE}])?", 0)
    return F.when(is_trimmed & F.is_valid_utf8(text), text).otherwise(stripped)


def title_case(text: Column) -> Column:
    """Capitalise each run of letters, as in O'Brien and Anne-Marie. ``initcap`` alone splits only on spaces."""
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return (
        F.when(text.rlike(r"\A[A-Z][a-z]*\z"), text)
        # ``initcap`` is slow, so skip it for a single ASCII word.
        .when(
            text.rlike(r"\A[A-Za-z]+\z"),
            F.overlay(F.lower(text), F.upper(F.substring(text, 1, 1)), 1),
        ).otherwise(F.array_join(F.transform(tokens, F.initcap), ""))
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def natural_sort_key(text: Column) -> Column:
    """Build a sort key that compares digit sequences numerically, so part-2 sorts before part-10."""
    return F.regexp_replace(
        F.regexp_replace(text, "[0-9]+", "0" * 19 + "$0"), "0*([0-9]{20,})", "$1"
    )


def extract_digits(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]+", "")
