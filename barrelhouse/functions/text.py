"""String expressions for labels and column headers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    trim,
    upper,
    when,
)

WHITESPACE = " \t\r\n"
WHITESPACE_PATTERN = r"[ \t\r\n]+"

# Spanish accented letters and their ASCII replacements.
_ACCENTED, _PLAIN = "ÁÉÍÓÚÜÑ", "AEIOUUN"
_COMBINING_MARKS = r"[\x{0300}-\x{036F}]"

# Single-spaced uppercase letters, digits and punctuation. Most labels match and can skip cleanup.
_NORMALIZED_WORD = f"[!-`{_ACCENTED}]++"
_NORMALIZED_LABEL = rf"\A{_NORMALIZED_WORD}(?: {_NORMALIZED_WORD})*+\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(WHITESPACE))


def is_not_blank(text: Column) -> Column:
    """Check whether the text has any non-whitespace characters. Return null for null input."""
    return strip(text) != ""


def normalize_label(label: Column) -> Column:
    """Normalize a label's case, whitespace and accents. Return null if the result is empty."""
    without_marks = regexp_replace(upper(label), _COMBINING_MARKS, "")
    cleaned = nullif(
        trim(regexp_replace(without_marks, WHITESPACE_PATTERN, " ")), lit("")
    )
    normalized = when(label.rlike(_NORMALIZED_LABEL), label).otherwise(cleaned)
    for accented, replacement in zip(_ACCENTED, _PLAIN, strict=True):
        normalized = replace(normalized, lit(accented), lit(replacement))
    return normalized


def column_name(header_cell: Column) -> Column:
    """Normalize a header cell to a column name, e.g. `` Prod  Date`` to ``prod_date``."""
    return regexp_replace(lower(strip(header_cell)), WHITESPACE_PATTERN, "_")


def encode_composite_key(*columns: str) -> Column:
    """Encode multiple columns as one string key. Keys are equal only if all their values are.

    Each value is length-prefixed, so data cannot be mistaken for a delimiter or null marker.
    """
    parts = []
    for name in columns:
        text = col(name).cast("string")
        prefixed = concat(octet_length(text).cast("string"), lit(":"), text)
        parts.append(coalesce(prefixed, lit("-")))
    return concat(*parts)
