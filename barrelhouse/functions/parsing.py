"""Parsers that convert raw strings to typed values, returning null for malformed input.

Spark's casts are too permissive (they accept ``2020`` and ``2020-03-01 rev`` as dates), so a regex
validates the format and the cast only converts the type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, when

from barrelhouse.schemas import MEASURE_TYPE


def _anchor_pattern(pattern: str) -> str:
    return rf"\A[ \t\r\n]*+{pattern}[ \t\r\n]*+\z"


_YEAR = r"(?!0000)\d{4}"
_DAY_FIRST_DATE = _anchor_pattern(rf"(\d\d?)/(\d\d?)/({_YEAR})")
_ISO_DATE = _anchor_pattern(rf"{_YEAR}-\d\d?-\d\d?")

_DIGITS = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER = _anchor_pattern(_DIGITS)
_SCIENTIFIC_NUMBER = _anchor_pattern(rf"{_DIGITS}[eE][+-]?\d++")


def to_date(text: Column) -> Column:
    """Parse a date in day/month/year or year-month-day format."""
    iso_text = when(
        text.rlike(_DAY_FIRST_DATE), regexp_replace(text, _DAY_FIRST_DATE, "$3-$2-$1")
    ).when(text.rlike(_ISO_DATE), text)
    return iso_text.try_cast("date")


def to_measure(text: Column) -> Column:
    """Parse a number with optional sign, decimal point and exponent, rounded half up to scale 9."""
    decimal_value = text.try_cast(MEASURE_TYPE)
    # The decimal cast hangs or fails on exponents in the billions, and treats 0e50 as an overflow.
    magnitude = F.abs(text.try_cast("double"))
    scientific = when(magnitude < 1e-10, 0).when(magnitude < 1e30, decimal_value)
    return when(text.rlike(_PLAIN_NUMBER), decimal_value).when(
        text.rlike(_SCIENTIFIC_NUMBER), scientific
    )
