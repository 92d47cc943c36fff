"""Distinct production date counts that avoid an extra shuffle.

``count_distinct`` first shuffles by date. Within a month or a year, a bitmap with one bit per day
gives the same result in a regular aggregation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_reported_in_month() -> Column:
    """Count distinct dates in a group. The group must fall within one calendar month."""
    return _bitmap_count_distinct("day(prod_date)", largest=31)


def days_reported_in_year() -> Column:
    """Count distinct dates in a group. The group must fall within one calendar year."""
    return _bitmap_count_distinct("dayofyear(prod_date)", largest=366)


def _bitmap_count_distinct(expr: str, largest: int) -> Column:
    bit_counts = (
        f"bit_count(bit_or(if({expr} div 64 = {word_index}, shiftleft(1L, {expr} % 64), 0L)))"
        for word_index in range(largest // 64 + 1)
    )
    return F.expr(" + ".join(bit_counts))
