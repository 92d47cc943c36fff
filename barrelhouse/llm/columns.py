"""Array and regex column expressions with no built-in Spark equivalent."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    flatten,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

_SCAN_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if a nested lambda reuses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. ``combine`` must be associative with identity 0.

    Appending to an array copies it, so long arrays are processed in blocks.
    """

    def scan_from_zero(elements: Column) -> Column:
        def append(acc: Column, value: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), value)))

        return aggregate(elements, array(lit(0)), append)

    def scan_blocks(all_values: Column) -> Column:
        starts = sequence(lit(1), size(all_values) + 1, lit(_SCAN_BLOCK_SIZE))
        return transform(
            starts,
            lambda start: scan_from_zero(F.slice(all_values, start, _SCAN_BLOCK_SIZE)),
        )

    def merge_blocks(blocks: Column) -> Column:
        def apply_offset(block: Column, offset: Column) -> Column:
            return transform(
                F.slice(block, 2, _SCAN_BLOCK_SIZE),
                lambda value: combine(offset, value),
            )

        offsets = scan_from_zero(transform(blocks, lambda block: element_at(block, -1)))
        return flatten(
            zip_with(blocks, F.slice(offsets, 1, size(blocks)), apply_offset)
        )

    return let(let(values, scan_blocks), merge_blocks)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return each leftmost non-overlapping ``match`` with ``start`` and ``end`` in code points."""

    def build_span(match: Column, end: Column) -> Column:
        start = end - length(match)
        return struct(match.alias("match"), start.alias("start"), end.alias("end"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(matches, prefix_scan(strides, operator.add), build_span)
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)
