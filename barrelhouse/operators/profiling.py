"""Approximate profiling of the bronze layer using HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    when,
    xxhash64,
)

from barrelhouse.feeds import KEY
from barrelhouse.functions.decimals import zero_if_null
from barrelhouse.operators.marts import with_calendar

# 2**14 registers keep the standard error of a distinct count below one percent.
_SKETCH_BITS = 14


def distinct_counts(facts_df: DataFrame) -> DataFrame:
    """Estimate distinct fields, operators and keys per year, plus an overall row with a null year.

    The overall estimates come from merging the yearly sketches, so the input is scanned once.
    """
    hash_exprs = {
        "approx_fields": _hash_label("field"),
        "approx_operators": _hash_label("operator"),
        # xxhash64 skips nulls, so include null flags to distinguish which columns were null.
        "approx_keys": xxhash64(*KEY, *map(isnull, KEY)),
    }
    sketches = [
        hll_sketch_agg(expr, _SKETCH_BITS).alias(name)
        for name, expr in hash_exprs.items()
    ]
    yearly_df = (
        with_calendar(facts_df)
        .groupBy("year")
        .agg(count("*").alias("row_count"), *sketches)
    )
    overall_df = yearly_df.agg(
        zero_if_null(F.sum("row_count")).alias("row_count"),
        *[hll_union_agg(name).alias(name) for name in hash_exprs],
    )
    combined_df = yearly_df.unionByName(overall_df, allowMissingColumns=True)
    return combined_df.withColumns(
        {name: hll_sketch_estimate(name) for name in hash_exprs}
    )


def _hash_label(column: str) -> Column:
    """Hash non-null labels, since the sketch would otherwise ignore empty strings like nulls."""
    return when(isnotnull(column), xxhash64(column))
