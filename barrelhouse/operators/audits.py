"""Audit queries for manual review: negative values, missing labels, old rows and outliers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
    year,
)

from barrelhouse.feeds import HISTORY_CUTOFF, KEY
from barrelhouse.functions.decimals import exact_multiply
from barrelhouse.functions.predicates import any_negative, all_not_null
from barrelhouse.operators.joins import lookup_join
from barrelhouse.operators.quantiles import lower_median
from barrelhouse.session import materialize

_TRACE_COLUMNS = ("domain", *KEY, "source_file", "run_id")


def negative_rows(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return rows in which any of the measures is negative."""
    return df.filter(any_negative(measures))


def find_negative_measures(facts_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per negative value, with its ``measure``, ``amount`` and lineage columns."""
    unpivoted_df = negative_rows(facts_df, measures).unpivot(
        list(_TRACE_COLUMNS), list(measures), "measure", "value"
    )
    return unpivoted_df.filter("value < 0").withColumnRenamed("value", "amount")


def find_missing_labels(
    facts_df: DataFrame, labels: Sequence[str] = ("field", "operator")
) -> DataFrame:
    """Return one row per null required label, with its ``column_name`` and lineage columns."""
    null_columns = array([when(isnull(name), name) for name in labels])
    exploded_df = facts_df.filter(~all_not_null(labels)).select(
        *_TRACE_COLUMNS, explode(null_columns).alias("column_name")
    )
    return exploded_df.filter("column_name IS NOT NULL")


def filter_historical_rows(df: DataFrame, cutoff: date = HISTORY_CUTOFF) -> DataFrame:
    """Return rows dated before ``cutoff``, to verify that loading preserved historical data."""
    return df.filter(col("prod_date") < cutoff)


def find_smallest_positive(df: DataFrame, measure: str, limit: int = 20) -> DataFrame:
    """Return the smallest positive values, ranked by ``place``, to check for precision loss."""
    positive_df = df.filter(col(measure) > 0).select(col(measure).alias("amount"), *KEY)
    smallest_df = positive_df.orderBy(*positive_df.columns).limit(limit)
    ranking_df = smallest_df.agg(sort_array(collect_list(struct("*"))).alias("rows"))
    return ranking_df.select(posexplode("rows").alias("index", "row")).select(
        (col("index") + 1).cast("long").alias("place"),
        *[f"row.{name}" for name in (*KEY, "amount")],
    )


def sample_rows(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows and add the input row count as ``candidates``.

    Ordering by row hash spreads the sample across the table and keeps it deterministic.
    """
    sample_df = df.orderBy(xxhash64(*df.columns), *df.columns).limit(limit)
    return sample_df.select(
        df.agg(count("*")).scalar().alias("candidates"), *df.columns
    )


def find_rate_outliers(
    facts_df: DataFrame, factor: int = 100, min_rows: int = 5
) -> DataFrame:
    """Find likely unit errors: rates above ``factor`` times the median per feed, field and year.

    Only positive rates in groups of at least ``min_rows`` are considered. The exact median is
    computed only for the few groups whose range is wide enough to contain an outlier.
    """
    group_keys = ["domain", "field", "year"]
    rates_df = facts_df.filter("field IS NOT NULL AND amount > 0").select(
        "domain", *KEY, "source_file", "amount", year("prod_date").alias("year")
    )
    approx_amount = col("amount").cast("double")
    # Floating-point comparisons are only a prefilter, with a tolerance for rounding error.
    prefilter_factor = 0.999 * factor
    ranges_df = rates_df.groupBy(*group_keys).agg(
        (
            (count("*") >= min_rows)
            & (F.max(approx_amount) > F.min(approx_amount) * prefilter_factor)
        ).alias("wide")
    )
    candidate_groups_df = materialize(ranges_df.filter("wide").select(*group_keys))
    candidates_df = materialize(
        lookup_join(rates_df, candidate_groups_df, group_keys, "left_semi")
    )
    medians_df = lower_median(candidates_df, group_keys, "amount").withColumnRenamed(
        "median", "median_amount"
    )
    median = col("median_amount")
    threshold = when(
        approx_amount > median * prefilter_factor, exact_multiply(median, lit(factor))
    )
    return (
        lookup_join(candidates_df, medians_df, group_keys, "inner")
        .filter(col("amount") > threshold)
        .drop("year")
    )
