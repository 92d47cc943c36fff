"""Quantiles for groups that may be too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from barrelhouse.operators.joins import lookup_join
from barrelhouse.session import materialize

# percentile_approx has a relative rank error of at most 1 / _ACCURACY.
_ACCURACY = 10_000


def lower_median(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Compute each group's exact ``median``, the value at rank ceil(n/2), ignoring nulls.

    Approximate percentiles bound the median. A second pass collapses values below the lower bound
    into one count and drops those above the upper bound, so only the few distinct values in
    between are sorted.
    """
    non_null_df = df.filter(isnotnull(column))
    double_value = col(column).cast("double")
    margin = 2 / _ACCURACY
    bounds_df = non_null_df.groupBy(*group_cols).agg(
        ceil(count("*") / 2).alias("rank"),
        percentile_approx(double_value, [0.5 - margin, 0.5 + margin], _ACCURACY).alias(
            "bracket"
        ),
    )
    lower_bound = col("bracket")[0]
    upper_bound = col("bracket")[1]
    value_counts_df = (
        lookup_join(non_null_df, bounds_df, group_cols, "inner")
        .filter(double_value <= upper_bound)
        .groupBy(
            *group_cols,
            "rank",
            when(double_value >= lower_bound, col(column)).alias("median"),
        )
        .count()
    )
    window = Window.partitionBy(*group_cols).orderBy(asc_nulls_first("median"))
    cumulative_df = value_counts_df.withColumn("through", F.sum("count").over(window))
    return cumulative_df.filter("through - count < rank AND rank <= through").select(
        *group_cols, "median"
    )


def approximate_percentiles(
    df: DataFrame, group_cols: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return an actual column value that approximates each ``percentile`` in each group.

    The sketch uses doubles, so a second pass maps each estimate back to its exact original value.
    """
    values_df = df.filter(isnotnull(column)).select(
        *group_cols, column, col(column).cast("double").alias("size")
    )
    quantiles_df = values_df.groupBy(*group_cols).agg(
        count("*").alias("value_count"),
        percentile_approx("size", [p / 100 for p in percentiles], _ACCURACY).alias(
            "sizes"
        ),
    )
    percentile_map = map_from_arrays(
        lit(list(percentiles)).cast("array<long>"), "sizes"
    )
    estimates_df = (
        quantiles_df.select(
            *group_cols,
            "value_count",
            explode(percentile_map).alias("percentile", "size"),
        )
        .groupBy(*group_cols, "value_count", "size")
        .agg(collect_list("percentile").alias("percentiles"))
    )
    exact_values_df = (
        lookup_join(
            values_df, materialize(estimates_df), [*group_cols, "size"], "inner"
        )
        .groupBy(*group_cols, "value_count", "percentiles")
        .agg(F.min(column).alias(column))
    )
    percentile = explode("percentiles").alias("percentile")
    return exact_values_df.select(*group_cols, percentile, "value_count", column)
