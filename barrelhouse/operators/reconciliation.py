"""Reconciliation of data layers and load metadata. Each side is aggregated before comparison."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnull,
    lit,
    posexplode,
    when,
)

from barrelhouse.feeds import FEEDS, Feed
from barrelhouse.functions.decimals import exact_add, exact_subtract, zero_if_null
from barrelhouse.functions.predicates import all_of
from barrelhouse.operators.casting import parse_dates
from barrelhouse.operators.joins import union_all
from barrelhouse.operators.manifest import FILE_KEY, PROCESSED, PROCESSED_WITH_ERRORS
from barrelhouse.operators.marts import SUMS, with_calendar


def reconcile_staging(
    staging_df: DataFrame, bronze_df: DataFrame, feed: Feed
) -> DataFrame:
    """Compare staging and bronze row counts, date ranges and null counts, one row per measure."""
    metrics = ("rows", "first_date", "last_date", "nulls")
    layers = {"staging": parse_dates(staging_df), "bronze": bronze_df}
    profiles_df = union_all(
        _profile(df, feed).withColumn("side", lit(layer))
        for layer, df in layers.items()
    )
    comparison_df = profiles_df.groupBy("domain", "measure").agg(
        *[
            F.max(when(col("side") == layer, col(metric))).alias(f"{layer}_{metric}")
            for metric in metrics
            for layer in layers
        ]
    )
    return comparison_df.withColumn("agrees", _metrics_match(*metrics))


def reconcile_counts(
    staging_df: DataFrame, bronze_df: DataFrame, feed: Feed
) -> DataFrame:
    """Compare row counts between staging and bronze."""
    return _select_metrics(
        reconcile_staging(staging_df, bronze_df, feed), ["domain"], "rows"
    )


def reconcile_date_range(
    staging_df: DataFrame, bronze_df: DataFrame, feed: Feed
) -> DataFrame:
    """Compare the earliest and latest valid dates between staging and bronze."""
    return _select_metrics(
        reconcile_staging(staging_df, bronze_df, feed),
        ["domain"],
        "first_date",
        "last_date",
    )


def reconcile_nulls(
    staging_df: DataFrame, bronze_df: DataFrame, feed: Feed
) -> DataFrame:
    """Compare each measure's null count between staging and bronze."""
    return _select_metrics(
        reconcile_staging(staging_df, bronze_df, feed), ["domain", "measure"], "nulls"
    )


def reconcile_layers(facts_df: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Compare feed totals with the totals of all three marts, by year and measure.

    The marts must match each other. ``overcount`` is the excess from duplicate-key join fan-out.
    """
    marts_with_year = {**marts, "daily": with_calendar(marts["daily"])}
    layer_totals = {
        "silver": with_calendar(facts_df)
        .groupBy("year")
        .agg(
            F.sum("oil").alias("oil"),
            exact_add(
                zero_if_null(F.sum("gas")), zero_if_null(F.sum("nitrogen"))
            ).alias("gas"),
            F.sum("condensate").alias("condensate"),
        )
    }
    for period, mart_df in marts_with_year.items():
        sums = [F.sum(name).alias(name.removesuffix("_sum")) for name in SUMS]
        layer_totals[period] = mart_df.groupBy("year").agg(*sums)
    unpivoted_df = union_all(
        df.unpivot("year", None, "measure", f"{layer}_sum")
        for layer, df in layer_totals.items()
    )
    comparison_df = unpivoted_df.groupBy("year", "measure").agg(
        *[
            zero_if_null(F.max(f"{layer}_sum")).alias(f"{layer}_sum")
            for layer in layer_totals
        ]
    )
    overcount = exact_subtract(col("annual_sum"), col("silver_sum"))
    return comparison_df.withColumn("overcount", overcount)


def reconcile_file_loads(manifest_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Compare manifest and bronze row counts for each committed file."""
    committed_df = manifest_df.filter(
        col("domain").isin([feed.domain for feed in FEEDS])
        & col("status").isin(PROCESSED, PROCESSED_WITH_ERRORS)
    )
    load_counts_df = facts_df.groupBy(
        *FILE_KEY, col("run_id").alias("loaded_by")
    ).count()
    is_same_run = col("loaded_by") == col("run_id")
    comparison_df = (
        committed_df.join(load_counts_df, list(FILE_KEY), "left")
        .groupBy(*FILE_KEY, "row_count_loaded")
        .agg(
            zero_if_null(F.sum(when(is_same_run, col("count")))).alias("stored_rows"),
            zero_if_null(F.sum(when(~is_same_run, col("count")))).alias(
                "other_run_rows"
            ),
        )
    )
    verdict = (
        when(~col("row_count_loaded").eqNullSafe(col("stored_rows")), "count_mismatch")
        .when(col("other_run_rows") > 0, "loaded_again")
        .otherwise("ok")
    )
    return comparison_df.withColumn("verdict", verdict)


def reconcile_run_log(run_log_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Compare logged and stored row counts for each run and domain."""
    run_keys = ["run_id", "domain"]
    logged_df = run_log_df.groupBy(*run_keys).agg(
        count("*").alias("log_rows"), F.max("rows_loaded").alias("logged_rows")
    )
    stored_df = facts_df.groupBy(*run_keys).agg(
        count("*").alias("stored_rows"),
        count_distinct("source_file").alias("stored_files"),
    )
    comparison_df = logged_df.join(stored_df, run_keys, "full_outer").fillna(
        0, ["log_rows", "stored_rows", "stored_files"]
    )
    verdict = (
        when(col("log_rows") == 0, "unlogged")
        .when(col("logged_rows") != col("stored_rows"), "count_mismatch")
        .when(col("log_rows") > 1, "logged_again")
        .otherwise("ok")
    )
    return comparison_df.withColumn("verdict", verdict)


def _profile(df: DataFrame, feed: Feed) -> DataFrame:
    null_counts = [count_if(isnull(name)) for name in feed.measures]
    stats_df = df.agg(
        lit(feed.domain).alias("domain"),
        count("*").alias("rows"),
        F.min("prod_date").alias("first_date"),
        F.max("prod_date").alias("last_date"),
        array(null_counts).alias("nulls"),
    )
    measures_df = stats_df.select(
        "*", posexplode(lit(list(feed.measures))).alias("at", "measure")
    )
    return measures_df.withColumn("nulls", get("nulls", col("at")))


def _metrics_match(*metrics: str) -> Column:
    return all_of(
        col(f"staging_{name}").eqNullSafe(col(f"bronze_{name}")) for name in metrics
    )


def _select_metrics(
    comparison_df: DataFrame, group_cols: list[str], *metrics: str
) -> DataFrame:
    """Select metrics from a ``reconcile_staging`` result. Spark prunes the unused aggregates."""
    metric_cols = [
        f"{layer}_{name}" for name in metrics for layer in ("staging", "bronze")
    ]
    return comparison_df.select(
        *group_cols, *metric_cols, _metrics_match(*metrics).alias("agrees")
    ).distinct()
