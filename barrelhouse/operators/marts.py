"""Gold layer marts: production aggregated by day, month and year.

Totals are sums of daily rates, not weighted by day count, so they are not volumes. A group
without oil rows has null oil and condensate sums; a group without gas rows has a gas sum of 0.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_count,
    col,
    count_distinct,
    count_if,
    grouping_id,
    inline,
    lit,
    make_date,
    month,
    struct,
    trunc,
    when,
    year,
)

from barrelhouse.feeds import GAS, KEY, OIL
from barrelhouse.functions.dates import days_reported_in_month
from barrelhouse.functions.decimals import average, exact_add, zero_if_null
from barrelhouse.operators.joins import union_all
from barrelhouse.operators.unify import unified_aggregates

DAILY_GROUP = ("prod_date",)
MONTHLY_GROUP = ("year", "month", "basin", "location", "operator")
ANNUAL_GROUP = ("year", "basin", "location", "operator")

# Maps each mart sum column to its source column in the unified table.
SUMS = {"oil_sum": "oil", "gas_sum": "gas_total", "condensate_sum": "condensate"}


def with_calendar(df: DataFrame) -> DataFrame:
    """Add ``year``, ``month`` and ``month_start`` columns derived from ``prod_date``."""
    return df.withColumns(
        {
            "year": year("prod_date").cast("long"),
            "month": month("prod_date").cast("long"),
            "month_start": trunc("prod_date", "month"),
        }
    )


def daily_summary(unified: DataFrame) -> DataFrame:
    """Compute national totals by production date."""
    return unified.groupBy(*DAILY_GROUP).agg(*_sum_aggregates())


def monthly_summary(unified: DataFrame) -> DataFrame:
    """Compute totals and averages per reported day by month, basin, location and operator."""
    reported_days = days_reported_in_month()
    grouped = with_calendar(unified).groupBy(*MONTHLY_GROUP)
    return grouped.agg(
        *_sum_aggregates(),
        average(F.sum("oil"), reported_days).alias("oil_daily_avg"),
        average(F.sum("gas_total"), reported_days).alias("gas_daily_avg"),
    )


def annual_summary(unified: DataFrame) -> DataFrame:
    """Compute totals by year, basin, location and operator."""
    return with_calendar(unified).groupBy(*ANNUAL_GROUP).agg(*_sum_aggregates())


SUMMARIES = {
    "daily": daily_summary,
    "monthly": monthly_summary,
    "annual": annual_summary,
}
GROUPS = {"daily": DAILY_GROUP, "monthly": MONTHLY_GROUP, "annual": ANNUAL_GROUP}


def feed_totals(facts_df: DataFrame) -> DataFrame:
    """Compute row counts and totals by date from the unioned feeds, avoiding join fan-out."""
    is_oil = col("domain") == OIL.domain
    return facts_df.groupBy(*DAILY_GROUP).agg(
        count_if(is_oil).alias("oil_rows"),
        count_if(col("domain") == GAS.domain).alias("gas_rows"),
        F.sum("oil").alias("oil_sum"),
        exact_add(zero_if_null(F.sum("gas")), zero_if_null(F.sum("nitrogen"))).alias(
            "gas_sum"
        ),
        F.sum(when(is_oil, zero_if_null("condensate"))).alias("condensate_sum"),
    )


def sort_mart(mart_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sort a mart by its group columns, nulls first."""
    return mart_df.orderBy([asc_nulls_first(name) for name in group_cols])


def union_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union marts, tagging each row with its ``mart`` name and ``period_start``."""
    period_starts = {
        "daily": col("prod_date"),
        "monthly": make_date("year", "month", lit(1)),
        "annual": make_date("year", lit(1), lit(1)),
    }
    combined_df = union_all(
        df.withColumns({"mart": lit(period), "period_start": period_starts[period]})
        for period, df in marts.items()
    )
    output_cols = [
        "mart",
        "period_start",
        *ANNUAL_GROUP[1:],
        *SUMS,
        "oil_daily_avg",
        "gas_daily_avg",
    ]
    return combined_df.select(
        [name for name in output_cols if name in combined_df.columns]
    )


def explode_mart_periods(df: DataFrame) -> DataFrame:
    """Explode each row into one per ``mart``, with ``period_start`` derived from ``prod_date``."""
    day = col("prod_date")
    period_starts = {
        "daily": day,
        "monthly": trunc(day, "month"),
        "annual": trunc(day, "year"),
    }
    period_structs = (
        struct(lit(period).alias("mart"), start.alias("period_start"))
        for period, start in period_starts.items()
    )
    return df.select("*", inline(array(*period_structs)))


def find_mismatched_groups(
    stored_df: DataFrame, expected_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return groups that differ or are missing from either mart, using null-safe comparison."""
    signed_dfs = [
        stored_df.withColumn("_side", lit(1)),
        expected_df.withColumn("_side", lit(-1)),
    ]
    net_counts_df = (
        union_all(signed_dfs)
        .groupBy(expected_df.columns)
        .agg(F.sum("_side").alias("_balance"))
    )
    return net_counts_df.filter("_balance != 0").select(*group_cols).distinct()


def daily_average(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    day_count: Column | None = None,
) -> DataFrame:
    """Divide each measure's group total by the number of distinct dates reported in the group.

    Pass an expression from ``functions.dates`` as ``day_count`` to count the dates more cheaply.
    """
    day_count = count_distinct("prod_date") if day_count is None else day_count
    averages = [
        average(F.sum(name), day_count).alias(f"{name}_daily_avg") for name in measures
    ]
    return df.groupBy(*group_cols).agg(*averages)


def rollup_annual_mart(annual_df: DataFrame) -> DataFrame:
    """Roll up the annual mart (``depth`` 4) to location, basin, year and grand total (0)."""
    depth = len(ANNUAL_GROUP) - bit_count(grouping_id())
    sums = [F.sum(name).alias(name) for name in SUMS]
    rollup_df = annual_df.rollup(*ANNUAL_GROUP).agg(
        depth.cast("long").alias("depth"), *sums
    )
    return rollup_df.select("depth", *ANNUAL_GROUP, *SUMS)


def compare_annual_as_of(facts_df: DataFrame, as_of: datetime) -> DataFrame:
    """Compare annual totals from rows ingested before ``as_of`` with totals from all rows."""
    as_of_aggs = unified_aggregates(col("ingested_at") < lit(as_of))
    current_aggs = unified_aggregates(lit(True))
    totals = {
        "oil_sum_then": as_of_aggs["oil"],
        "oil_sum_now": current_aggs["oil"],
        "gas_sum_then": when(as_of_aggs["unified_rows"] > 0, as_of_aggs["gas_total"]),
        "gas_sum_now": current_aggs["gas_total"],
    }
    key_totals_df = facts_df.groupBy(*KEY).agg(
        *[total.alias(name) for name, total in totals.items()]
    )
    sums = [F.sum(name).alias(name) for name in totals]
    return with_calendar(key_totals_df).groupBy(*ANNUAL_GROUP).agg(*sums)


def _sum_aggregates() -> list[Column]:
    return [F.sum(column).alias(name) for name, column in SUMS.items()]
