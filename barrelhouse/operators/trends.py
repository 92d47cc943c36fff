"""Production trends by field and by operator.

Every window runs over rows pre-aggregated to a daily, monthly or yearly grain, so its size is
bounded by the date range regardless of how many rows a field or operator has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    day,
    desc,
    lag,
    last_day,
    lead,
    months_between,
    row_number,
    when,
)

from barrelhouse.feeds import GAS, KEY, OIL, SORT_KEY, Feed
from barrelhouse.functions.dates import days_reported_in_month, days_reported_in_year
from barrelhouse.functions.decimals import exact_multiply, exact_subtract, ratio
from barrelhouse.functions.predicates import all_not_null
from barrelhouse.operators.cleaning import (
    drop_computed_nulls,
    normalize_labels,
    fill_null_measures,
)
from barrelhouse.operators.joins import lookup_join
from barrelhouse.operators.marts import daily_average, with_calendar
from barrelhouse.operators.revisions import get_latest_rows
from barrelhouse.operators.unify import gas_total, liquids_total


def top_fields(rates: DataFrame, measure: str, top_n: int = 10) -> DataFrame:
    """Return the fields with the highest average daily rate in each year and basin.

    Spark applies the limit in each task before the shuffle, so no task ranks a whole basin.
    """
    avg_col = f"{measure}_daily_avg"
    field_rates = with_calendar(rates.filter("field IS NOT NULL"))
    averages = daily_average(
        field_rates, ["year", "basin", "field"], [measure], days_reported_in_year()
    )
    rank_window = Window.partitionBy("year", "basin").orderBy(desc(avg_col), "field")
    ranked = averages.withColumn("place", row_number().over(rank_window))
    return ranked.filter(col("place") <= top_n).select(
        "year", "basin", col("place").cast("long"), "field", avg_col
    )


def year_over_year(rates: DataFrame, measure: str) -> DataFrame:
    """Compute each operator's yearly total, national share and year-over-year growth."""
    sum_col = f"{measure}_sum"
    prev_col = f"previous_{measure}_sum"
    operator_totals = (
        with_calendar(rates)
        .groupBy("year", "operator")
        .agg(F.sum(measure).alias(sum_col))
    )
    national_totals = operator_totals.groupBy("year").agg(
        F.sum(sum_col).alias("national_sum")
    )
    window = Window.partitionBy("operator").orderBy("year")
    is_consecutive = lag("year").over(window) == col("year") - 1
    lagged = operator_totals.withColumn(
        prev_col, when(is_consecutive, lag(sum_col).over(window))
    )
    return lookup_join(lagged, national_totals, ["year"]).select(
        *operator_totals.columns,
        ratio(col(sum_col), col("national_sum")).alias("national_share"),
        prev_col,
        ratio(exact_subtract(col(sum_col), col(prev_col)), col(prev_col)).alias(
            "growth"
        ),
    )


def cumulative_volume(rates: DataFrame, measure: str) -> DataFrame:
    """Compute the average daily rate, ``volume`` and running total for each field and month."""
    field_rates = with_calendar(rates.filter("field IS NOT NULL"))
    monthly = daily_average(
        field_rates, ["field", "month_start"], [measure], days_reported_in_month()
    )
    volume = exact_multiply(col(f"{measure}_daily_avg"), day(last_day("month_start")))
    running_window = Window.partitionBy("field").orderBy("month_start")
    return monthly.withColumn("volume", volume).withColumn(
        "cumulative_volume", F.sum("volume").over(running_window)
    )


def reporting_gaps(facts: DataFrame) -> DataFrame:
    """Find the ranges of missing months between consecutive reports for each feed and field."""
    field_facts = with_calendar(facts.filter("field IS NOT NULL"))
    months = field_facts.select("domain", "field", "month_start").distinct()
    prev_month = lag("month_start").over(
        Window.partitionBy("domain", "field").orderBy("month_start")
    )
    gaps = months.withColumn("before", prev_month).select(
        "domain",
        "field",
        add_months("before", 1).alias("gap_start"),
        add_months("month_start", -1).alias("gap_end"),
        (months_between("month_start", "before").cast("long") - 1).alias(
            "missing_months"
        ),
    )
    return gaps.filter("missing_months > 0")


def operator_periods(facts: DataFrame) -> DataFrame:
    """Build each field's SCD Type 2 operator history on normalized labels; the last period is open.

    If several operators report a field on the same date, the lexicographically first is used.
    """
    reports = normalize_labels(facts.select("field", "prod_date", "operator"))
    daily_operators = (
        drop_computed_nulls(reports, ["field", "operator"])
        .groupBy("field", "prod_date")
        .agg(F.min("operator").alias("operator"))
    )
    window = Window.partitionBy("field").orderBy("prod_date")
    period_starts = daily_operators.select(
        "*",
        lag("operator").over(window).alias("operator_before"),
        row_number().over(window).alias("position"),
        count("*").over(Window.partitionBy("field")).alias("all_dates"),
    ).filter("operator IS DISTINCT FROM operator_before")
    next_position = coalesce(lead("position").over(window), col("all_dates") + 1)
    return period_starts.select(
        "field",
        col("prod_date").alias("valid_from"),
        lead("prod_date").over(window).alias("valid_to"),
        "operator",
        (next_position - col("position")).alias("report_dates"),
    )


def gas_liquids_ratio(oil: DataFrame, gas: DataFrame) -> DataFrame:
    """Compute each field's yearly gas-liquids ratio (cubic feet per barrel) and nitrogen share.

    Uses the latest row for each business key that is present in both bronze tables.
    """

    def deduplicate(df: DataFrame, feed: Feed) -> DataFrame:
        valid_rows = df.filter(all_not_null(KEY))
        versions = valid_rows.select(*feed.columns, "file_modified_at", "ingested_at")
        return get_latest_rows(fill_null_measures(versions, feed.measures)).select(
            *feed.columns
        )

    # Both sides are already partitioned by the join key, so the join needs no extra shuffle.
    joined = gas_total(
        liquids_total(deduplicate(oil, OIL).join(deduplicate(gas, GAS), list(SORT_KEY)))
    )
    liquids_sum = F.sum("liquids_total")
    gas_sum = F.sum("gas_total")
    grouped = with_calendar(joined).groupBy("field", "year")
    return grouped.agg(
        count("*").alias("paired_keys"),
        liquids_sum.alias("liquids_sum"),
        gas_sum.alias("gas_sum"),
        when(liquids_sum > 0, 1000 * ratio(gas_sum, liquids_sum)).alias(
            "gas_liquids_ratio"
        ),
        when(gas_sum > 0, ratio(F.sum("nitrogen"), gas_sum)).alias("nitrogen_share"),
    )
