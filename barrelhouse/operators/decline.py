"""Exponential decline curves: a field's rate falls by a constant factor, so it is log-linear."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    covar_pop,
    desc,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    month,
    regr_slope,
    reverse,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    unix_date,
    var_pop,
    year,
    zip_with,
)

from barrelhouse.functions.dates import days_reported_in_month
from barrelhouse.operators.marts import with_calendar

_DAYS_PER_YEAR = 365.25

# Number of a field's most recent months used to estimate its forecast intercept.
_LEVEL_MONTHS = 12


def fit_decline(rates_df: DataFrame, measure: str, min_points: int = 12) -> DataFrame:
    """Fit a log-linear least-squares regression to each field's positive daily totals.

    ``initial_rate`` is the fitted rate at ``first_date``, ``yearly_factor`` is the annual rate
    multiplier, and ``scatter_factor`` is the typical multiplicative residual.
    """
    grouped = rates_df.filter("field IS NOT NULL").groupBy("field", "prod_date")
    daily_totals_df = grouped.agg(F.sum(measure).alias("total")).filter("total > 0")
    x = unix_date("prod_date") / _DAYS_PER_YEAR
    y = log("total")
    slope = regr_slope(y, x)
    residual_variance = greatest(var_pop(y) - slope * covar_pop(y, x), lit(0.0))
    fits_df = daily_totals_df.groupBy("field").agg(
        F.count("*").alias("point_count"),
        F.min("prod_date").alias("first_date"),
        exp(avg(y) - slope * (avg(x) - F.min(x))).alias("initial_rate"),
        exp(slope).alias("yearly_factor"),
        exp(sqrt(residual_variance)).alias("scatter_factor"),
    )
    return fits_df.filter(col("point_count") >= min_points)


def monthly_rates(rates_df: DataFrame, measure: str) -> DataFrame:
    """Return each field's average daily ``rate`` for each producing month."""
    grouped = with_calendar(rates_df.filter("field IS NOT NULL")).groupBy(
        "field", "month_start"
    )
    rate = F.sum(measure).cast("double") / days_reported_in_month()
    return grouped.agg(rate.alias("rate")).filter("rate > 0")


def fit_trends(monthly_df: DataFrame) -> DataFrame:
    """Fit a log-linear trend to each field's ``monthly_rates`` that is robust to unit errors.

    The slope is the median slope between months half the history apart (Theil, 1950), and the
    intercept is the median intercept of the latest months. A field's history has at most one value
    per calendar month and is sorted first, so the fit is deterministic.
    """
    point = struct(_month_number("month_start").alias("x"), log("rate").alias("y"))
    history_df = monthly_df.groupBy("field").agg(
        sort_array(collect_list(point)).alias("points"),
        F.max("month_start").alias("last_month"),
        F.max("rate").alias("peak_rate"),
    )
    count = size("points")
    half = (count / 2).cast("int")
    slopes = zip_with(
        F.slice("points", lit(1), count - half),
        F.slice("points", half + 1, count - half),
        lambda early, late: try_divide(late.y - early.y, late.x - early.x),
    )
    slopes_df = history_df.withColumn("slope", coalesce(_median(slopes), lit(0.0)))
    recent_points = F.slice(reverse("points"), 1, _LEVEL_MONTHS)
    intercepts = transform(recent_points, lambda p: p.y - col("slope") * p.x)
    return slopes_df.withColumns(
        {"intercept": _median(intercepts), "month_count": count}
    ).drop("points")


def backtest_forecast(
    monthly_df: DataFrame, holdout_months: int = 12, min_months: int = 36
) -> DataFrame:
    """Return actual and forecast rates for each field's latest months, training on earlier ones."""
    field_window = Window.partitionBy("field")
    ranked_df = monthly_df.select(
        "*",
        row_number().over(field_window.orderBy(desc("month_start"))).alias("age"),
        F.count("*").over(field_window).alias("all_months"),
    ).filter(col("all_months") >= min_months)
    trends_df = fit_trends(ranked_df.filter(col("age") > holdout_months))
    holdout_df = ranked_df.filter(col("age") <= holdout_months).join(trends_df, "field")
    return holdout_df.select(
        "field", "month_start", col("rate").alias("actual_rate"), _forecast_rate()
    )


def forecast_ahead(
    monthly_df: DataFrame, horizon: int = 12, min_months: int = 24
) -> DataFrame:
    """Forecast each field's rate for the ``horizon`` months after its last producing month."""
    trends_df = fit_trends(monthly_df).filter(col("month_count") >= min_months)
    steps_df = trends_df.withColumn("step", explode(sequence(lit(1), lit(horizon))))
    future_df = steps_df.withColumn(
        "month_start", add_months("last_month", col("step"))
    )
    return future_df.select("field", "month_start", _forecast_rate())


def _forecast_rate() -> Column:
    """Return the trend's rate at ``month_start``, capped at the field's historical peak."""
    rate = exp(col("intercept") + col("slope") * _month_number("month_start"))
    return least(rate, col("peak_rate")).alias("forecast_rate")


def _month_number(date_column: str) -> Column:
    return year(date_column) * 12 + month(date_column)


def _median(values: Column) -> Column:
    sorted_values = sort_array(values)
    count = size(values)
    lower_idx = ((count - 1) / 2).cast("int")
    upper_idx = (count / 2).cast("int")
    return (get(sorted_values, lower_idx) + get(sorted_values, upper_idx)) / 2
