"""Tests for field history reports, using examples small enough to verify by hand."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import month

from barrelhouse import OIL
from barrelhouse.functions.dates import days_reported_in_month, days_reported_in_year
from barrelhouse.operators.audits import find_rate_outliers
from barrelhouse.operators.decline import backtest_forecast, fit_decline, monthly_rates
from barrelhouse.operators.revisions import find_late_arrivals, find_restatements
from barrelhouse.operators.trends import (
    cumulative_volume,
    operator_periods,
    reporting_gaps,
)
from barrelhouse.operators.unify import union_feeds
from tests.support import NOON, bronze, make_bronze_row, collect_tuples


@pytest.fixture
def oil(spark):
    return lambda *rows: union_feeds({OIL: bronze(spark, OIL, *rows)})


def make_lineage(hours: int) -> dict:
    """Build the lineage columns for a load that ran ``hours`` after ``NOON``."""
    timestamp = NOON + timedelta(hours=hours)
    return {
        "file_modified_at": timestamp,
        "ingested_at": timestamp,
        "run_id": f"at {hours}",
    }


def test_days_reported_counts_distinct_days_in_leap_year(spark):
    days_df = spark.range(2 * 366).selectExpr(
        "DATE '2020-01-01' + int(id div 2) AS prod_date"
    )
    assert collect_tuples(days_df.agg(days_reported_in_year())) == [(366,)]
    days_by_month = dict(
        collect_tuples(
            days_df.groupBy(month("prod_date")).agg(days_reported_in_month())
        )
    )
    assert (days_by_month[1], days_by_month[2], days_by_month[4]) == (31, 29, 30)


def test_decline_fit_requires_twelve_positive_points(oil):
    halving_rates = [
        (f"{1960 + 4 * step}-01-01", 2 ** (11 - step)) for step in range(12)
    ]
    sufficient_rows = [make_bronze_row(day, oil=rate) for day, rate in halving_rates]
    insufficient_rows = [
        make_bronze_row(day, field="F2", oil=rate - 1) for day, rate in halving_rates
    ]
    ((field, num_points, first_date, *fit_stats),) = collect_tuples(
        fit_decline(oil(*sufficient_rows, *insufficient_rows), "oil")
    )
    assert (field, num_points, first_date) == ("F1", 12, date(1960, 1, 1))
    assert fit_stats == pytest.approx([2048, 0.5**0.25, 1])


def test_backtest_requires_thirty_six_months(oil):
    rows = [
        make_bronze_row(f"{1980 + year}-01-01", field=f"{count} months", oil=1)
        for count in (35, 36)
        for year in range(count)
    ]
    backtest_df = backtest_forecast(monthly_rates(oil(*rows), "oil"))
    assert collect_tuples(backtest_df.groupBy("field").count()) == [("36 months", 12)]


def test_outlier_requires_five_rows_and_rate_above_100x_median(oil):
    rates_by_field = {"F1": [1, 1, 1, 100, "100.000000001"], "F2": [0, 1, 1, 1, 999]}
    rows = [
        make_bronze_row(field=field, oil=rate)
        for field, rates in rates_by_field.items()
        for rate in rates
    ]
    outliers_df = find_rate_outliers(oil(*rows)).select(
        "field", "amount", "median_amount"
    )
    assert collect_tuples(outliers_df) == [("F1", Decimal("100.000000001"), 1)]


def test_cumulative_volume_uses_days_in_month(oil):
    rows = [
        make_bronze_row("2020-02-01", oil=1),
        make_bronze_row("2020-02-02", oil=2),
        make_bronze_row("2021-02-01", oil="-1e-9"),
    ]
    assert sorted(
        row[1:] for row in collect_tuples(cumulative_volume(oil(*rows), "oil"))
    ) == [
        (date(2020, 2, 1), Decimal("1.5"), Decimal("43.5"), Decimal("43.5")),
        (
            date(2021, 2, 1),
            Decimal("-1e-9"),
            Decimal("-28e-9"),
            Decimal("43.499999972"),
        ),
    ]


def test_reporting_gaps_finds_missing_months_between_reports(oil):
    rows = [
        make_bronze_row(day, oil=0)
        for day in ("1969-10-31", "1969-11-01", "1970-03-31")
    ]
    expected_gap = ("oil", "F1", date(1969, 12, 1), date(1970, 2, 1), 3)
    assert collect_tuples(reporting_gaps(oil(*rows))) == [expected_gap]


def test_returning_operator_starts_new_period(oil):
    names = ["Águila", "AGUILA ", "B", None, "aguila"]
    rows = [
        make_bronze_row(f"{2000 + year}-01-01", operator=name, oil=1)
        for year, name in enumerate(names)
    ]
    assert sorted(row[1:] for row in collect_tuples(operator_periods(oil(*rows)))) == [
        (date(2000, 1, 1), date(2002, 1, 1), "AGUILA", 2),
        (date(2002, 1, 1), date(2004, 1, 1), "B", 1),
        (date(2004, 1, 1), None, "AGUILA", 1),
    ]


def test_restatements_compare_with_previous_version_across_days(oil):
    rates_by_hour = {0: 9, 1: 5, 2: 5, 100: 5, 200: 7}
    rows = [
        make_bronze_row(oil=rate, basin=None, **make_lineage(hours))
        for hours, rate in rates_by_hour.items()
    ]
    restatements_df = find_restatements(oil(*rows), "oil").select(
        "previous_oil", "oil", "oil_change"
    )
    assert sorted(collect_tuples(restatements_df)) == [(5, 7, 2), (9, 5, -4)]


def test_late_arrivals_are_relative_to_earlier_loads_only(oil):
    loads = {
        0: ["2020-01-01", "2020-01-10"],
        48: ["2020-01-03", "2020-01-10", "2020-02-01"],
    }
    rows = [
        make_bronze_row(day, oil=1, **make_lineage(hours))
        for hours, days in loads.items()
        for day in days
    ]
    assert sorted(collect_tuples(find_late_arrivals(oil(*rows)))) == [
        ("oil", "at 0", 2, 0, None),
        ("oil", "at 48", 3, 1, 7),
    ]
