"""Tests that approximate, sampling and forecast queries stay within their stated bounds."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from statistics import median

import pytest

from barrelhouse import OIL, schemas
from barrelhouse.operators.decline import backtest_forecast, forecast_ahead
from barrelhouse.operators.quantiles import lower_median
from barrelhouse.queries import analytics, analytics_sql, quality, quality_sql
from tests.support import (
    NOON,
    assert_matches_sql,
    row_multiset,
    make_bronze_row,
    make_df,
    run_sql,
    collect_tuples,
    write_parquet,
)


@pytest.fixture(params=["sf0.001", "sf0.1", "odd"])
def any_extract(request, data_root, odd_extract):
    return odd_extract if request.param == "odd" else str(data_root / request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, any_extract):
    exact = {
        row[0]: row[1:]
        for row in collect_tuples(run_sql(analytics_sql.DISTINCT_COUNTS, any_extract))
    }
    estimated = collect_tuples(analytics.approx_distinct_counts(spark, any_extract))
    assert sorted((row[0] for row in estimated), key=str) == sorted(exact, key=str)
    for year, row_count, *estimates in estimated:
        assert row_count == exact[year][0]
        assert estimates == pytest.approx(list(exact[year][1:]), rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, any_extract):
    groups = defaultdict(list)
    for domain, basin, amount in collect_tuples(
        run_sql(analytics_sql.POSITIVE_RATES, any_extract)
    ):
        groups[domain, basin].append(amount)

    estimated = collect_tuples(
        analytics.approx_rate_quantiles(spark, any_extract).orderBy("percentile")
    )
    quantiles = defaultdict(list)
    for domain, basin, percentile, count, amount in estimated:
        values = groups[domain, basin]
        assert count == len(values)
        rank = count * percentile / 100
        tolerance = 0.005 * count + 1
        assert (
            amount
            in values[
                max(math.ceil(rank - tolerance) - 1, 0) : math.floor(rank + tolerance)
            ]
        )
        quantiles[domain, basin].append(amount)
    assert quantiles.keys() == groups.keys()
    assert all(
        len(amounts) == 5 and amounts == sorted(amounts)
        for amounts in quantiles.values()
    )


def test_lower_median_is_exact_despite_sketch_error(spark):
    rng = random.Random(3)
    groups = {
        None: [rng.randrange(10**15) for _ in range(150_001)],
        "ties": [rng.randrange(3) for _ in range(60_000)],
        "closer than doubles": [10**28 + rng.randrange(1000) for _ in range(1000)],
        **{
            f"{size} rows": [rng.randrange(9) for _ in range(size)]
            for size in range(1, 9)
        },
    }
    groups = {
        name: [Decimal(f"{value}e-9") for value in values]
        for name, values in groups.items()
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = make_df(spark, rows, "name string, amount decimal(38,9)").repartition(7)
    assert row_multiset(lower_median(df, ["name"], "amount")) == {
        (name, sorted(values)[(len(values) - 1) // 2]): 1
        for name, values in groups.items()
    }


def test_audit_samples_are_drawn_from_candidates(spark, any_extract):
    candidates = row_multiset(run_sql(quality_sql.AUDIT_CANDIDATES, any_extract))
    sampled = row_multiset(quality.audit_sample_rows(spark, any_extract))
    assert sampled <= candidates
    candidate_counts = Counter(audit for audit, *_ in candidates.elements())
    sample_sizes = Counter(audit for audit, *_ in sampled.elements())
    assert sample_sizes == candidate_counts & Counter(negative=50, historic=10)


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1", "built"])
def data_dir(request, data_root, tmp_path):
    """Return the path to a sample dataset or to noisy synthetic production histories.

    The synthetic data includes non-positive rates, unit errors, duplicates, stale versions
    and missing field names.
    """
    if request.param != "built":
        return str(data_root / request.param)
    rng, rows = random.Random(8), []
    for field in ("A", "a", "", None):
        for month_index in range(70):
            day = f"{1968 + month_index // 12}-{month_index % 12 + 1:02}-01"
            factor = (
                rng.choice([0, -1, 1000])
                if rng.random() < 0.2
                else rng.uniform(0.95, 1.05)
            )
            row = make_bronze_row(
                day, field=field, basin=None, oil=f"{0.98**month_index * factor:.9f}"
            )
            rows += [
                row,
                row,
                row | {"oil": 77, "file_modified_at": NOON.replace(year=2024)},
            ]
    write_parquet(tmp_path / "oil_bronze.parquet", rows, schemas.bronze(OIL))
    return str(tmp_path)


def test_forecasts_outperform_last_rate_baseline(spark, data_dir):
    forecast_df = analytics.field_rate_forecast(spark, data_dir)
    assert_matches_sql(
        forecast_df.drop("forecast_rate"), analytics_sql.HELD_OUT_RATES, data_dir
    )

    def median_relative_error(table):
        return median(
            abs(forecast - actual) / actual
            for _, _, actual, forecast in collect_tuples(table)
        )

    assert all(0 <= row[-1] < math.inf for row in collect_tuples(forecast_df))
    baseline = run_sql(analytics_sql.LAST_RATE_FORECAST, data_dir)
    assert median_relative_error(forecast_df) <= 0.9 * median_relative_error(baseline)


def monthly(spark, **rates_by_field):
    rows = [
        (field, date(2000 + month_index // 12, month_index % 12 + 1, 1), rate)
        for field, rates in rates_by_field.items()
        for month_index, rate in rates.items()
    ]
    return make_df(spark, rows, "field string, month_start date, rate double")


def test_forecast_is_independent_of_holdout_rates_and_row_order(spark):
    rng = random.Random(4)
    history = {
        month_index: 0.98**month_index * rng.uniform(0.9, 1.1)
        for month_index in range(48)
    }
    perturbed = history | dict.fromkeys(range(36, 48), 1e6)
    original_df = backtest_forecast(
        monthly(spark, a=history, b=history, short={0: 1.0})
    )
    perturbed_df = backtest_forecast(
        monthly(spark, b=perturbed, a=perturbed).repartition(5)
    )
    assert original_df.count() == 24
    assert row_multiset(original_df.drop("actual_rate")) == row_multiset(
        perturbed_df.drop("actual_rate")
    )


def test_forecast_ignores_unit_errors_and_gaps_and_is_capped_at_peak(spark):
    declining = {
        month_index: 100 * 0.99**month_index
        for month_index in range(40)
        if month_index % 7
    }
    declining[38] *= 1000
    rising = {month_index: 2.0**month_index for month_index in range(30)}
    monthly_df = monthly(spark, declining=declining, rising=rising, single={5: 3.0})
    outlook_df = forecast_ahead(monthly_df, horizon=1, min_months=1)
    assert sorted(collect_tuples(outlook_df)) == [
        ("declining", date(2003, 5, 1), pytest.approx(100 * 0.99**40)),
        ("rising", date(2002, 7, 1), 2.0**29),
        ("single", date(2000, 7, 1), pytest.approx(3.0)),
    ]


def test_outlook_covers_twelve_months_for_fields_with_enough_history(spark, data_dir):
    outlook_df = analytics.field_rate_outlook(spark, data_dir)
    assert_matches_sql(
        outlook_df.drop("forecast_rate"), analytics_sql.OUTLOOK_MONTHS, data_dir
    )
    assert all(0 < row[-1] < math.inf for row in collect_tuples(outlook_df))
