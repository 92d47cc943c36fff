"""Production and data delivery reports. Rates use only the latest record per business key."""

from pyspark.sql import DataFrame, SparkSession

from barrelhouse.feeds import GAS, OIL
from barrelhouse.operators import decline, revisions, trends, unify
from barrelhouse.operators.profiling import distinct_counts
from barrelhouse.operators.quantiles import approximate_percentiles
from barrelhouse.sources.extract import open_tables


def top_fields_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten fields by average daily oil rate for each year and basin."""
    return trends.top_fields(_read_latest_oil_rates(spark, data_dir), "oil")


def operator_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's annual oil total, national share and year-over-year growth."""
    return trends.year_over_year(_read_latest_oil_rates(spark, data_dir), "oil")


def field_cumulative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's monthly and cumulative oil volume, in thousands of barrels."""
    return trends.cumulative_volume(_read_latest_oil_rates(spark, data_dir), "oil")


def field_gas_liquids_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's annual gas-to-liquids ratio and nitrogen share for keys in both feeds."""
    source = open_tables(spark, data_dir)
    return trends.gas_liquids_ratio(source.bronze(OIL), source.bronze(GAS))


def field_decline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential decline curve to each field's oil production history."""
    return decline.fit_decline(_read_latest_oil_rates(spark, data_dir), "oil")


def field_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each field's oil rate forecast, holding out its latest twelve monthly rates."""
    return decline.backtest_forecast(
        decline.monthly_rates(_read_latest_oil_rates(spark, data_dir), "oil")
    )


def field_rate_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next twelve monthly oil rates for each field with enough history."""
    return decline.forecast_ahead(
        decline.monthly_rates(_read_latest_oil_rates(spark, data_dir), "oil")
    )


def field_operator_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's operator history as validity periods."""
    return trends.operator_periods(open_tables(spark, data_dir).facts())


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of months with no reports for each field and feed."""
    return trends.reporting_gaps(open_tables(spark, data_dir).facts())


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched business keys between oil and gas, by year and operator."""
    return unify.feed_coverage(open_tables(spark, data_dir).facts())


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change that a later delivery made to a previously loaded oil value."""
    return revisions.find_restatements(open_tables(spark, data_dir).bronze(OIL), "oil")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving rows per run: those dated before their field's latest loaded date."""
    return revisions.find_late_arrivals(open_tables(spark, data_dir).facts())


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of fields, operators and business keys, by year and overall."""
    return distinct_counts(open_tables(spark, data_dir).facts())


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the positive rates for each feed and basin."""
    positive_rates = open_tables(spark, data_dir).facts().filter("amount > 0")
    return approximate_percentiles(
        positive_rates, ["domain", "basin"], "amount", [1, 10, 50, 90, 99]
    )


def _read_latest_oil_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.get_latest_rates(open_tables(spark, data_dir).bronze(OIL), OIL)
