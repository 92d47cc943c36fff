"""Data quality checks, cross-layer reconciliations and violation details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barrelhouse.feeds import FEEDS, GAS, LOCATIONS, OIL, Feed
from barrelhouse.operators import audits, catalog, spelling, unify
from barrelhouse.operators.casting import profile_casts, find_unparseable_values
from barrelhouse.operators.checks import check_accepted_values
from barrelhouse.operators.joins import union_all
from barrelhouse.operators.reconciliation import reconcile_layers, reconcile_staging
from barrelhouse.plans.quality import (
    bronze_violations,
    check_bronze,
    compute_expected_marts,
)
from barrelhouse.sources.extract import open_tables


def quality_suite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts for all 52 checks on bronze, silver, the marts and the catalog.

    If any check fails, the suite fails and a warning is logged.
    """
    return check_bronze(*_read_check_inputs(spark, data_dir)).report


def quality_suite_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offending row or duplicate value for each quality suite failure."""
    return bronze_violations(*_read_check_inputs(spark, data_dir))


def staging_bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts, date ranges and null measure counts between raw and bronze."""
    source = open_tables(spark, data_dir)
    return union_all(
        reconcile_staging(source.raw(feed), source.bronze(feed), feed) for feed in FEEDS
    )


def layer_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the three marts' yearly totals and report the overcount from duplicate keys."""
    facts = open_tables(spark, data_dir).facts()
    return reconcile_layers(facts, compute_expected_marts(facts))


def type_conformance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed casts to the expected type for each raw column."""
    source = open_tables(spark, data_dir)
    return union_all(profile_casts(source.raw(feed), feed) for feed in FEEDS)


def unreadable_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each unparseable date and measure value, for follow-up with data providers."""
    source = open_tables(spark, data_dir)
    return union_all(find_unparseable_values(source.raw(feed), feed) for feed in FEEDS)


def accepted_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations other than onshore and offshore, and basins missing from the catalog."""
    source = open_tables(spark, data_dir)
    accepted_values = {"location": LOCATIONS, "basin": source.catalog()}
    facts = source.facts()
    return union_all(
        check_accepted_values(facts, column, values, by=["domain"])
        for column, values in accepted_values.items()
    )


def negative_measure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every negative measure in bronze with its business key and lineage."""
    measures = [*OIL.measures, *GAS.measures]
    return audits.find_negative_measures(open_tables(spark, data_dir).facts(), measures)


def missing_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every null ``field`` and ``operator`` in bronze with its business key and lineage."""
    return audits.find_missing_labels(open_tables(spark, data_dir).facts())


def unified_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in the unified table, with row counts per feed."""
    return unify.find_duplicate_keys(open_tables(spark, data_dir).facts())


def smallest_positive_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's 20 smallest positive values to verify that casts preserve precision."""
    source = open_tables(spark, data_dir)
    return union_all(
        audits.find_smallest_positive(source.bronze(feed), feed.main_measure).select(
            lit(feed.domain).alias("domain"), "*"
        )
        for feed in FEEDS
    )


def historic_rows_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return oil rows dated before 1975 to verify that ingestion retains historical data."""
    oil_df = open_tables(spark, data_dir).bronze(OIL)
    return audits.filter_historical_rows(oil_df).select(
        *OIL.columns, "source_file", "run_id"
    )


def audit_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 50 negative and 10 historical oil rows for manual review."""
    oil_df = open_tables(spark, data_dir).bronze(OIL).select(*OIL.columns)
    samples = {
        "negative": audits.sample_rows(audits.negative_rows(oil_df, OIL.measures), 50),
        "historic": audits.sample_rows(audits.filter_historical_rows(oil_df), 10),
    }
    return union_all(
        df.select(lit(name).alias("audit"), "*") for name, df in samples.items()
    )


def rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely unit errors: rates more than 100 times their field's yearly median."""
    return audits.find_rate_outliers(open_tables(spark, data_dir).facts())


def catalog_repeated_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields with duplicate catalog entries, whether identical or conflicting."""
    return catalog.find_duplicate_fields(open_tables(spark, data_dir).catalog())


def facts_out_of_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bronze production for fields missing from the catalog."""
    source = open_tables(spark, data_dir)
    return catalog.summarize_uncataloged_production(source.facts(), source.catalog())


def catalog_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each uncataloged field against the catalog to find likely misspellings."""
    source = open_tables(spark, data_dir)
    return spelling.find_fuzzy_matches(source.facts(), source.catalog())


def label_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group field and operator spelling variants under the most frequent label."""
    return spelling.build_alias_groups(open_tables(spark, data_dir).facts())


def _read_check_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[dict[Feed, DataFrame], DataFrame]:
    source = open_tables(spark, data_dir)
    return {feed: source.bronze(feed) for feed in FEEDS}, source.catalog()
