"""Gold summary marts and their rollup, point-in-time and lineage reports."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barrelhouse.feeds import GAS, OIL
from barrelhouse.operators import marts
from barrelhouse.operators.lineage import annual_lineage, annual_sources
from barrelhouse.operators.unify import aggregate_by_key, silver_unified
from barrelhouse.plans.incremental import refresh_monthly_mart, read_refreshed_mart
from barrelhouse.plans.layers import build_curated_unified, build_mart, landing_to_marts
from barrelhouse.queries.workspace import (
    RUN,
    create_empty_lake,
    create_lake_from_extract,
)
from barrelhouse.runs import Run
from barrelhouse.sources.extract import open_tables


def landing_to_marts_run(
    spark: SparkSession, data_dir: str, run: Run = RUN
) -> DataFrame:
    """Load pending files for both feeds, rebuild silver and gold, and return the monthly mart."""
    lake = create_lake_from_extract(spark, data_dir)
    landing_to_marts(lake, open_tables(spark, data_dir).landing(), run)
    return lake.mart("monthly").read()


def gold_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily mart: national oil, gas and condensate totals by production date."""
    return _rebuild_mart(spark, data_dir, "daily")


def gold_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the monthly mart: totals and daily averages by month, basin, location and operator."""
    return _rebuild_mart(spark, data_dir, "monthly")


def gold_annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the annual mart: totals by year, basin, location and operator."""
    return _rebuild_mart(spark, data_dir, "annual")


def curated_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly mart for catalog fields only, using normalized names and latest records."""
    lake = create_lake_from_extract(spark, data_dir)
    build_curated_unified(lake, open_tables(spark, data_dir).catalog())
    build_mart(lake, "monthly", curated=True)
    return lake.mart("monthly", curated=True).read()


def incremental_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2025, 1, 9, tzinfo=UTC),
) -> DataFrame:
    """Build the monthly mart as of ``since``, refresh it with later rows, and return it."""
    lake = create_lake_from_extract(spark, data_dir)
    mart = lake.mart("monthly")
    initial_facts = lake.facts().filter(col("ingested_at") < lit(since))
    mart.replace(marts.monthly_summary(aggregate_by_key(initial_facts)))
    refresh_monthly_mart(lake, since)
    return read_refreshed_mart(lake, since)


def production_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual mart with subtotals by location, basin and year, and a grand total."""
    return marts.rollup_annual_mart(
        marts.annual_summary(aggregate_by_key(open_tables(spark, data_dir).facts()))
    )


def annual_summary_as_of(
    spark: SparkSession,
    data_dir: str,
    then: datetime = datetime(2024, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Compare annual totals as of ``then`` with the current totals."""
    return marts.compare_annual_as_of(open_tables(spark, data_dir).facts(), then)


def annual_summary_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the source files and runs that contributed to each annual mart row."""
    return annual_lineage(open_tables(spark, data_dir).facts())


def annual_summary_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual mart lineage in long format: one row per mart row, source file and run."""
    return annual_sources(open_tables(spark, data_dir).facts())


def _rebuild_mart(spark: SparkSession, data_dir: str, period: str) -> DataFrame:
    source = open_tables(spark, data_dir)
    lake = create_empty_lake(spark)
    lake.unified().replace(silver_unified(source.bronze(OIL), source.bronze(GAS)))
    build_mart(lake, period)
    return lake.mart(period).read()
