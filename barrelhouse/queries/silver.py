"""Silver table builds and optional bronze-to-silver cleaning rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from barrelhouse.feeds import FEEDS, GAS, KEY, OIL, Feed
from barrelhouse.operators import catalog, cleaning
from barrelhouse.operators.casting import get_valid_rows
from barrelhouse.operators.joins import union_all
from barrelhouse.operators.manifest import with_file_modified_at
from barrelhouse.operators.revisions import get_latest_rows
from barrelhouse.operators.unify import to_silver
from barrelhouse.plans.incremental import merge_corrections
from barrelhouse.plans.layers import (
    DIMENSIONS,
    build_dimensions,
    build_silver,
    build_silver_feed,
)
from barrelhouse.queries.workspace import (
    RUN,
    create_empty_lake,
    create_lake_from_extract,
)
from barrelhouse.runs import Run
from barrelhouse.sources.extract import open_tables


def silver_oil_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild silver oil from bronze, filling null measures with 0, and return it."""
    return _rebuild_silver_feed(spark, data_dir, OIL)


def silver_gas_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild silver gas from bronze, filling null measures with 0, and return it."""
    return _rebuild_silver_feed(spark, data_dir, GAS)


def silver_unified_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both silver feeds, join them into the unified table, and return it."""
    lake = create_lake_from_extract(spark, data_dir)
    build_silver(lake)
    return lake.unified().read()


def silver_upsert_corrections(
    spark: SparkSession, data_dir: str, run: Run = RUN
) -> DataFrame:
    """Upsert incoming gas rows into a table seeded from bronze, and return each key's outcome."""
    source = open_tables(spark, data_dir)
    lake = create_empty_lake(spark)
    merge_corrections(lake, GAS, source.bronze(GAS), Run(f"before-{run.id}", run.at))
    incoming_df = with_file_modified_at(source.raw(GAS), source.inventory(), GAS)
    inventoried_df = incoming_df.filter("file_modified_at IS NOT NULL")
    merge_corrections(lake, GAS, get_valid_rows(inventoried_df, GAS), run)

    outcome = when(col("changed_by") == run.id, col("last_change")).otherwise("kept")
    merged_df = lake.corrected(GAS).read()
    return merged_df.select(*GAS.columns, "file_modified_at", outcome.alias("outcome"))


def partitioned_range_read(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2019, 7, 1),
    last: date = date(2020, 6, 30),
) -> DataFrame:
    """Write date-partitioned oil bronze, then aggregate a date range using partition pruning."""
    lake = create_empty_lake(spark)
    bronze_table = lake.bronze(OIL)
    bronze_table.replace(open_tables(spark, data_dir).bronze(OIL))
    by_producer = lake.read_dates(bronze_table, first, last).groupBy(
        "field", "operator"
    )
    return by_producer.agg(
        count("*").alias("row_count"),
        F.sum("oil").alias("oil_sum"),
        F.min("prod_date").alias("first_date"),
        F.max("prod_date").alias("last_date"),
    )


def dimension_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each feed's operator and basin dimensions, and return the union of all four."""
    lake = create_lake_from_extract(spark, data_dir)
    build_dimensions(lake)

    def read_dimension(feed: Feed, column: str) -> DataFrame:
        id_columns = [lit(feed.domain).alias("domain"), lit(column).alias("dimension")]
        return lake.dimension(feed, column).read().select(*id_columns, "*")

    return union_all(
        read_dimension(feed, column) for feed in FEEDS for column in DIMENSIONS
    )


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw gas rows with at least one non-blank data column."""
    return cleaning.drop_blank_rows(open_tables(spark, data_dir).raw(GAS), GAS.columns)


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oil rows with normalized field and operator names."""
    return cleaning.normalize_labels(
        open_tables(spark, data_dir).bronze(OIL).select(*OIL.columns)
    )


def deduplicate_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest oil row per business key, with the key's row count in ``versions``."""
    return get_latest_rows(
        open_tables(spark, data_dir).bronze(OIL), count_as="versions"
    )


def drop_recent_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all-zero oil rows from 1975 onward, retaining earlier rows and tiny nonzero values."""
    oil_df = to_silver(open_tables(spark, data_dir).bronze(OIL), OIL)
    return cleaning.drop_recent_zeros(oil_df, OIL.measures)


def facts_in_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oil rows whose field is in the catalog."""
    source = open_tables(spark, data_dir)
    return catalog.in_catalog(source.bronze(OIL).select(*OIL.columns), source.catalog())


def enrich_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gas rows with missing basins and locations filled in from the catalog."""
    source = open_tables(spark, data_dir)
    return catalog.enrich_from_catalog(
        source.bronze(GAS).select(*GAS.columns), source.catalog()
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both feeds' rows with a SHA-256 surrogate key derived only from the business key."""
    facts = open_tables(spark, data_dir).facts()
    return cleaning.surrogate_key(facts.select("domain", *KEY, "amount"))


def _rebuild_silver_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = create_lake_from_extract(spark, data_dir)
    build_silver_feed(lake, feed)
    return lake.silver(feed).read()
