"""Silver and gold rebuilds, and the end-to-end pipeline from landing to marts."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from barrelhouse import schemas
from barrelhouse.feeds import CATALOG_PATTERN, FEEDS, GAS, OIL, Feed
from barrelhouse.operators.catalog import extract_dimension
from barrelhouse.operators.curation import curated_unified
from barrelhouse.operators.joins import REQUIRE_ALL_CLUSTER_KEYS_CONF
from barrelhouse.operators.marts import SUMMARIES
from barrelhouse.operators.unify import to_silver, silver_unified
from barrelhouse.plans.ingest import FeedLoad, LoadOptions
from barrelhouse.runs import Run
from barrelhouse.session import run_concurrently, configured
from barrelhouse.sources.csv_files import Aliases, scan_csv_raw
from barrelhouse.sources.lake import Lake
from barrelhouse.sources.landing import FolderLanding, Landing
from barrelhouse.sources.tables import Partitions, Table

logger = logging.getLogger(__name__)

DIMENSIONS = ("operator", "basin")


def landing_to_marts(
    lake: Lake,
    landing: Landing,
    run: Run,
    feeds: Sequence[Feed] = FEEDS,
    options: LoadOptions = LoadOptions(),
) -> None:
    """Load the feeds' pending files, then rebuild every silver table and mart.

    Independent steps run concurrently. If a step fails, its downstream steps are skipped and
    their tables are left unchanged.
    """
    loads = {feed.domain: FeedLoad(lake, landing, feed, run, options) for feed in feeds}

    def load_and_clean(feed: Feed) -> None:
        if feed.domain in loads:
            loads[feed.domain].execute()
        build_silver_feed(lake, feed)

    run_concurrently(lake.spark, [partial(load_and_clean, feed) for feed in FEEDS])
    build_unified(lake)
    build_marts(lake)


def folder_to_marts(lake: Lake, folder: str, run: Run, aliases: Aliases = None) -> None:
    """Run ``landing_to_marts`` on a folder of CSV files, and load the field catalog from it."""
    steps = [
        partial(
            landing_to_marts, lake, FolderLanding(lake.spark, folder, aliases), run
        ),
        partial(load_catalog, lake, [folder], aliases, CATALOG_PATTERN),
    ]
    run_concurrently(lake.spark, steps)


def build_silver_feed(lake: Lake, feed: Feed, partitions: Partitions = None) -> None:
    """Rebuild a feed's silver table, or the given partitions, from its bronze table.

    The two tables share a layout, so a shuffle is needed only if bronze is attached or fragmented.
    """
    logger.info("Rebuilding silver %s", feed.domain)
    bronze = lake.bronze(feed)
    silver = lake.silver(feed, gathered=bronze.is_gathered(partitions))
    _replace(silver, to_silver(bronze.read(partitions), feed), partitions)


def build_unified(lake: Lake) -> None:
    """Rebuild the unified table from the stored silver tables of both feeds."""
    logger.info("Rebuilding the unified table")
    write_unified(
        lake, silver_unified(lake.silver(OIL).read(), lake.silver(GAS).read())
    )


def write_unified(
    lake: Lake, unified: DataFrame, partitions: Partitions = None
) -> None:
    """Overwrite the unified table or given partitions, letting the join partition on a key subset."""
    with configured(lake.spark, REQUIRE_ALL_CLUSTER_KEYS_CONF, "false"):
        _replace(lake.unified(), unified, partitions)


def build_silver(lake: Lake) -> None:
    """Rebuild the silver tables of both feeds, then the unified table."""
    run_concurrently(
        lake.spark, [partial(build_silver_feed, lake, feed) for feed in FEEDS]
    )
    build_unified(lake)


def build_mart(lake: Lake, period: str, curated: bool = False) -> None:
    """Rebuild the ``daily``, ``monthly`` or ``annual`` mart from the stored unified table."""
    logger.info("Rebuilding the %s mart", period)
    lake.mart(period, curated).replace(SUMMARIES[period](lake.unified(curated).read()))


def build_marts(lake: Lake, curated: bool = False) -> None:
    """Rebuild all three marts."""
    run_concurrently(
        lake.spark, [partial(build_mart, lake, period, curated) for period in SUMMARIES]
    )


def build_curated_unified(lake: Lake, catalog: DataFrame) -> None:
    """Rebuild the curated unified table from all bronze data."""
    logger.info("Rebuilding the curated unified table")
    unified = curated_unified(lake.bronze(OIL).read(), lake.bronze(GAS).read(), catalog)
    lake.unified(curated=True).replace(unified)


def build_dimensions(lake: Lake) -> None:
    """Rebuild each feed's operator and basin dimension tables."""

    def build_dimension(feed: Feed, column: str) -> None:
        lake.dimension(feed, column).replace(
            extract_dimension(lake.bronze(feed).read(), column)
        )

    steps = [
        partial(build_dimension, feed, column)
        for feed in FEEDS
        for column in DIMENSIONS
    ]
    run_concurrently(lake.spark, steps)


def load_catalog(
    lake: Lake, paths: Sequence[str], aliases: Aliases = None, pattern: str = "%.csv"
) -> None:
    """Overwrite the field catalog with raw records from CSV files."""
    columns = schemas.CATALOG_SCHEMA.names
    records = scan_csv_raw(lake.spark, paths, columns, aliases, pattern)
    lake.catalog().replace(records.select(columns))


def _replace(table: Table, df: DataFrame, partitions: Partitions) -> None:
    if partitions is None:
        table.replace(df)
    else:
        table.update(lambda _: df, partitions)
