"""Incremental rebuild of silver and gold. Cost scales with bronze changes, not table size."""

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from barrelhouse.feeds import FEEDS, GAS, OIL, Feed
from barrelhouse.operators.marts import SUMMARIES
from barrelhouse.operators.unify import silver_unified
from barrelhouse.plans.layers import (
    build_marts,
    build_silver,
    build_silver_feed,
    write_unified,
)
from barrelhouse.session import run_concurrently
from barrelhouse.sources.lake import Lake
from barrelhouse.sources.layout import MIXED, NULL_PARTITION

logger = logging.getLogger(__name__)


def rebuild_changed(lake: Lake) -> None:
    """Rebuild only the partitions that changed in bronze, with the same result as a full rebuild.

    Rows are joined within a date and aggregated within a year, so nothing else is affected.
    Progress is recorded last, so the next run recovers from an interrupted one. Falls back to a
    full rebuild on the first run and whenever dates cannot be inferred from partition directories,
    as with attached history that has not been compacted.
    """
    versions = {
        feed.domain: lit(lake.bronze(feed).version()).cast("long") for feed in FEEDS
    }
    changed = _get_changed_partitions(lake)
    if changed is None:
        build_silver(lake)
        build_marts(lake)
    elif any(changed.values()):
        _rebuild_partitions(lake, changed)
    lake.build_progress().replace(lake.spark.range(1).withColumns(versions).drop("id"))


def _get_changed_partitions(lake: Lake) -> dict[Feed, set[str]] | None:
    """Return each feed's partitions that changed since the last rebuild, or None if unknown."""
    last_build = lake.build_progress().read().first()
    fact_tables = [*map(lake.bronze, FEEDS), *map(lake.silver, FEEDS), lake.unified()]
    if last_build is None or any(MIXED in table.partitions() for table in fact_tables):
        return None
    changed = {
        feed: lake.bronze(feed).changed_since(last_build[feed.domain]) for feed in FEEDS
    }
    has_undated = any(
        partitions & {MIXED, NULL_PARTITION} for partitions in changed.values()
    )
    return None if has_undated else changed


def _rebuild_partitions(lake: Lake, changed: dict[Feed, set[str]]) -> None:
    partitions = changed[OIL] | changed[GAS]
    years = set(map(lake.partitioning.year_of, partitions))
    logger.info("Rebuilding %d partitions in %d years", len(partitions), len(years))

    silver_steps = [
        partial(build_silver_feed, lake, feed, parts)
        for feed, parts in changed.items()
        if parts
    ]
    run_concurrently(lake.spark, silver_steps)
    unified = silver_unified(
        lake.silver(OIL).read(partitions), lake.silver(GAS).read(partitions)
    )
    write_unified(lake, unified, partitions)
    run_concurrently(
        lake.spark,
        [partial(_rebuild_years, lake, period, years) for period in SUMMARIES],
    )


def _rebuild_years(lake: Lake, period: str, years: Collection[int]) -> None:
    source_partitions = lake.partitioning.of_periods(
        (date(y, 1, 1), date(y, 12, 31)) for y in years
    )
    recomputed = SUMMARIES[period](lake.unified().read(source_partitions))
    row_year = F.year("prod_date") if period == "daily" else col("year")
    is_unaffected = row_year.isNull() | ~row_year.isin(list(years))
    lake.mart(period).update(
        lambda existing: existing.filter(is_unaffected).unionByName(
            recomputed, allowMissingColumns=True
        ),
        partitions=[str(year) for year in years],
    )
