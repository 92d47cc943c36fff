"""Idempotent maintenance jobs for the manifest and bronze tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barrelhouse.feeds import FEEDS, Feed
from barrelhouse.operators.joins import lookup_join
from barrelhouse.operators.manifest import (
    FILE_KEY,
    LEASE_MINUTES,
    commit_manifest,
    lease_expired,
    mark_files_for_replay,
    get_rows_for_claims,
)
from barrelhouse.operators.revisions import find_superseded_loads
from barrelhouse.operators.unify import union_feeds
from barrelhouse.plans.ingest import load_write_id
from barrelhouse.session import materialize
from barrelhouse.sources.lake import Lake
from barrelhouse.sources.layout import MIXED


def replay_dates(
    lake: Lake, inventory: DataFrame, start_date: date, end_date: date
) -> None:
    """Mark files still in the inventory that had rows in the date range for reload by the next run."""
    facts = union_feeds(
        {
            feed: lake.read_dates(lake.bronze(feed), start_date, end_date)
            for feed in FEEDS
        }
    )
    files = inventory.join(
        facts.select(*FILE_KEY).distinct(), list(FILE_KEY), "left_semi"
    )
    lake.manifest().update(lambda manifest: mark_files_for_replay(manifest, files))


def commit_expired_claims(
    lake: Lake, now: datetime, lease_minutes: int = LEASE_MINUTES
) -> None:
    """Commit expired claims using the rows their runs already wrote, to avoid duplicate loads."""
    is_known_domain = col("domain").isin([feed.domain for feed in FEEDS])
    is_expired = is_known_domain & lease_expired(now, lease_minutes)

    def commit_claims(manifest: DataFrame) -> DataFrame:
        claims = manifest.filter(is_expired)
        # Collects one row per interrupted run and feed, however many files it claimed.
        expired_runs = claims.select("domain", "run_id").distinct().collect()

        def read_written_rows(feed: Feed) -> DataFrame:
            write_ids = (
                load_write_id(feed, run.run_id)
                for run in expired_runs
                if run.domain == feed.domain
            )
            return lake.bronze(feed).read_since(*write_ids)

        facts = union_feeds({feed: read_written_rows(feed) for feed in FEEDS})
        return commit_manifest(
            manifest, get_rows_for_claims(facts, claims), is_expired, now
        )

    lake.manifest().update(commit_claims)


def purge_superseded(lake: Lake, feed: Feed, year: int | None = None) -> None:
    """Delete bronze rows from all but the latest load of each file, optionally for one year only.

    Attached history is compacted into the table's layout, even if none of its rows are deleted.
    """
    bronze = lake.bronze(feed)
    superseded = find_superseded_loads(bronze.read())
    if year is not None:
        year_rows = lake.read_dates(bronze, date(year, 1, 1), date(year, 12, 31))
        dates_by_load = year_rows.select(*superseded.columns, "prod_date").distinct()
        superseded = lookup_join(
            dates_by_load, superseded, superseded.columns, "left_semi"
        )
    bronze.remove_matching(materialize(superseded))
    if MIXED in bronze.partitions():
        bronze.compact([MIXED])
