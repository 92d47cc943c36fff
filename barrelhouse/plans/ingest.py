"""Incremental ingestion of landing files into bronze."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barrelhouse.feeds import FEEDS, Feed
from barrelhouse.operators.manifest import (
    LEASE_MINUTES,
    claim_files,
    get_claimed_files,
    commit_manifest,
    is_claimed_by,
    run_summary,
)
from barrelhouse.operators.unify import union_feeds
from barrelhouse.plans.intake import BadRows, apply_bad_row_policy
from barrelhouse.runs import Run
from barrelhouse.session import run_concurrently
from barrelhouse.sources.lake import Lake
from barrelhouse.sources.landing import Landing
from barrelhouse.sources.versions import WriteId

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadOptions:
    """Options for a bronze load, which is append-only by default.

    Attributes:
        replace_reloads: Replace a file's existing rows when it is reloaded. Otherwise both
            loads stay in bronze, and the marts count both.
        full_refresh: Discard the feed's bronze and manifest rows and reload every file. An
            interrupted full refresh should be followed by another full refresh.
        bad_rows: How to handle malformed input.
        lease_minutes: How long a run may hold a file before another run can reclaim it. Must
            exceed the duration of a load.
    """

    replace_reloads: bool = False
    full_refresh: bool = False
    bad_rows: BadRows = BadRows.DROP
    lease_minutes: int = LEASE_MINUTES


@dataclass(frozen=True)
class FeedLoad:
    """Loads one feed for one run in four steps: claim, store, commit and log.

    Each step depends only on persisted state, is atomic, and is idempotent per run id. To resume
    an interrupted run, execute it again with the same id. Otherwise, the first run after its
    lease expires reloads its files.
    """

    lake: Lake
    landing: Landing
    feed: Feed
    run: Run
    options: LoadOptions = LoadOptions()

    def execute(self) -> None:
        """Run all four steps in order."""
        for step in (self.claim, self.store, self.commit, self.log):
            logger.info("Run %s, %s: %s", self.run.id, self.feed.domain, step.__name__)
            step()

    def claim(self) -> None:
        """Mark pending files in the manifest as claimed by this run."""

        def claim_pending(manifest: DataFrame) -> DataFrame:
            if self.options.full_refresh:
                manifest = manifest.filter(col("domain") != self.feed.domain)
            inventory = self.landing.inventory([self.feed], known=manifest)
            return claim_files(
                manifest, inventory, self.run, self.options.lease_minutes
            )

        self.lake.manifest().update(claim_pending, [self.feed.domain], self._write_id)

    def store(self) -> None:
        """Read the claimed files, cast their rows and write them to bronze."""
        files = get_claimed_files(self._manifest(), self.run, self.feed.domain)
        raw = self.landing.read(self.feed, files)
        write_id = self._write_id
        add_columns = self.feed.accepts_new_columns
        rows = apply_bad_row_policy(
            self.lake, self.feed, raw, self.run, self.options.bad_rows, write_id
        )
        bronze = self.lake.bronze(self.feed)
        if self.options.full_refresh:
            bronze.replace(rows, write_id)
        elif self.options.replace_reloads:
            source_files = files.select("source_file")
            bronze.replace_matching(
                source_files, rows, once=write_id, add_columns=add_columns
            )
        else:
            bronze.append(rows, write_id, add_columns)

    def commit(self) -> None:
        """Commit each claimed file to the manifest with its actual row count in bronze."""
        written_rows = union_feeds(
            {self.feed: self.lake.bronze(self.feed).read_since(self._write_id)}
        )
        claimed_by_run = is_claimed_by(self.run, self.feed.domain)
        self.lake.manifest().update(
            lambda manifest: commit_manifest(
                manifest, written_rows, claimed_by_run, self.run.at
            ),
            [self.feed.domain],
        )

    def log(self) -> None:
        """Append this run's summary to the run log, even if it claimed no files."""
        summary = run_summary(self._manifest(), self.run, self.feed.domain)
        self.lake.run_log().append(summary, self._write_id)

    @property
    def _write_id(self) -> WriteId:
        return load_write_id(self.feed, self.run.id)

    def _manifest(self) -> DataFrame:
        return self.lake.manifest().read([self.feed.domain])


def load_write_id(feed: Feed, run_id: str) -> WriteId:
    """Return the idempotency key that a run's load of a feed records in the tables it writes."""
    return WriteId(f"{feed.domain}/{run_id}")


def ingest(
    lake: Lake,
    landing: Landing,
    run: Run,
    feeds: Sequence[Feed] = FEEDS,
    options: LoadOptions = LoadOptions(),
) -> None:
    """Load the feeds' pending files concurrently. A failure in one feed does not stop the others."""
    loads = [FeedLoad(lake, landing, feed, run, options) for feed in feeds]
    run_concurrently(lake.spark, [load.execute for load in loads])
