"""Load state tracking for source files, with one manifest row per domain and file.

    (unseen)   --claim-->               processing
    processing --commit, rows stored--> processed
    processing --commit, no rows-->     processed_with_errors

A file is reclaimed if it has been modified (regardless of status), if its last load did not
succeed, or if its lease has expired, in which case the owning run is assumed to have crashed.
A checksum change alone does not trigger a claim.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from barrelhouse.feeds import Feed
from barrelhouse.functions.decimals import zero_if_null
from barrelhouse.functions.predicates import any_of
from barrelhouse.operators.joins import lookup_join, new, old, update_from, upsert
from barrelhouse.runs import Run
from barrelhouse.session import materialize

PROCESSING = "processing"
PROCESSED = "processed"
PROCESSED_WITH_ERRORS = "processed_with_errors"
FAILED = "failed"
REJECTED = "rejected"
RETRIED_STATUSES = (FAILED, REJECTED, PROCESSED_WITH_ERRORS)

# Error message for a file that loaded no rows, and status for a completed run.
NO_ROWS_MESSAGE = "ALL_ROWS_REJECTED_OR_EMPTY"
RUN_SUCCEEDED = "SUCCESS"

# A lease expires once more than this many whole minutes have elapsed.
LEASE_MINUTES = 60

FILE_KEY = ("source_file", "domain")


def filter_paths(inventory_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Keep files whose path matches the feed pattern for their domain."""
    return inventory_df.filter(
        any_of(
            (col("domain") == feed.domain) & col("source_file").like(feed.path_pattern)
            for feed in feeds
        )
    )


def lease_expired(now: datetime, lease_minutes: int = LEASE_MINUTES) -> Column:
    """Return a predicate for manifest rows still processing after their lease has expired."""
    cutoff = now - timedelta(minutes=lease_minutes + 1)
    return (col("status") == PROCESSING) & (col("claimed_at") <= lit(cutoff))


def is_claimed_by(run: Run, domain: str) -> Column:
    """Return a predicate for manifest rows that the run has claimed but not yet committed."""
    return _belongs_to_run(run, domain) & (col("status") == PROCESSING)


def get_pending_files(
    manifest_df: DataFrame,
    inventory_df: DataFrame,
    now: datetime,
    lease_minutes: int = LEASE_MINUTES,
) -> DataFrame:
    """Return the files a run would claim at ``now``, with the reason and their previous state."""
    joined_df = inventory_df.alias("new").join(
        manifest_df.alias("old"), list(FILE_KEY), "left"
    )
    reason = when(isnull("status"), "new").otherwise(
        _reclaim_reason(now, lease_minutes)
    )
    return joined_df.select(
        *FILE_KEY,
        new("file_modified_at"),
        reason.alias("reason"),
        old("status").alias("previous_status"),
        old("run_id").alias("previous_run_id"),
    ).filter("reason IS NOT NULL")


def claim_files(
    manifest_df: DataFrame,
    inventory_df: DataFrame,
    run: Run,
    lease_minutes: int = LEASE_MINUTES,
) -> DataFrame:
    """Claim all pending inventory files for the run and return the updated manifest.

    A reclaimed file keeps the timestamp and row count of its last commit.
    """
    claim_values = {
        "file_modified_at": new("file_modified_at"),
        "md5_hash": new("md5_hash"),
        "status": lit(PROCESSING),
        "run_id": lit(run.id),
        "claimed_at": lit(run.at),
        "error_message": lit(None),
    }
    should_reclaim = _reclaim_reason(run.at, lease_minutes).isNotNull()
    return upsert(
        manifest_df,
        inventory_df,
        FILE_KEY,
        update_when=should_reclaim,
        updates=claim_values,
        inserts=claim_values,
    )


def get_claimed_files(manifest_df: DataFrame, run: Run, domain: str) -> DataFrame:
    """Return the path and modification time of each file currently claimed by the run."""
    return manifest_df.filter(is_claimed_by(run, domain)).select(
        "source_file", "file_modified_at"
    )


def filter_claimed_rows(raw_df: DataFrame, claimed_df: DataFrame) -> DataFrame:
    """Keep raw rows from claimed files and add each file's modification time."""
    return lookup_join(raw_df, claimed_df, ["source_file"], "inner")


def with_file_modified_at(
    raw_df: DataFrame, inventory_df: DataFrame, feed: Feed
) -> DataFrame:
    """Add ``file_modified_at`` from the inventory, or null if the row's file is not listed."""
    feed_files_df = inventory_df.filter(col("domain") == feed.domain)
    return lookup_join(
        raw_df, feed_files_df.select("source_file", "file_modified_at"), ["source_file"]
    )


def get_rows_for_claims(facts_df: DataFrame, claims_df: DataFrame) -> DataFrame:
    """Return bronze rows whose ``domain`` and ``run_id`` match any of the given manifest rows."""
    runs_df = materialize(claims_df.select("domain", "run_id").distinct())
    return lookup_join(facts_df, runs_df, runs_df.columns, "left_semi")


def with_stored_row_count(manifest_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Add ``row_count``, the rows stored for each manifest row's file and run, or 0 if none.

    ``facts_df`` contains bronze rows with a ``domain`` column.
    """
    join_keys = [*FILE_KEY, "run_id"]
    joined_df = manifest_df.join(
        facts_df.groupBy(*join_keys).count(), join_keys, "left"
    )
    return joined_df.select(
        *manifest_df.columns, zero_if_null("count").alias("row_count")
    )


def load_status_columns(row_count: Column, now: datetime) -> dict[str, Column]:
    """Build the manifest columns for a finished load: success if it stored any rows, else retry."""
    return {
        "status": when(row_count > 0, PROCESSED).otherwise(PROCESSED_WITH_ERRORS),
        "processed_at": lit(now),
        "row_count_loaded": row_count,
        "error_message": when(row_count == 0, NO_ROWS_MESSAGE),
    }


def commit_manifest(
    manifest_df: DataFrame, facts_df: DataFrame, condition: Column, now: datetime
) -> DataFrame:
    """Set the final status and stored row count on manifest rows that satisfy ``condition``."""
    updates = {
        name: when(condition, value).otherwise(col(name))
        for name, value in load_status_columns(col("row_count"), now).items()
    }
    return (
        with_stored_row_count(manifest_df, facts_df)
        .withColumns(updates)
        .drop("row_count")
    )


def mark_files_for_replay(manifest_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Mark the processed files in ``files_df`` as failed so that the next run reloads them."""
    return update_from(
        manifest_df,
        files_df.select(*FILE_KEY).distinct(),
        FILE_KEY,
        where=old("status") == PROCESSED,
        updates={"status": lit(FAILED)},
    )


def run_summary(manifest_df: DataFrame, run: Run, domain: str) -> DataFrame:
    """Return exactly one run log row for a committed run, with zero counts if it was idle."""
    return manifest_df.filter(_belongs_to_run(run, domain)).agg(
        lit(run.id).alias("run_id"),
        lit(domain).alias("domain"),
        count("*").alias("files_claimed"),
        count_if(col("status") == PROCESSED).alias("files_processed"),
        count_if(col("status") == PROCESSED_WITH_ERRORS).alias("files_rejected"),
        zero_if_null(F.sum("row_count_loaded")).alias("rows_loaded"),
        lit(RUN_SUCCEEDED).alias("run_status"),
        lit(run.at).alias("event_timestamp"),
    )


def audit_manifest(
    manifest_df: DataFrame, now: datetime, lease_minutes: int = LEASE_MINUTES
) -> DataFrame:
    """Count files, loaded rows and expired claims by domain and status."""
    return manifest_df.groupBy("domain", "status").agg(
        count("*").alias("files"),
        zero_if_null(F.sum("row_count_loaded")).alias("rows_loaded"),
        count_if(lease_expired(now, lease_minutes)).alias("expired_claims"),
        F.min("claimed_at").alias("oldest_claim"),
        F.max("processed_at").alias("last_processed_at"),
    )


def inventory_drift(manifest_df: DataFrame, inventory_df: DataFrame) -> DataFrame:
    """Classify each file's drift from the manifest and count its duplicates as ``copies``."""
    checksum_keys = ["domain", "md5_hash"]
    duplicates_df = (
        inventory_df.filter("md5_hash IS NOT NULL")
        .groupBy(*checksum_keys)
        .count()
        .filter("count > 1")
    )
    files_df = lookup_join(inventory_df, duplicates_df, checksum_keys).alias("new")
    inventory_mtime = new("file_modified_at")
    manifest_mtime = old("file_modified_at")
    drift = (
        when(manifest_mtime.isNull(), "new")
        .when(inventory_mtime.isNull(), "gone")
        .when(inventory_mtime > manifest_mtime, "newer")
        .when(inventory_mtime < manifest_mtime, "older")
        .when(new("md5_hash") != old("md5_hash"), "content_changed")
        .otherwise("unchanged")
    )
    return files_df.join(manifest_df.alias("old"), list(FILE_KEY), "full_outer").select(
        *FILE_KEY,
        drift.alias("drift"),
        "status",
        zero_if_null(col("count") - 1).alias("copies"),
    )


def _belongs_to_run(run: Run, domain: str) -> Column:
    return (col("run_id") == run.id) & (col("domain") == domain)


def _reclaim_reason(now: datetime, lease_minutes: int) -> Column:
    """Return the reason to reclaim a tracked file, or null if there is none.

    Expects the manifest to be aliased as ``old`` and the inventory as ``new``.
    """
    return (
        when(new("file_modified_at") > old("file_modified_at"), "modified")
        .when(old("status").isin(*RETRIED_STATUSES), "retry")
        .when(lease_expired(now, lease_minutes), "expired_lease")
    )
