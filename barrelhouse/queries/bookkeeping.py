"""Manifest updates, bronze maintenance, and audits of both."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barrelhouse.feeds import FEEDS, OIL
from barrelhouse.operators import manifest
from barrelhouse.operators.reconciliation import reconcile_file_loads, reconcile_run_log
from barrelhouse.plans.maintenance import (
    commit_expired_claims,
    purge_superseded,
    replay_dates,
)
from barrelhouse.queries.workspace import RUN, create_lake_from_extract
from barrelhouse.runs import Run
from barrelhouse.sources.extract import open_tables


def due_files_preview(spark: SparkSession, data_dir: str, run: Run = RUN) -> DataFrame:
    """List the files a run would claim and why, without modifying the manifest."""
    source = open_tables(spark, data_dir)
    inventory = manifest.filter_paths(source.inventory(), FEEDS)
    return manifest.get_pending_files(source.manifest(), inventory, run.at)


def open_claim_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each file with an open claim, count the rows the claiming run has written so far."""
    source = open_tables(spark, data_dir)
    claims = source.manifest().filter(col("status") == manifest.PROCESSING)
    facts = manifest.get_rows_for_claims(source.facts(), claims)
    return manifest.with_stored_row_count(
        claims.select(*manifest.FILE_KEY, "run_id"), facts
    )


def manifest_claim_files(
    spark: SparkSession, data_dir: str, run: Run = RUN
) -> DataFrame:
    """Claim new, modified, failed and lease-expired files, and return the updated manifest."""
    inventory = manifest.filter_paths(open_tables(spark, data_dir).inventory(), FEEDS)
    table = create_lake_from_extract(spark, data_dir).manifest()
    table.update(
        lambda current_manifest: manifest.claim_files(current_manifest, inventory, run)
    )
    return table.read()


def manifest_commit_stopped_runs(
    spark: SparkSession, data_dir: str, run: Run = RUN
) -> DataFrame:
    """Commit expired claims based on the rows their runs wrote, and return the manifest."""
    lake = create_lake_from_extract(spark, data_dir)
    commit_expired_claims(lake, run.at)
    return lake.manifest().read()


def replay_files(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Mark one production year's files for replay, and return the manifest."""
    lake = create_lake_from_extract(spark, data_dir)
    inventory = open_tables(spark, data_dir).inventory()
    replay_dates(lake, inventory, date(year, 1, 1), date(year, 12, 31))
    return lake.manifest().read()


def bronze_purge_superseded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge rows superseded by a reload of the same file, and return the oil bronze table."""
    lake = create_lake_from_extract(spark, data_dir)
    purge_superseded(lake, OIL)
    return lake.bronze(OIL).read()


def manifest_audit(spark: SparkSession, data_dir: str, run: Run = RUN) -> DataFrame:
    """Count files, loaded rows and expired claims by domain and status."""
    return manifest.audit_manifest(open_tables(spark, data_dir).manifest(), run.at)


def inventory_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new, missing and duplicate files, and changes in modification time or checksum."""
    source = open_tables(spark, data_dir)
    return manifest.inventory_drift(source.manifest(), source.inventory())


def file_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each committed file's bronze row count against the manifest."""
    source = open_tables(spark, data_dir)
    return reconcile_file_loads(source.manifest(), source.facts())


def run_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs with missing log entries, duplicate log entries or mismatched row counts."""
    source = open_tables(spark, data_dir)
    return reconcile_run_log(source.run_log(), source.facts())
