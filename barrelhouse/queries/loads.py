"""Ingestion from the raw tables into bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from barrelhouse.feeds import GAS, OIL, Feed
from barrelhouse.operators.manifest import with_file_modified_at
from barrelhouse.plans.ingest import FeedLoad, LoadOptions, ingest
from barrelhouse.plans.intake import BadRows, load_rows
from barrelhouse.queries.workspace import (
    RUN,
    RUN_AFTER_LEASE,
    RUN_WITHIN_LEASE,
    create_empty_lake,
    create_lake_from_extract,
)
from barrelhouse.runs import Run
from barrelhouse.session import run_concurrently
from barrelhouse.sources.extract import Extract


def bronze_oil_ingest(spark: SparkSession, data_dir: str, run: Run = RUN) -> DataFrame:
    """Append pending oil files to bronze and return the table. Reloads are not deduplicated."""
    return _append_to_bronze(spark, data_dir, OIL, run)


def bronze_gas_ingest(spark: SparkSession, data_dir: str, run: Run = RUN) -> DataFrame:
    """Append pending gas files to bronze and return the table. Reloads are not deduplicated."""
    return _append_to_bronze(spark, data_dir, GAS, run)


def bronze_full_refresh(
    spark: SparkSession, data_dir: str, run: Run = RUN
) -> DataFrame:
    """Rebuild gas bronze from all files in the landing folder, regardless of manifest status."""
    lake = create_lake_from_extract(spark, data_dir)
    ingest(
        lake,
        Extract(spark, data_dir).landing(),
        run,
        [GAS],
        LoadOptions(full_refresh=True),
    )
    return lake.bronze(GAS).read()


def ingest_replacing_reloads(
    spark: SparkSession, data_dir: str, run: Run = RUN
) -> DataFrame:
    """Load pending gas files, replacing their previously loaded rows, and return bronze."""
    lake = create_lake_from_extract(spark, data_dir)
    ingest(
        lake,
        Extract(spark, data_dir).landing(),
        run,
        [GAS],
        LoadOptions(replace_reloads=True),
    )
    return lake.bronze(GAS).read()


def manifest_after_ingest(
    spark: SparkSession, data_dir: str, run: Run = RUN
) -> DataFrame:
    """Load both feeds, and return the manifest with each claimed file's status and row count."""
    lake = create_lake_from_extract(spark, data_dir)
    ingest(lake, Extract(spark, data_dir).landing(), run)
    return lake.manifest().read()


def run_log_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds twice, half an hour apart, and return the run log.

    The second run only retries files that loaded no rows and reclaims newly expired leases.
    """
    lake = create_lake_from_extract(spark, data_dir)
    landing = Extract(spark, data_dir).landing()
    for run in (RUN, RUN_WITHIN_LEASE):
        ingest(lake, landing, run)
    return lake.run_log().read()


def ingest_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover an oil load interrupted before commit, and return the files later runs processed.

    A run during the lease skips the interrupted run's files; a run after expiry reclaims them.
    """
    lake = create_lake_from_extract(spark, data_dir)
    landing = Extract(spark, data_dir).landing()
    interrupted_load = FeedLoad(lake, landing, OIL, RUN)
    interrupted_load.claim()
    interrupted_load.store()
    later_runs = (RUN_WITHIN_LEASE, RUN_AFTER_LEASE)
    for run in later_runs:
        ingest(lake, landing, run, [OIL])

    join_keys = ["source_file", "run_id"]
    is_later_run = col("run_id").isin([run.id for run in later_runs])
    completed_files = (
        lake.manifest().read().filter(is_later_run & (col("domain") == OIL.domain))
    )
    bronze_by_load = lake.bronze(OIL).read().filter(is_later_run).groupBy(*join_keys)
    return completed_files.join(
        bronze_by_load.agg(F.sum("oil").alias("oil_sum")), join_keys, "left"
    ).select(*join_keys, "status", "row_count_loaded", "oil_sum")


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, run: Run = RUN
) -> DataFrame:
    """Load all raw oil rows, and return those failing type validation as text with the reason."""
    extract = Extract(spark, data_dir)
    lake = create_empty_lake(spark)
    raw = with_file_modified_at(extract.raw(OIL), extract.inventory(), OIL)
    load_rows(lake, OIL, raw, run, BadRows.QUARANTINE)
    return lake.quarantine(OIL).read()


def strict_cast_gate(spark: SparkSession, data_dir: str, run: Run = RUN) -> DataFrame:
    """Load gas files, rejecting any file with an unparseable value, and return per-file results.

    The screening table records an error per rejected file, naming an invalid column and value.
    """
    lake = create_empty_lake(spark)
    load_rows(lake, GAS, Extract(spark, data_dir).raw(GAS), run, BadRows.REFUSE_FILE)
    validation_results = (
        lake.screening(GAS)
        .read()
        .select("source_file", "row_count", "bad_rows", "accepted")
    )
    bronze_by_file = lake.bronze(GAS).read().groupBy("source_file")
    file_totals = bronze_by_file.agg(
        count("*").alias("rows_stored"), F.sum("gas").alias("gas_sum")
    )
    return validation_results.join(file_totals, "source_file", "left").fillna(
        {"rows_stored": 0}
    )


def _append_to_bronze(
    spark: SparkSession, data_dir: str, feed: Feed, run: Run
) -> DataFrame:
    lake = create_lake_from_extract(spark, data_dir)
    load = FeedLoad(lake, Extract(spark, data_dir).landing(), feed, run)
    # Exported history is unpartitioned, so compact it into the table's layout while the load runs.
    run_concurrently(spark, [lake.bronze(feed).compact, load.execute])
    return lake.bronze(feed).read()
