"""Queries that run each streaming job until it has processed all of the extract's files."""

from pyspark.sql import DataFrame, SparkSession

from barrelhouse.feeds import FEEDS, GAS, OIL
from barrelhouse.queries.workspace import STREAM_BUCKETS, create_empty_lake
from barrelhouse.session import new_scratch_path
from barrelhouse.sources.extract import Extract, StreamedExtract
from barrelhouse.sources.uploads import csv_uploads, deliver_uploads
from barrelhouse.streaming import monitors
from barrelhouse.streaming.ingest import stream_ingest, stream_ingest_rows
from barrelhouse.streaming.silver import stream_latest, stream_unified


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw oil rows into a new bronze table exactly once, and return the table."""
    lake = create_empty_lake(spark)
    raw = StreamedExtract(spark, data_dir).raw(OIL)
    inventory = Extract(spark, data_dir).inventory
    stream_ingest_rows(
        lake, OIL, raw, inventory, lake.checkpoint("oil_rows")
    ).awaitTermination()
    return lake.bronze(OIL).read()


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write oil uploads to a landing directory, stream them into bronze, and return the rows."""
    lake = create_empty_lake(spark)
    uploads = csv_uploads(Extract(spark, data_dir).uploads(), OIL.domain)
    landing = deliver_uploads(uploads, new_scratch_path(spark, "landing"))
    stream_ingest(lake, OIL, landing, lake.checkpoint("oil_files")).awaitTermination()
    return lake.bronze(OIL).read().drop("run_id", "ingested_at")


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both raw feeds and return national totals per production date."""
    lake = create_empty_lake(spark)
    streams = StreamedExtract(spark, data_dir)
    raw = {feed: streams.raw(feed) for feed in FEEDS}
    monitors.stream_daily_totals(
        lake, raw, lake.checkpoint("daily_totals")
    ).awaitTermination()
    return lake.live_totals().read()


def stream_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both raw feeds and return accepted, rejected and suspect row counts per file."""
    lake = create_empty_lake(spark, STREAM_BUCKETS)
    streams = StreamedExtract(spark, data_dir)
    raw = {feed: streams.raw(feed) for feed in FEEDS}
    monitors.stream_file_quality(
        lake, raw, lake.checkpoint("file_quality")
    ).awaitTermination()
    return lake.file_quality().read()


def stream_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream gas bronze into a table of the latest row per business key, and return it."""
    lake = create_empty_lake(spark, STREAM_BUCKETS)
    bronze = StreamedExtract(spark, data_dir).bronze(GAS)
    stream_latest(lake, GAS, bronze, lake.checkpoint("gas_latest")).awaitTermination()
    return lake.latest(GAS).read()


def stream_unify_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both bronze tables into the unified table, and return it."""
    lake = create_empty_lake(spark, STREAM_BUCKETS)
    streams = StreamedExtract(spark, data_dir)
    bronze = {feed: streams.bronze(feed) for feed in FEEDS}
    stream_unified(lake, bronze, lake.checkpoint("unified")).awaitTermination()
    return lake.unified().read()
