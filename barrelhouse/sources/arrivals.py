"""Streaming ingestion of files as they arrive in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from barrelhouse.sources.landing import FolderLanding
from barrelhouse.sources.listing import list_files
from barrelhouse.sources.tables import Table
from barrelhouse.sources.versions import WriteId
from barrelhouse.steps import Steps

# Larger backlogs are split across multiple micro-batches.
FILES_PER_BATCH = 10_000

CLAIMED_FILES_SCHEMA = (
    StructType()
    .add("path", StringType())
    .add("file_modified_at", TimestampType())
    .add("batch", LongType())
)


def build_file_stream_reader(
    spark: SparkSession,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataStreamReader:
    """Build a reader for new files of any age. By default, Spark skips files over a week old."""
    reader = spark.readStream.schema(schema)
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream with one micro-batch per trigger, for jobs that discover their own input."""
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


def claim_new_files(
    landing: FolderLanding, claims_table: Table, write_id: WriteId
) -> DataFrame:
    """Claim unclaimed files for this batch and return their ``path`` and ``file_modified_at``.

    Claims are recorded in ``claims_table``, so a retried batch gets the same files. Unlike Spark's
    file source, this includes empty files and names starting with ``_`` or ``.``, and never
    collects all paths on one node. Each path is claimed only once, even if the file changes.
    """
    with Steps(claims_table.spark) as steps:
        listing_df = list_files(claims_table.spark, landing.root, store=steps.store)
        candidates_df = listing_df.filter(col("path").endswith(landing.suffix))
        new_files_df = candidates_df.join(claims_table.read(), "path", "anti").select(
            "path",
            "file_modified_at",
            lit(write_id.sequence).cast("long").alias("batch"),
        )
        if not new_files_df.isEmpty():
            claims_table.append(new_files_df, write_id)
    return (
        claims_table.read_since(write_id)
        .filter(col("batch") == write_id.sequence)
        .drop("batch")
    )
