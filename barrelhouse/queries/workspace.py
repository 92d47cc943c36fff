"""Default runs and scratch lakes for queries."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from barrelhouse.runs import Run
from barrelhouse.session import new_scratch_path
from barrelhouse.sources.extract import Extract
from barrelhouse.sources.lake import Lake

# A fixed run ID and timestamp keep query results deterministic.
RUN = Run("r2", datetime(2025, 1, 10, 12, 0, tzinfo=UTC))
RUN_WITHIN_LEASE = Run("r3", RUN.at + timedelta(minutes=30))
RUN_AFTER_LEASE = Run("r4", RUN.at + timedelta(minutes=90))
RUN_NEXT_DAY = Run("r3", RUN.at + timedelta(days=1))

# Bucket count for lakes that streaming jobs update in place.
STREAM_BUCKETS = 8


def create_empty_lake(spark: SparkSession, buckets: int = 1) -> Lake:
    """Create an empty lake in the session's shared scratch directory."""
    return Lake(spark, new_scratch_path(spark, "lake"), buckets=buckets)


def create_lake_from_extract(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake seeded with an extract's control tables and bronze tables."""
    return Extract(spark, data_dir).attach_to(create_empty_lake(spark))
