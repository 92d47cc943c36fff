"""Lineage from annual mart rows to their source files and runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_distinct, count_if, sort_array

from barrelhouse.feeds import FEEDS
from barrelhouse.operators.marts import ANNUAL_GROUP, with_calendar


def annual_sources(facts_df: DataFrame) -> DataFrame:
    """Return one row per annual mart row and contributing load, with row counts for each feed."""
    feed_counts = [
        count_if(col("domain") == f.domain).alias(f"{f.domain}_rows") for f in FEEDS
    ]
    grouped = with_calendar(facts_df).groupBy(*ANNUAL_GROUP, "source_file", "run_id")
    return grouped.agg(*feed_counts, F.max("ingested_at").alias("last_ingested_at"))


def annual_lineage(facts_df: DataFrame) -> DataFrame:
    """Return one row per annual mart row, with its source files collected into an array.

    The array must fit in memory. If a mart row has millions of source files, use
    ``annual_sources``, which returns the same information as separate rows.
    """
    grouped = annual_sources(facts_df).groupBy(*ANNUAL_GROUP)
    return grouped.agg(
        *[F.sum(f"{feed.domain}_rows").alias(f"{feed.domain}_rows") for feed in FEEDS],
        sort_array(collect_set("source_file")).alias("source_files"),
        count_distinct("run_id").alias("run_count"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )
