"""Running aggregates over raw rows, kept in Spark's state store and published after each batch.

Replayed batches are rewritten rather than skipped, because the state store only advances when a
batch is computed. The writes are idempotent, since batches contain totals rather than increments.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barrelhouse.feeds import Feed
from barrelhouse.operators.casting import get_valid_rows, file_quality, classify_rows
from barrelhouse.operators.joins import union_all
from barrelhouse.operators.manifest import FILE_KEY
from barrelhouse.operators.marts import feed_totals
from barrelhouse.operators.unify import union_feeds
from barrelhouse.sources.lake import Lake
from barrelhouse.sources.versions import WriteId
from barrelhouse.streaming.batches import cached, for_each_batch


def stream_daily_totals(
    lake: Lake,
    raw_streams: Mapping[Feed, DataFrame],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain running national totals for each production date.

    The state and the table hold one row per calendar day, so the table is fully overwritten.
    """

    def write_batch(totals_df: DataFrame, _: WriteId) -> None:
        lake.live_totals().replace(totals_df)

    facts_df = union_feeds(
        {feed: get_valid_rows(df, feed) for feed, df in raw_streams.items()}
    )
    return for_each_batch(
        feed_totals(facts_df), write_batch, checkpoint, interval, "complete"
    )


def stream_file_quality(
    lake: Lake,
    raw_streams: Mapping[Feed, DataFrame],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain running counts of accepted, rejected and suspect rows for each file.

    A file's rows may span batches, so counts are upserted. Each batch scans only its files'
    buckets and rewrites only the folders that contain a match. New files are just appended.
    """

    def write_batch(batch: DataFrame, _: WriteId) -> None:
        with cached(batch) as counts_df:
            table = lake.file_quality()
            table.replace_matching(
                counts_df.select(*FILE_KEY),
                counts_df,
                table.layout.partitions_of(counts_df),
            )

    classified_df = union_all(
        classify_rows(df, feed) for feed, df in raw_streams.items()
    )
    return for_each_batch(
        file_quality(classified_df), write_batch, checkpoint, interval, "update"
    )
