"""Incrementally update silver tables from bronze streams.

Business keys never expire, so a state store would grow into a second copy of the facts. The
tables serve as the state instead, and a batch touches only the partitions for its dates and
fields. Set the lake's ``buckets``, or a batch spanning many years rewrites most of each year.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from barrelhouse.feeds import Feed
from barrelhouse.operators.unify import to_silver, union_feeds
from barrelhouse.plans.incremental import merge_latest, refresh_unified
from barrelhouse.session import run_concurrently
from barrelhouse.sources.lake import Lake
from barrelhouse.sources.versions import WriteId
from barrelhouse.streaming.batches import cached, for_each_batch


def stream_latest(
    lake: Lake,
    feed: Feed,
    bronze_df: DataFrame,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest row for each business key. Late-arriving older versions are ignored."""
    return for_each_batch(
        bronze_df, partial(merge_latest, lake, feed), checkpoint, interval
    )


def stream_unified(
    lake: Lake,
    bronze_streams: Mapping[Feed, DataFrame],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update both silver feeds and the unified table.

    An unmatched row is kept until its match in the other feed arrives, however late, then replaced.
    """

    def write_batch(batch: DataFrame, write_id: WriteId) -> None:
        def append_feed(feed: Feed) -> None:
            lake.silver(feed).append(
                batch.filter(col("domain") == feed.domain), write_id
            )

        with cached(batch):
            run_concurrently(
                lake.spark, [partial(append_feed, feed) for feed in bronze_streams]
            )
            refresh_unified(lake, batch, write_id)

    silver_df = union_feeds(
        {feed: to_silver(df, feed) for feed, df in bronze_streams.items()}
    )
    return for_each_batch(silver_df.drop("amount"), write_batch, checkpoint, interval)
