"""Streaming ingestion into bronze. The checkpoint tracks progress instead of the manifest."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from barrelhouse.feeds import Feed
from barrelhouse.operators.manifest import (
    load_status_columns,
    with_stored_row_count,
    run_summary,
    with_file_modified_at,
)
from barrelhouse.operators.unify import union_feeds
from barrelhouse.plans.intake import BadRows, apply_bad_row_policy
from barrelhouse.runs import Run
from barrelhouse.sources.arrivals import (
    CLAIMED_FILES_SCHEMA,
    claim_new_files,
    create_trigger_stream,
)
from barrelhouse.sources.lake import Lake
from barrelhouse.sources.landing import FolderLanding, Landing
from barrelhouse.sources.tables import Table
from barrelhouse.sources.versions import WriteId
from barrelhouse.streaming.batches import cached, for_each_batch

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def stream_ingest(
    lake: Lake,
    feed: Feed,
    landing: FolderLanding,
    checkpoint: str,
    interval: str | None = None,
    bad_row_policy: BadRows = BadRows.DROP,
) -> StreamingQuery:
    """Ingest each CSV file of a feed once as it arrives in the landing folder, whatever its name.

    A trigger that finds no new files writes no data and logs no run.
    """

    def write_batch(trigger_df: DataFrame, write_id: WriteId) -> None:
        claims_table = Table(
            trigger_df.sparkSession,
            f"{checkpoint}/taken_files",
            schema=CLAIMED_FILES_SCHEMA,
        )
        new_files_df = claim_new_files(landing, claims_table, write_id)
        if new_files_df.isEmpty():
            return
        with cached(landing.production_files(new_files_df, [feed])) as files_df:
            _load_batch(
                lake,
                feed,
                files_df,
                landing.read(feed, files_df),
                bad_row_policy,
                write_id,
                _start_batch_run(write_id),
            )

    return for_each_batch(
        create_trigger_stream(lake.spark), write_batch, checkpoint, interval
    )


def stream_ingest_rows(
    lake: Lake,
    feed: Feed,
    raw_df: DataFrame,
    read_inventory: Callable[[], DataFrame],
    checkpoint: str,
    interval: str | None = None,
    bad_row_policy: BadRows = BadRows.DROP,
) -> StreamingQuery:
    """Ingest a stream of raw text rows, with file modification times from the current inventory."""

    def write_batch(batch: DataFrame, write_id: WriteId) -> None:
        files_df = batch.select("source_file").distinct()
        enriched_df = with_file_modified_at(batch, read_inventory(), feed)
        _load_batch(
            lake,
            feed,
            files_df,
            enriched_df,
            bad_row_policy,
            write_id,
            _start_batch_run(write_id),
        )

    production_df = raw_df.filter(col("source_file").like(feed.path_pattern))
    return for_each_batch(production_df, write_batch, checkpoint, interval)


def stream_deliveries(
    lake: Lake,
    feed: Feed,
    notices: DataFrame,
    landing: Landing,
    checkpoint: str,
    interval: str | None = None,
    after_store: Callable[[Run], None] = lambda run: None,
) -> StreamingQuery:
    """Ingest the files listed in a stream of notifications, with one run per delivery.

    A notification has a ``source_file``, its ``file_modified_at``, and the delivery's ``run_id``
    and ``run_at``. A micro-batch must contain one complete delivery. Files are read from
    ``landing`` by name, so empty and hidden files are included.

    Args:
        after_store: Called once a delivery's rows are in bronze. If it raises, the query stops
            before logging the run and retries the callback on restart.
    """

    def write_batch(batch: DataFrame, write_id: WriteId) -> None:
        deliveries = batch.select("run_id", unix_micros("run_at")).distinct().take(2)
        if len(deliveries) > 1:
            raise ValueError("A batch holds notices of several deliveries")
        for run_id, run_at_micros in deliveries:
            run = Run(run_id, _EPOCH + timedelta(microseconds=run_at_micros))
            files_df = batch.select("source_file", "file_modified_at")
            raw_df = landing.read(feed, files_df)
            _load_batch(
                lake, feed, files_df, raw_df, BadRows.DROP, write_id, run, after_store
            )

    return for_each_batch(notices, write_batch, checkpoint, interval)


def _start_batch_run(write_id: WriteId) -> Run:
    return Run.start(f"{write_id.writer}-{write_id.sequence}")


def _load_batch(
    lake: Lake,
    feed: Feed,
    files_df: DataFrame,
    raw_df: DataFrame,
    bad_row_policy: BadRows,
    write_id: WriteId,
    run: Run,
    after_store: Callable[[Run], None] = lambda run: None,
) -> None:
    """Append a micro-batch as its own run, and log it with row counts read back from bronze."""
    bronze = lake.bronze(feed)
    bronze.append(
        apply_bad_row_policy(lake, feed, raw_df, run, bad_row_policy, write_id),
        write_id,
        feed.accepts_new_columns,
    )
    after_store(run)

    claims_df = files_df.withColumns(
        {"domain": lit(feed.domain), "run_id": lit(run.id)}
    )
    counts_df = with_stored_row_count(
        claims_df, union_feeds({feed: bronze.read_since(write_id)})
    )
    status_df = counts_df.withColumns(load_status_columns(col("row_count"), run.at))
    lake.run_log().append(run_summary(status_df, run, feed.domain), write_id)
