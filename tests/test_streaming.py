"""Streaming queries over multiple micro-batches, with restarts and a mid-batch failure."""

import itertools
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barrelhouse import FEEDS, GAS, OIL, schemas
from barrelhouse.queries import streams_sql
from barrelhouse.sources import tables
from barrelhouse.sources.arrivals import create_trigger_stream
from barrelhouse.sources.extract import Extract, StreamedExtract
from barrelhouse.sources.lake import Lake
from barrelhouse.streaming.batches import await_all, for_each_batch
from barrelhouse.streaming.ingest import stream_ingest, stream_ingest_rows
from barrelhouse.streaming.monitors import stream_daily_totals, stream_file_quality
from barrelhouse.streaming.silver import stream_latest, stream_unified
from tests.support import (
    assert_matches_sql,
    row_multiset,
    make_csv_text,
    make_bronze_row,
    collect_tuples,
    write_parquet,
)

# The (domain, quarter of its rows) pairs that arrive before each stream start. Gas arrives late.
DELIVERIES = [
    [("oil", 3)],
    [("oil", 0), ("gas", 2)],
    [("oil", 1), ("oil", 2), ("gas", 0), ("gas", 1), ("gas", 3)],
    [],
]


@pytest.fixture
def arrivals(spark, tmp_path):
    return StreamedExtract(spark, tmp_path / "arrivals", files_per_batch=2)


@pytest.fixture
def run_with_stops(arrivals, odd_extract, lake, monkeypatch):
    """Start a stream after each delivery, injecting one failure right after a table commit."""
    original_publish = tables.publish_version

    def publish_then_fail(*args):
        original_publish(*args)
        raise OSError("lost the cluster")

    def run(start_stream):
        for index, delivery in enumerate(DELIVERIES):
            for (domain, quarter), layer in itertools.product(
                delivery, ["raw", "bronze"]
            ):
                name = f"{domain}_{layer}.parquet"
                source_table = pq.read_table(Path(odd_extract, name))
                Path(arrivals.folder, name).mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    source_table[quarter::4],
                    Path(arrivals.folder, name, f"{quarter}.parquet"),
                )
            if index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(tables, "publish_version", publish_then_fail)
                    start_stream(lake.checkpoint("test")).awaitTermination()
            start_stream(lake.checkpoint("test")).awaitTermination()

    return run


def test_rows_are_loaded_and_logged_once(
    spark, lake, arrivals, odd_extract, run_with_stops
):
    raw_stream = arrivals.raw(OIL)
    inventory = Extract(spark, odd_extract).inventory
    run_with_stops(
        lambda checkpoint: stream_ingest_rows(
            lake, OIL, raw_stream, inventory, checkpoint
        )
    )

    bronze_df = lake.bronze(OIL).read()
    actual_df = bronze_df.drop("run_id", "ingested_at")
    assert_matches_sql(actual_df, streams_sql.STREAMED_OIL_ROWS, odd_extract)
    log_rows = sorted(
        collect_tuples(lake.run_log().read().select("run_id", "rows_loaded"))
    )
    assert len(log_rows) == 3
    assert log_rows == sorted(collect_tuples(bronze_df.groupBy("run_id").count()))


def test_daily_totals_count_every_row_once(lake, arrivals, odd_extract, run_with_stops):
    raw_streams = {feed: arrivals.raw(feed) for feed in FEEDS}
    run_with_stops(
        lambda checkpoint: stream_daily_totals(lake, raw_streams, checkpoint)
    )
    assert_matches_sql(
        lake.live_totals().read(), streams_sql.STREAM_DAILY_TOTALS, odd_extract
    )


def test_file_quality_metrics_accumulate_across_batches(
    lake, arrivals, odd_extract, run_with_stops
):
    raw_streams = {feed: arrivals.raw(feed) for feed in FEEDS}
    run_with_stops(
        lambda checkpoint: stream_file_quality(lake, raw_streams, checkpoint)
    )
    assert_matches_sql(
        lake.file_quality().read(), streams_sql.STREAM_FILE_QUALITY, odd_extract
    )


def test_keeps_latest_row_per_key_regardless_of_arrival_order(
    lake, arrivals, odd_extract, run_with_stops
):
    run_with_stops(
        lambda checkpoint: stream_latest(lake, GAS, arrivals.bronze(GAS), checkpoint)
    )
    assert_matches_sql(
        lake.latest(GAS).read(), streams_sql.STREAM_LATEST_PER_KEY, odd_extract
    )


def test_join_matches_late_arriving_rows(lake, arrivals, odd_extract, run_with_stops):
    bronze_streams = {feed: arrivals.bronze(feed) for feed in FEEDS}
    run_with_stops(lambda checkpoint: stream_unified(lake, bronze_streams, checkpoint))
    assert_matches_sql(
        lake.unified().read(), streams_sql.STREAM_UNIFY_FEEDS, odd_extract
    )


def test_small_batch_spanning_many_years_rewrites_small_fraction_of_rows(
    spark, tmp_path, arrivals
):
    lake = Lake(spark, str(tmp_path / "bucketed"), buckets=8)
    target_tables = [lake.latest(GAS), lake.unified(), lake.file_quality()]

    def ingest_and_count_rows_by_file(name, field_ids):
        days = [f"{year}-01-01" for year in range(1960, 2020, 10)]
        bronze_rows = [
            make_bronze_row(
                day, field=f"F{field_id}", source_file=f"{field_id}.csv", gas=1
            )
            for day, field_id in itertools.product(days, field_ids)
        ]
        raw_rows = [{"source_file": row["source_file"]} for row in bronze_rows]
        write_parquet(
            Path(arrivals.folder, "gas_bronze.parquet", name),
            bronze_rows,
            schemas.bronze(GAS),
        )
        write_parquet(
            Path(arrivals.folder, "gas_raw.parquet", name), raw_rows, schemas.raw(GAS)
        )
        await_all(
            [
                stream_latest(
                    lake, GAS, arrivals.bronze(GAS), lake.checkpoint("latest")
                ),
                stream_unified(
                    lake, {GAS: arrivals.bronze(GAS)}, lake.checkpoint("unified")
                ),
                stream_file_quality(
                    lake, {GAS: arrivals.raw(GAS)}, lake.checkpoint("quality")
                ),
            ]
        )
        return [
            row_multiset(table.read().select("_metadata.file_path"))
            for table in target_tables
        ]

    initial_counts = ingest_and_count_rows_by_file("history.parquet", range(160))
    for before, after in zip(
        initial_counts, ingest_and_count_rows_by_file("late.parquet", [7])
    ):
        assert 0 < (after - before).total() < before.total() / 4


def test_each_csv_file_is_loaded_once_regardless_of_age(lake, inbox):
    def ingest_available_files():
        stream_ingest(lake, OIL, inbox, lake.checkpoint("files")).awaitTermination()
        return sorted(
            amount
            for (amount,) in collect_tuples(lake.bronze(OIL).read().select("oil"))
        )

    inbox.put("a b+c%20.csv", make_csv_text(OIL, 1, "N/D"))
    inbox.put("no rows.csv", make_csv_text(OIL))
    assert ingest_available_files() == [1]
    inbox.put("not oil.csv", make_csv_text(OIL, 9), GAS)
    assert ingest_available_files() == [1]
    inbox.put("old/swapped.csv", "Oil,Prod Date\n2,1/1/1960\n", age_days=5000)
    assert ingest_available_files() == ingest_available_files() == [1, 2]
    assert sorted(row[2:6] for row in collect_tuples(lake.run_log().read())) == [
        (0, 0, 0, 0),
        (1, 1, 0, 1),
        (2, 1, 1, 1),
    ]


def test_hidden_and_empty_files_are_loaded_once_across_restart(
    lake, inbox, monkeypatch
):
    def ingest_available_files():
        stream_ingest(lake, OIL, inbox, lake.checkpoint("files")).awaitTermination()

    for amount, name in enumerate(["_late/b.csv", "_c.csv", ".d.csv", "12:00.csv"], 1):
        inbox.put(name, make_csv_text(OIL, amount))
    inbox.put("empty.csv", "")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="by zero"
    ):
        patch.setattr(Lake, "run_log", lambda _: 1 / 0)
        ingest_available_files()
    inbox.put("during the stop.csv", make_csv_text(OIL, 5))
    ingest_available_files()

    assert sorted(collect_tuples(lake.bronze(OIL).read().select("oil"))) == [
        (n,) for n in range(1, 6)
    ]
    run_log_df = lake.run_log().read().select("files_claimed", "rows_loaded")
    assert sorted(collect_tuples(run_log_df)) == [(1, 1), (5, 4)]


def test_running_stream_ingests_new_files_until_another_stream_fails(lake, inbox):
    running_query = stream_ingest(
        lake, OIL, inbox, lake.checkpoint("oil"), interval="1 second"
    )
    try:
        for count in (1, 2):
            # Files must appear atomically, so write under a temporary name and then rename.
            temp_path = inbox.put(f"{count}.part", make_csv_text(OIL, count))
            temp_path.rename(temp_path.with_suffix(".csv"))
            deadline = time.monotonic() + 120
            while lake.run_log().version() < count and time.monotonic() < deadline:
                running_query.awaitTermination(1)
            assert lake.bronze(OIL).read().count() == count

        failing_query = for_each_batch(
            create_trigger_stream(lake.spark),
            lambda *_: 1 / 0,
            lake.checkpoint("other"),
        )
        with pytest.raises(StreamingQueryException, match="division by zero"):
            await_all([running_query, failing_query])
        assert not running_query.isActive
    finally:
        running_query.stop()
