"""Tests that an incremental rebuild produces the same tables as a full rebuild."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from barrelhouse import FEEDS, GAS, OIL, schemas
from barrelhouse.operators.marts import SUMMARIES
from barrelhouse.operators.unify import to_silver, silver_unified
from barrelhouse.plans import catch_up
from barrelhouse.plans.catch_up import rebuild_changed
from barrelhouse.plans.layers import build_silver_feed, write_unified
from barrelhouse.sources.lake import Lake
from tests.support import (
    row_multiset,
    bronze,
    make_bronze_row,
    make_df,
    settings,
    collect_tuples,
    write_parquet,
)

HISTORY = [
    make_bronze_row("1960-05-01", oil=1),
    make_bronze_row("1999-12-31", oil=2, source_file="withdrawn.csv"),
    make_bronze_row("2020-01-01", oil=3),
    make_bronze_row("2020-07-01", oil=4, basin=None),
]


def assert_up_to_date(lake):
    for feed in FEEDS:
        assert row_multiset(lake.silver(feed).read()) == row_multiset(
            to_silver(lake.bronze(feed).read(), feed)
        )
    unified_df = silver_unified(lake.bronze(OIL).read(), lake.bronze(GAS).read())
    assert row_multiset(lake.unified().read()) == row_multiset(unified_df)
    for period, summarize in SUMMARIES.items():
        assert row_multiset(lake.mart(period).read()) == row_multiset(
            summarize(unified_df)
        )


def files_of_1960(lake):
    tables = (lake.silver(OIL), lake.unified(), lake.mart("monthly"))
    return [
        path
        for table in tables
        for path in table.read().inputFiles()
        if "=1960" in path
    ]


@pytest.mark.parametrize(
    ("grain", "buckets"), [("year", 1), ("month", 1), ("month", 4)]
)
def test_inserts_and_deletes_propagate_to_all_layers(spark, tmp_path, grain, buckets):
    lake = Lake(spark, str(tmp_path), grain, buckets)
    lake.bronze(OIL).append(
        bronze(spark, OIL, *HISTORY, make_bronze_row(oil=5, prod_date=None))
    )
    rebuild_changed(lake)
    original_files = files_of_1960(lake)

    lake.bronze(GAS).append(
        bronze(
            spark,
            GAS,
            make_bronze_row(gas=1),
            make_bronze_row(gas=2),
            make_bronze_row("2024-02-29", gas=3),
        )
    )
    lake.bronze(OIL).remove_matching(
        make_df(spark, [("withdrawn.csv",)], "source_file string")
    )
    rebuild_changed(lake)
    assert_up_to_date(lake)
    assert files_of_1960(lake) == original_files and len(original_files) == 3

    version = lake.unified().version()
    rebuild_changed(lake)
    assert lake.unified().version() == version


def test_failed_rebuild_recovers_after_source_rows_are_deleted(
    spark, lake, monkeypatch
):
    lake.bronze(OIL).append(bronze(spark, OIL, *HISTORY))
    rebuild_changed(lake)
    lake.bronze(OIL).append(
        bronze(spark, OIL, make_bronze_row("1980-01-01", oil=9, source_file="slip.csv"))
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(catch_up, "silver_unified", lambda oil, gas: 1 / 0)
        rebuild_changed(lake)
    lake.bronze(OIL).remove_matching(
        make_df(spark, [("slip.csv",)], "source_file string")
    )
    rebuild_changed(lake)
    assert_up_to_date(lake)


def test_silver_build_shuffles_only_when_bronze_is_fragmented(spark, lake):
    def append_and_count_build_stages(num_appends: int) -> int:
        for _ in range(num_appends):
            lake.bronze(OIL).append(bronze(spark, OIL, *HISTORY))
        job_group = f"silver after {num_appends}"
        tracker = spark.sparkContext.statusTracker()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        build_silver_feed(lake, OIL)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert row_multiset(lake.silver(OIL).read()) == row_multiset(
            to_silver(lake.bronze(OIL).read(), OIL)
        )
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        return sum(len(job.stageIds) for job in jobs)

    assert append_and_count_build_stages(num_appends=2) == 1
    assert append_and_count_build_stages(num_appends=3) > 1
    assert len(lake.silver(OIL).read().inputFiles()) == 3


def test_all_months_of_a_field_are_joined_in_one_task(spark, lake):
    rows = [
        make_bronze_row(f"2020-{month:02}-01", field=f"F{i}", oil=1, gas=2)
        for month in range(1, 13)
        for i in range(20)
    ]
    unified_df = silver_unified(bronze(spark, OIL, *rows), bronze(spark, GAS, *rows))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_unified(lake, unified_df.withColumn("task", spark_partition_id()))
    field_task_counts = collect_tuples(
        lake.unified().read().groupBy("field", "task").count()
    )
    assert [count for _, _, count in field_task_counts] == [12] * 20
    assert len({task for _, task, _ in field_task_counts}) > 4


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_compression_defaults_to_zstd_unless_set_in_session(
    spark, tmp_path, chosen, codec
):
    session = spark.newSession()
    with settings(session, chosen):
        Lake(session, str(tmp_path)).bronze(OIL).append(bronze(session, OIL, *HISTORY))
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {codec}


def test_attached_history_is_not_double_counted(spark, lake, tmp_path):
    write_parquet(tmp_path / "history.parquet", HISTORY, schemas.bronze(OIL))
    lake.bronze(OIL).attach(str(tmp_path / "history.parquet"))
    rebuild_changed(lake)
    lake.bronze(OIL).append(bronze(spark, OIL, make_bronze_row(oil=9)))
    rebuild_changed(lake)
    assert_up_to_date(lake)
