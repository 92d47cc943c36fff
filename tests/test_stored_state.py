"""The state that queries persist to the lake, as opposed to the rows they return."""

from datetime import date, timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from barrelhouse import FEEDS, GAS, OIL, schemas
from barrelhouse.queries import bookkeeping, gold, lifecycle, loads, silver, workspace
from barrelhouse.sources.lake import Lake
from tests.support import (
    NOON,
    row_multiset,
    make_csv_text,
    make_bronze_row,
    collect_tuples,
    write_parquet,
)


@pytest.fixture
def lake_after(spark, monkeypatch):
    """Provide a function that runs a query and returns the lake it created."""
    lakes = []

    def create_and_record_lake(*args, **kwargs):
        lakes.append(Lake(*args, **kwargs))
        return lakes[-1]

    def run_query(query, data_dir) -> Lake:
        query(spark, str(data_dir))
        return lakes[-1]

    monkeypatch.setattr(workspace, "Lake", create_and_record_lake)
    return run_query


def assert_partitioned_and_sorted(table):
    """Assert that the table is partitioned by year and each file is sorted by field and operator."""
    paths = [Path(unquote(urlparse(uri).path)) for uri in table.read().inputFiles()]
    assert paths
    for path in paths:
        rows = pq.ParquetFile(path).read().to_pylist()
        assert {f"prod_year={row['prod_date'].year}" for row in rows} == {
            path.parent.name
        }
        sort_keys = [
            [(row[c] is not None, row[c]) for c in ("field", "operator")]
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)


def assert_run_reconciles(lake, feed, run_id):
    """Assert that the run has no open claims and its manifest and run log counts match bronze."""
    run_filter = f"run_id = '{run_id}'"
    manifest_df = (
        lake.manifest().read().filter(f"{run_filter} AND domain = '{feed.domain}'")
    )
    manifest_counts = dict(
        collect_tuples(manifest_df.select("source_file", "row_count_loaded"))
    )
    bronze_counts = dict(
        collect_tuples(
            lake.bronze(feed).read().filter(run_filter).groupBy("source_file").count()
        )
    )
    assert bronze_counts and bronze_counts == {
        name: count for name, count in manifest_counts.items() if count
    }
    assert manifest_df.filter("status = 'processing'").isEmpty()
    (log_row,) = collect_tuples(
        lake.run_log().read().filter(f"{run_filter} AND domain = '{feed.domain}'")
    )
    rejected_count = len(manifest_counts) - len(bronze_counts)
    assert log_row[2:6] == (
        len(manifest_counts),
        len(bronze_counts),
        rejected_count,
        sum(bronze_counts.values()),
    )


@pytest.mark.parametrize(
    ("query", "feed"),
    [
        (loads.bronze_oil_ingest, OIL),
        (loads.bronze_gas_ingest, GAS),
        (loads.bronze_full_refresh, GAS),
        (loads.ingest_replacing_reloads, GAS),
    ],
)
def test_load_writes_partitioned_sorted_bronze_and_counts_reconcile(
    lake_after, odd_extract, query, feed
):
    lake = lake_after(query, odd_extract)
    assert_partitioned_and_sorted(lake.bronze(feed))
    assert_run_reconciles(lake, feed, "r2")


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (silver.silver_oil_build, ("silver", "oil_silver")),
        (silver.silver_gas_build, ("silver", "gas_silver")),
        (silver.silver_unified_build, ("silver", "unified")),
        (silver.partitioned_range_read, ("bronze", "oil_bronze")),
        (gold.gold_annual_summary, ("silver", "unified")),
    ],
)
def test_build_writes_partitioned_sorted_table(lake_after, odd_extract, query, name):
    assert_partitioned_and_sorted(lake_after(query, odd_extract).main_tables()[name])


def test_purge_partitions_and_sorts_bronze_even_if_nothing_is_superseded(
    lake_after, tmp_path
):
    rows = [
        make_bronze_row("1960-01-01", oil=1, gas=1),
        make_bronze_row("2020-01-01", oil=2, gas=2),
    ]
    for feed in FEEDS:
        write_parquet(
            tmp_path / f"{feed.domain}_bronze.parquet", rows, schemas.bronze(feed)
        )
    assert_partitioned_and_sorted(
        lake_after(bookkeeping.bronze_purge_superseded, tmp_path).bronze(OIL)
    )


def test_landing_folder_to_marts_over_two_runs(lake_after, tmp_path):
    def make_upload(name, content, hours=0):
        version = {
            "file_modified_at": NOON + timedelta(hours=hours),
            "content": content,
        }
        return {"source_file": f"lake://in/staging/{name}", "domain": "any", **version}

    initial_uploads = [
        make_upload("oil/production/changed.csv", make_csv_text(OIL, 1)),
        make_upload(
            "oil/production/same time.csv", make_csv_text(OIL, 10, day="02/02/2020")
        ),
        make_upload("gas/production/empty at first.csv", ""),
        make_upload("catalog/fields.csv", "field\nF0\n"),
    ]
    later_uploads = [
        make_upload("oil/production/changed.csv", make_csv_text(OIL, 2), hours=1),
        make_upload("oil/production/same time.csv", make_csv_text(OIL, 99)),
        make_upload("gas/production/empty at first.csv", make_csv_text(GAS, 100)),
        make_upload(
            "gas/production/_late/12:00.csv", make_csv_text(GAS, 1000, day="02/02/2020")
        ),
    ]
    write_parquet(
        tmp_path / "upload_files.parquet", initial_uploads, schemas.UPLOADS_SCHEMA
    )
    write_parquet(
        tmp_path / "later_uploads.parquet", later_uploads, schemas.UPLOADS_SCHEMA
    )

    lake = lake_after(lifecycle.landing_folder_to_marts, tmp_path)

    expected_daily = [(date(2020, 2, 1), 3, 200, 0), (date(2020, 2, 2), 10, 1000, 0)]
    assert sorted(collect_tuples(lake.mart("daily").read())) == expected_daily
    assert collect_tuples(lake.catalog().read()) == [(None, None, "F0")]
    for feed in FEEDS:
        assert_run_reconciles(lake, feed, "r3")
        assert_partitioned_and_sorted(lake.silver(feed))


def test_stored_layers_check_counts_each_stale_group_once(spark, tmp_path):
    before_build = {"ingested_at": lifecycle.FIRST_BUILD_AT - timedelta(days=1)}
    oil_rows = [
        make_bronze_row(oil=1, **before_build),
        make_bronze_row("1999-01-01", oil=1, **before_build),
        make_bronze_row(oil=-2),
        make_bronze_row(oil=5),
    ]
    write_parquet(tmp_path / "oil_bronze.parquet", oil_rows, schemas.bronze(OIL))
    write_parquet(
        tmp_path / "gas_bronze.parquet",
        [make_bronze_row("2020-03-01", gas=1)],
        schemas.bronze(GAS),
    )
    write_parquet(tmp_path / "field_catalog.parquet", [], schemas.CATALOG_SCHEMA)
    report_df = lifecycle.stored_layers_check(spark, str(tmp_path))
    assert report_df.count() == 55
    assert sorted(collect_tuples(report_df.filter("NOT passed").drop("passed"))) == [
        ("annual", "up_to_date", "key", 1),
        ("daily", "up_to_date", "key", 2),
        ("monthly", "up_to_date", "key", 2),
        ("oil_bronze", "non_negative", "oil", 1),
    ]


def test_delivery_interrupted_before_logging_is_stored_once(
    lake_after, tmp_path, monkeypatch
):
    def make_inventory_row(name, modified_at):
        path = f"lake://in/staging/gas/production/{name}.csv"
        return {"source_file": path, "domain": "gas", "file_modified_at": modified_at}

    third_delivery_mtime = lifecycle.DELIVERIES["b2"]
    inventory = [
        make_inventory_row("a", third_delivery_mtime),
        make_inventory_row("empty", third_delivery_mtime),
        make_inventory_row("last", NOON),
    ]
    raw_rows = [
        {
            "source_file": inventory[0]["source_file"],
            "prod_date": "1/1/1960",
            "gas": "2",
        }
    ] * 2
    write_parquet(tmp_path / "file_inventory.parquet", inventory, schemas.INVENTORY)
    write_parquet(tmp_path / "gas_raw.parquet", raw_rows, schemas.raw(GAS))
    write_parquet(tmp_path / "oil_raw.parquet", [], schemas.raw(OIL))
    streams = []
    start_stream = lifecycle.stream_deliveries

    def start_and_record_stream(*args, **kwargs):
        streams.append(start_stream(*args, **kwargs))
        return streams[-1]

    monkeypatch.setattr(lifecycle, "stream_deliveries", start_and_record_stream)
    lake = lake_after(lifecycle.stream_resume_mid_batch, tmp_path)

    assert [bool(stream.exception()) for stream in streams] == [
        False,
        False,
        True,
        False,
        False,
    ]
    log_rows = sorted(row[:6] for row in collect_tuples(lake.run_log().read()))
    assert log_rows == [("b3", "gas", 2, 1, 1, 2), ("b4", "gas", 1, 0, 1, 0)]
    assert row_multiset(lake.bronze(GAS).read().select("run_id", "gas")) == {
        ("b3", 2): 2
    }
