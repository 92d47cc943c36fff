"""Tests for table storage: atomic and idempotent writes, schema evolution and physical layout."""

import re
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, expr, lit, year

from barrelhouse import OIL, schemas
from barrelhouse.session import run_concurrently
from barrelhouse.sources.extract import Extract
from barrelhouse.sources.filesystem import Location
from barrelhouse.sources.lake import Lake
from barrelhouse.sources.layout import Layout
from barrelhouse.sources.tables import Table, TableNotFoundError
from barrelhouse.sources.versions import (
    Version,
    WriteId,
    get_latest_version,
    publish_version,
)
from tests.support import (
    row_multiset,
    bronze,
    make_bronze_row,
    count_files_read,
    make_df,
    get_explain_output,
    collect_tuples,
    write_parquet,
)


@pytest.fixture
def table(spark, tmp_path):
    layout = Layout(order=("id",), partition_name="ten", partition_value="id div 10")
    return Table(spark, str(tmp_path / "odd [name]+%20*"), layout)


@pytest.fixture
def ids(spark):
    return lambda *values: make_df(spark, [(value,) for value in values], "id long")


def stored(table):
    return sorted(
        (value for value, *_ in collect_tuples(table.read())),
        key=lambda v: (v is not None, v),
    )


def test_reading_missing_table_requires_declared_schema(table, lake):
    with pytest.raises(TableNotFoundError):
        table.read()
    assert lake.manifest().read().columns == schemas.MANIFEST_SCHEMA.names
    assert not lake.manifest().exists()


def test_empty_initial_write_preserves_schema(table, ids):
    table.replace(ids())
    assert table.read().dtypes == [("id", "bigint")]
    assert stored(table) == []


def test_reads_use_snapshot_isolation(table, ids):
    table.replace(ids(1, 11, None))
    snapshot_df = table.read()
    table.update(lambda df: df.withColumn("id", col("id") + 1))
    assert row_multiset(snapshot_df) == row_multiset(ids(1, 11, None))
    assert stored(table) == [None, 2, 12]


def test_failed_write_leaves_table_unchanged(spark, table, ids):
    table.replace(ids(1, 2))
    failing_df = spark.range(40).select(
        expr("if(id = 33, raise_error('lost'), id) AS id")
    )
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
    assert stored(table) == [1, 2]


def test_append_with_write_id_is_idempotent(table, ids):
    for sequence in (0, 0, 1, 0, 1):
        table.append(ids(sequence), WriteId("stream", sequence))
    assert stored(table) == [0, 1]
    assert collect_tuples(table.read_since(WriteId("stream", 1))) == [(1,)]


def test_compaction_preserves_write_ids_and_idempotency(table, ids):
    table.append(ids(1), WriteId("first"))
    table.append(ids(2), WriteId("second"))
    table.compact()
    table.append(ids(1), WriteId("first"))
    assert len(table.read().inputFiles()) == 1
    assert row_multiset(table.read_since(WriteId("first"))) == row_multiset(ids(1, 2))
    assert len(table.unused_folders()) == 2


def test_schema_evolution_is_opt_in_and_does_not_rewrite_files(table, ids):
    table.replace(ids(1))
    initial_files = set(table.read().inputFiles())
    table.append(ids(2).withColumn("water", lit("ignored")))
    assert table.read().columns == ["id"]
    table.append(ids(3).withColumn("water", lit("kept")), add_columns=True)
    table.append(ids(4))
    assert set(collect_tuples(table.read())) == {
        (1, None),
        (2, None),
        (3, "kept"),
        (4, None),
    }
    assert initial_files < set(table.read().inputFiles())


def test_replace_matching_rewrites_only_affected_directories(table, ids):
    table.append(ids(1, 2, 2, 11, None))
    table.append(ids(3))
    initial_files = set(table.read().inputFiles())
    table.replace_matching(ids(2, 99, None), ids(4))
    assert stored(table) == [1, 3, 4, 11]
    assert len(initial_files & set(table.read().inputFiles())) == 2


@pytest.mark.parametrize("part", ["history.parquet", "history.parquet/part-0.parquet"])
def test_attached_files_are_copy_on_write(spark, lake, tmp_path, part):
    source_path = tmp_path / "export é+" / part
    write_parquet(
        source_path,
        [make_bronze_row(oil=1), make_bronze_row(oil=2, run_id="007")],
        schemas.bronze(OIL),
    )
    original_bytes = source_path.read_bytes()
    table = lake.bronze(OIL)
    for _ in range(2):
        table.attach(str(tmp_path / "export é+" / "history.parquet"))
    table.remove_matching(make_df(spark, [("r1",)], "run_id string"))
    assert collect_tuples(table.read().select("oil", "run_id")) == [(2, "007")]
    assert source_path.read_bytes() == original_bytes


def test_attach_rejects_partitioned_directory(table, tmp_path):
    (tmp_path / "export" / "year=2020").mkdir(parents=True)
    with pytest.raises(ValueError, match="partitioned"):
        table.attach(str(tmp_path / "export"))


def test_publish_version_rejects_duplicate_version_number(spark, tmp_path):
    location = Location(spark, str(tmp_path))
    first = Version(1, schemas.CATALOG_SCHEMA)
    second = Version(1, schemas.RUN_LOG_SCHEMA)
    assert publish_version(location, first)
    assert not publish_version(location, second)
    assert get_latest_version(location) == first


def test_concurrent_writes_do_not_lose_updates(spark, table, ids):
    table.replace(ids(0))
    run_concurrently(
        spark, [partial(table.append, ids(value)) for value in range(10, 18)]
    )
    increment = partial(table.update, lambda df: df.withColumn("id", df.id + 1), ["0"])
    run_concurrently(spark, [increment] * 3)
    assert stored(table) == [3, *range(10, 18)]


@pytest.mark.parametrize(
    ("other_write", "expected"), [("append", [1, 2, 3]), ("replace", [3])]
)
def test_compaction_preserves_concurrent_writes(
    spark, table, ids, other_write, expected
):
    class ConcurrentWriteLayout(Layout):
        def write(self, df, path):
            super().write(df, path)
            getattr(table, other_write)(ids(3))

    table.append(ids(1))
    table.append(ids(2))
    Table(spark, table.path, ConcurrentWriteLayout(**vars(table.layout))).compact()
    assert stored(table) == expected


def test_facts_round_trip_partitioned_by_year_and_sorted_by_field(spark, lake, extract):
    source_df = Extract(spark, extract).bronze(OIL)
    lake.bronze(OIL).replace(source_df)
    assert row_multiset(lake.bronze(OIL).read()) == row_multiset(source_df)

    partition_dirs = list(Path(lake.root).glob("bronze/oil/data/*/prod_year=*"))
    assert partition_dirs
    for partition_dir in partition_dirs:
        files = [
            pq.ParquetFile(path).read()
            for path in sorted(partition_dir.glob("*.parquet"))
        ]
        records = [record for file in files for record in file.to_pylist()]
        assert {f"prod_year={record['prod_date'].year}" for record in records} == {
            partition_dir.name
        }
        sort_keys = [
            [(r[c] is not None, r[c]) for c in ("field", "operator")] for r in records
        ]
        assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(("grain", "files"), [("year", 2), ("month", 3), ("day", 3)])
def test_read_dates_prunes_partitions(spark, tmp_path, grain, files):
    days = [
        "1960-01-01",
        "2019-06-30",
        "2019-07-01",
        "2019-12-31",
        "2020-06-30",
        "2021-01-01",
    ]
    lake = Lake(spark, str(tmp_path), grain)
    lake.bronze(OIL).replace(
        bronze(spark, OIL, *[make_bronze_row(day, oil=1) for day in days])
    )
    df = lake.read_dates(lake.bronze(OIL), date(2019, 7, 1), date(2020, 6, 30))
    assert (
        sorted(str(day) for (day,) in collect_tuples(df.select("prod_date")))
        == days[2:5]
    )
    assert re.search(
        rf"PartitionFilters: .*prod_{grain}#\d+L? >=",
        get_explain_output(df, "formatted"),
    )
    assert count_files_read(df) == files


def test_views_reflect_writes_and_prune_partitions(spark, lake, tmp_path):
    write_parquet(
        tmp_path / "old.parquet",
        [make_bronze_row("2020-05-05", oil=1)],
        schemas.bronze(OIL),
    )
    view_name = lake.publish_views("test_")["bronze", "oil_bronze"]
    assert spark.table(view_name).collect() == []
    lake.bronze(OIL).attach(str(tmp_path / "old.parquet"))
    lake.bronze(OIL).append(
        bronze(spark, OIL, make_bronze_row(oil=2), make_bronze_row("1999-01-01", oil=4))
    )
    query = f"SELECT oil FROM {view_name} WHERE prod_year = 2020"
    assert row_multiset(spark.sql(query)) == {(1,): 1, (2,): 1}
    lake.bronze(OIL).replace(
        bronze(spark, OIL, make_bronze_row(oil=8), make_bronze_row("1999-01-01", oil=4))
    )
    assert (collect_tuples(spark.sql(query)), count_files_read(spark.sql(query))) == (
        [(8,)],
        1,
    )


@pytest.mark.parametrize(
    ("grain", "buckets", "files"), [("year", 1, 2), ("month", 4, 3), ("day", 1, 3)]
)
def test_date_filter_on_view_prunes_partitions(spark, tmp_path, grain, buckets, files):
    days = [
        "1960-01-01",
        "2019-06-30",
        "2019-07-01",
        "2019-12-31",
        "2020-02-29",
        "9999-12-31",
    ]
    lake = Lake(spark, str(tmp_path), grain, buckets)
    lake.bronze(OIL).replace(
        bronze(spark, OIL, *[make_bronze_row(day, oil=1) for day in days])
    )
    base_query = f"SELECT string(prod_date) FROM {lake.publish_views('t_')['bronze', 'oil_bronze']}"
    range_query = f"{base_query} WHERE prod_date BETWEEN '2019-07-01' AND '2020-06-30'"
    assert row_multiset(spark.sql(base_query)) == {(day,): 1 for day in days}
    assert row_multiset(spark.sql(range_query)) == {(day,): 1 for day in days[2:5]}
    assert count_files_read(spark.sql(range_query)) == files
    assert (
        count_files_read(spark.sql(f"{base_query} WHERE year(prod_date) = 1960")) == 1
    )


def test_view_preserves_duplicates_and_null_or_out_of_range_dates(spark, lake):
    years_df = make_df(
        spark, [(2020,), (2020,), (None,), (0,), (-1,), (-7,), (1,)], "year int"
    )
    lake.bronze(OIL).append(years_df.selectExpr("make_date(year, 3, 1) AS prod_date"))
    view_df = spark.table(lake.publish_views("test_")["bronze", "oil_bronze"])
    assert row_multiset(view_df.select(year("prod_date"))) == row_multiset(years_df)


def test_get_latest_version_avoids_directory_listing(spark, tmp_path, monkeypatch):
    location = Location(spark, str(tmp_path))
    monkeypatch.delattr(Location, "_glob")
    assert get_latest_version(location) is None
    for number in range(1, 19):
        publish_version(location, Version(number, schemas.CATALOG_SCHEMA))
        assert get_latest_version(location).number == number


def test_clustered_write_evaluates_input_once(spark, lake):
    observation = Observation()
    df = spark.range(1000).observe(observation, count("*").alias("rows"))
    lake.bronze(OIL).append(
        df.selectExpr("current_date() AS prod_date", "string(id) AS field")
    )
    assert observation.get == {"rows": 1000}


def test_changing_partition_grain_preserves_rows(spark, tmp_path):
    df = bronze(
        spark,
        OIL,
        make_bronze_row("2020-01-15", oil=1),
        make_bronze_row("2020-02-15", oil=2),
    )
    Lake(spark, str(tmp_path), "year").bronze(OIL).replace(df)
    lake = Lake(spark, str(tmp_path), "month")
    table = lake.bronze(OIL)
    assert lake.read_dates(table, date(2020, 1, 1), date(2020, 1, 31)).count() == 1
    table.compact()
    assert collect_tuples(table.read(["202001"]).select("oil")) == [(1,)]


def test_small_write_from_many_partitions_produces_one_file(spark, lake):
    lake.quarantine(OIL).append(spark.range(50, numPartitions=25))
    assert len(lake.quarantine(OIL).read().inputFiles()) == 1
