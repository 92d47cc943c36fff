"""Test helpers for building small DataFrames and files and comparing results."""

import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from barrelhouse import OIL, Feed, Run, schemas
from barrelhouse.sources.landing import FolderLanding

NOON = datetime(2025, 1, 10, 12, tzinfo=UTC)


def run_at(run_id: str, minutes: float = 0) -> Run:
    return Run(run_id, NOON + timedelta(minutes=minutes))


def make_bronze_row(day: str = "2020-01-01", **overrides) -> dict:
    """Build a bronze row with default values. Measures may be strings or integers."""
    defaults = {
        "prod_date": date.fromisoformat(day),
        "basin": "B1",
        "location": "onshore",
        "field": "F1",
        "operator": "OP1",
        "source_file": "a.csv",
        "file_modified_at": NOON,
        "run_id": "r1",
        "ingested_at": NOON,
    }
    measures = {
        name: Decimal(value)
        for name, value in overrides.items()
        if name not in defaults
    }
    return defaults | overrides | measures


def make_arrow_table(records: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_parquet(path: Path, records: list[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(records, schema), path)


def make_df(spark: SparkSession, records: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in records
    ]
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def bronze(spark: SparkSession, feed: Feed, *records: dict) -> DataFrame:
    return make_df(spark, list(records), schemas.bronze(feed))


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in order, with timestamps in UTC and lists converted to tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        tuple(
            tuple(value) if isinstance(value, list) else value
            for value in record.values()
        )
        for record in table.to_pylist()
    ]


def row_multiset(table: DataFrame | pa.Table) -> Counter:
    """Count each row's occurrences, for comparisons that ignore order but not duplicates."""
    return Counter(collect_tuples(table))


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables of an extract."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(query))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the schema and rows match the query's, with a tolerance for doubles only."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()

    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    actual_values = row_multiset(actual.drop_columns(double_cols))
    expected_values = row_multiset(expected.drop_columns(double_cols))
    extra = sorted(actual_values - expected_values, key=str)
    missing = sorted(expected_values - actual_values, key=str)
    assert (
        not extra and not missing
    ), f"{data_dir}\nsurplus {extra[:2]}\nmissing {missing[:2]}"
    sort_keys = [(name, "ascending") for name in df.columns if name not in double_cols]
    for name in double_cols:
        actual_values, expected_values = (
            table.sort_by(sort_keys)[name].to_numpy() for table in (actual, expected)
        )
        assert actual_values == pytest.approx(expected_values, rel=1e-7, nan_ok=True)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values, restoring them on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``explain`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return get_explain_output(df).split("== Initial Plan ==")[0]


def count_files_read(df: DataFrame) -> int:
    """Run the query and return the number of files read by the plan's first scan."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    while not (node := node.collectLeaves().head()).metrics().contains("numFiles"):
        node = (
            node.executedPlan()
            if node.nodeName() == "AdaptiveSparkPlan"
            else node.plan()
        )
    return node.metrics().apply("numFiles").value()


def make_csv_text(feed: Feed, *amounts: object, day: str = "01/02/2020") -> str:
    """Build CSV text with one row per primary measure value, each with a distinct ``field``."""
    lines = [f"{day},B1,onshore,F{i},OP1,{amount}" for i, amount in enumerate(amounts)]
    return "\n".join([",".join(feed.columns), *lines, ""])


class LandingFolder(FolderLanding):
    """A landing folder that tests can write files to."""

    def __init__(self, spark: SparkSession, folder: Path):
        folder.mkdir()
        super().__init__(spark, str(folder))
        self.folder = folder

    def put(self, name: str, text: str, feed: Feed = OIL, age_days: float = 1) -> Path:
        path = self.folder / "staging" / feed.domain / "production" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        mtime = (NOON - timedelta(days=age_days)).timestamp()
        os.utime(path, (mtime, mtime))
        return path
