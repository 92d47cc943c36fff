"""Joins and writes on skewed data, where one hot key accounts for a third of all rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    make_date,
    md5,
    sequence,
    spark_partition_id,
    when,
)

from barrelhouse import GAS, OIL, schemas
from barrelhouse.operators.catalog import (
    enrich_from_catalog,
    in_catalog,
    out_of_catalog,
)
from barrelhouse.operators.joins import SaltingConfig, full_outer_join
from barrelhouse.operators.unify import silver_unified
from barrelhouse.plans.quality import check_bronze
from barrelhouse.queries import analytics, silver_sql
from barrelhouse.sources.extract import Extract
from tests.support import (
    assert_matches_sql,
    row_multiset,
    bronze,
    make_bronze_row,
    get_final_plan,
    make_df,
    settings,
    collect_tuples,
)

ROW_COUNT = 60_000

# Simulate a large cluster on small data: disable auto-broadcast and lower AQE thresholds to kilobytes.
SMALL_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.fixture(autouse=True)
def miniature_cluster(spark):
    with settings(spark, SMALL_CLUSTER_SETTINGS):
        yield


def make_skewed_df(spark, hot_field, payload):
    field = when(col("id") % 3 == 0, lit(hot_field)).otherwise(col("id").cast("string"))
    return spark.range(ROW_COUNT, numPartitions=16).select(
        field.alias("field"), payload
    )


def max_partition_rows(df):
    return max(
        count for _, count in collect_tuples(df.groupBy(spark_partition_id()).count())
    )


@pytest.mark.parametrize("hot_field", ["3", "unmatched", None])
@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_full_outer_join_distributes_duplicate_rows_across_partitions(
    spark, hot_field, hot_side
):
    skewed_df = make_skewed_df(spark, hot_field, lit(1).alias("amount"))
    small_df = spark.range(12).selectExpr(
        "nullif(string(id % 6), '5') AS field", "id AS other"
    )
    left_df, right_df = (
        (skewed_df, small_df) if hot_side == "left" else (small_df, skewed_df)
    )

    joined_df = full_outer_join(
        left_df, right_df, ["field"], SaltingConfig(0.1, rows_per_slice=500)
    )
    assert row_multiset(joined_df) == row_multiset(
        left_df.join(right_df, ["field"], "full_outer")
    )
    assert max_partition_rows(joined_df) < joined_df.count() / 6


def test_join_fan_out_from_single_partition_of_duplicates_is_distributed(spark):
    left_df, right_df = (
        spark.range(3000, numPartitions=1).selectExpr(
            "string(id div 3000) field", f"1 AS {name}"
        )
        for name in ("oil", "gas")
    )
    joined_df = full_outer_join(left_df, right_df, ["field"])
    partition_counts = collect_tuples(
        joined_df.groupBy(spark_partition_id(), *joined_df.columns).count()
    )
    assert {row[1:4] for row in partition_counts} == {("0", 1, 1)}
    assert (
        sum(row[4] for row in partition_counts)
        == 9_000_000
        > 10 * max(row[4] for row in partition_counts)
    )


def test_quality_checks_count_ten_billion_joined_rows_without_materializing_them(spark):
    def make_duplicates_df(feed):
        single_row_df = bronze(spark, feed, make_bronze_row(**{feed.main_measure: -1}))
        return single_row_df.withColumn(
            "copy", explode(sequence(lit(1), lit(100_000)))
        ).drop("copy")

    catalog_df = make_df(spark, [], schemas.CATALOG_SCHEMA)
    result = check_bronze(
        {OIL: make_duplicates_df(OIL), GAS: make_duplicates_df(GAS)}, catalog_df
    )
    failed_df = result.report.filter("table_name = 'unified' AND NOT passed")
    assert dict(collect_tuples(failed_df.select("column_name", "failures"))) == {
        "key": 1,
        "liquids_total": 10**10,
        "gas_total": 10**10,
    }


@pytest.mark.parametrize(
    "salting", [SaltingConfig(1.0, 1), SaltingConfig(0.3, 2, max_slices=5, max_keys=40)]
)
def test_salting_does_not_change_unified_rows(spark, odd_extract, salting):
    extract = Extract(spark, odd_extract)
    unified_df = silver_unified(extract.bronze(OIL), extract.bronze(GAS), salting)
    assert_matches_sql(unified_df, silver_sql.SILVER_UNIFIED_BUILD, odd_extract)


@pytest.mark.parametrize("operator", [in_catalog, out_of_catalog, enrich_from_catalog])
def test_catalog_too_large_to_broadcast_uses_aqe_skew_join(spark, operator):
    basin = md5(col("id").cast("string")).alias("basin")
    df = make_skewed_df(spark, "hot", basin).withColumn("location", lit("onshore"))
    assert "skew=true" in get_final_plan(operator(df, df.sample(0.5, seed=1)))


def test_duplicate_rows_are_written_by_multiple_tasks(spark, lake):
    prod_date = make_date(lit(2020), lit(1), lit(1)).alias("prod_date")
    lake.bronze(OIL).append(make_skewed_df(spark, "hot", prod_date))
    files = Path(lake.root).rglob("*.parquet")
    row_counts = [pq.ParquetFile(file).metadata.num_rows for file in files]
    assert sum(row_counts) == ROW_COUNT and max(row_counts) < ROW_COUNT / 10


def test_top_n_limit_is_applied_before_shuffle(spark, odd_extract):
    plan = get_final_plan(analytics.top_fields_by_year(spark, odd_extract))
    assert "row_number(), 10, Partial" in plan
