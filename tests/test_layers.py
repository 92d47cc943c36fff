"""Transformations from bronze to the marts, on a dataset small enough to check by hand."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barrelhouse import GAS, KEY, OIL
from barrelhouse.operators.checks import check_unique_combination
from barrelhouse.operators.marts import ANNUAL_GROUP, GROUPS, SUMMARIES, sort_mart
from barrelhouse.operators.unify import aggregate_by_key, silver_unified, union_feeds
from barrelhouse.plans.incremental import (
    merge_corrections,
    refresh_monthly_mart,
    read_refreshed_mart,
)
from barrelhouse.plans.layers import build_curated_unified, build_mart, build_silver
from barrelhouse.sources.extract import Extract
from barrelhouse.sources.lake import Lake
from tests.support import (
    NOON,
    row_multiset,
    bronze,
    make_bronze_row,
    run_at,
    settings,
    collect_tuples,
)

OIL_ROWS = [
    make_bronze_row("2020-01-01", oil=10, liquids=99),
    make_bronze_row("2020-01-02", oil=10, liquids="10.5", condensate="0.5"),
    make_bronze_row("2020-02-01", basin=None, field="F3", oil=1, liquids=1),
]
GAS_ROWS = [
    make_bronze_row("2020-01-01", gas="0.000000001", nitrogen=0),
    make_bronze_row("2020-01-03", field="F2", gas=4, nitrogen=1),
    make_bronze_row("2020-02-01", basin=None, field="F3", gas=2),
    make_bronze_row(
        "2021-01-01", basin="B2", location="offshore", field="F4", operator="OP2", gas=7
    ),
]

JANUARY_SUMS = (20, Decimal("5.000000001"), Decimal("0.5"))
JANUARY_AVERAGES = (Decimal("6.666666667"), Decimal("1.666666667"))
MARTS = {
    "daily": [
        (date(2020, 1, 1), 10, Decimal("0.000000001"), 0),
        (date(2020, 1, 2), 10, 0, Decimal("0.5")),
        (date(2020, 1, 3), None, 5, None),
        (date(2020, 2, 1), 1, 2, 0),
        (date(2021, 1, 1), None, 7, None),
    ],
    "monthly": [
        (2020, 1, "B1", "onshore", "OP1", *JANUARY_SUMS, *JANUARY_AVERAGES),
        (2020, 2, None, "onshore", "OP1", 1, 2, 0, 1, 2),
        (2021, 1, "B2", "offshore", "OP2", None, 7, None, None, 7),
    ],
    "annual": [
        (2020, None, "onshore", "OP1", 1, 2, 0),
        (2020, "B1", "onshore", "OP1", *JANUARY_SUMS),
        (2021, "B2", "offshore", "OP2", None, 7, None),
    ],
}


@pytest.fixture
def feeds(spark):
    return {OIL: bronze(spark, OIL, *OIL_ROWS), GAS: bronze(spark, GAS, *GAS_ROWS)}


def test_null_keys_do_not_match_and_liquids_total_excludes_liquids(feeds):
    unified_df = silver_unified(feeds[OIL], feeds[GAS])
    assert unified_df.count() == 6
    matched_df = unified_df.filter("oil IS NOT NULL AND gas IS NOT NULL")
    assert collect_tuples(matched_df.select("liquids_total", "gas_total")) == [
        (10, Decimal("0.000000001"))
    ]
    duplicates_df = check_unique_combination(unified_df, KEY)
    assert collect_tuples(duplicates_df.select("field", "row_count")) == [("F3", 2)]


def test_duplicate_join_keys_fan_out(spark):
    oil_df = bronze(
        spark, OIL, *[make_bronze_row(oil=amount, basin="") for amount in (1, 2)]
    )
    gas_df = bronze(
        spark, GAS, *[make_bronze_row(gas=amount, basin="") for amount in (10, 20, 20)]
    )
    pair_counts = row_multiset(silver_unified(oil_df, gas_df).select("oil", "gas"))
    assert pair_counts == {(1, 10): 1, (2, 10): 1, (1, 20): 2, (2, 20): 2}


@pytest.mark.parametrize("period", MARTS)
def test_joined_and_preaggregated_inputs_produce_same_mart(feeds, period):
    for df in (
        silver_unified(feeds[OIL], feeds[GAS]),
        aggregate_by_key(union_feeds(feeds)),
    ):
        assert (
            collect_tuples(sort_mart(SUMMARIES[period](df), GROUPS[period]))
            == MARTS[period]
        )


def test_mart_files_are_sorted_by_group_key(spark, lake, odd_extract):
    Extract(spark, odd_extract).attach_to(lake)
    build_silver(lake)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        build_mart(lake, "annual")
    files = sorted(Path(lake.root).glob("gold/annual_summary/data/*/*.parquet"))
    assert len(files) > 1
    rows_in_file_order = [
        row for file in files for row in collect_tuples(pq.read_table(file))
    ]
    assert rows_in_file_order == collect_tuples(
        sort_mart(lake.mart("annual").read(), ANNUAL_GROUP)
    )


def test_curated_table_has_one_row_per_key(spark, lake, extract):
    tables = Extract(spark, extract)
    build_curated_unified(tables.attach_to(lake), tables.catalog())
    curated_df = lake.unified(curated=True).read()
    assert not curated_df.isEmpty()
    assert check_unique_combination(curated_df, KEY).isEmpty()


def refreshed_groups(lake, since):
    return collect_tuples(
        read_refreshed_mart(lake, since).filter("refreshed").select("month", "oil_sum")
    )


@pytest.mark.parametrize("grain", ["year", "day"])
def test_incremental_refresh_matches_rebuild_and_skips_unaffected_years(
    spark, tmp_path, feeds, grain
):
    lake = Lake(spark, str(tmp_path), grain)
    for feed, df in feeds.items():
        lake.bronze(feed).replace(df)
    mart = lake.mart("monthly")
    mart.replace(SUMMARIES["monthly"](aggregate_by_key(lake.facts())))
    files_2021 = mart.read(["2021"]).inputFiles()

    tomorrow = NOON + timedelta(days=1)
    refresh_monthly_mart(lake, tomorrow)
    assert row_multiset(mart.read().drop("last_ingested_at")) == dict.fromkeys(
        MARTS["monthly"], 1
    )

    lake.bronze(GAS).append(
        bronze(spark, GAS, make_bronze_row("2020-01-01", gas=3, ingested_at=tomorrow))
    )
    rebuilt_df = SUMMARIES["monthly"](
        silver_unified(lake.bronze(OIL).read(), lake.bronze(GAS).read())
    )
    for _ in range(2):
        refresh_monthly_mart(lake, tomorrow)
        assert row_multiset(mart.read().drop("last_ingested_at")) == row_multiset(
            rebuilt_df
        )
        assert refreshed_groups(lake, tomorrow) == [(1, 30)]
    assert mart.read(["2021"]).inputFiles() == files_2021

    later = tomorrow + timedelta(days=1)
    lake.bronze(OIL).append(
        bronze(spark, OIL, make_bronze_row("2020-03-01", oil=4, ingested_at=later))
    )
    refresh_monthly_mart(lake, later)
    assert refreshed_groups(lake, later) == [(3, 4)]


def test_merge_corrections_is_idempotent_and_updates_only_from_newer_files(spark, lake):
    one_day = timedelta(days=1)
    initial_df = bronze(
        spark, GAS, *[make_bronze_row(field=name, gas=1) for name in "ABC"]
    )
    corrections_df = bronze(
        spark,
        GAS,
        make_bronze_row(field="A", gas=2, file_modified_at=NOON + one_day),
        make_bronze_row(field="B", gas=2),
        make_bronze_row(field="C", gas=2, file_modified_at=NOON - one_day),
        make_bronze_row("1999-01-01", field=None, gas=2),
    )
    for run_id, df in {
        "first": initial_df,
        "second": corrections_df,
        "third": corrections_df,
    }.items():
        merge_corrections(lake, GAS, df, run_at(run_id))
    merged_df = (
        lake.corrected(GAS).read().select("field", "gas", "last_change", "changed_by")
    )
    assert collect_tuples(merged_df.orderBy("field")) == [
        (None, 2, "inserted", "second"),
        ("A", 2, "updated", "second"),
        ("B", 1, "inserted", "first"),
        ("C", 1, "inserted", "first"),
    ]
