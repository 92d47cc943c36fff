"""Query plan checks for scans and shuffles, whose cost would not show in timings on small data."""

import re

import pytest

from barrelhouse.queries import analytics, bookkeeping, gold, quality, silver
from tests.support import get_explain_output, settings


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (silver.normalize_labels, 0),
        (silver.surrogate_keys, 0),
        (quality.negative_measure_rows, 0),
        (silver.deduplicate_latest, 1),
        (quality.unified_repeated_keys, 1),
        (gold.annual_summary_as_of, 2),
        (analytics.field_operator_history, 2),
        (analytics.top_fields_by_year, 3),
        (analytics.field_cumulative_volume, 3),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_query_has_expected_shuffle_count_and_no_joins(
    spark, odd_extract, query, shuffles
):
    plan = get_explain_output(query(spark, odd_extract))
    assert plan.count("Exchange ") == shuffles
    assert "Join" not in plan


def test_date_filter_is_pushed_down(spark, odd_extract):
    plan = get_explain_output(
        quality.historic_rows_check(spark, odd_extract), "formatted"
    )
    assert re.search(r"PushedFilters: .*LessThan\(prod_date,1975-01-01\)", plan)


def test_bronze_is_semi_joined_to_open_claims_before_aggregation(spark, odd_extract):
    plan = get_explain_output(bookkeeping.open_claim_progress(spark, odd_extract))
    assert plan.index("partial_count") < plan.index("LeftSemi")


def test_feed_coverage_prunes_measure_and_lineage_columns(spark, odd_extract):
    plan = get_explain_output(analytics.feed_coverage(spark, odd_extract), "formatted")
    key_schema = (
        "prod_date:date,basin:string,location:string,field:string,operator:string"
    )
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [key_schema, key_schema]


@pytest.mark.parametrize(
    "query",
    [silver.facts_in_catalog, silver.enrich_from_catalog, quality.catalog_near_matches],
)
def test_catalog_join_does_not_force_broadcast(spark, odd_extract, query):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in get_explain_output(query(spark, odd_extract))
