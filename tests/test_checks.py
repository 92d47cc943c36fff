"""Tests for data quality checks and reconciliations, using injected defects."""

from datetime import date

import pytest

from barrelhouse import GAS, OIL, schemas
from barrelhouse.operators import checks
from barrelhouse.operators.checks import (
    AcceptedValues,
    AtLeast,
    NotNull,
    Unique,
    UniqueKey,
)
from barrelhouse.operators.marts import SUMMARIES
from barrelhouse.operators.reconciliation import (
    reconcile_counts,
    reconcile_date_range,
    reconcile_layers,
    reconcile_nulls,
)
from barrelhouse.operators.unify import aggregate_by_key, union_feeds
from barrelhouse.plans.layers import build_marts, build_silver
from barrelhouse.plans.quality import check_lake
from tests.support import (
    row_multiset,
    bronze,
    make_bronze_row,
    make_df,
    run_at,
    collect_tuples,
)

RULES = [
    NotNull("name"),
    AtLeast("size"),
    AtLeast("size", 0, inclusive=False),
    AcceptedValues("name", ("a",)),
    Unique("name"),
    UniqueKey(("name", "size")),
]


@pytest.fixture
def table(spark):
    rows = [("a", 1), ("a", -1), ("a", 0), ("", None), (None, 2), (None, 2)]
    return make_df(spark, rows, "name string, size int")


def test_each_check_returns_its_violations(table):
    assert row_multiset(checks.check_not_null(table, "name")) == {(None, 2): 2}
    assert collect_tuples(checks.check_range(table, "size")) == [("a", -1)]
    assert checks.check_range(table, "size", 1, inclusive=False).count() == 3
    assert collect_tuples(checks.check_unique(table, "name")) == [("a", 3)]
    assert collect_tuples(checks.check_unique_combination(table, ["name", "size"])) == [
        (None, 2, 2)
    ]
    for allowed in (["a"], table.filter("size IS NOT NULL")):
        assert collect_tuples(checks.check_accepted_values(table, "name", allowed)) == [
            ("name", "", 1)
        ]


def test_quality_report_matches_violation_counts(table):
    tables = {"full": table, "empty": table.limit(0)}
    report_df = checks.quality_report(tables, dict.fromkeys(tables, RULES))
    violation_counts = {
        (name, rule.name, rule.column): checks.find_violations(df, rule).count()
        for name, df in tables.items()
        for rule in RULES
    }
    assert row_multiset(report_df) == {
        (*check, count, count == 0): 1 for check, count in violation_counts.items()
    }


def test_negative_rate_fails_checks_in_every_layer(spark, lake):
    def rebuild_and_check(amount):
        lake.bronze(OIL).replace(bronze(spark, OIL, make_bronze_row(oil=amount)))
        build_silver(lake)
        build_marts(lake)
        return check_lake(lake, run_at(f"with {amount}"))

    assert rebuild_and_check(1).passed
    result = rebuild_and_check(-1)
    failed_tables = {
        name for name, *_ in collect_tuples(result.report.filter("NOT passed"))
    }
    assert failed_tables == {
        "oil_bronze",
        "oil_silver",
        "unified",
        "daily",
        "monthly",
        "annual",
    }
    assert (result.passed, result.failed_checks) == (False, 6)
    assert lake.quality_log().read().count() == 2 * 52


def test_dropped_row_fails_only_count_reconciliation(spark):
    raw_rows = [
        {"prod_date": "1/1/2020", "gas": "1"},
        {"prod_date": "?", "gas": "", "nitrogen": "?"},
    ]
    reconcile_args = (
        make_df(spark, raw_rows, schemas.raw(GAS)),
        bronze(spark, GAS, make_bronze_row(gas=1)),
        GAS,
    )
    assert collect_tuples(reconcile_counts(*reconcile_args)) == [("gas", 2, 1, False)]
    assert collect_tuples(reconcile_date_range(*reconcile_args)) == [
        ("gas", *[date(2020, 1, 1)] * 4, True)
    ]
    null_counts = set(collect_tuples(reconcile_nulls(*reconcile_args)))
    assert null_counts == {("gas", "gas", 0, 0, True), ("gas", "nitrogen", 1, 1, True)}


def test_layer_reconciliation_detects_stale_mart_and_duplicate_key(spark):
    gas_df = bronze(spark, GAS, make_bronze_row(gas=1), make_bronze_row(gas=1))
    facts_df = union_feeds(
        {OIL: bronze(spark, OIL, make_bronze_row(oil=5)), GAS: gas_df}
    )
    marts = {
        period: summarize(aggregate_by_key(facts_df))
        for period, summarize in SUMMARIES.items()
    }
    marts["monthly"] = marts["monthly"].limit(0)
    oil_totals_df = reconcile_layers(facts_df, marts).filter("measure = 'oil'")
    assert collect_tuples(oil_totals_df) == [(2020, "oil", 5, 10, 0, 10, 5)]
