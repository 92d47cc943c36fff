"""Data quality rules for the lake's tables, and the jobs that validate them."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from barrelhouse.feeds import FEEDS, GAS, KEY, LINEAGE_COLUMNS, OIL, Feed
from barrelhouse.operators.checks import (
    AtLeast,
    NotNull,
    Rule,
    Unique,
    UniqueKey,
    build_table_report,
    quality_report,
    quality_violations,
)
from barrelhouse.operators.joins import union_all
from barrelhouse.operators.marts import (
    ANNUAL_GROUP,
    GROUPS,
    SUMMARIES,
    SUMS,
    find_mismatched_groups,
)
from barrelhouse.operators.pair_checks import count_unified_failures, unified_violations
from barrelhouse.operators.reconciliation import reconcile_layers, reconcile_staging
from barrelhouse.operators.unify import aggregate_by_key, to_silver, union_feeds
from barrelhouse.runs import Run
from barrelhouse.session import materialize
from barrelhouse.sources.lake import Lake
from barrelhouse.sources.landing import Landing
from barrelhouse.sources.versions import WriteId

logger = logging.getLogger(__name__)


def _build_rules(not_null: Sequence[str], non_negative: Sequence[str]) -> list[Rule]:
    return [*map(NotNull, not_null), *map(AtLeast, non_negative)]


# Non-nullable key columns. Basin and location may be null.
_REQUIRED = ("prod_date", "field", "operator")

RULES: dict[str, list[Rule]] = {
    "oil_bronze": _build_rules([*_REQUIRED, *LINEAGE_COLUMNS], OIL.measures),
    "gas_bronze": _build_rules([*_REQUIRED, *LINEAGE_COLUMNS], GAS.measures),
    "oil_silver": _build_rules(_REQUIRED, OIL.measures),
    "gas_silver": _build_rules(_REQUIRED, GAS.measures),
    "unified": [
        UniqueKey(KEY),
        *_build_rules(_REQUIRED, ["liquids_total", "gas_total"]),
    ],
    "daily": [Unique("prod_date"), *_build_rules(["prod_date"], list(SUMS))],
    "monthly": _build_rules(["year", "month"], list(SUMS)),
    "annual": _build_rules(["year"], list(SUMS)),
    "field_catalog": [Unique("field"), NotNull("field")],
}


@dataclass(frozen=True)
class ValidationResult:
    """The result of a validation: a ``report`` with one row per check, and the number that failed."""

    report: DataFrame
    failed_checks: int

    @property
    def passed(self) -> bool:
        return self.failed_checks == 0


def check_bronze(
    bronze: Mapping[Feed, DataFrame], catalog: DataFrame
) -> ValidationResult:
    """Validate bronze, the catalog, and the silver tables and marts that a build would produce.

    The feeds are not joined. A failed check does not stop other checks or modify any data.
    """
    facts = union_feeds(bronze)
    tables = _build_non_unified_tables(bronze, catalog)
    unified = build_table_report(
        "unified", count_unified_failures(facts, RULES["unified"])
    )
    return _build_validation_result(
        [quality_report(tables, {name: RULES[name] for name in tables}), unified]
    )


def bronze_violations(
    bronze: Mapping[Feed, DataFrame], catalog: DataFrame
) -> DataFrame:
    """Return the invalid row or duplicate value for each failure that ``check_bronze`` counts."""
    tables = _build_non_unified_tables(bronze, catalog)
    unified = unified_violations(bronze[OIL], bronze[GAS], "unified", RULES["unified"])
    violations = (
        quality_violations(tables, {name: rules}) if name in tables else unified
        for name, rules in RULES.items()
    )
    return union_all(violations)


def check_stored(
    lake: Lake, rules: Mapping[str, Sequence[Rule]] = RULES, freshness: bool = True
) -> ValidationResult:
    """Validate the lake's stored tables without modifying them.

    With ``freshness``, also compare each mart's groups with those computed from current bronze.
    """
    stored = {name: table for (_, name), table in lake.main_tables().items()}
    tables = {name: stored[name].read() for name in rules}
    expected = compute_expected_marts(lake.facts()) if freshness else {}
    freshness_reports = (
        _check_mart_freshness(lake, period, mart) for period, mart in expected.items()
    )
    return _build_validation_result([quality_report(tables, rules), *freshness_reports])


def check_lake(
    lake: Lake,
    run: Run,
    rules: Mapping[str, Sequence[Rule]] = RULES,
    freshness: bool = False,
) -> ValidationResult:
    """Validate the lake's stored tables and append the results to its quality log."""
    result = check_stored(lake, rules, freshness)
    audit_cols = {"run_id": lit(run.id), "checked_at": lit(run.at)}
    lake.quality_log().append(result.report.withColumns(audit_cols), WriteId(run.id))
    return result


def reconcile_landing(
    lake: Lake, landing: Landing, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Compare row counts, date ranges and null measures between all landing files and bronze."""

    def reconcile_feed(feed: Feed) -> DataFrame:
        raw = landing.read(
            feed, materialize(landing.inventory([feed]).select("source_file"))
        )
        return reconcile_staging(raw, lake.bronze(feed).read(), feed)

    return union_all(map(reconcile_feed, feeds))


def reconcile_marts(lake: Lake) -> DataFrame:
    """Compare yearly totals between bronze and the stored marts."""
    marts = {period: lake.mart(period).read() for period in SUMMARIES}
    return reconcile_layers(lake.facts(), marts)


def _build_validation_result(reports: Sequence[DataFrame]) -> ValidationResult:
    report = materialize(union_all(reports))
    result = ValidationResult(report, report.filter("NOT passed").count())
    if not result.passed:
        logger.warning("%d data checks failed", result.failed_checks)
    return result


def _build_non_unified_tables(
    bronze: Mapping[Feed, DataFrame], catalog: DataFrame
) -> dict[str, DataFrame]:
    """Build every table to be validated except the unified table."""
    tables = {"field_catalog": catalog, **compute_expected_marts(union_feeds(bronze))}
    for feed, df in bronze.items():
        tables[f"{feed.domain}_bronze"] = df
        tables[f"{feed.domain}_silver"] = to_silver(df, feed)
    return tables


def compute_expected_marts(facts: DataFrame) -> dict[str, DataFrame]:
    """Compute all three marts from unioned bronze rows, without joining the feeds."""
    key_totals = materialize(
        aggregate_by_key(facts).select("prod_date", *ANNUAL_GROUP[1:], *SUMS.values())
    )
    return {period: summarize(key_totals) for period, summarize in SUMMARIES.items()}


def _check_mart_freshness(lake: Lake, period: str, expected: DataFrame) -> DataFrame:
    stale_groups = find_mismatched_groups(
        lake.mart(period).read(), expected, GROUPS[period]
    )
    check_cols = lit("up_to_date").alias("check_name"), lit("key").alias("column_name")
    return build_table_report(
        period, stale_groups.agg(*check_cols, count("*").alias("failures"))
    )
