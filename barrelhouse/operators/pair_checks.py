"""Data quality checks for the unified table, evaluated without computing the full join.

A key duplicated in both feeds joins to the Cartesian product of its rows. Each row rule here reads
only a key column or one feed's total, so a joined row fails if and only if its source row from
that feed does. A feed with no matching row has a total of 0, which the rules must allow.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, greatest, lit, when

from barrelhouse.feeds import GAS, KEY, OIL, Feed
from barrelhouse.functions.decimals import zero_if_null
from barrelhouse.functions.predicates import any_of, all_not_null
from barrelhouse.operators.checks import (
    RowRule,
    Rule,
    quality_violations,
    aggregate_rule_failures,
    rule_id_columns,
)
from barrelhouse.operators.joins import union_all
from barrelhouse.operators.unify import (
    gas_total,
    liquids_total,
    unified_aggregates,
    find_duplicate_keys,
    to_silver,
    union_feeds,
)

_TOTALS = {"liquids_total": OIL, "gas_total": GAS}
_OTHER_FEED = {OIL: GAS, GAS: OIL}


def count_unified_failures(facts_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count ``failures`` per rule from the unioned feeds. Group rules must use the business key."""
    aggregates = unified_aggregates(lit(True))

    def count_failing_rows(rule: RowRule) -> Column:
        if rule.column in KEY:
            return when(rule.violated(), aggregates["unified_rows"])
        other_feed_count = aggregates[
            f"{_OTHER_FEED[_TOTALS[rule.column]].domain}_rows"
        ]
        return count_if(rule.violated()) * greatest(
            when(all_not_null(KEY), other_feed_count), lit(1)
        )

    failure_cols = {
        rule: f"_failures_{i}"
        for i, rule in enumerate(rules)
        if isinstance(rule, RowRule)
    }
    count_exprs = [
        count_failing_rows(rule).alias(name) for rule, name in failure_cols.items()
    ]
    key_counts_df = (
        _with_totals(facts_df)
        .groupBy(*KEY)
        .agg(aggregates["unified_rows"].alias("row_count"), *count_exprs)
    )
    failures = {
        rule: count_if(rule.violated()) for rule in rules if rule not in failure_cols
    }
    failures |= {rule: zero_if_null(F.sum(name)) for rule, name in failure_cols.items()}
    return aggregate_rule_failures(key_counts_df, failures)


def unified_violations(
    oil_df: DataFrame, gas_df: DataFrame, table_name: str, rules: Sequence[Rule]
) -> DataFrame:
    """Return failing unified rows and duplicate keys, joining only the rows that fail.

    Rules on key columns must fail only for keys that contain a null, which never match in the join.
    """
    silver_dfs = {OIL: to_silver(oil_df, OIL), GAS: to_silver(gas_df, GAS)}
    row_rules = [rule for rule in rules if isinstance(rule, RowRule)]

    def get_feed_violations(feed: Feed) -> DataFrame:
        feed_rules = [
            rule for rule in row_rules if _TOTALS.get(rule.column, feed) == feed
        ]
        add_total = liquids_total if feed == OIL else gas_total
        invalid_df = add_total(silver_dfs[feed]).filter(
            any_of(rule.violated() for rule in feed_rules)
        )
        joined_df = invalid_df.join(silver_dfs[_OTHER_FEED[feed]], list(KEY), "left")
        joined_df = _with_totals(joined_df.select(*OIL.columns, *GAS.measures))
        return quality_violations({table_name: joined_df}, {table_name: feed_rules})

    duplicate_keys_df = find_duplicate_keys(union_feeds(silver_dfs)).withColumnRenamed(
        "unified_rows", "row_count"
    )
    key_violations = (
        duplicate_keys_df.select(
            lit(table_name).alias("table_name"),
            *rule_id_columns(rule),
            *KEY,
            "row_count",
        )
        for rule in rules
        if rule not in row_rules
    )
    return union_all(
        [get_feed_violations(OIL), get_feed_violations(GAS), *key_violations]
    )


def _with_totals(df: DataFrame) -> DataFrame:
    return gas_total(liquids_total(df))
