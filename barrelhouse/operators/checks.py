"""Data quality checks. Each ``check_`` function returns its violations; an empty result passes.

The rule classes declare the same checks for ``quality_report``, which only counts violations and
so can evaluate all of a table's rules in a single pass.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from barrelhouse.functions.decimals import zero_if_null
from barrelhouse.functions.predicates import any_of
from barrelhouse.operators.joins import lookup_join, union_all


@dataclass(frozen=True)
class NotNull:
    """A column must not contain nulls. Empty strings pass."""

    column: str
    name = "not_null"

    def violated(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class AtLeast:
    """Values must be at least ``bound``, or strictly greater if not ``inclusive``. Nulls pass."""

    column: str
    bound: int | Decimal = 0
    inclusive: bool = True

    @property
    def name(self) -> str:
        if self.inclusive:
            return "non_negative" if self.bound == 0 else f"at_least_{self.bound}"
        return f"above_{self.bound}"

    def violated(self) -> Column:
        value = col(self.column)
        return value < self.bound if self.inclusive else value <= self.bound


@dataclass(frozen=True)
class AcceptedValues:
    """A column must exactly match one of the accepted values. Nulls pass."""

    column: str
    values: tuple[str, ...]
    name = "accepted_values"

    def violated(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Unique:
    """A column must be unique. Nulls pass, and each duplicated value counts as one failure."""

    column: str
    name = "unique"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def violated(self) -> Column:
        return isnotnull(self.column) & (col("row_count") > 1)


@dataclass(frozen=True)
class UniqueKey:
    """A composite key must be unique. Nulls compare equal; each duplicated key is one failure."""

    columns: tuple[str, ...]
    name = "unique_key"
    column = "key"

    def violated(self) -> Column:
        return col("row_count") > 1


# Row rules are evaluated per row. Group rules check ``row_count`` after grouping by ``columns``.
RowRule = NotNull | AtLeast | AcceptedValues
GroupRule = Unique | UniqueKey
Rule = RowRule | GroupRule


def find_violations(df: DataFrame, rule: Rule) -> DataFrame:
    """Return the rows that violate a row rule, or the keys and counts that violate a group rule."""
    if isinstance(rule, GroupRule):
        df = _row_counts(df, rule.columns)
    return df.filter(rule.violated())


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows in which ``column`` is null."""
    return find_violations(df, NotNull(column))


def check_range(
    df: DataFrame, column: str, min_value: int | Decimal = 0, inclusive: bool = True
) -> DataFrame:
    """Return rows in which ``column`` violates the lower bound."""
    return find_violations(df, AtLeast(column, min_value, inclusive))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of ``column``."""
    return find_violations(df, Unique(column))


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicated value combinations of ``columns``."""
    return find_violations(df, UniqueKey(tuple(columns)))


def check_accepted_values(
    df: DataFrame,
    column: str,
    allowed: Sequence[str] | DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each ``bad_value`` of a column with its ``row_count`` per ``by`` group.

    ``allowed`` is a list of values, or a DataFrame that holds them in a column of the same name.
    """
    counts_df = _row_counts(df.filter(isnotnull(column)), [*by, column])
    if isinstance(allowed, DataFrame):
        invalid_df = lookup_join(
            counts_df, allowed.select(column).distinct(), [column], "left_anti"
        )
    else:
        invalid_df = find_violations(counts_df, AcceptedValues(column, tuple(allowed)))
    return invalid_df.select(
        *by,
        lit(column).alias("column_name"),
        col(column).alias("bad_value"),
        "row_count",
    )


def quality_report(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Return one row per table and rule, with its number of ``failures``."""
    return union_all(
        build_table_report(name, _count_failures(tables[name], table_rules))
        for name, table_rules in rules.items()
    )


def build_table_report(table_name: str, counts_df: DataFrame) -> DataFrame:
    """Add the table name and a ``passed`` flag to each check's ``failures`` count."""
    passed = (col("failures") == 0).alias("passed")
    return counts_df.select(lit(table_name).alias("table_name"), "*", passed)


def quality_violations(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Return one row per failure counted by ``quality_report``, with its table's columns."""
    return union_all(
        violations_df.select(lit(name).alias("table_name"), "*")
        for name, table_rules in rules.items()
        for violations_df in _iter_violations(tables[name], table_rules)
    )


def _iter_violations(df: DataFrame, rules: Sequence[Rule]) -> Iterator[DataFrame]:
    """Yield the violations of all row rules from a single scan, then those of each group rule."""
    row_rules = [rule for rule in rules if isinstance(rule, RowRule)]
    if row_rules:
        violated_rules = array(
            [when(r.violated(), struct(rule_id_columns(r))) for r in row_rules]
        )
        invalid_df = df.filter(any_of(rule.violated() for rule in row_rules))
        yield invalid_df.select(inline(array_compact(violated_rules)), "*")
    for rule in rules:
        if isinstance(rule, GroupRule):
            yield find_violations(df, rule).select(*rule_id_columns(rule), "*")


def _count_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count failures per rule. Row rules share the first group rule's scan; the others rescan."""
    group_rules = [rule for rule in rules if isinstance(rule, GroupRule)]
    count_exprs = {
        rule: count_if(rule.violated()) for rule in rules if rule not in group_rules
    }
    if not group_rules:
        return aggregate_rule_failures(df, count_exprs)

    first_rule, *remaining_rules = group_rules
    aliases = {rule: f"_failures_{index}" for index, rule in enumerate(count_exprs)}
    grouped_df = _row_counts(
        df, first_rule.columns, *[count_exprs[r].alias(n) for r, n in aliases.items()]
    )
    totals = {rule: zero_if_null(F.sum(name)) for rule, name in aliases.items()}
    report_df = aggregate_rule_failures(
        grouped_df, {**totals, first_rule: count_if(first_rule.violated())}
    )
    return union_all(
        [report_df, *(_count_failures(df, [rule]) for rule in remaining_rules)]
    )


def aggregate_rule_failures(
    df: DataFrame, count_exprs: Mapping[Rule, Column]
) -> DataFrame:
    """Return one row per rule, with the result of its aggregate expression as ``failures``."""
    results = [
        struct(*rule_id_columns(rule), count.alias("failures"))
        for rule, count in count_exprs.items()
    ]
    return df.agg(array(results).alias("results")).select(inline("results"))


def rule_id_columns(rule: Rule) -> list[Column]:
    """Return the columns that identify a rule in a report."""
    return [lit(rule.name).alias("check_name"), lit(rule.column).alias("column_name")]


def _row_counts(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"), *extra_aggs)
