"""Silver layer: clean each feed, then full outer join the two on the business key.

The join is many-to-many, so duplicate keys fan out. Keys that contain a null never match.
Unmatched rows are kept, with nulls for the other feed's measures.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, day, lit, when, year

from barrelhouse.feeds import GAS, KEY, LABEL_COLUMNS, OIL, SORT_KEY, Feed
from barrelhouse.functions.decimals import exact_add, exact_multiply, zero_if_null
from barrelhouse.functions.predicates import all_not_null
from barrelhouse.operators.cleaning import fill_null_measures
from barrelhouse.operators.joins import SaltingConfig, full_outer_join, union_all


def union_feeds(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union several feeds, adding ``domain`` and each feed's main measure as ``amount``.

    Measures that a feed does not have are null in its rows.
    """
    return union_all(
        df.withColumns({"domain": lit(feed.domain), "amount": col(feed.main_measure)})
        for feed, df in tables.items()
    )


def to_silver(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Select the key and measure columns, filling null measures with 0. No rows are dropped."""
    return fill_null_measures(bronze.select(*feed.columns), feed.measures)


def unify_facts(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str] = KEY,
    salting: SaltingConfig = SaltingConfig(),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Full outer join two fact tables, giving one row per matching pair or unmatched row."""
    right_cols = [name for name in right.columns if name not in join_keys]
    return full_outer_join(left, right, join_keys, salting, partition_by).select(
        *left.columns, *right_cols
    )


def liquids_total(unified: DataFrame) -> DataFrame:
    """Add ``liquids_total``: oil plus condensate, or 0 without an oil row. Excludes ``liquids``."""
    return unified.withColumn(
        "liquids_total", exact_add(zero_if_null("oil"), zero_if_null("condensate"))
    )


def gas_total(unified: DataFrame) -> DataFrame:
    """Add ``gas_total``: gas plus nitrogen, or 0 without a gas row."""
    return unified.withColumn("gas_total", _total_gas())


def silver_unified(
    oil: DataFrame, gas: DataFrame, salting: SaltingConfig = SaltingConfig()
) -> DataFrame:
    """Build the unified table from the bronze or silver rows of both feeds.

    Keys that differ only by month (at most twelve) are colocated in one partition. Their repeated
    labels then compress very well, both in the join's shuffle and in the next one.
    """
    series_key = year("prod_date").cast("long") * 100 + day("prod_date")
    left = to_silver(oil, OIL).withColumn("_series", series_key)
    right = to_silver(gas, GAS).withColumn("_series", series_key)
    joined = unify_facts(
        left, right, (*SORT_KEY, "_series"), salting, (*LABEL_COLUMNS, "_series")
    )
    return gas_total(liquids_total(joined.drop("_series")))


def aggregate_by_key(facts: DataFrame) -> DataFrame:
    """Compute the unified table's totals per business key from the unioned feeds, without a join.

    The result has ``oil``, ``condensate`` and ``gas_total``, so it produces the same marts as the
    unified table. Reports that do not need individual joined rows use it: it takes one shuffle,
    and skewed keys are partially aggregated before that shuffle instead of fanning out after it.
    """
    agg_exprs = [
        expr.alias(name) for name, expr in unified_aggregates(lit(True)).items()
    ]
    return facts.groupBy(*KEY).agg(*agg_exprs)


def unified_aggregates(condition: Column) -> dict[str, Column]:
    """Return the ``aggregate_by_key`` expressions, limited to unioned rows matching ``condition``."""
    is_oil = condition & (col("domain") == OIL.domain)
    is_gas = condition & (col("domain") == GAS.domain)
    oil_count = count_if(is_oil)
    gas_count = count_if(is_gas)
    is_matched = all_not_null(KEY) & (oil_count > 0) & (gas_count > 0)

    def sum_with_fanout(in_feed: Column, amount: Column, fanout: Column) -> Column:
        return exact_multiply(
            F.sum(when(in_feed, amount)), when(is_matched, fanout).otherwise(1)
        )

    return {
        "oil_rows": oil_count,
        "gas_rows": gas_count,
        "unified_rows": when(is_matched, oil_count * gas_count).otherwise(
            oil_count + gas_count
        ),
        "oil": sum_with_fanout(is_oil, zero_if_null("oil"), gas_count),
        "condensate": sum_with_fanout(is_oil, zero_if_null("condensate"), gas_count),
        "gas_total": zero_if_null(sum_with_fanout(is_gas, _total_gas(), oil_count)),
    }


def find_duplicate_keys(facts: DataFrame) -> DataFrame:
    """Return the business keys with more than one unified row, along with per-feed row counts."""
    counts = aggregate_by_key(facts).select(
        *KEY, "unified_rows", "oil_rows", "gas_rows"
    )
    return counts.filter("unified_rows > 1")


def feed_coverage(facts: DataFrame) -> DataFrame:
    """Count matched, oil-only, gas-only and null keys for each year and operator."""
    is_joinable = all_not_null(KEY)
    in_oil = col("oil_rows") > 0
    in_gas = col("gas_rows") > 0
    grouped = aggregate_by_key(facts).groupBy(
        year("prod_date").cast("long").alias("year"), "operator"
    )
    return grouped.agg(
        count_if(is_joinable & in_oil & in_gas).alias("matched_keys"),
        count_if(is_joinable & ~in_gas).alias("oil_only_keys"),
        count_if(is_joinable & ~in_oil).alias("gas_only_keys"),
        count_if(~is_joinable).alias("null_keys"),
    )


def _total_gas() -> Column:
    return exact_add(zero_if_null("gas"), zero_if_null("nitrogen"))
