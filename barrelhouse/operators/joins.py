"""Skew-tolerant joins and merges."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from barrelhouse.functions.predicates import all_of, all_not_null
from barrelhouse.session import repartition_across_cores

# When true (the default), Spark requires both sides of a join to be partitioned by all join keys.
REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using null-safe equality.

    Lookup tables here grow with the data, so there is no broadcast hint: Spark broadcasts the
    table if its measured size is small, and otherwise splits skewed partitions. Splitting requires
    both sides to be shuffled for the join itself. Null-safe equality forces that shuffle, even
    when ``lookup_df`` has just been grouped by the same keys.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def old(column: str) -> Column:
    """Reference a target column in an ``upsert`` or ``update_from`` expression."""
    return col(f"old.{column}")


def new(column: str) -> Column:
    """Reference a source column in an ``upsert`` or ``update_from`` expression."""
    return col(f"new.{column}")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_when: Column,
    updates: Mapping[str, Column],
    inserts: Mapping[str, Column],
) -> DataFrame:
    """Return ``target`` after a null-safe ``MERGE`` with a source that has one row per key.

    ``updates`` is applied to matched rows that satisfy ``update_when``. New keys are inserted with
    the values in ``inserts`` and null in the remaining columns. All other rows are unchanged.
    """
    joined_df = _null_safe_join(target, source, keys, "full_outer")
    flagged_df = joined_df.withColumn("_updated", new("_present") & update_when)

    def merge_column(name: str) -> Column:
        insert_value = new(name) if name in keys else inserts.get(name)
        merge_expr = when(old("_present").isNull(), insert_value)
        if name in updates:
            merge_expr = merge_expr.when(col("_updated"), updates[name])
        return merge_expr.otherwise(old(name)).alias(name)

    return flagged_df.select([merge_column(name) for name in target.columns])


def update_from(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    where: Column,
    updates: Mapping[str, Column],
) -> DataFrame:
    """Apply ``updates`` to the target rows that match a source row and satisfy ``where``."""
    joined_df = _null_safe_join(target, source, keys, "left")
    flagged_df = joined_df.withColumn("_updated", new("_present") & where)

    def update_column(name: str) -> Column:
        if name not in updates:
            return old(name).alias(name)
        return when(col("_updated"), updates[name]).otherwise(old(name)).alias(name)

    return flagged_df.select([update_column(name) for name in target.columns])


def _null_safe_join(
    target: DataFrame, source: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    target = target.withColumn("_present", lit(True)).alias("old")
    source = source.withColumn("_present", lit(True)).alias("new")
    return target.join(
        source, all_of(old(key).eqNullSafe(new(key)) for key in keys), how
    )


@dataclass(frozen=True)
class SaltingConfig:
    """Settings for detecting and salting hot keys in ``full_outer_join``. None affects the result.

    Attributes:
        sample_fraction: Fraction of rows sampled to estimate row counts per key.
        rows_per_slice: Target output rows per salt bucket. Keys that exceed it are salted.
        max_slices: Maximum salt buckets per key, which also caps replication of the other side.
        max_keys: Maximum number of keys to salt, largest first, which bounds the broadcast size.
            Any remaining key accounts for less than ``1 / max_keys`` of the output.
    """

    sample_fraction: float = 0.01
    rows_per_slice: int = 50_000
    max_slices: int = 4_096
    max_keys: int = 10_000


def full_outer_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salting: SaltingConfig = SaltingConfig(),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``left.join(right, keys, "full_outer")``, salting hot keys to reduce skew.

    Spark's skew join optimization does not support full outer joins, so the larger side of each
    hot key is split into salt buckets and the smaller side is replicated to every bucket.

    ``partition_by`` optionally names a subset of the join keys to partition on. Only a few distinct
    join keys should share each partitioning value. It takes effect only when the
    ``REQUIRE_ALL_CLUSTER_KEYS_CONF`` setting is false.
    """
    key_estimates_df = _find_hot_keys(left, right, keys, salting)
    # Collect the hot keys once so that both sides and any retried tasks salt them consistently.
    top_keys = (
        key_estimates_df.orderBy(desc("_result_rows")).limit(salting.max_keys).toArrow()
    )
    if top_keys.num_rows == 0:
        if partition_by:
            left, right = left.repartition(*partition_by), right.repartition(
                *partition_by
            )
        return left.join(right, list(keys), "full_outer")
    hot_keys_df = left.sparkSession.createDataFrame(top_keys, key_estimates_df.schema)
    # Salt buckets have small inputs but large outputs, so AQE must not coalesce their partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        _add_salt(df, side, hot_keys_df, keys).repartition(
            num_partitions, *(partition_by or keys), "_slice"
        )
        for side, df in {"left": left, "right": right}.items()
    )
    joined_df = left.join(right, [*keys, "_slice"], "full_outer")
    # Drop replicas that landed in an empty bucket: the original row has matches in other buckets.
    # Keys containing a null never match, so they are only split and never replicated.
    return joined_df.filter("_left_original OR _right_original").drop(
        "_slice", "_left_original", "_right_original"
    )


def _find_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salting: SaltingConfig
) -> DataFrame:
    """Return hot keys with their bucket count (``_slices``) and side to replicate (``_copied``)."""
    sampled_df = union_all(
        df.select(*keys, lit(side).alias("_side")).sample(salting.sample_fraction, seed)
        for seed, (side, df) in enumerate({"left": left, "right": right}.items())
    )
    left_count = count_if(col("_side") == "left") / salting.sample_fraction
    right_count = count_if(col("_side") == "right") / salting.sample_fraction
    can_match = all_not_null(keys)
    output_count = greatest(
        when(can_match, left_count * right_count), left_count + right_count
    )
    smaller_side = when(left_count < right_count, "left").otherwise("right")
    num_buckets = least(
        ceil(output_count / salting.rows_per_slice), lit(salting.max_slices)
    )
    key_estimates_df = sampled_df.groupBy(*keys).agg(
        output_count.alias("_result_rows"),
        num_buckets.alias("_slices"),
        when(can_match, smaller_side).alias("_copied"),
    )
    return key_estimates_df.filter("_slices > 1")


def _add_salt(
    df: DataFrame, side: str, hot_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the salt column ``_slice`` to one side of a join.

    A hot key's rows go to every bucket on the replicated side, and to one bucket each on the split
    side. All other keys use bucket 0.

    Identical rows are counted and distributed round-robin, starting at a bucket chosen by their
    hash. This spreads exact duplicates too, and is deterministic across task retries.
    """
    joined_df = lookup_join(df, broadcast(hot_keys_df), keys)
    num_buckets = col("_slices")
    is_replicated = col("_copied").eqNullSafe(side)
    is_split = num_buckets.isNotNull() & ~is_replicated
    unsplit_df = joined_df.filter(~is_split).select(
        *df.columns,
        explode(sequence(lit(0), coalesce(num_buckets - 1, lit(0)))).alias("_slice"),
        (~is_replicated).alias(f"_{side}_original"),
    )
    row_counts_df = (
        joined_df.filter(is_split)
        .groupBy(*df.columns, num_buckets)
        .agg(count("*").alias("_rows"))
    )
    bucket_offsets = explode(sequence(lit(0), least("_rows", num_buckets) - 1))
    bucket_counts_df = row_counts_df.withColumn("_turn", bucket_offsets).select(
        *df.columns,
        ((pmod(xxhash64(*df.columns), num_buckets) + col("_turn")) % num_buckets).alias(
            "_slice"
        ),
        lit(True).alias(f"_{side}_original"),
        expr("(_rows - _turn - 1) div _slices + 1").alias("_rows"),
    )
    # Repartition before exploding the counts, or one task would generate every duplicate of a row.
    split_df = repartition_across_cores(bucket_counts_df, *keys, "_slice").withColumn(
        "_rows", expr("explode(sequence(1, _rows))")
    )
    return unsplit_df.unionByName(split_df.drop("_rows"))
