"""Build shards of nearly equal byte size using histogram sort (Kale and Krishnan, 1993).

Rows are ordered by a sort key. Each pass counts the exact bytes and rows between probe keys, then
adds probes to the buckets that still contain a shard boundary. Passes read three numbers per row,
and the documents are shuffled only once, at the end. Only Spark's built-in functions are used.

A shard consists of many key ranges, each sorted by its own task. The histogram gives each range's
row offset, so rows are numbered within a shard without moving the shard to a single partition.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    least,
    lit,
    row_number,
    split,
    struct,
    when,
    xxhash64,
)

from barrelhouse.llm.documents import temp_column_name, text_bytes, text_or_empty
from barrelhouse.session import get_parallelism
from barrelhouse.steps import Steps

RANGE_BYTES = 128 << 20
# Caps the histogram collected to the driver. Past this limit, ranges grow and their sorts spill.
MAX_RANGES = 100_000
_PROBES_PER_BOUNDARY = 128
_MIN_LONG = -(2**63)

type _Key = tuple[int, int]


def assign_shards(
    docs: DataFrame,
    shards: int,
    tolerance: float = 0.001,
    max_group_fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Return ``docs`` with ``size``, ``shard`` and ``slot`` columns, sorted by shard and slot.

    ``size`` is the text's UTF-8 byte length plus one, so null and empty texts have size 1. ``slot``
    is a contiguous 0-based row index within the shard, in an order randomized by ``seed``. Each
    boundary is within ``tolerance`` (a fraction of a shard's bytes) of its ideal position, or as
    close as whole groups allow. A shard may be empty next to a text that is larger than a shard.

    Identical texts form a group and share a shard, ordered by ``doc_id`` with nulls first. A group
    larger than ``max_group_fraction`` of a shard's bytes is split by ``doc_id`` like any other
    rows. Duplicate rows always stay together and get consecutive slots.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    group_col = temp_column_name("group")
    member_col = temp_column_name("member")
    range_col = temp_column_name("range")
    keyed_df = docs.withColumns(
        {
            "size": text_bytes() + 1,
            group_col: xxhash64(lit(seed), text_or_empty()),
            member_col: coalesce(col("doc_id").cast("long"), lit(_MIN_LONG)),
        }
    )
    with Steps(docs.sparkSession) as steps:
        keys_df = steps.store(
            keyed_df.select(group_col, member_col, "size").toDF(
                "group", "member", "size"
            )
        )
        ranges = _find_ranges(keys_df, shards, tolerance, max_group_fraction)

    starts = [key_range.start for key_range in ranges]
    assigned_df = keyed_df.withColumn(
        range_col, _find_floor_index(starts, col(group_col), col(member_col))
    )
    index_in_range = (
        row_number().over(Window.partitionBy(range_col).orderBy(group_col, member_col))
        - 1
    )
    columns = {
        "shard": _long_array_literal([key_range.shard for key_range in ranges])[
            col(range_col)
        ].cast("int"),
        "slot": _long_array_literal([key_range.first_slot for key_range in ranges])[
            col(range_col)
        ]
        + index_in_range,
    }
    return (
        assigned_df.repartitionById(len(ranges), range_col)
        .withColumns(columns)
        .drop(group_col, member_col, range_col)
    )


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Write ``docs`` to a new Parquet table, partitioned by shard and sorted by slot."""
    sharded_df = assign_shards(docs, shards, seed=seed).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.partitionBy("shard").parquet(path)


@dataclass(frozen=True)
class _HistogramBucket:
    """Key bounds, row count and byte size of the rows between two consecutive probes."""

    low: _Key
    high: _Key
    rows: int
    size: int

    @property
    def is_one_group(self) -> bool:
        return self.low[0] == self.high[0]

    def probes(self, count: int) -> set[_Key]:
        """Return evenly spaced keys across the bucket's groups, or a single group's members."""
        low, high = (bound[self.is_one_group] for bound in (self.low, self.high))
        split_points = {high - (high - low) * step // count for step in range(count)}
        return {
            (self.low[0], point) if self.is_one_group else (point, _MIN_LONG)
            for point in split_points
        }


@dataclass(frozen=True)
class _ShardRange:
    start: _Key
    shard: int
    first_slot: int


def _find_ranges(
    keys_df: DataFrame, shards: int, tolerance: float, max_group_fraction: float
) -> list[_ShardRange]:
    buckets = _build_histogram(keys_df, [(_MIN_LONG, _MIN_LONG)])
    if not buckets:
        return [_ShardRange((_MIN_LONG, _MIN_LONG), 0, 0)]
    total_bytes = buckets[0].size
    shard_bytes = total_bytes / shards
    range_bytes = max(
        min(RANGE_BYTES, total_bytes / get_parallelism(keys_df.sparkSession)),
        total_bytes / MAX_RANGES,
    )

    def get_probe_count(bucket: _HistogramBucket, byte_offset: int) -> int:
        if (
            bucket.low == bucket.high
            or bucket.is_one_group
            and bucket.size <= max_group_fraction * shard_bytes
        ):
            return 0
        first = byte_offset / shard_bytes + tolerance
        last = (byte_offset + bucket.size) / shard_bytes - tolerance
        num_boundaries = max(0, min(int(last), shards - 1) - int(first))
        oversize_probes = (
            int(4 * bucket.size / range_bytes) if bucket.size > range_bytes else 0
        )
        return max(
            min(num_boundaries * _PROBES_PER_BOUNDARY, MAX_RANGES), oversize_probes
        )

    while True:
        byte_offsets = accumulate((bucket.size for bucket in buckets), initial=0)
        new_probes = [
            bucket.probes(get_probe_count(bucket, start))
            for bucket, start in zip(buckets, byte_offsets)
        ]
        if not any(new_probes):
            return _merge_buckets(buckets, shard_bytes, range_bytes)
        buckets = _build_histogram(
            keys_df, sorted({bucket.low for bucket in buckets}.union(*new_probes))
        )


def _build_histogram(keys_df: DataFrame, probes: list[_Key]) -> list[_HistogramBucket]:
    buckets_df = keys_df.groupBy(
        _find_floor_index(probes, col("group"), col("member"))
    ).agg(
        struct(F.min("group"), F.min("member")),
        struct(F.max("group"), F.max("member")),
        F.count("*"),
        F.sum("size"),
    )
    bucket_stats = sorted(buckets_df.collect())
    return [
        _HistogramBucket(tuple(low), tuple(high), rows, size)
        for _, low, high, rows, size in bucket_stats
    ]


def _merge_buckets(
    buckets: list[_HistogramBucket], shard_bytes: float, range_bytes: float
) -> list[_ShardRange]:
    """Assign each bucket to the shard containing its midpoint, and merge buckets into ranges."""
    ranges = []
    byte_offset = 0
    used_bytes = 0
    slot = 0
    for bucket in buckets:
        shard = int((byte_offset + bucket.size / 2) / shard_bytes)
        is_new_shard = not ranges or ranges[-1].shard != shard
        if is_new_shard or used_bytes + bucket.size > range_bytes:
            slot, used_bytes = 0 if is_new_shard else slot, 0
            ranges.append(_ShardRange(bucket.low, shard, slot))
        byte_offset = byte_offset + bucket.size
        used_bytes = used_bytes + bucket.size
        slot = slot + bucket.rows
    return ranges


def _find_floor_index(keys: list[_Key], group: Column, member: Column) -> Column:
    """Binary search the sorted ``keys`` for the index of the last one at or below a row's key."""
    groups, members = (_long_array_literal(part) for part in zip(*keys))

    def advance(index: Column, stride: Column) -> Column:
        candidate = least(index + stride, lit(len(keys) - 1))
        at_or_below = (groups[candidate] < group) | (
            (groups[candidate] == group) & (members[candidate] <= member)
        )
        return when(at_or_below, candidate).otherwise(index)

    strides = [1 << power for power in reversed(range(len(keys).bit_length()))]
    return aggregate(lit(strides), lit(0), advance)


def _long_array_literal(values: list[int]) -> Column:
    """Build a constant array from a single string to avoid one JVM call per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")
