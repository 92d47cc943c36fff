"""Find the keys that occur more than once in a corpus and count their occurrences.

A corpus has about as many n-grams as words, too many to shuffle as one row each. Instead, a task
pre-aggregates key counts within a *batch* of texts and sends each shard one packed block with that
shard's distinct keys. Shards sum the partial counts and return only repeated keys to each batch.

Only a key's first occurrence in a batch is routed to its shard, along with the count. Later
occurrences are known duplicates and pass through an arbitrary shard, so hot keys cause no skew.
Shard size is fixed, and the number of shards scales with the corpus.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from barrelhouse.llm.arrays import (
    argsort_by_group,
    lengths_to_offsets,
    pack,
    run_offsets,
    unpack,
)
from barrelhouse.llm.hashing import KeyTable, combine_hashes, hash_to_shard
from barrelhouse.llm.words import slice_batches
from barrelhouse.session import get_parallelism, prepare_python_tasks

KEYS_PER_SHARD = 1 << 20
# Above this limit each task handles several shards, as a shuffle cannot have millions of partitions.
MAX_TASKS = 1 << 17
# Larger batches produce fewer, larger blocks. This size keeps a batch under 2**16 rows.
_BATCH_BYTES = 3 << 20
# In-batch duplicates are routed in chunks of this size so that repeated passages compress well.
_ARROW_BATCH_ROWS = 8192

# Slots are split into low and high 16 bits because the high bits compress to almost nothing. Each
# batch also has one block with no keys, which carries its ``context``.
BLOCKS = """
    shard int, batch long, keys binary, low binary, high binary, counts binary, context binary
"""


@dataclass(frozen=True)
class Occurrences:
    """The key occurrences extracted from one batch.

    ``slots`` holds each key's position as an integer below 2**32, and ``context`` holds any batch
    metadata needed downstream. ``routes`` is an optional second hash of the values behind the keys.
    If set, it selects the shard, so keys can only collide within the same shard.
    """

    keys: np.ndarray
    slots: np.ndarray
    context: pa.RecordBatch
    routes: np.ndarray | None = None


@dataclass(frozen=True)
class Repeats:
    """The occurrences of repeated keys in one batch, sorted by slot, with corpus-wide counts."""

    batch: int
    keys: np.ndarray
    slots: np.ndarray
    counts: np.ndarray
    context: pa.RecordBatch


def find_repeats(
    docs: DataFrame,
    extract: Callable[[pa.RecordBatch], Occurrences],
    expected_keys: int,
) -> DataFrame:
    """Extract keys from ``docs`` with ``extract`` and return blocks of the repeated ones.

    ``docs`` must have ``text`` and ``row_key`` columns. Materialize the result before reusing it.
    """
    prepare_python_tasks(docs.sparkSession)
    shards = _shard_count(docs.sparkSession, expected_keys)

    def scatter_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch_id = TaskContext.get().partitionId() << 20
        for batch_id, rows in enumerate(
            slice_batches(batches, _BATCH_BYTES), first_batch_id
        ):
            yield from _scatter(batch_id, extract(rows), shards).to_batches()

    # Sort so that a retried task builds the same batches regardless of input row order.
    return _count_keys_by_shard(
        docs.sortWithinPartitions("row_key").mapInArrow(scatter_partition, BLOCKS),
        shards,
    )


def refine_repeats(
    blocks: DataFrame, derive: Callable[[Repeats], Occurrences]
) -> DataFrame:
    """Derive new keys from earlier repeats and return blocks of the new keys that repeat."""
    shards = _shard_count(blocks.sparkSession, count_repeats(blocks))
    scattered_df = map_repeats(
        blocks, lambda repeats: _scatter(repeats.batch, derive(repeats), shards), BLOCKS
    )
    return _count_keys_by_shard(scattered_df, shards)


def map_repeats(
    blocks: DataFrame, read: Callable[[Repeats], pa.Table], schema: str
) -> DataFrame:
    """Apply ``read`` to each batch, including batches with no repeats, and return its rows."""
    return blocks.groupBy("batch").applyInArrow(
        lambda table: read(_gather(table)), schema
    )


def count_repeats(blocks: DataFrame) -> int:
    """Count the key occurrences in materialized blocks."""
    return (blocks.agg(F.sum(length("high"))).first()[0] or 0) // 2


def _shard_count(spark: SparkSession, expected_keys: int) -> int:
    return max(get_parallelism(spark), -(-expected_keys // KEYS_PER_SHARD))


def _scatter(batch: int, occurrences: Occurrences, shards: int) -> pa.Table:
    order = np.argsort(occurrences.keys)
    runs = run_offsets(occurrences.keys[order])
    counts = np.zeros(len(order), np.uint32)
    counts[np.minimum.reduceat(order, runs[:-1])] = np.diff(runs)

    routing_keys = (
        occurrences.keys if occurrences.routes is None else occurrences.routes
    )
    chunk_ids = np.cumsum(counts == 0, dtype=np.uint64) // _ARROW_BATCH_ROWS
    shard_ids = hash_to_shard(
        np.where(counts, routing_keys, combine_hashes(chunk_ids, np.uint64(batch))),
        shards,
    )
    order = argsort_by_group(shard_ids, shards)
    bounds = run_offsets(shard_ids[order])
    offsets = np.append(bounds, len(counts))
    slots = occurrences.slots[order]
    num_blocks = len(bounds) - 1
    return pa.table(
        {
            "shard": np.append(
                shard_ids[order[bounds[:-1]]], np.int32(hash((batch,)) % shards)
            ),
            "batch": np.full(num_blocks + 1, batch),
            "keys": pack(occurrences.keys[order], offsets),
            "low": pack(slots.astype(np.uint16), offsets),
            "high": pack((slots >> 16).astype(np.uint16), offsets),
            "counts": pack(counts[order], offsets),
            "context": pa.array(
                [None] * num_blocks + [_serialize(occurrences.context)], pa.binary()
            ),
        }
    )


def _count_keys_by_shard(blocks: DataFrame, shards: int) -> DataFrame:
    partitioned_df = blocks.repartitionById(min(shards, MAX_TASKS), "shard")
    return partitioned_df.groupBy("shard").applyInArrow(_aggregate_shard, BLOCKS)


def _aggregate_shard(shard: pa.Table) -> pa.Table:
    """Replace a shard's partial counts with totals and drop the keys that occur only once."""
    keys, offsets = unpack(shard["keys"], np.uint64)
    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    counts = unpack(shard["counts"], np.uint32)[0]
    sums = np.add.reduceat(counts[order], runs[:-1], dtype=np.int64)
    totals = np.empty(len(keys), np.uint32)
    totals[order] = np.repeat(
        np.minimum(sums, 2**32 - 1).astype(np.uint32), np.diff(runs)
    )

    totals[counts == 0] = 0
    is_repeated = totals != 1
    offsets = lengths_to_offsets(is_repeated)[offsets]
    slot_columns = {name: unpack(shard[name], np.uint16)[0] for name in ("low", "high")}
    for name, values in {"keys": keys, "counts": totals, **slot_columns}.items():
        field_index = shard.schema.get_field_index(name)
        shard = shard.set_column(field_index, name, pack(values[is_repeated], offsets))
    return shard.filter((np.diff(offsets) > 0) | shard["context"].is_valid().to_numpy())


def _gather(blocks: pa.Table) -> Repeats:
    keys = unpack(blocks["keys"], np.uint64)[0]
    low, high = (
        unpack(blocks[name], np.uint16)[0].astype(np.int64) for name in ("low", "high")
    )
    counts = unpack(blocks["counts"], np.uint32)[0].copy()
    is_duplicate = counts == 0
    counts[is_duplicate] = KeyTable(keys[~is_duplicate], counts[~is_duplicate]).find(
        keys[is_duplicate]
    )[1]

    slots = high << 16 | low
    order = np.argsort(slots)
    context = pa.ipc.open_stream(
        blocks["context"].drop_null()[0].as_py()
    ).read_next_batch()
    return Repeats(
        blocks["batch"][0].as_py(), keys[order], slots[order], counts[order], context
    )


def _serialize(context: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, context.schema) as writer:
        writer.write_batch(context)
    return sink.getvalue().to_pybytes()
