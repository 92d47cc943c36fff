"""Compute per-document perplexity by joining document n-grams to a sharded language model.

Frequent n-grams would skew the shards, so a bounded number of them is broadcast and scored
map-side. A Bloom filter drops most n-grams that are not in the model. The rest are shuffled in
packed blocks to the matching model shard, which sums their weights per document.

A large model is applied one model partition at a time. Each partition's shuffle data and broadcast
are released before the next one starts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, isnull, try_divide, xxhash64

from barrelhouse.llm.arrays import (
    from_byte_planes,
    argsort_by_group,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack,
    row_sums,
    run_offsets,
    single,
    to_lists,
    unpack,
)
from barrelhouse.llm.documents import attach, estimate_word_count, row_key
from barrelhouse.llm.hashing import BloomFilter, KeyTable, PackedBloomFilter
from barrelhouse.llm.kneser_ney import WEIGHT_UNIT, LanguageModel
from barrelhouse.llm.ngram_counts import ngram_keys
from barrelhouse.llm.words import Words, slice_batches
from barrelhouse.operators.joins import union_all
from barrelhouse.steps import Steps

FREQUENT_NGRAMS = 1 << 18
# A word counts toward ``n_echoes`` if it ends a window of this many words seen earlier in its text.
REPEAT_WINDOW_WORDS = 8
# Each model partition rescans the corpus, so the partition count is capped rather than the size.
_NGRAMS_PER_PART = 1 << 22
_MAX_MODEL_PARTITIONS = 4
_NGRAMS_PER_SHARD = 1 << 19
# Each shard gets one more replica for every this many corpus words per model n-gram.
_WORDS_PER_NGRAM = 32
# The Bloom filter's size budget is one byte per n-gram, clamped to these bounds.
_FILTER_BYTES = 8 << 20, 64 << 20

# The low 16 bits of a key select its partition and shard, so only the other six bytes are shuffled.
_SHARD_BITS = 16
# Each batch has one block without keys, whose ``docs`` field carries the map-side totals.
_TOTALS_SCHEMA = (
    "row_key string, n_words long, n_echoes long, n_scored long, weight long"
)
_REQUEST_SCHEMA = f"task int, batch long, keys binary, rows binary, docs array<struct<{_TOTALS_SCHEMA}>>"
_RESPONSE_SCHEMA = (
    f"batch long, rows binary, sums binary, docs array<struct<{_TOTALS_SCHEMA}>>"
)


def with_perplexity(
    docs: DataFrame, model: LanguageModel, frequent_ngrams: int = FREQUENT_NGRAMS
) -> DataFrame:
    """Add ``n_words``, ``n_echoes`` and ``perplexity`` columns to ``docs``.

    A null or empty text is scored as a single end-of-text token.
    """
    return attach(docs, perplexity_by_key(docs, model, frequent_ngrams))


def perplexity_by_key(
    docs: DataFrame,
    model: LanguageModel,
    frequent_ngrams: int = FREQUENT_NGRAMS,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Return a materialized table of ``n_words``, ``n_echoes`` and ``perplexity`` per ``row_key``.

    If ``wanted`` is given, rows whose ``row_key`` is not in it may have a null perplexity.
    """
    spark = docs.sparkSession
    num_parts = min(max(1, -(-model.size // _NGRAMS_PER_PART)), _MAX_MODEL_PARTITIONS)
    num_shards = min(
        max(1, -(-model.size // (num_parts * _NGRAMS_PER_SHARD))),
        (1 << _SHARD_BITS) // num_parts,
    )
    num_replicas = 1 + estimate_word_count(docs) // (
        _WORDS_PER_NGRAM * num_parts * num_shards * _NGRAMS_PER_SHARD
    )
    filter_bytes = int(np.clip(model.size // num_parts, *_FILTER_BYTES))
    frequent = _collect_frequent_ngrams(model, frequent_ngrams * num_parts)
    # Unlike a join, a Bloom filter selects the rows without shuffling their texts.
    row_filter = None if wanted is None else BloomFilter(wanted.select(_row_hash()))
    # Duplicate rows scale both sums equally, so they do not affect the mean.
    mean_log_prob = model.log_unknown + try_divide(
        WEIGHT_UNIT * F.sum("weight"), F.sum("n_scored")
    )
    aggregations = [
        F.max("n_words").alias("n_words"),
        F.max("n_echoes").alias("n_echoes"),
        exp(-mean_log_prob).alias("perplexity"),
    ]
    with Steps(spark, compression="zstd") as steps:
        partial_sums = []
        for part_index in range(num_parts):
            part = _ModelPartition(part_index, num_parts, num_shards)
            keys = model.map_ngrams(part.filter_blocks, PackedBloomFilter.BLOCKS)
            ngram_filter = PackedBloomFilter(
                keys, model.size // num_parts, filter_bytes
            )
            router = _LookupRouter(
                model.order, part, part.among(*frequent), ngram_filter, row_filter
            )
            router_broadcast = spark.sparkContext.broadcast(router)
            partial_sums.append(
                steps.store(
                    _sum_partition_weights(
                        docs, model, part, router_broadcast, num_replicas
                    )
                )
            )
            router_broadcast.destroy()
        return steps.result(
            union_all(partial_sums).groupBy("row_key").agg(*aggregations)
        )


@dataclass(frozen=True)
class _ModelPartition:
    number: int
    parts: int
    shards: int

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that belong to this partition."""
        low_bits = keys.astype(np.uint16)
        return np.flatnonzero(
            low_bits - low_bits // self.parts * self.parts == self.number
        )

    def among(
        self, keys: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = self.places(keys)
        return keys[indices], weights[indices]

    def by_shard(self, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return indices that sort the keys by shard, and each non-empty shard's offsets and id."""
        shard_ids = keys.astype(np.uint16).astype(np.int32) // self.parts % self.shards
        order = argsort_by_group(shard_ids, self.shards)
        bounds = run_offsets(shard_ids[order])
        return order, bounds, shard_ids[order[bounds[:-1]]]

    def filter_blocks(self, keys: np.ndarray) -> pa.Table:
        return PackedBloomFilter.to_blocks(keys[self.places(keys)])

    def model_blocks(self, keys: np.ndarray, weights: np.ndarray) -> pa.Table:
        keys, weights = self.among(keys, weights)
        order, bounds, task_ids = self.by_shard(keys)
        columns = [
            task_ids,
            _pack_truncated_keys(keys[order], bounds),
            pack(weights[order], bounds),
        ]
        return pa.table(columns, ["task", "keys", "weights"])


@dataclass(frozen=True)
class _LookupRouter:
    order: int
    part: _ModelPartition
    frequent: tuple[np.ndarray, np.ndarray]
    known: BloomFilter
    asking: BloomFilter | None

    @cached_property
    def frequent_weights(self) -> KeyTable:
        """Build the lookup table on the worker, as it is much larger than its keys and weights."""
        return KeyTable(*self.frequent)

    def blocks(
        self, rows: pa.RecordBatch, batch: int, first_task: int
    ) -> pa.RecordBatch:
        """Build a request block per queried shard. Words and repeats are counted in partition 0."""
        score_mask = np.ones(len(rows), bool)
        is_later_part = self.part.number > 0
        if self.asking is not None:
            score_mask = self.asking.may_hold(
                rows["row_hash"].to_numpy().view(np.uint64)
            )
        if is_later_part:
            rows = rows.filter(score_mask)
            score_mask = score_mask[score_mask]
        words = Words.between_spaces(rows["text"])
        hashes = (
            words.hashes
            if score_mask.all()
            else words.hashes[np.repeat(score_mask, words.counts)]
        )
        keys = np.column_stack(
            [*ngram_keys(hashes, words.counts[score_mask], self.order)]
        ).ravel()
        candidates = self.part.places(keys)
        candidates = candidates[self.known.may_hold(keys[candidates])]
        offsets = np.searchsorted(
            candidates, lengths_to_offsets((words.counts + 2) * score_mask * self.order)
        )
        found, weights = self.frequent_weights.find(keys[candidates])
        zeros = np.zeros(len(rows), np.int64)
        doc_totals = {
            "row_key": rows["row_key"],
            "n_words": words.counts,
            "n_echoes": zeros if is_later_part else _count_repeats(words),
            "n_scored": zeros if is_later_part else (words.counts + 1) * score_mask,
            "weight": row_sums(weights, offsets),
        }

        keys = keys[candidates[~found]]
        row_indices = offsets_to_row_indices(offsets)[~found].astype(np.uint16)
        order, bounds, shard_ids = self.part.by_shard(keys)
        offsets = np.append(bounds, len(keys))
        doc_offsets = np.append(np.zeros_like(bounds), len(rows))
        return pa.record_batch(
            {
                "task": first_task
                + np.append(shard_ids, np.int32(hash((batch,)) % self.part.shards)),
                "batch": np.full(len(bounds), batch),
                "keys": _pack_truncated_keys(keys[order], offsets),
                "rows": pack(row_indices[order], offsets),
                "docs": to_lists(
                    pa.record_batch(doc_totals).to_struct_array(), doc_offsets
                ),
            }
        )


def _collect_frequent_ngrams(
    model: LanguageModel, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect keys and weights of up to ``limit`` top n-grams. A histogram avoids sorting them."""
    binned = model.batches.select("uses").mapInArrow(
        _count_ngrams_per_bin, "bin long, size long"
    )
    histogram = dict(sorted(binned.groupBy("bin").sum("size").collect(), reverse=True))
    excluded_bins = [
        bin_id
        for bin_id, total in zip(histogram, accumulate(histogram.values()))
        if total > limit
    ]
    filter_frequent = partial(_filter_above_bin, max(excluded_bins, default=-1))
    frequent = model.map_ngrams(
        filter_frequent, "key long, weight int", "weight", "uses"
    ).toArrow()
    return frequent["key"].to_numpy().view(np.uint64), frequent["weight"].to_numpy()


def _frequency_bins(uses: np.ndarray) -> np.ndarray:
    return (8 * np.log2(uses)).astype(np.int64)


def _count_ngrams_per_bin(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            counts = np.bincount(
                _frequency_bins(
                    from_byte_planes(batch["uses"].slice(row_index, 1), np.int64)
                )
            )
            yield pa.record_batch({"bin": np.arange(len(counts)), "size": counts})


def _filter_above_bin(
    than_bin: int, keys: np.ndarray, weights: np.ndarray, uses: np.ndarray
) -> pa.Table:
    mask = _frequency_bins(uses) > than_bin
    return pa.table({"key": keys[mask].view(np.int64), "weight": weights[mask]})


def _row_hash() -> Column:
    return xxhash64("row_key").alias("row_hash")


def _sum_partition_weights(
    docs: DataFrame,
    model: LanguageModel,
    part: _ModelPartition,
    router: Broadcast,
    num_replicas: int,
) -> DataFrame:
    """Compute one model partition's contribution to the totals of each row of ``docs``."""
    num_shards = part.shards

    def route_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for batch_id, rows in enumerate(slice_batches(batches), partition_id << 32):
            yield router.value.blocks(
                rows, batch_id, partition_id % num_replicas * num_shards
            )

    # Sort so that a retried task produces the same batches regardless of input order.
    texts = (
        docs.select(row_key(), "text")
        .sortWithinPartitions("row_key")
        .select("*", _row_hash())
    )
    replica_tasks = expr(
        f"explode(sequence(task, {num_shards * num_replicas - 1}, {num_shards}))"
    )
    model_blocks = model.map_ngrams(
        part.model_blocks, "task int, keys binary, weights binary", "weight"
    )
    return (
        union_all(
            [
                texts.mapInArrow(route_lookups, _REQUEST_SCHEMA),
                model_blocks.withColumn("task", replica_tasks),
            ]
        )
        .repartitionById(num_shards * num_replicas, "task")
        .sortWithinPartitions(isnull("weights"))
        .mapInArrow(_look_up_weights, _RESPONSE_SCHEMA)
        .groupBy("batch")
        .applyInArrow(_merge_shard_sums, _TOTALS_SCHEMA)
    )


def _count_repeats(words: Words) -> np.ndarray:
    """Count repeated word windows per row. Slices are small enough for 16-bit row indices."""
    hashes, starts = words.ngrams(REPEAT_WINDOW_WORDS)
    hashes = np.sort(words.rows[starts].view(np.uint64) << 48 | hashes >> 16)
    row_indices = hashes[1:][hashes[1:] == hashes[:-1]] >> 48
    return np.bincount(row_indices.view(np.int64), minlength=len(words.counts))


def _look_up_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Load the task's model shard, which is sorted first, then probe it with each request block."""
    model_batches, shard = [], None
    for blocks in batches:
        first_request = len(blocks) - blocks["weights"].null_count
        if shard is None:
            model_batches.append(blocks[:first_request])
            if first_request == len(blocks):
                continue
            model = pa.Table.from_batches(model_batches)
            shard = KeyTable(
                _unpack_truncated_keys(model["keys"]),
                unpack(model["weights"], np.int32)[0],
            )
        requests = blocks[first_request:]
        row_indices, offsets = unpack(requests["rows"], np.uint16)
        group_offsets = run_offsets(offsets_to_row_indices(offsets), row_indices)
        sums = row_sums(
            shard.find(_unpack_truncated_keys(requests["keys"]))[1], group_offsets
        )
        bounds = np.searchsorted(group_offsets, offsets)
        responses = [pack(row_indices[group_offsets[:-1]], bounds), pack(sums, bounds)]
        columns = [requests["batch"], *responses, requests["docs"]]
        yield pa.record_batch(columns, ["batch", "rows", "sums", "docs"])


def _merge_shard_sums(answers: pa.Table) -> pa.Table:
    """Return the rows of a batch with every shard's partial sums added to their weights."""
    docs = pa.Table.from_struct_array(single(answers["docs"]).flatten())
    weight = docs["weight"].to_numpy().copy()
    np.add.at(
        weight,
        unpack(answers["rows"], np.uint16)[0],
        unpack(answers["sums"], np.int64)[0],
    )
    return docs.drop_columns("weight").append_column("weight", pa.array(weight))


def _pack_truncated_keys(keys: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pack(keys.view(np.uint16).reshape(-1, 4)[:, 1:].ravel(), 3 * offsets)


def _unpack_truncated_keys(blocks: pa.Array | pa.ChunkedArray) -> np.ndarray:
    high_bits = unpack(blocks, np.uint16)[0].reshape(-1, 3)
    return np.pad(high_bits, [(0, 0), (1, 0)]).view(np.uint64).ravel()
