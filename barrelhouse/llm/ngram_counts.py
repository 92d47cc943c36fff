"""Count every n-gram in a corpus and join the counts back to the texts that contain it.

A corpus has more n-grams than words, too many for one row each. Texts are therefore stored in
*batches*, and each batch sends each shard one packed block of its distinct n-grams. Shards sum the
local counts into global counts. A frequent n-gram is shuffled once per batch, which avoids skew.

There is one shuffle per n-gram length, longest first. It also assigns each n-gram an owner batch,
and only the owner counts that n-gram towards the next shorter length.

A batch is one row that gains a column of global counts per length, so reading it needs no shuffle.
Rows are rewritten group by group, so only one group at a time is duplicated on disk.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, shiftright, struct, xxhash64

from barrelhouse.llm.arrays import (
    distinct,
    from_byte_planes,
    lengths_to_offsets,
    pack,
    run_offsets,
    to_byte_planes,
    unpack,
)
from barrelhouse.llm.documents import text_or_empty
from barrelhouse.llm.hashing import mix_bits, hash_to_shard
from barrelhouse.llm.repeats import MAX_TASKS
from barrelhouse.llm.words import Words, slice_batches
from barrelhouse.operators.joins import union_all
from barrelhouse.session import get_parallelism, prepare_python_tasks
from barrelhouse.steps import Steps

_BATCH_BYTES = 2 << 20
_WORDS_PER_SHARD = 1 << 19
_SHARDS_PER_TASK = 4
_WORDS_PER_GROUP = 1 << 22
_MAX_GROUPS = 4

_BEGIN, _END = mix_bits(np.array([1, 2], np.uint64))
# The key of an n-gram is the XOR of its word hashes, each rotated by its distance from the end.
_ROTATION = 13

# Each count takes one byte in ``small``. Counts at or above this value overflow into ``large``.
_OVERFLOW_MARKER = 255
_BLOCK_SCHEMA = "shard int, batch long, small binary, large binary"
# Dictionary-encoded texts: distinct word hashes, each word's index, and each text's word count.
TEXT_COLUMNS = ("words", "places", "n_words")
TEXT_SCHEMA = "words binary, places array<binary>, n_words array<binary>"


@dataclass(frozen=True)
class FrequencySpectrum:
    """Statistics for one length: distinct n-grams, total count, and counts of counts 1 to 4."""

    distinct: int
    total: int
    having: Sequence[int]


@dataclass(frozen=True)
class NgramLevel:
    """The distinct n-grams of one length in a batch, with their corpus-wide counts.

    Attributes:
        at: The end position of one occurrence of each n-gram.
        ids: The id of the n-gram that ends at each position.
        owned: Whether this batch is the n-gram's owner.
        uses: The n-gram's raw frequency.
        count: The raw frequency at the highest order, otherwise the continuation count (the number
            of distinct preceding words). N-grams consisting only of BOS tokens have count 0.
        followers: ``follower_counts`` of the n-grams that extend it; empty at the highest order.
    """

    keys: np.ndarray
    at: np.ndarray
    ids: np.ndarray
    owned: np.ndarray
    uses: np.ndarray
    count: np.ndarray
    followers: np.ndarray


class TextBatch:
    """A batch of texts. Each text has one position for BOS, one per word and one for EOS."""

    def __init__(self, row: pa.RecordBatch, order: int):
        self.row = row
        hashes = unpack(row["words"], np.uint64)[0][
            from_byte_planes(row["places"], np.int64)
        ]
        self.n_words = from_byte_planes(row["n_words"], np.int64)
        self.keys = ngram_keys(hashes, self.n_words, order)

    def level(self, length: int) -> NgramLevel:
        keys = self.keys[length - 1]
        positions, ids = distinct(keys)
        blocks = pa.Table.from_struct_array(self.row[f"sums_{length}"].flatten())
        stats = _unpack_numbers(blocks.sort_by("shard")).reshape(len(positions), -1).T
        return NgramLevel(
            keys[positions], positions, ids, stats[0] > 0, stats[1], stats[2], stats[3:]
        )


@dataclass(frozen=True)
class NgramCounts:
    """Materialized groups of batches with their counts, and ``spectra`` by length, unigrams first."""

    groups: Sequence[DataFrame]
    spectra: Sequence[FrequencySpectrum]


def map_batches(
    batches: DataFrame, order: int, read: Callable[[TextBatch], pa.Table], schema: str
) -> DataFrame:
    """Apply ``read`` to each batch and return the resulting rows."""

    def map_partition(arriving: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record_batch in arriving:
            for i in range(len(record_batch)):
                yield from read(TextBatch(record_batch.slice(i, 1), order)).to_batches()

    return batches.mapInArrow(map_partition, schema)


def count_ngrams(docs: DataFrame, order: int, steps: Steps) -> NgramCounts:
    """Count the n-grams in ``docs``, storing the results in tables managed by ``steps``."""
    spark = docs.sparkSession
    prepare_python_tasks(spark)
    texts = docs.select(xxhash64(text_or_empty()).alias("text_hash"), "text")
    batches = steps.store(
        texts.mapInArrow(
            _build_text_batches, f"batch long, {TEXT_SCHEMA}, text_hashes binary"
        )
    )
    total_words = batches.agg(F.sum(F.length(col("places")[0]))).first()[0] or 0
    shards = max(get_parallelism(spark), -(-total_words // _WORDS_PER_SHARD))
    num_tasks = min(max(get_parallelism(spark), shards // _SHARDS_PER_TASK), MAX_TASKS)
    num_groups = min(1 + total_words // _WORDS_PER_GROUP, _MAX_GROUPS)
    group_key = (col("batch") + shiftright("batch", 32)) % num_groups
    groups, spectra = steps.split(batches, group_key, num_groups), []
    for length in range(order, 0, -1):
        partition_counts = partial(
            _partition_local_counts, length=length, shards=shards
        )
        local_counts = map_batches(
            union_all(groups), order, partition_counts, f"{_BLOCK_SCHEMA}, keys binary"
        )
        by_shard = local_counts.repartitionById(num_tasks, "shard").groupBy("shard")
        global_counts = steps.store(
            by_shard.applyInArrow(
                _aggregate_shard, f"{_BLOCK_SCHEMA}, spectrum array<long>"
            )
        )
        spectrum_sums = global_counts.agg(
            *(F.sum(col("spectrum")[i]) for i in range(6))
        ).first()
        num_distinct, total, *counts_of_counts = (value or 0 for value in spectrum_sums)
        spectra.insert(0, FrequencySpectrum(num_distinct, total, counts_of_counts))
        groups = [
            steps.advance(
                group,
                partial(
                    _join_global_counts,
                    global_counts.filter(group_key == group_id),
                    length,
                ),
            )
            for group_id, group in enumerate(groups)
        ]
        steps.discard(global_counts)
    return NgramCounts(groups, spectra)


def ngram_keys(hashes: np.ndarray, n_words: np.ndarray, order: int) -> np.ndarray:
    """Return the key of the n-gram ending at each BOS, word and EOS, one row per length from 1."""
    offsets = lengths_to_offsets(n_words + 2)
    bos_positions = offsets[:-1]
    eos_positions = offsets[1:] - 1
    is_word = np.ones(offsets[-1], bool)
    is_word[bos_positions] = is_word[eos_positions] = False
    keys = np.empty((order, offsets[-1]), np.uint64)
    unigram_keys = keys[0]
    unigram_keys[bos_positions], unigram_keys[is_word], unigram_keys[eos_positions] = (
        _BEGIN,
        hashes,
        _END,
    )
    for lower_keys, higher_keys in zip(keys, keys[1:]):
        higher_keys[1:] = lower_keys[:-1]
        higher_keys[bos_positions] = lower_keys[bos_positions]
        carry_bits = higher_keys >> 64 - _ROTATION
        higher_keys <<= _ROTATION
        higher_keys |= carry_bits
        higher_keys ^= unigram_keys
    return keys


def follower_counts(contexts: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Return four rows: each context's total count and number of followers with count 1, 2 and 3+."""
    stats = np.bincount(np.minimum(counts, 3) * size + contexts, minlength=4 * size)
    stats[:size] = np.bincount(contexts, counts, size)
    return stats.reshape(4, size)


def _build_text_batches(arriving: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_batch_id = TaskContext.get().partitionId() << 32
    for batch_id, record_batch in enumerate(
        slice_batches(arriving, _BATCH_BYTES), first_batch_id
    ):
        words = Words.between_spaces(record_batch["text"])
        positions, word_ids = distinct(words.hashes)
        yield pa.record_batch(
            {
                "batch": [batch_id],
                "words": [words.hashes[positions].tobytes()],
                "places": to_byte_planes(word_ids),
                "n_words": to_byte_planes(words.counts),
                "text_hashes": [record_batch["text_hash"].to_numpy().tobytes()],
            }
        )


def _join_global_counts(
    answers: DataFrame, length: int, batches: DataFrame
) -> DataFrame:
    blocks = collect_list(struct("shard", "small", "large")).alias(f"sums_{length}")
    # Force a sort-merge join: the counts compress so well that Spark would broadcast a large table.
    return batches.join(answers.groupBy("batch").agg(blocks).hint("merge"), "batch")


def _partition_local_counts(batch: TextBatch, length: int, shards: int) -> pa.Table:
    """Pack a batch's local counts into one block per shard. Sorted keys are already in shard order."""
    positions, ids = distinct(batch.keys[length - 1])
    keys = batch.keys[length - 1][positions]
    uses = np.bincount(ids)
    if length == len(batch.keys):
        stats = [uses, uses * (np.arange(len(positions)) != ids[0])]
    else:
        higher_level = batch.level(length + 1)
        should_count = higher_level.owned & (higher_level.count > 0)
        ends = higher_level.at[should_count]
        counts = higher_level.count[should_count]
        continuation_counts = np.bincount(ids[ends], minlength=len(positions))
        stats = [
            uses,
            continuation_counts,
            *follower_counts(ids[ends - 1], counts, len(positions)),
        ]
    shard_ids = hash_to_shard(keys, shards)
    offsets = run_offsets(shard_ids)
    small, large = _pack_numbers(np.column_stack(stats), offsets)
    return pa.table(
        {
            "shard": shard_ids[offsets[:-1]],
            "batch": np.full(len(small), batch.row["batch"][0].as_py()),
            "small": small,
            "large": large,
            "keys": pack(keys, offsets),
        }
    )


def _aggregate_shard(shard: pa.Table) -> pa.Table:
    """Sum a shard's local counts and assign owners. Keys are dropped, as batches recompute them."""
    shard = shard.sort_by("batch")
    keys, offsets = unpack(shard["keys"], np.uint64)
    positions, ids = distinct(keys)
    sums = [
        np.bincount(ids, local_counts)
        for local_counts in _unpack_numbers(shard).reshape(len(keys), -1).T
    ]
    stats = np.zeros((len(keys), 1 + len(sums)), np.int64)
    stats[positions, 0] = 1
    stats[:, 1:] = np.column_stack(sums)[ids]
    small, large = _pack_numbers(stats, offsets)

    counts = stats[positions, 2]
    counts_of_counts = np.bincount(np.minimum(counts, 5), minlength=5)[1:5]
    spectrum = [np.count_nonzero(counts), counts.sum(), *counts_of_counts]
    return pa.table(
        {
            "shard": shard["shard"],
            "batch": shard["batch"],
            "small": small,
            "large": large,
            "spectrum": pa.array(
                [spectrum] + [None] * (len(shard) - 1), pa.list_(pa.int64())
            ),
        }
    )


def _pack_numbers(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    flat = values.ravel()
    offsets = offsets * values.shape[1]
    small = flat.astype(np.uint8)
    overflow_indices = np.flatnonzero(flat >= _OVERFLOW_MARKER)
    small[overflow_indices] = _OVERFLOW_MARKER
    return pack(small, offsets), pack(
        flat[overflow_indices], np.searchsorted(overflow_indices, offsets)
    )


def _unpack_numbers(blocks: pa.Table) -> np.ndarray:
    small = unpack(blocks["small"], np.uint8)[0]
    values = small.astype(np.int64)
    values[small == _OVERFLOW_MARKER] = unpack(blocks["large"], np.int64)[0]
    return values
