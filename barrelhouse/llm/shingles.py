"""Convert each document to a set of word shingles, pruned to what a similarity join needs."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barrelhouse.llm import repeats
from barrelhouse.llm.arrays import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    row_sums,
    run_offsets,
    to_lists,
)
from barrelhouse.llm.documents import estimate_word_count, row_key
from barrelhouse.llm.hashing import combine_hashes, mix_bits
from barrelhouse.llm.repeats import Occurrences, Repeats
from barrelhouse.llm.words import Words
from barrelhouse.steps import Steps

_SKETCH_SIZE = 8
_SHINGLE_SET_SCHEMA = """
    row_key string, doc_id long, size long, digest binary,
    node long, tokens binary, sketch array<long>, centrality double
"""


def build_shingle_sets(
    docs: DataFrame, width: int, percent: int, steps: Steps
) -> DataFrame:
    """Build and materialize a table with one shingle set per row of ``docs``.

    ``node`` is a row id, ``size`` is the distinct shingle count, and ``digest`` is a 128-bit hash
    of the set. Shingles unique to one document cannot be in an intersection, so ``tokens`` holds
    only the shared ones, as integers that sort rarest first. If they make up less than ``percent``
    of the set, it cannot match another set, and ``tokens`` and ``sketch`` are empty.

    ``sketch`` is a MinHash signature of the tokens. ``centrality`` is the mean log frequency of the
    shingles, which is highest for the least edited document in a group of near-duplicates.
    """
    texts_df = docs.select(row_key(), col("doc_id").cast("long"), "text")
    with Steps(docs.sparkSession) as count_steps:
        shared_df = repeats.find_repeats(
            texts_df, partial(_extract_shingles, width=width), estimate_word_count(docs)
        )
        collect_shared = partial(_collect_shared_shingles, percent=percent)
        return steps.store(
            repeats.map_repeats(
                count_steps.store(shared_df), collect_shared, _SHINGLE_SET_SCHEMA
            )
        )


def _extract_shingles(rows: pa.RecordBatch, width: int) -> Occurrences:
    words = Words.between_spaces(pc.ascii_lower(rows["text"]))
    keys, starts = words.ngrams(width)
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < width))
    keys = np.concatenate([keys, _sequence_hashes(words, short_rows)])
    row_idx = np.concatenate([words.rows[starts], short_rows])

    order = np.argsort(row_idx.view(np.uint64) << 48 | keys >> 16)
    distinct_idx = order[run_offsets(row_idx[order], keys[order])[:-1]]
    keys, row_idx = keys[distinct_idx], row_idx[distinct_idx]
    sizes = np.bincount(row_idx, minlength=len(rows))
    sums = [
        row_sums(hashes.view(np.int64), lengths_to_offsets(sizes))
        for hashes in (keys, mix_bits(keys))
    ]
    digests = pack(np.stack(sums, axis=1).ravel(), 2 * np.arange(len(rows) + 1))
    columns = [rows["row_key"], rows["doc_id"], pa.array(sizes), digests]
    context = pa.record_batch(columns, ["row_key", "doc_id", "size", "digest"])
    return Occurrences(keys, row_idx, context)


def _sequence_hashes(words: Words, rows: np.ndarray) -> np.ndarray:
    """Hash the full word sequence of each given row."""
    counts = words.counts[rows]
    positions = concat_ranges(np.ones_like(rows), counts).view(np.uint64)
    positional_hashes = combine_hashes(
        positions, words.hashes[concat_ranges(words.offsets[rows], counts)]
    )
    return np.add.reduceat(positional_hashes, lengths_to_offsets(counts)[:-1])


def _collect_shared_shingles(found: Repeats, percent: int) -> pa.Table:
    sizes = found.context["size"].to_numpy()
    shared_counts = np.bincount(found.slots, minlength=len(sizes))
    shared_counts[100 * shared_counts < percent * sizes] = 0
    keep_mask = shared_counts[found.slots] > 0
    keys = found.keys[keep_mask]
    row_idx = found.slots[keep_mask]
    log_counts = np.log2(found.counts[keep_mask])

    tokens = (log_counts.astype(np.uint64) << 58 | keys >> 6).view(np.int64)
    offsets = lengths_to_offsets(shared_counts)
    starts = offsets[:-1][shared_counts > 0]
    min_hashes = [
        np.minimum.reduceat(mix_bits(keys + seed), starts)
        for seed in range(_SKETCH_SIZE)
    ]
    sketches = np.stack(min_hashes, axis=1).ravel().view(np.int64)
    columns = {
        "node": found.batch << 16 | np.arange(len(sizes)),
        "tokens": pack(tokens[np.lexsort((tokens, row_idx))], offsets),
        "sketch": to_lists(
            sketches, lengths_to_offsets(_SKETCH_SIZE * (shared_counts > 0))
        ),
        "centrality": np.bincount(row_idx, log_counts, len(sizes))
        / np.maximum(sizes, 1),
    }
    return pa.table(
        dict(zip(found.context.schema.names, found.context.columns)) | columns
    )
