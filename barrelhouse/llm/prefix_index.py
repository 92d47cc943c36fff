"""Generate candidate pairs for a set similarity join using prefix and positional filtering.

Two similar sets share a prefix token, and at the first shared token each set's size is within the
other's ``reach`` (the largest set size it can still match). Each token's posting list is split into
blocks by set size, and each block is sorted by token position. A probe skips blocks whose size
exceeds its ``reach`` and scans each remaining block until an entry fails the positional filter.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from barrelhouse.llm.arrays import (
    bounded_slices,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from barrelhouse.operators.joins import lookup_join
from barrelhouse.session import get_parallelism

LIST_PART = 2048
_ENTRIES_PER_TASK = 500_000
_PAIRS_PER_BATCH = 1 << 20


def find_candidate_family_pairs(blocks: DataFrame) -> DataFrame:
    """Return the distinct family pairs (``one`` < ``other``) whose members may be similar."""
    entries = (
        blocks.select("family", "least_size", inline("prefix"))
        .groupBy("token", "family")
        .agg(
            F.min("least_size").alias("size"),
            F.max("reach").alias("reach"),
            when(F.min("previous") == F.max("previous"), F.min("previous"))
            .otherwise(-1)
            .alias("previous"),
        )
    )
    num_entries = blocks.agg(F.sum(F.size("prefix.reach"))).first()[0] or 0
    num_tasks = max(
        get_parallelism(blocks.sparkSession), num_entries // _ENTRIES_PER_TASK
    )
    tiled_entries = _build_tiles(entries).withColumn(
        "task", pmod("tile", lit(num_tasks))
    )
    return (
        tiled_entries.groupBy("task")
        .applyInArrow(_probe, "one long, other long")
        .distinct()
    )


def _build_tiles(entries: DataFrame) -> DataFrame:
    """Split posting lists into parts and build a tile per pair, so no task holds a long list.

    Entries in a tile are paired only if their ``side`` differs.
    """
    posting_lists = (
        entries.groupBy("token")
        .agg(
            count("*").alias("length"), bool_or(expr("reach >= size")).alias("indexed")
        )
        .filter("length > 1 AND indexed")
        .select("token", ceil(col("length") / LIST_PART).alias("parts"))
    )
    part = pmod(xxhash64("family"), "parts")
    other_part = col("other_part")
    return (
        lookup_join(entries, posting_lists, ["token"], "inner")
        .withColumn("other_part", explode(sequence(lit(0), col("parts") - 1)))
        .select(
            xxhash64(
                "token", least(part, other_part), greatest(part, other_part)
            ).alias("tile"),
            when(part == other_part, col("family")).otherwise(part).alias("side"),
            *("family", "size", "reach", "previous"),
        )
    )


def _probe(entries: pa.Table) -> pa.Table:
    sort_keys = [("tile", "ascending"), ("size", "ascending"), ("reach", "descending")]
    entries = entries.sort_by(sort_keys)
    tile, side, family, size, max_match_size, previous = (
        entries[name].to_numpy()
        for name in ("tile", "side", "family", "size", "reach", "previous")
    )
    tile = offsets_to_row_indices(run_offsets(tile)) << 32

    # The larger set is the probe side, so only index entries that can match a set of their size.
    indexed = np.flatnonzero(max_match_size >= size)
    block_offsets = run_offsets(tile[indexed], size[indexed])
    block_keys = (tile + size)[indexed[block_offsets[:-1]]]
    entry_keys = (offsets_to_row_indices(block_offsets) << 40) - max_match_size[indexed]
    first_block = np.searchsorted(block_keys, tile)
    end_block = np.searchsorted(
        block_keys, tile + np.minimum(size, max_match_size), "right"
    )

    pairs = pa.schema({"one": pa.int64(), "other": pa.int64()}).empty_table()
    candidate_counts = block_offsets[end_block] - block_offsets[first_block]
    for chunk in bounded_slices(candidate_counts, _PAIRS_PER_BATCH):
        block_counts = end_block[chunk] - first_block[chunk]
        probe = np.repeat(np.arange(chunk.start, chunk.stop), block_counts)
        block = concat_ranges(first_block[chunk], block_counts)
        scan_lengths = np.searchsorted(entry_keys, (block << 40) - size[probe], "right")
        scan_lengths -= block_offsets[block]
        probe = np.repeat(probe, scan_lengths)
        entry = indexed[concat_ranges(block_offsets[block], scan_lengths)]
        # Families that also share the previous token are already paired in its posting list.
        already_paired = (previous[probe] == previous[entry]) & (previous[probe] >= 0)
        endpoints = family[
            np.stack([probe, entry])[:, (side[probe] != side[entry]) & ~already_paired]
        ]
        new_pairs = pa.table(
            {"one": endpoints.min(axis=0), "other": endpoints.max(axis=0)}
        )
        pairs = pa.concat_tables([pairs, new_pairs])
        pairs = pairs.group_by(["one", "other"], use_threads=False).aggregate([])
    return pairs
