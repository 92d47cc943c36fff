"""Group highly similar sets into families, delta-encoding each member against a pivot set.

Every member meets the Jaccard threshold with its pivot. The intersection size of two pivots is
computed once, and those of their members are derived from it and the members' small deltas. A
large cluster of near-duplicates therefore joins as one family, split into blocks of bounded size.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    max_by,
    mode,
    posexplode,
    sort_array,
    struct,
)

from barrelhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    to_lists,
)
from barrelhouse.operators.joins import lookup_join

MAX_BLOCK_MEMBERS = 512
_MAX_BLOCK_CHANGES = 1 << 17
_MAX_LOCAL_PIVOTS = 8

_BLOCK_SCHEMA = """
    family long, least_size long, nodes array<long>,
    pivot binary, sizes binary, changes binary, change_counts binary,
    prefix array<struct<token: long, reach: long, previous: long>>
"""
BLOCK_COLUMNS = ["family", "nodes", "pivot", "sizes", "changes", "change_counts"]


def elect_pivots(sets: DataFrame) -> DataFrame:
    """Pick each ``node``'s ``pivot``: the mode of the most central sets in its MinHash buckets."""
    minhashes = sets.select("node", "centrality", explode("sketch").alias("value"))
    most_central = max_by("node", struct("centrality", "node")).alias("pivot")
    votes = lookup_join(
        minhashes, minhashes.groupBy("value").agg(most_central), ["value"]
    )
    return votes.groupBy("node").agg(mode("pivot", deterministic=True).alias("pivot"))


def build_family_blocks(
    sets: DataFrame, assignments: DataFrame, percent: int
) -> DataFrame:
    """Build blocks that together contain each set in ``assignments`` exactly once.

    Materialize the result, because block boundaries depend on row order.

    ``family`` is the pivot's node id. A set that misses the threshold with its assigned pivot
    joins the family of a nearby unmatched set, or becomes a pivot itself.

    ``prefix`` holds the prefix-filter tokens: a set similar to any member must contain at least
    one. A token's ``reach`` is the maximum size of a similar set that shares no earlier token with
    that member.
    """
    token_sets = sets.filter(F.size("sketch") > 0).select("node", "size", "tokens")
    pivots = token_sets.toDF("pivot", "pivot_size", "pivot_tokens")
    members = lookup_join(
        token_sets.join(assignments.select("node", "pivot"), "node"), pivots, ["pivot"]
    )
    build = partial(_build_blocks, percent=percent)
    return members.sortWithinPartitions("pivot", "size").mapInArrow(
        build, _BLOCK_SCHEMA
    )


def with_copy_counts(blocks: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Add a ``copies`` array to each block, looking up each member's ``node`` in ``copy_counts``."""
    keyed_blocks = blocks.withColumn("block", col("nodes")[0])
    members = keyed_blocks.select(
        "block", posexplode("nodes").alias("place", "node")
    ).join(copy_counts, "node")
    ordered_counts = sort_array(collect_list(struct("place", "copies")))["copies"]
    return keyed_blocks.join(
        members.groupBy("block").agg(ordered_counts.alias("copies")), "block"
    ).drop("block")


def meets_jaccard_threshold(overlap, left_size, right_size, percent: int):
    """Check whether Jaccard similarity is at least ``percent``. Accepts scalars or arrays."""
    return 100 * overlap >= percent * (left_size + right_size - overlap)


class Block:
    """A block of family members, deserialized from a stored record."""

    def __init__(self, record: dict):
        self.family = record["family"]
        self.nodes = np.array(record["nodes"], np.int64)
        self.pivot, self.sizes, self._changes, change_counts = (
            np.frombuffer(record[name], np.int64) for name in BLOCK_COLUMNS[2:]
        )
        self.copies = record.get("copies")
        self._offsets = lengths_to_offsets(change_counts)
        self._signs = np.where(_isin_sorted(self.pivot, self._changes), -1, 1)

    def overlaps(self, other: "Block") -> np.ndarray:
        """Compute pairwise intersection sizes between the members of this block and ``other``.

        Treating pivots p, q as indicator vectors with signed deltas d, e, the dot product is
        (p + d) @ (q + e) = p @ q + d @ q + p @ e + d @ e.
        """
        pivot_overlap = np.count_nonzero(_isin_sorted(self.pivot, other.pivot))
        overlaps = (
            pivot_overlap + self._gain(other.pivot)[:, None] + other._gain(self.pivot)
        )
        shared_changes = np.intersect1d(self._changes, other._changes)
        for start in range(0, len(shared_changes), 4096):
            tokens = shared_changes[start : start + 4096]
            overlaps += (
                self._change_matrix(tokens) @ other._change_matrix(tokens).T
            ).astype(int)
        return overlaps

    def _gain(self, tokens: np.ndarray) -> np.ndarray:
        """Return each member's overlap with ``tokens`` minus the pivot's overlap."""
        return row_sums(
            self._signs * _isin_sorted(tokens, self._changes), self._offsets
        )

    def _change_matrix(self, tokens: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.nodes), len(tokens)), np.float32)
        mask = _isin_sorted(tokens, self._changes)
        columns = np.searchsorted(tokens, self._changes[mask])
        matrix[offsets_to_row_indices(self._offsets)[mask], columns] = self._signs[mask]
        return matrix


@dataclass
class _Family:
    """A pivot and the members buffered since its last block was flushed."""

    node: int
    size: int
    tokens: np.ndarray
    percent: int
    members: list[tuple] = field(default_factory=list)
    weight: int = 0

    def admit(self, node: int, size: int, tokens: np.ndarray) -> bool:
        changes = np.setxor1d(self.tokens, tokens, assume_unique=True)
        overlap = (
            size
            if node == self.node
            else (len(self.tokens) + len(tokens) - len(changes)) // 2
        )
        if not meets_jaccard_threshold(overlap, self.size, size, self.percent):
            return False
        suffix_lengths = np.arange(len(tokens), (self.percent * size - 1) // 100, -1)
        reach = suffix_lengths * (100 + self.percent) // self.percent - size
        self.members.append((node, size, changes, tokens[: len(reach)].copy(), reach))
        self.weight += len(changes) + len(reach)
        return True

    @property
    def is_full(self) -> bool:
        return (
            len(self.members) >= MAX_BLOCK_MEMBERS or self.weight >= _MAX_BLOCK_CHANGES
        )

    def take_block(self) -> dict:
        nodes, sizes, changes, prefixes, reaches = zip(*self.members)
        self.members, self.weight = [], 0
        tokens = np.concatenate(prefixes)
        order = np.argsort(tokens)
        run_starts = run_offsets(tokens[order])[:-1]
        # A reverse cumulative max keeps reach non-increasing along the prefix, as for a single set.
        reach = np.maximum.accumulate(np.concatenate(reaches)[order][::-1])[::-1]
        return {
            "family": self.node,
            "least_size": min(sizes),
            "nodes": nodes,
            "pivot": self.tokens.tobytes(),
            "sizes": np.array(sizes, np.int64).tobytes(),
            "changes": np.concatenate(changes).tobytes(),
            "change_counts": np.array(
                [len(delta) for delta in changes], np.int64
            ).tobytes(),
            "prefix": (tokens[order][run_starts], reach[run_starts]),
        }


def _build_blocks(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for _, members in groupby(iter_records(batches), itemgetter("pivot")):
        for block in _build_pivot_blocks(members, percent):
            buffer.append(block)
            buffered_bytes += len(block["pivot"]) + len(block["changes"]) + 1000
            if buffered_bytes > 4 << 20:
                yield _blocks_to_batch(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield _blocks_to_batch(buffer)


def _build_pivot_blocks(members: Iterator[dict], percent: int) -> Iterator[dict]:
    primary, fallbacks = None, deque()
    for row in members:
        if primary is None:
            tokens = np.frombuffer(row["pivot_tokens"], np.int64)
            primary = _Family(row["pivot"], row["pivot_size"], tokens, percent)
        member = row["node"], row["size"], np.frombuffer(row["tokens"], np.int64)
        family = next(
            (family for family in (primary, *fallbacks) if family.admit(*member)), None
        )
        if family is None:
            fallbacks.appendleft(family := _Family(*member, percent))
            family.admit(*member)
        if family.is_full:
            yield family.take_block()
        if len(fallbacks) > _MAX_LOCAL_PIVOTS and (evicted := fallbacks.pop()).members:
            yield evicted.take_block()
    yield from (
        family.take_block() for family in (primary, *fallbacks) if family.members
    )


def _blocks_to_batch(blocks: list[dict]) -> pa.RecordBatch:
    tokens, reaches = zip(*(block.pop("prefix") for block in blocks))
    offsets, tokens = lengths_to_offsets(
        [len(block_tokens) for block_tokens in tokens]
    ), np.concatenate(tokens)
    previous = np.roll(tokens, 1)
    previous[offsets[:-1]] = -1
    entries = [tokens, np.concatenate(reaches), previous]
    prefix = to_lists(
        pa.StructArray.from_arrays(entries, ["token", "reach", "previous"]), offsets
    )
    return pa.RecordBatch.from_pylist(blocks).append_column("prefix", prefix)


def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting in small chunks because each row holds entire arrays."""
    for batch in batches:
        for start in range(0, len(batch), 64):
            yield from batch.slice(start, 64).to_pylist()


def _isin_sorted(sorted_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return (
        sorted_tokens.take(np.searchsorted(sorted_tokens, tokens), mode="clip")
        == tokens
    )
