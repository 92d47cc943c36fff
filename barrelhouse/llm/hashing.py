"""Vectorized 64-bit hashing, with a compact hash table and Bloom filters for lookups."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

from barrelhouse.llm.arrays import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    run_offsets,
    unpack,
)
from barrelhouse.steps import Steps

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix_bits(first * _GOLDEN_GAMMA + second)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, indexed by its start position."""
    num_windows = max(0, len(hashes) - width + 1)
    windows = hashes[:num_windows].copy()
    for shift in range(1, width):
        windows *= _GOLDEN_GAMMA
        windows += hashes[shift : shift + num_windows]
    return mix_bits(windows)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` span in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = ends - starts
    heads = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = combine_hashes(lengths.view(np.uint64), heads)

    long_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_idx] - 1) // 8
    byte_offsets = 8 * concat_ranges(np.ones_like(long_idx), tail_counts)
    bytes_left = np.repeat(lengths[long_idx], tail_counts) - byte_offsets
    tails = (
        chunks[np.repeat(starts[long_idx], tail_counts) + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    tail_hashes = combine_hashes((-byte_offsets).view(np.uint64), tails)
    hashes[long_idx] = mix_bits(
        hashes[long_idx]
        + np.add.reduceat(tail_hashes, lengths_to_offsets(tail_counts)[:-1])
    )
    return hashes


def hash_to_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map each hash to a shard id in ``[0, shards)``."""
    return (((hashes >> 32) * np.uint64(shards)) >> 32).astype(np.int32)


class KeyTable:
    """A read-only hash table for pre-hashed keys, backed by three flat arrays.

    Keys are stored sorted. A key's high bits select the slot where linear probing starts.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.uint64(2**64 - 1))
        self._values = np.append(values[order], values.dtype.type(0))
        index_bits = len(keys).bit_length() + 1
        self._shift = 64 - index_bits
        slot_min_keys = np.arange(1 << index_bits, dtype=np.uint64) << self._shift
        self._slots = np.searchsorted(self._keys, slot_min_keys).astype(np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys``, returning a membership mask and their values (0 if missing)."""
        slots = self._slots[(keys >> self._shift).view(np.int64)].astype(np.int64)
        pending = np.flatnonzero(self._keys[slots] < keys)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._keys[slots[pending]] < keys[pending]]
        found = self._keys[slots] == keys
        return found, self._values[slots] * found


class BloomFilter:
    """A Bloom filter over a DataFrame's keys, capped at ``max_bytes`` regardless of key count.

    Each key sets three bits in one 64-bit word. Overfilling only raises the false positive rate.
    """

    _SHIFTS = (0, 6, 12)

    def __init__(self, keys: DataFrame, max_bytes: int = 32 << 20):
        """Build the filter in Spark from a single column of hashes, collecting only the bitmap."""
        key = col(keys.columns[0])
        index_bits = self._place_bits(keys.count(), max_bytes)
        self._shift = 64 - index_bits
        mask1, mask2, mask3 = (
            call_function("shiftleft", lit(1).cast("long"), bit_pos.cast("int"))
            for bit_pos in (
                shiftright(key, shift).bitwiseAND(63) for shift in self._SHIFTS
            )
        )
        keys_by_word = keys.groupBy(
            shiftrightunsigned(key, self._shift).cast("int").alias("place")
        )
        word = bit_or(mask1.bitwiseOR(mask2).bitwiseOR(mask3)).alias("bits")
        with Steps(keys.sparkSession) as steps:
            words = steps.store(keys_by_word.agg(word)).toArrow()
        self._words = np.zeros(1 << index_bits, np.uint64)
        self._words[words["place"].to_numpy()] = (
            words["bits"].to_numpy().view(np.uint64)
        )

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        words = self._words[(keys >> self._shift).view(np.int64)]
        probe1, probe2, probe3 = (
            words >> ((keys >> shift) & 63) for shift in self._SHIFTS
        )
        return (probe1 & probe2 & probe3 & 1).astype(bool)

    @staticmethod
    def _place_bits(num_keys: int, max_bytes: int) -> int:
        return min(max_bytes.bit_length() - 4, max(16, (num_keys // 4).bit_length()))


class PackedBloomFilter(BloomFilter):
    """A Bloom filter built from packed keys, for key sets too large for one row per key.

    The bitmap is partitioned into segments (the ``stretch`` column) that tasks fill independently.
    """

    BLOCKS = "stretch int, keys binary"
    _STRETCHES = 256

    def __init__(self, blocks: DataFrame, num_keys: int, max_bytes: int):
        """Build the filter from ``blocks``, the ``to_blocks`` output for about ``num_keys`` keys."""
        self._shift = 64 - self._place_bits(num_keys, max_bytes)
        segments_df = blocks.repartition("stretch").mapInArrow(
            self._fill, "stretch int, bits binary"
        )
        with Steps(blocks.sparkSession) as steps:
            segments = steps.store(segments_df).toArrow()
        words = self._blank()
        bits = unpack(segments["bits"], np.uint64)[0]
        words[segments["stretch"].to_numpy()] = bits.reshape(-1, words.shape[1])
        self._words = words.ravel()

    @classmethod
    def to_blocks(cls, keys: np.ndarray) -> pa.Table:
        keys = np.sort(keys)
        segment_ids = hash_to_shard(keys, cls._STRETCHES)
        offsets = run_offsets(segment_ids)
        return pa.table(
            {"stretch": segment_ids[offsets[:-1]], "keys": pack(keys, offsets)}
        )

    def _blank(self) -> np.ndarray:
        return np.zeros(1 << 64 - self._shift, np.uint64).reshape(self._STRETCHES, -1)

    def _fill(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = self._blank()
        segment_ids = np.zeros(0, np.int32)
        for blocks in batches:
            keys, segment_ids = unpack(blocks["keys"], np.uint64)[0], np.union1d(
                segment_ids, blocks["stretch"]
            )
            mask1, mask2, mask3 = (
                np.uint64(1) << ((keys >> shift) & 63) for shift in self._SHIFTS
            )
            np.bitwise_or.at(
                words.ravel(),
                (keys >> self._shift).view(np.int64),
                mask1 | mask2 | mask3,
            )
        bits = pack(
            words[segment_ids].ravel(), words.shape[1] * np.arange(len(segment_ids) + 1)
        )
        yield pa.record_batch({"stretch": segment_ids, "bits": bits})
