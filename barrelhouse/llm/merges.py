"""The merge step of score-based byte pair encoding (BPE).

A segment starts as individual characters. Its merge candidates are the adjacent symbol pairs that
form a vocabulary piece. The highest-scoring candidate is merged (the leftmost on ties) and the two
new neighboring pairs are checked. This repeats until no candidates remain.

Short segments are vectorized, with one matrix row of candidates per segment. This is quadratic in
segment length, so long segments keep their candidates in a heap instead.
"""

from collections.abc import Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barrelhouse.llm.arrays import lengths_to_offsets, pack, unpack
from barrelhouse.llm.hashing import KeyTable, combine_hashes

MAX_MATRIX_SEGMENT_LENGTH = 32
_NUM_CODE_POINTS = 0x110000


class BpeMerger:
    """Applies BPE merges. A symbol is a piece id, or ``_size`` plus an unknown character's code point."""

    def __init__(
        self, ids: Mapping[str, int], scores: Sequence[float], byte_ids: Sequence[int]
    ):
        self._ids = ids
        self._byte_ids = byte_ids
        self._size = len(scores)
        self._costs = {piece: -scores[piece_id] for piece, piece_id in ids.items()}
        # A candidate entry is the merged piece's id plus one, or 0 if the pair cannot be merged.
        self._entry_costs = np.array(
            [np.inf, *(-score for score in scores)], np.float32
        )

        self._characters = np.arange(
            self._size, self._size + _NUM_CODE_POINTS, dtype=np.int32
        )
        for piece, piece_id in ids.items():
            if len(piece) == 1:
                self._characters[ord(piece)] = piece_id

        def get_symbol(text: str) -> int | None:
            return self._characters[ord(text)] if len(text) == 1 else ids.get(text)

        splits = (
            (get_symbol(piece[:i]), get_symbol(piece[i:]), piece_id + 1)
            for piece, piece_id in ids.items()
            for i in range(1, len(piece))
        )
        left, right, entries = np.array(
            [split for split in splits if None not in split], np.uint64
        ).T
        self._pairs = KeyTable(combine_hashes(left, right), entries.astype(np.int32))

    def encode(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of each segment as packed 32-bit integers."""
        lengths = pc.utf8_length(segments).to_numpy()
        long_indices = np.flatnonzero(lengths > MAX_MATRIX_SEGMENT_LENGTH)
        texts = segments.take(long_indices).to_pylist()
        ids = [np.array(self.encode_one(text), np.int32) for text in texts]
        chunks = [pa.array([token_ids.tobytes() for token_ids in ids], pa.binary())]
        indices = [long_indices]
        for finished_indices, symbols in self._merge_together(segments, lengths):
            chunks.append(self._spell(symbols))
            indices.append(finished_indices)
        return pa.concat_arrays(chunks).take(np.argsort(np.concatenate(indices)))

    def encode_one(self, text: str) -> list[int]:
        """Encode a segment of any length, tracking symbols as a linked list of start offsets."""
        get_cost, size = self._costs.get, len(text)
        prev_start = list(range(-1, size))
        next_start = list(range(1, size + 2))
        heap = [
            (cost, start, start + 2)
            for start in range(size - 1)
            if (cost := get_cost(text[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = next_start[start]
            if not middle or next_start[middle] != stop:
                continue  # Stale entry: one of the two symbols has already been merged.
            next_start[start], next_start[middle], prev_start[stop] = stop, 0, start
            if start and (cost := get_cost(text[prev_start[start] : stop])) is not None:
                heappush(heap, (cost, prev_start[start], stop))
            if (
                stop < size
                and (cost := get_cost(text[start : next_start[stop]])) is not None
            ):
                heappush(heap, (cost, start, next_start[stop]))

        ids, start = [], 0
        while start < size:
            symbol, start = text[start : next_start[start]], next_start[start]
            ids += (
                [self._ids[symbol]] if symbol in self._ids else self._as_bytes(symbol)
            )
        return ids

    def _merge_together(
        self, segments: pa.Array, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Merge the short segments and yield their indices and symbols, grouped by final length.

        Each iteration shortens every row by one symbol, then adds the segments of the new length.
        """
        text = unpack(segments, np.uint8)[0].tobytes().decode()
        characters = self._characters[np.frombuffer(text.encode("utf-32-le"), "<i4")]
        starts = lengths_to_offsets(lengths)
        max_width = min(MAX_MATRIX_SEGMENT_LENGTH, lengths.max(initial=1))
        indices = np.zeros(0, np.int64)
        symbols = np.zeros((0, max_width), np.int32)
        candidates = symbols.copy()
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_symbols = characters[starts[new_indices, None] + np.arange(width)]
            new_candidates = np.zeros_like(new_symbols)
            new_candidates[:, :-1] = self._entries(
                new_symbols[:, :-1], new_symbols[:, 1:]
            )
            indices = np.concatenate([indices, new_indices])
            symbols = np.vstack([symbols, new_symbols])
            candidates = np.vstack([candidates, new_candidates])

            best_columns = self._entry_costs[candidates].argmin(axis=1)
            can_merge = candidates[np.arange(len(best_columns)), best_columns] > 0
            yield indices[~can_merge], symbols[~can_merge]
            indices = indices[can_merge]
            symbols, candidates = self._merge_at(
                symbols[can_merge], candidates[can_merge], best_columns[can_merge]
            )

    def _merge_at(
        self, symbols: np.ndarray, candidates: np.ndarray, columns: np.ndarray
    ) -> tuple:
        """Merge one pair per row. ``candidates[r, c]`` describes the pair starting at column c."""
        rows = np.arange(len(columns))
        width = symbols.shape[1] - 1
        right_positions = rows * (width + 1) + columns + 1
        symbols = np.delete(symbols, right_positions)
        candidates = np.delete(candidates, right_positions)
        positions = rows * width + columns
        symbols[positions], candidates[positions] = candidates[positions] - 1, 0
        changed = np.concatenate(
            [positions[columns > 0] - 1, positions[columns < width - 1]]
        )
        candidates[changed] = self._entries(symbols[changed], symbols[changed + 1])
        return symbols.reshape(len(rows), width), candidates.reshape(len(rows), width)

    def _entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = combine_hashes(left.astype(np.uint64), right.astype(np.uint64))
        return self._pairs.find(keys.ravel())[1].reshape(keys.shape)

    def _spell(self, symbols: np.ndarray) -> pa.Array:
        """Convert rows of symbols to packed ids, using byte fallback for unknown characters."""
        flat = symbols.ravel()
        offsets = symbols.shape[1] * np.arange(len(symbols) + 1)
        is_unknown = flat >= self._size
        if is_unknown.any():
            code_points, inverse = np.unique(
                flat[is_unknown] - self._size, return_inverse=True
            )
            fallback_ids = [
                np.array(self._as_bytes(chr(code_point)), np.int32).tobytes()
                for code_point in code_points
            ]
            packed_symbols = pack(flat, np.arange(len(flat) + 1))
            replacements = pa.array(fallback_ids).take(inverse)
            replaced = pc.replace_with_mask(
                packed_symbols, pa.array(is_unknown), replacements
            )
            flat, symbol_offsets = unpack(replaced, np.int32)
            offsets = symbol_offsets[offsets]
        return pack(flat, offsets)

    def _as_bytes(self, character: str) -> list[int]:
        return [self._byte_ids[byte] for byte in character.encode()]
