"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barrelhouse.llm.arrays import (
    bounded_slices,
    offsets_to_row_indices,
    single,
    unpack,
)
from barrelhouse.llm.hashing import span_hashes, window_hashes

WHITESPACE = b" \t\n\v\f\r"

# Maximum bytes of text a task processes at once, unless a single text is longer.
# Each row adds 64 bytes of overhead.
SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64

_NON_WHITESPACE_TABLE = bytes(byte not in WHITESPACE for byte in range(256))
_WORD_BYTE_TABLE = bytes(
    byte > 127 or chr(byte) in string.ascii_letters + string.digits
    for byte in range(256)
)


def slice_batches[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows], max_bytes: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Slice text arrays, or record batches with a ``text`` column, to bound memory usage."""
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        for row_slice in bounded_slices(byte_lengths + _ROW_OVERHEAD_BYTES, max_bytes):
            yield batch[row_slice]
    # Workers are reused and would otherwise retain the peak memory of their largest task.
    pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class Words:
    """Word ``w`` is ``data[starts[w] : ends[w]]``, and ``offsets`` assigns the words to rows."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace without normalizing them."""
        data, text_starts = _concat_with_newlines(texts)
        return cls._marked(
            data, text_starts, _classify_bytes(data, _NON_WHITESPACE_TABLE)
        )

    @classmethod
    def normalized(cls, texts: pa.Array, ascii_case: bool = False) -> "Words":
        """Lowercase texts and split them on whitespace and punctuation.

        With ``ascii_case``, only A-Z are lowercased, which preserves the original byte offsets.
        """
        lower = pc.ascii_lower if ascii_case else pc.utf8_lower
        data, text_starts = _concat_with_newlines(lower(texts))
        word_mask = _classify_bytes(data, _WORD_BYTE_TABLE).copy()
        # U+0080 to U+00BF and U+2000 to U+207F: no-break spaces, dashes, typographic quotes.
        latin1_idx = np.flatnonzero(data == 0xC2)
        punct_idx = np.flatnonzero(data[:-2] == 0xE2)
        punct_idx = punct_idx[(data[punct_idx + 1] | 1) == 0x81]
        word_mask[
            np.concatenate(
                [latin1_idx, latin1_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
            )
        ] = False
        return cls._marked(data, text_starts, word_mask)

    @classmethod
    def _marked(
        cls, data: np.ndarray, text_starts: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each word."""
        return offsets_to_row_indices(self.offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each row."""
        return np.diff(self.offsets)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the starting word index of each window of ``width`` words within a row."""
        end_rows = self.rows[width - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)

    def ngrams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and starting word index of each ``width``-word n-gram within a row."""
        start_indices = self.window_starts(width)
        return window_hashes(self.hashes, width)[start_indices], start_indices


def _concat_with_newlines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' bytes and offsets, with a newline after each so no word spans two rows."""
    texts = single(texts).fill_null("")
    empty = pa.scalar("", texts.type)
    newline = pa.scalar("\n", texts.type)
    return unpack(pc.binary_join_element_wise(texts, empty, newline), np.uint8)


def _classify_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)
