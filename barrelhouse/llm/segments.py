"""Split text into segments that a tokenizer encodes independently, and cache their encodings."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from barrelhouse.llm.arrays import pack, unpack
from barrelhouse.session import prepare_python_tasks

MAX_VOCABULARY_BYTES = 64 << 20


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's bytes. Relative paths resolve against ``TOKENIZER_DIR``."""
    vocab_path = Path(os.environ.get("TOKENIZER_DIR", "."), path)
    if vocab_path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{vocab_path} has more than {MAX_VOCABULARY_BYTES} bytes")
    prepare_python_tasks(spark)
    return spark.sparkContext.broadcast(vocab_path.read_bytes())


def cut_texts(texts: pa.Array, cuts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments and return them with the offsets that map them to rows.

    A text is split between adjacent bytes ``a`` and ``b`` wherever ``cuts[a, b]`` is true.
    """
    data, text_starts = unpack(texts, np.uint8)
    is_boundary = np.empty(len(data) + 1, bool)
    is_boundary[1:-1] = cuts.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, text_starts
    )


class SegmentCache:
    """A per-segment cache of ``encode`` results, cleared when it exceeds its size limit."""

    _ENTRY_BYTES = 150

    def __init__(
        self,
        encode: Callable[[list[str]], list],
        kind: pa.DataType,
        size: int = 96 << 20,
    ):
        self._encode = encode
        self._kind = kind
        self._size = size
        self._known: dict[str, object] = {}
        self._used = 0

    def __call__(self, segments: pa.Array) -> pa.Array:
        """Return each segment's encoding. Only distinct segments become Python objects."""
        if self._used > self._size:
            self._known, self._used = {}, 0
        dict_array = segments.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        cache = self._known
        if misses := [segment for segment in distinct if segment not in cache]:
            cache.update(zip(misses, self._encode(misses), strict=True))
            self._used += self._ENTRY_BYTES * len(misses) + 3 * sum(map(len, misses))
        return pa.array([cache[segment] for segment in distinct], self._kind).take(
            dict_array.indices
        )
