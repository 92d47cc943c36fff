"""SentencePiece encoding and decoding for BPE vocabularies.

A merge cannot join two bytes that are never adjacent in any piece. Texts are split into segments at
those boundaries, and ``merges`` encodes each distinct segment of a batch once.

The sentencepiece library loads the model and normalizes texts. It also encodes and decodes a sample
of every Arrow batch as a cross-check, and the job fails on a mismatch.
"""

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrow_udf,
    coalesce,
    col,
    when,
)
from sentencepiece import SentencePieceProcessor

from barrelhouse.llm.arrays import bounded_slices, from_lists, pack, to_lists, unpack
from barrelhouse.llm.merges import BpeMerger
from barrelhouse.llm.segments import cut_texts, broadcast_vocabulary
from barrelhouse.llm.words import SLICE_BYTES, slice_batches

SPACE_MARK = "▁"

# Larger batches have a higher proportion of duplicate segments.
_ENCODE_BATCH_BYTES = 3 << 20


def encode_pieces(docs: DataFrame, model_path: str, check_every: int = 64) -> DataFrame:
    """Add an ``ids`` column with the piece ids of each full text, without BOS or EOS ids.

    A null or empty text gives an empty array. Rows are encoded independently, so document ids and
    duplicates do not matter. ``model_path`` must point to a BPE model with byte fallback. One row
    in ``check_every`` is verified against sentencepiece, starting with the first of each batch.
    """
    model_broadcast = broadcast_vocabulary(docs.sparkSession, model_path)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = load_pieces(model_broadcast.value)
        for texts in slice_batches(batches, _ENCODE_BATCH_BYTES):
            texts = texts.fill_null("")
            ids = vocab.encode(texts)
            sample = texts[::check_every].cast(pa.binary()).to_pylist()
            _verify_against_sentencepiece(
                ids[::check_every], vocab.library.encode(sample, num_threads=1)
            )
            yield ids

    return docs.withColumn("ids", arrow_udf(encode, "array<int>")("text"))


def decode_pieces(df: DataFrame, model_path: str, check_every: int = 64) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``.

    Null or empty ids give an empty string. Null elements and control ids are skipped, and each
    invalid UTF-8 byte becomes U+FFFD. An id outside the vocabulary fails the job.
    """
    model_broadcast = broadcast_vocabulary(df.sparkSession, model_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = load_pieces(model_broadcast.value)
        for batch in batches:
            for chunk in bounded_slices(
                4 * batch.value_lengths().to_numpy(), SLICE_BYTES
            ):
                ids = batch[chunk]
                texts = vocab.decode(ids)
                expected = [
                    vocab.library.decode(row) for row in ids[::check_every].to_pylist()
                ]
                _verify_against_sentencepiece(texts[::check_every], expected)
                yield texts

    ids = col("ids").cast("array<int>")
    has_nulls = array_contains(ids, -1).isNull()
    non_null_ids = coalesce(when(has_nulls, array_compact(ids)).otherwise(ids), array())
    return df.withColumn("decoded", arrow_udf(decode, "string")(non_null_ids))


class PieceVocabulary:
    """Worker-side encoder and decoder for a SentencePiece vocabulary."""

    def __init__(self, serialized: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=serialized)
        piece_ids = range(processor.vocab_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            i for i in piece_ids if not any(check(i) for check in special_checks)
        ]
        self._ids = {processor.id_to_piece(i): i for i in normal_ids}
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self._byte_ids)):
            raise ValueError("Only models with byte fallback are supported")
        self._is_control = np.array([processor.is_control(i) for i in piece_ids])
        self._cuts = self._unmergeable_bytes()
        self._surfaces = self._surface_table()
        self.merger = BpeMerger(
            self._ids, list(map(processor.get_score, piece_ids)), self._byte_ids
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize the texts and split them into segments at boundaries no piece can span."""
        normalized = map(self.library.normalize, texts.cast(pa.binary()).to_pylist())
        return cut_texts(pa.array(list(normalized), pa.large_binary()), self._cuts)

    def encode(self, texts: pa.Array) -> pa.Array:
        segments, segment_offsets = self.split(texts)
        dict_array = segments.dictionary_encode()
        ids, id_offsets = unpack(
            self.merger.encode(dict_array.dictionary).take(dict_array.indices), np.int32
        )
        return to_lists(ids, id_offsets[segment_offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = from_lists(id_lists)
        vocab_size = len(self._is_control)
        if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
            raise ValueError(f"Piece ids must be from 0 to {vocab_size - 1}")
        is_control = self._is_control[ids]
        non_control_indices = np.append(np.flatnonzero(~is_control), len(ids))
        leading_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        ids = ids.copy()
        ids[leading_indices[leading_indices < offsets[1:]]] += vocab_size
        data, byte_offsets = unpack(self._surfaces.take(ids), np.uint8)
        # Bytes separated by a control id never combine into one character.
        bounds = np.union1d(offsets, np.flatnonzero(is_control))
        parts = _decode_utf8_lossy(pack(data, byte_offsets[bounds]))
        return pc.binary_join(to_lists(parts, np.searchsorted(bounds, offsets)), "")

    def _unmergeable_bytes(self) -> np.ndarray:
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        # 0xFF never occurs in UTF-8 text, so it is a safe delimiter between pieces.
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self._ids), np.uint8
        )
        can_split[piece_bytes[:-1], piece_bytes[1:]] = False
        return can_split

    def _surface_table(self) -> pa.Array:
        """Return the decoded bytes of each id: all mid-text forms, then all start-of-text forms."""
        leading_forms = [
            self.library.decode([i]).encode() for i in range(len(self._is_control))
        ]
        for byte, piece_id in enumerate(self._byte_ids):
            leading_forms[piece_id] = bytes([byte])
        inner_forms = list(leading_forms)
        for piece, piece_id in self._ids.items():
            inner_forms[piece_id] = piece.replace(SPACE_MARK, " ").encode()
        return pa.array(inner_forms + leading_forms, pa.large_binary())


@lru_cache(maxsize=2)
def load_pieces(serialized: bytes) -> PieceVocabulary:
    """Load the vocabulary, cached so that each worker builds it once for all its tasks."""
    return PieceVocabulary(serialized)


def _decode_utf8_lossy(parts: pa.Array) -> pa.Array:
    try:
        return parts.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (part.decode(errors="surrogateescape") for part in parts.to_pylist())
        return pa.array([re.sub("[\udc80-\udcff]", "\ufffd", part) for part in escaped])


def _verify_against_sentencepiece(actual: pa.Array, expected: list) -> None:
    if actual.to_pylist() != expected:
        raise ValueError(
            "The sentencepiece library gives another result. Only BPE models without "
            "user-defined symbols are supported."
        )
