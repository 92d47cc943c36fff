"""Tests for SentencePiece encoding and decoding against the reference library."""

import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barrelhouse.llm.pieces import PieceVocabulary, decode_pieces, encode_pieces
from barrelhouse.llm.queries import PIECE_MODEL, piece_round_trip
from tests.llm.corpus import documents, edge_case_rows, read_sample_rows
from tests.support import row_multiset, make_df, get_explain_output, collect_tuples

FRAGMENTS = [
    *(" ", "    ", " " * 19, "\n", "▁", "the", "ing", "ing" * 11, "aaa", "===="),
    *("<s>", "<0x41>", "é", "漢", "12"),
]
TEXTS = st.lists(st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=4))).map(
    "".join
)
IDS = st.lists(st.one_of(st.integers(0, 300), st.integers(0, 31_999)), max_size=12)


@pytest.fixture(scope="module")
def pieces(tokenizer_dir) -> PieceVocabulary:
    return PieceVocabulary((tokenizer_dir / PIECE_MODEL).read_bytes())


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXTS, max_size=4))
def test_encode_matches_reference_library(pieces, texts):
    actual = pieces.encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [pieces.library.encode(text) for text in texts]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(IDS, max_size=4))
def test_decode_matches_reference_library(pieces, rows):
    actual = pieces.decode(pa.array(rows, pa.list_(pa.int32()))).to_pylist()
    assert actual == [pieces.library.decode(ids) for ids in rows]


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "none"])
def test_round_trip(spark, pieces, rows):
    encoded = encode_pieces(
        documents(spark, rows, "ids", "DECODED"), PIECE_MODEL, check_every=1
    )
    result = decode_pieces(encoded, PIECE_MODEL, check_every=1).select(
        "doc_id", "ids", "decoded"
    )
    expected = [(doc_id, pieces.library.encode(text or "")) for doc_id, text in rows]
    assert row_multiset(result) == Counter(
        (doc_id, tuple(ids), pieces.library.decode(ids)) for doc_id, ids in expected
    )


def test_decode_ignores_missing_ids(spark):
    ids_df = make_df(spark, [(None,), ([],), ([1, None, 264, 2],)], "ids array<int>")
    assert collect_tuples(decode_pieces(ids_df, PIECE_MODEL).select("decoded")) == [
        ("",),
        ("",),
        ("a",),
    ]


def test_decode_rejects_out_of_vocabulary_id(pieces):
    with pytest.raises(ValueError, match="from 0 to 31999"):
        pieces.decode(pa.array([[32_000]], pa.list_(pa.int32())))


def test_sample_report(spark, pieces, sample):
    def sha256_hex(content: str) -> str:
        return hashlib.sha256(content.encode()).hexdigest()

    rows = read_sample_rows(sample)
    report = piece_round_trip(spark, str(sample))
    decode = pieces.library.decode
    assert (
        "Exchange" not in get_explain_output(report)
        and get_explain_output(report).count("encode(text") == 1
    )
    assert row_multiset(report) == Counter(
        (
            row["doc_id"],
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(decode(ids)),
        )
        for row, ids in zip(
            rows, pieces.library.encode([row["text"] or "" for row in rows])
        )
    )
