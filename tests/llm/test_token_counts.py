"""Tests for token counting against the reference tokenizer libraries."""

import json
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barrelhouse.llm.queries import PIECE_MODEL, WORD_TOKENIZER, token_counts
from barrelhouse.llm.segments import SegmentCache
from barrelhouse.llm.token_counts import count_tokens
from tests.llm.corpus import documents, with_ids, edge_case_rows, read_sample_rows
from tests.support import row_multiset, get_explain_output

FRAGMENTS = [
    *(" ", "  ", "\n", "\t", "\x1c", "\x85", " ", "　", ".", ",", "!!", '"', ")", "'"),
    *("'s", "'LL", "word", "ΟΔΟΣ", "İ", "e", "́", "é", "42", "漢", "😀"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


def reference_token_counts(tokenizer_path: Path, texts: list[str | None]) -> list[int]:
    texts = [text or "" for text in texts]
    if tokenizer_path.suffix == ".model":
        return list(
            map(
                len,
                SentencePieceProcessor(model_file=str(tokenizer_path)).encode(texts),
            )
        )
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def assert_counts_match(spark, tokenizer_path: Path, **options) -> None:
    rng = random.Random(1)
    rows = (
        with_ids(["".join(rng.choices(FRAGMENTS, k=12)) for _ in range(3000)])
        + edge_case_rows()
    )
    result = count_tokens(
        documents(spark, rows, "n_tokens"), str(tokenizer_path), **options
    )
    counts = reference_token_counts(tokenizer_path, [text for _, text in rows])
    assert row_multiset(result) == Counter(
        (*row, count) for row, count in zip(rows, counts)
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json", PIECE_MODEL])
def test_counts_match_reference_library(spark, tokenizer_dir, name):
    assert_counts_match(spark, tokenizer_dir / name)


def test_counts_are_independent_of_lookup_table_size(spark, tokenizer_dir):
    assert_counts_match(
        spark, tokenizer_dir / WORD_TOKENIZER, table_entries=3, sample_rows=20
    )


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(
    spark, tokenizer_dir, tmp_path
):
    config = json.loads((tokenizer_dir / WORD_TOKENIZER).read_text())
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "d w"},
        "content": "",
    }
    (tmp_path / "joining.json").write_text(json.dumps(config))
    assert_counts_match(spark, tmp_path / "joining.json")


def test_segment_cache_is_cleared_when_full():
    cache_misses = []
    cache = SegmentCache(
        lambda uncached: cache_misses.extend(uncached) or list(map(len, uncached)),
        pa.int32(),
        size=400,
    )
    for segments in (["a", "bb", "a"], ["bb", "ccc"], ["a"]):
        assert cache(pa.array(segments)).to_pylist() == list(map(len, segments))
    assert cache_misses == ["a", "bb", "ccc", "a"]


def test_empty_input(spark):
    assert (
        count_tokens(documents(spark, []), WORD_TOKENIZER).select("n_tokens").collect()
        == []
    )


def test_sample_report(spark, tokenizer_dir, sample):
    rows = read_sample_rows(sample)
    report = token_counts(spark, str(sample))
    counts = reference_token_counts(
        tokenizer_dir / WORD_TOKENIZER, [row["text"] for row in rows]
    )
    assert "Exchange" not in get_explain_output(report)
    assert row_multiset(report) == Counter(
        (row["doc_id"], len((row["text"] or "").encode()), count, count > 2048)
        for row, count in zip(rows, counts)
    )
