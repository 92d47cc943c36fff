"""Tests for substring deduplication against a brute-force sliding-window count."""

import hashlib
import random
import re
from collections import Counter

import pytest

from barrelhouse.llm import repeats
from barrelhouse.llm.queries import substring_dedup
from barrelhouse.llm.queries_sql import SUBSTRING_DEDUP
from barrelhouse.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    documents,
    with_ids,
    edge_case_rows,
    random_words,
    read_sample_rows,
    text,
)
from tests.support import assert_matches_sql, row_multiset, collect_tuples


def split_words(content: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", content or "")


def expected_retained_words(texts: list[str | None], window: int) -> list[list[str]]:
    words_per_doc = [split_words(content) for content in texts]
    ngrams_per_doc = [
        list(zip(*(words[offset:] for offset in range(window))))
        for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    retained = []
    for words, ngrams in zip(words_per_doc, ngrams_per_doc):
        duplicate_starts = [
            start for start, ngram in enumerate(ngrams) if counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        retained.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    return retained


@pytest.mark.parametrize("window, shortest", [(35, 8), (16, 1), (1, 8)])
def test_matches_brute_force_reference(spark, window, shortest):
    passage = random_words(1, 80)
    rng = random.Random(2)
    texts = [
        f"{text(n, 20)} {' '.join(passage[:n])} {text(n + 99, 9)}" for n in (34, 35, 60)
    ]
    texts += [
        " ".join(passage),
        "\n".join(passage[40:]),
        "ab " * 35,
        "cd " * 36,
        text(3, 40) * 2,
    ]
    texts += [" ".join(rng.choices("01", k=300)) for _ in range(6)]
    rows = with_ids(texts) + edge_case_rows()
    docs = documents(spark, rows, "removed", "N_WORDS", "row_key")

    result = remove_repeated_passages(docs, window, shortest)

    actual = collect_tuples(
        result.select("doc_id", "n_words", "n_removed", "text", "row_key")
    )
    assert Counter(
        (*row[:3], tuple(split_words(row[3])), row[4]) for row in actual
    ) == Counter(
        (
            doc_id,
            len(split_words(original)),
            len(split_words(original)) - len(retained),
            tuple(retained),
            "stale",
        )
        for (doc_id, original), retained in zip(
            rows, expected_retained_words([row[1] for row in rows], window)
        )
    )


def test_handles_multiple_shards_per_task(spark, monkeypatch):
    monkeypatch.setattr(repeats, "KEYS_PER_SHARD", 100)
    monkeypatch.setattr(repeats, "MAX_TASKS", 3)
    texts = [f"{text(n, 50)} {text(100 + n % 30, 30 + n)}" for n in range(45)]
    result = remove_repeated_passages(documents(spark, with_ids(texts))).orderBy(
        "doc_id"
    )
    assert [
        split_words(content) for (content,) in collect_tuples(result.select("text"))
    ] == expected_retained_words(texts, 35)


def test_preserves_whitespace_and_reports_removed_spans(spark):
    rows = with_ids(["  a\tb  X Y\nZ\n\nc ", "X Y Z", "d X Y Z\n", None, "X Y"])
    result = remove_repeated_passages(documents(spark, rows), window=3, shortest=2)
    assert collect_tuples(
        result.orderBy("doc_id").select("text", "removed.start", "removed.end")
    ) == [
        ("  a\tb  c ", (2,), (5,)),
        ("", (0,), (3,)),
        ("d ", (1,), (4,)),
        (None, (), ()),
        ("X Y", (), ()),
    ]


def test_windows_do_not_cross_document_boundaries(spark):
    suffix, prefix = text(1, 8), text(2, 8)
    bodies = [text(10 + n, 20) for n in range(40)]
    texts = [f"{body} {suffix}" for body in bodies[:20]] + [
        f"{prefix} {body}" for body in bodies[20:]
    ]
    result = remove_repeated_passages(documents(spark, with_ids(texts)), window=16)
    assert result.filter("n_removed > 0").isEmpty()


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, text(1, 99))]], ids=["none", "null", "one"]
)
def test_input_without_duplicates_is_unchanged(spark, rows):
    result = remove_repeated_passages(documents(spark, rows))
    assert collect_tuples(result.select("doc_id", "text")) == rows


def test_sample_report(spark, sample):
    rows = read_sample_rows(sample)
    expected = Counter(
        (
            row["doc_id"],
            n_words,
            n_words - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for row, retained in zip(
            rows, expected_retained_words([row["text"] for row in rows], 35)
        )
        for n_words in [len(split_words(row["text"]))]
    )
    report = substring_dedup(spark, str(sample))
    assert row_multiset(report) == expected
    assert_matches_sql(report, SUBSTRING_DEDUP, str(sample))
