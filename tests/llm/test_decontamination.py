"""Tests for detecting and removing benchmark contamination."""

import re
from collections import Counter

import pytest

from barrelhouse.llm.decontamination import drop_contaminated, find_contamination
from barrelhouse.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    with_ids,
    edge_case_rows,
    random_words,
    read_sample_rows,
    text,
)
from tests.support import row_multiset, make_df, collect_tuples

ITEM = random_words(1, 40)
SHORT_ITEM = random_words(2, 5)
LONG_ITEM = random_words(3, 1500)
ITEMS = [
    (1, " ".join(ITEM)),
    (1, " ".join(ITEM)),
    (2, " ".join(SHORT_ITEM)),
    (None, " ".join(LONG_ITEM)),
    (4, None),
    (5, ""),
    (6, "one"),
]


def benchmark(spark, items=ITEMS):
    return make_df(spark, items, "item_id long, text string").selectExpr(
        "*", "'stale' AS words"
    )


def embed_in_text(words: list[str]) -> str:
    return f"{text(10, 300)} {' '.join(words)} {text(11, 200)}"


def test_finds_contaminated_spans_and_ignores_fragments(spark):
    reworded = [f"other{i}" if i % 4 == 3 else word for i, word in enumerate(ITEM)]
    quoted_uppercase = [f"“{word.upper()}”,\n" for word in ITEM]
    leaks = [
        ITEM,
        quoted_uppercase,
        reworded,
        apply_random_edits(ITEM, 7, 6),
        SHORT_ITEM,
        LONG_ITEM[700:760],
    ]
    fragments = [ITEM[:12], SHORT_ITEM[:4], LONG_ITEM[:20], sorted(ITEM)]
    rows = (
        with_ids([embed_in_text(words) for words in leaks + fragments])
        + edge_case_rows()
    )
    rows += [(100 + i, embed_in_text(reworded)) for i in range(300)] + [
        (None, " ".join(ITEM))
    ] * 2

    result_df = find_contamination(
        documents(spark, rows, "item_id", "score"), benchmark(spark)
    )

    matches = {row[0]: row[1:] for row in collect_tuples(result_df)}
    assert result_df.count() == len(matches) and matches.keys() == {
        *range(6),
        *range(100, 400),
        None,
    }
    assert matches[0] == matches[1] == (1, 80, 40, 40, 300, 340)
    assert matches[2] == matches[399] == (1, 51, 30, 40, 300, 339)
    assert matches[4] == (2, 10, 5, 5, 300, 305)
    assert matches[5] == (None, 120, 60, 1500, 300, 360)
    assert matches[None] == (1, 80, 40, 40, 0, 40)


@pytest.mark.parametrize(
    "rows, items, leaks",
    [(edge_case_rows(), ITEMS, 2), (edge_case_rows(), [], 0), ([], ITEMS, 0)],
)
def test_only_contaminated_rows_are_dropped(spark, rows, items, leaks):
    docs_df = documents(
        spark,
        rows + [(9010, embed_in_text(ITEM)), (None, embed_in_text(ITEM))][:leaks],
        "row_key",
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, items))
    assert row_multiset(clean_df) == Counter((*row, "stale") for row in rows)


def test_sample_report_matches_brute_force_search(spark, sample):
    def normalize_text(row: dict) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', row['text'].lower()))} "

    items = {
        item["item_id"]: normalize_text(item)
        for item in read_sample_rows(sample, "benchmark")
    }
    texts = {row["doc_id"]: normalize_text(row) for row in read_sample_rows(sample)}
    expected = [
        (doc, item) for doc in texts for item in items if items[item] in texts[doc]
    ]
    actual = row_multiset(
        benchmark_leaks(spark, str(sample)).select("doc_id", "item_id")
    )
    assert expected and actual == Counter(expected)
