"""Test the Jaccard similarity join on shingles against a brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from barrelhouse.llm import families, prefix_index
from barrelhouse.llm.jaccard import (
    count_links,
    drop_near_duplicates,
    near_duplicate_classes,
    find_similar_pairs,
)
from barrelhouse.llm.queries import jaccard_components
from barrelhouse.llm.queries_sql import JACCARD_COMPONENTS
from tests.llm.corpus import (
    Rows,
    documents,
    apply_random_edits,
    with_ids,
    edge_case_rows,
    random_words,
    read_sample_rows,
    text,
)
from tests.support import assert_matches_sql, row_multiset


def shingles(content: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^ \t-\r]+", (content or "").encode().lower())
    return frozenset(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def brute_force_similar_pairs(
    shingle_sets: set[frozenset], percent: int
) -> list[tuple]:
    pairs = (
        (left, right, len(left & right))
        for left, right in combinations(shingle_sets - {frozenset()}, 2)
    )
    pair_stats = (
        (left, right, overlap, len(left) + len(right) - overlap)
        for left, right, overlap in pairs
    )
    return [pair for pair in pair_stats if 100 * pair[2] >= percent * pair[3]]


def expected_components(rows: Rows, percent: int = 75, width: int = 5) -> Counter:
    shingle_sets = [shingles(content, width) for _, content in rows]
    components = {node: {node} for node in shingle_sets}
    for left, right, *_ in brute_force_similar_pairs(set(shingle_sets), percent):
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    ids_by_component = defaultdict(list)
    for (doc_id, _), node in zip(rows, shingle_sets):
        if node and doc_id is not None:
            ids_by_component[id(components[node])].append(doc_id)
    return Counter(
        (doc_id, len(node), min(ids_by_component[id(components[node])], default=doc_id))
        for (doc_id, _), node in zip(rows, shingle_sets)
    )


def near_threshold_texts() -> list[str]:
    """Generate independent and chained edits of base texts, slices, and texts sharing a prefix."""
    rng, texts = random.Random(5), []
    for seed in range(8):
        words = random_words(seed, rng.randint(20, 120))
        texts += [
            apply_random_edits(words, 100 * seed + n, rng.randint(0, 4))
            for n in range(14)
        ]
        for step in range(8):
            texts.append(
                words := apply_random_edits(words, 5000 + 100 * seed + step, 2)
            )
        texts += [words[rng.randint(0, 9) : -rng.randint(1, 9)] for _ in range(6)]
    texts += [random_words(50, 60) + random_words(60 + n, n) for n in range(25)]
    return [" ".join(words) for words in texts]


def test_components_match_brute_force(spark):
    threshold_words = random_words(70, 8)
    texts = [
        *near_threshold_texts(),
        " ".join(threshold_words),
        " ".join(threshold_words[:7]),
        "A b",
        "a\tB\n",
        "É b",
        "é b",
    ]
    rows = with_ids(texts) + edge_case_rows() + [(None, texts[0])]
    docs_df = documents(spark, rows, "component_id", "size", "node")
    assert row_multiset(near_duplicate_classes(docs_df)) == expected_components(rows)


def test_finds_all_similar_pairs_when_posting_lists_are_split(spark, monkeypatch):
    monkeypatch.setattr(prefix_index, "LIST_PART", 4)
    rng = random.Random(9)
    small_vocab_texts = [
        " ".join(rng.choices("abcde", k=rng.randint(1, 25))) for _ in range(150)
    ]
    rows = with_ids(near_threshold_texts() + small_vocab_texts)
    canonical_ids = {shingles(content, 2): doc_id for doc_id, content in reversed(rows)}

    pairs_df, members_df = find_similar_pairs(
        documents(spark, rows), percent=60, width=2
    )

    assert row_multiset(members_df) == Counter(
        (doc_id, canonical_ids[shingles(content, 2)]) for doc_id, content in rows
    )
    assert row_multiset(pairs_df) == Counter(
        (*sorted([canonical_ids[left], canonical_ids[right]]), overlap, union_size)
        for left, right, overlap, union_size in brute_force_similar_pairs(
            set(canonical_ids), 60
        )
    )


def test_link_counts_match_brute_force(spark):
    base_words = random_words(1, 60)
    texts = near_threshold_texts()
    cluster = [
        " ".join(apply_random_edits(base_words, seed, 1))
        for seed in range(2 * families.MAX_BLOCK_MEMBERS)
    ]
    rows = (
        with_ids(texts + texts[::3] + cluster) + edge_case_rows() + [(None, texts[0])]
    )
    shingle_sets = [shingles(content, 5) for _, content in rows]
    doc_counts = Counter(shingle_sets)
    link_counts = Counter(
        {node: count - 1 for node, count in doc_counts.items() if node}
    )
    for left, right, *_ in brute_force_similar_pairs(set(shingle_sets), 75):
        link_counts.update({left: doc_counts[right], right: doc_counts[left]})

    result_df = count_links(documents(spark, rows, "n_links", "copies"))

    assert row_multiset(result_df) == Counter(
        (doc_id, link_counts[node]) for (doc_id, _), node in zip(rows, shingle_sets)
    )


def test_deduplicates_large_cluster_to_one_document(spark):
    base_words = random_words(1, 200)
    cluster = [
        " ".join(apply_random_edits(base_words, seed, 1))
        for seed in range(3 * families.MAX_BLOCK_MEMBERS)
    ]
    rows = with_ids([text(2, 50), *cluster]) + edge_case_rows()
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows, "row_key", "is_first")
    )
    assert row_multiset(deduplicated_df) == Counter(
        (*row, "stale", "stale") for row in {*rows[:2], *edge_case_rows()}
    )


@pytest.mark.parametrize("operator", [near_duplicate_classes, count_links])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        near_duplicate_classes(documents(spark, []), percent=0)


def test_sample_report_matches_brute_force_and_sql(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample)]
    report_df = jaccard_components(spark, str(sample))
    assert row_multiset(report_df) == expected_components(rows)
    assert_matches_sql(report_df, JACCARD_COMPONENTS, str(sample))
