"""Tests for top-k vector search against a brute-force reference."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from barrelhouse.llm import search
from barrelhouse.llm.queries import nearest_vectors
from barrelhouse.llm.queries_sql import NEAREST_VECTORS
from tests.llm.corpus import read_sample_rows
from tests.support import assert_matches_sql, row_multiset, make_df, collect_tuples


def brute_force_top_k(rows: list[tuple], queries: list[tuple], k: int) -> Counter:
    results = Counter()
    for query_id, query in queries:
        candidates = [(vec_id, vector) for vec_id, vector in rows if vec_id != query_id]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in candidates
        )
        results.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )
    return results


def run_top_k_search(spark, rows: list[tuple], queries: list[tuple], k: int) -> Counter:
    vectors_df = make_df(spark, rows, "vec_id long, vector array<long>").selectExpr(
        "*", "0 AS score"
    )
    return row_multiset(
        search.top_k(
            vectors_df, make_df(spark, queries, "query_id long, vector array<long>"), k
        )
    )


@pytest.mark.parametrize(
    "low, high, density", [(-30, 30, 1.0), (0, 9, 0.1), (-2, 0, 1.0)]
)
def test_pruning_preserves_exact_top_k(low, high, density):
    rng = np.random.default_rng(1)
    vectors = rng.integers(low, high, (5000, 24)) * (
        rng.random((5000, 24)) < density
    ).astype(float)
    queries = np.vstack([vectors[:20], -vectors[20:40]])
    ids = np.arange(5000)
    top_scores, top_ids = search.max_score(queries, ids[:40], vectors, ids, k=10)
    all_scores = queries @ vectors.T
    np.fill_diagonal(all_scores, -np.inf)
    assert (top_ids == np.argsort(-all_scores, axis=1, kind="stable")[:, :10]).all()
    assert (top_scores == np.take_along_axis(all_scores, top_ids, axis=1)).all()


def test_merging_shards_and_query_groups_breaks_ties_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(search, "TILE_COMPONENTS", 300)
    rng = random.Random(2)
    rows = [
        (n, rng.choices(range(-2, 3), k=4) if n % 3 else [1] * 4)
        for n in range(-50, 250)
    ]
    assert run_top_k_search(spark, rows, rows[::3], 7) == brute_force_top_k(
        rows, rows[::3], 7
    )


def test_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, []),
        (3, [5]),
        (3, [5]),
        (4, [2**30 + 1, 1, 9]),
        (5, [2**30 + 1, 3]),
    ]
    invalid_rows = [(None, [1, 1]), (6, None), (7, [1, None])]
    actual = run_top_k_search(
        spark, valid_rows + invalid_rows, valid_rows + invalid_rows, 20
    )
    assert actual == brute_force_top_k(valid_rows, list(dict(valid_rows).items()), 20)


@pytest.mark.parametrize(
    "rows, queries", [([], []), ([], [(1, [1])]), ([(1, [1])], [(1, [1])])]
)
def test_returns_empty_result_without_candidates(spark, rows, queries):
    assert not run_top_k_search(spark, rows, queries, 3)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.01], [], None, [1.0, None], [math.nan], [-math.inf], [1e30]]
    vectors_df = make_df(spark, [(vector,) for vector in vectors], "v array<float>")
    quantized = vectors_df.select(search.quantize(col("v"), 64))
    assert collect_tuples(quantized) == [((32, -1),), ((),), *[(None,)] * 5]


def test_sample_report(spark, sample):
    embeddings = read_sample_rows(sample, "embeddings")
    rows = [
        (row["vec_id"], [math.floor(64 * x) for x in row["embedding"]])
        for row in embeddings
    ]
    queries = [row for row in rows if row[0] % 20 == 0]
    report = nearest_vectors(spark, str(sample))
    assert row_multiset(report) == brute_force_top_k(rows, queries, 20)
    assert_matches_sql(report, NEAREST_VECTORS, str(sample))
