"""Exact top-k inner product search using MaxScore (Turtle and Flood, 1995).

Each dimension is treated as a term, and the rows' values in it as its postings. For each block of
a shard, the minimum and maximum posting bound a term's contribution to a query's score. Terms
whose bounds sum to well below the query's k-th best score are non-essential. Only essential
postings are traversed. The rest are probed in descending order of bound until the row can no
longer reach the top k.

Queries and rows are both partitioned, so neither side is broadcast or held in memory in full.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from barrelhouse.llm.arrays import (
    from_lists,
    argsort_by_group,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from barrelhouse.session import prepare_python_tasks

# Number of vector components a task holds for each side (rows and queries).
TILE_COMPONENTS = 1 << 20
_QUERIES_PER_BATCH = 512
_FIRST_BLOCK, _LARGEST_BLOCK = 64, 2048


def quantize(vector: Column, scale: int) -> Column:
    """Map components to ``floor(scale * x)``. Null if any is null, non-finite or overflows a long."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    in_range = forall(scaled, lambda x: F.abs(x) < 2.0**63)
    return when(in_range, transform(scaled, lambda x: floor(x)))


def top_k(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

    ``rows`` needs a ``vec_id``, ``queries`` a ``query_id``, and both an integer ``vector``. A row
    with the same id as the query is excluded, and ties go to the smaller ``vec_id``. Shorter and
    empty vectors are zero-padded. Records with a null id, vector or component are dropped.
    Duplicate rows are separate candidates; queries are deduplicated by id, keeping the minimum
    vector. Arithmetic is exact, and scores are clamped to the range of a long.
    """
    if k < 1:
        raise ValueError("k must be positive")
    prepare_python_tasks(rows.sparkSession)
    rows = _filter_valid_vectors(rows, "vec_id")
    queries = (
        _filter_valid_vectors(queries, "query_id")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    row_count, num_dims = rows.agg(F.count("*"), F.max(size("vector"))).first()
    vectors_per_tile = max(1, TILE_COMPONENTS // (num_dims or 1))
    query_groups = queries.count() // vectors_per_tile + 1
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    shards = max(row_count // vectors_per_tile + 1, parallelism // query_groups)

    def replicate_to_tiles(df: DataFrame, is_query: bool) -> DataFrame:
        bucket = pmod(xxhash64("id"), lit(query_groups if is_query else shards))
        first, step, count = (
            (bucket * shards, 1, shards) if is_query else (bucket, shards, query_groups)
        )
        tiles = explode(sequence(first, first + step * (count - 1), lit(step)))
        return df.select(
            "id", "vector", lit(is_query).alias("is_query"), tiles.alias("tile")
        )

    num_tasks = min(shards * query_groups, 1 << 20)
    candidates_df = (
        replicate_to_tiles(rows, False)
        .union(replicate_to_tiles(queries, True))
        .withColumn("task", (col("tile") % num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "tile")
        .applyInArrow(
            lambda tile: _search_tile(tile, k), "query_id long, vec_id long, score long"
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def max_score(
    queries: np.ndarray,
    query_ids: np.ndarray,
    rows: np.ndarray,
    row_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` scores and row indices, with index -1 for unfilled ranks.

    Ties go to the earlier row. Blocks start small so that every query gets a threshold early.
    """
    top_scores = np.full((len(queries), k), -np.inf, queries.dtype)
    top_rows = np.full((len(queries), k), -1)
    start = 0
    while start < len(rows):
        stop = start + min(max(start, _FIRST_BLOCK), _LARGEST_BLOCK)
        query_idx, row_idx, scores = _score_above_threshold(
            queries, rows[start:stop].T, top_scores[:, -1]
        )
        not_self = query_ids[query_idx] != row_ids[start + row_idx]

        query_idx = np.concatenate(
            [np.repeat(np.arange(len(queries)), k), query_idx[not_self]]
        )
        row_idx = np.concatenate([top_rows.ravel(), start + row_idx[not_self]])
        scores = np.concatenate([top_scores.ravel(), scores[not_self]])
        order = np.argsort(-scores, kind="stable")
        order = order[argsort_by_group(query_idx[order], len(queries))]
        top_idx = order[
            lengths_to_offsets(np.bincount(query_idx))[:-1, None] + np.arange(k)
        ]
        top_scores = scores[top_idx]
        top_rows = row_idx[top_idx]
        start = stop
    return top_scores, top_rows


def _score_above_threshold(
    queries: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple:
    """Return query indices, row indices and scores of a block's pairs above the query threshold."""
    bounds = np.maximum(
        queries * postings.max(axis=1), queries * postings.min(axis=1)
    ).clip(min=0)
    terms = np.argsort(bounds, axis=1)
    cum_bounds = np.insert(
        np.take_along_axis(bounds, terms, axis=1), 0, 0, axis=1
    ).cumsum(axis=1)
    # Any split below the threshold gives exact results. Splitting at half leaves few rows to probe.
    non_essential = 2 * cum_bounds[:, 1:] < thresholds[:, None]
    essential = np.where(
        np.take_along_axis(non_essential, np.argsort(terms, axis=1), axis=1), 0, queries
    )

    traversed = (essential != 0).any(axis=0)
    partial_scores = essential[:, traversed] @ postings[traversed]
    num_unprobed = non_essential.sum(axis=1)
    partial_thresholds = thresholds - cum_bounds[np.arange(len(queries)), num_unprobed]
    query_idx, row_idx = np.nonzero(partial_scores > partial_thresholds[:, None])
    scores = partial_scores[query_idx, row_idx]
    terms_left = num_unprobed[query_idx]
    pending = np.flatnonzero(terms_left)
    while len(pending):
        terms_left[pending] -= 1
        query = query_idx[pending]
        remaining = terms_left[pending]
        term = terms[query, remaining]
        scores[pending] += queries[query, term] * postings[term, row_idx[pending]]
        pending = pending[
            (remaining > 0)
            & (scores[pending] + cum_bounds[query, remaining] > thresholds[query])
        ]
    above_threshold = (terms_left == 0) & (scores > thresholds[query_idx])
    return query_idx[above_threshold], row_idx[above_threshold], scores[above_threshold]


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    df = df.select(col(id_column).cast("long"), col("vector").cast("array<long>"))
    df = df.toDF("id", "vector")
    return df.filter(col("id").isNotNull() & forall("vector", lambda x: x.isNotNull()))


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    vectors = _to_exact_matrix(tile["vector"])
    rows = vectors[~is_query]
    row_ids = ids[~is_query]
    query_idx = np.flatnonzero(is_query)
    results = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(query_idx), _QUERIES_PER_BATCH):
        batch_idx = query_idx[start : start + _QUERIES_PER_BATCH]
        scores, top_rows = max_score(
            vectors[batch_idx], ids[batch_idx], rows, row_ids, k
        )
        has_match = top_rows >= 0
        clamped = np.minimum(
            np.maximum(scores[has_match], -(2**63)), 2**63 - 1
        ).astype(np.int64)
        results.append(
            np.stack(
                [
                    ids[batch_idx][np.nonzero(has_match)[0]],
                    row_ids[top_rows[has_match]],
                    clamped,
                ]
            )
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_exact_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Build a matrix of doubles if all inner products stay exact, else of Python integers."""
    values, offsets = from_lists(vectors)
    lengths = np.diff(offsets)
    max_abs = max(int(values.max(initial=0)), -int(values.min(initial=0)))
    num_dims = max(1, int(lengths.max()))
    matrix = np.zeros((len(lengths), num_dims), np.int64)
    matrix[
        offsets_to_row_indices(offsets), concat_ranges(np.zeros_like(lengths), lengths)
    ] = values
    return matrix.astype(np.float64 if max_abs**2 * num_dims < 2**52 else object)
