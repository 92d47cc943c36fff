"""Exact Jaccard similarity self-join on word shingles, using set-relation skipping.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(2017). Identical sets are deduplicated before the join. ``prefix_index`` skips through inverted
lists in position-based blocks, and ``families`` derives a set's overlaps from those of a highly
similar set.

Text is split on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct
shingles of ``width`` words, or a single shingle of all its words if it is shorter. Null, empty or
blank text has an empty set and never matches. Two documents share an edge (a link) in the
similarity graph when their intersection is at least ``percent`` of their union; the threshold is
inclusive.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    count,
    explode,
    isnull,
    row_number,
    size,
    struct,
)

from barrelhouse.llm import families
from barrelhouse.llm.documents import temp_column_name, row_key
from barrelhouse.llm.prefix_index import find_candidate_family_pairs
from barrelhouse.llm.shingles import build_shingle_sets
from barrelhouse.operators.components import connected_components
from barrelhouse.operators.joins import lookup_join
from barrelhouse.steps import Steps


def near_duplicate_classes(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    ``component_id`` is the minimum non-null id in the row's connected component. Rows with null
    ids match like any other, and a component with only null ids has a null ``component_id``.
    """
    return _find_components(docs, percent, width).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> DataFrame:
    """Keep the row with the minimum id in each connected component. Repeated rows are kept once."""
    key_col = temp_column_name("row_key")
    row_num_col = temp_column_name("number")
    canonical_keys = (
        _find_components(docs, percent, width)
        .filter("is_first")
        .select(col("row_key").alias(key_col))
    )
    canonical_docs = docs.withColumn(key_col, row_key()).join(
        canonical_keys, key_col, "left_semi"
    )
    ranked = canonical_docs.withColumn(
        row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return ranked.filter(col(row_num_col) == 1).drop(key_col, row_num_col)


def find_similar_pairs(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and the document-to-set mapping.

    A set is identified by its minimum ``doc_id``. The first DataFrame has ``set_id``,
    ``other_id``, ``n_common`` and ``n_union``; the second has ``doc_id`` and ``set_id`` for each
    row. Unlike ``near_duplicate_classes``, this is quadratic in near-duplicate cluster size.
    """
    with Steps(docs.sparkSession) as steps:
        join = _Join.prepare(docs, percent, width, steps)
        edges = join.all_block_pairs().mapInArrow(
            partial(_find_member_edges, percent=percent),
            "one long, other long, n_common long, n_union long",
        )
        for side in ("one", "other"):
            set_ids = join.distinct.select("node", "first.doc_id").toDF(
                side, f"{side}_name"
            )
            edges = lookup_join(edges, set_ids, [side])
        pairs = edges.select(
            array_sort(array("one_name", "other_name")).alias("ends"),
            "n_common",
            "n_union",
        ).selectExpr("ends[0] AS set_id", "ends[1] AS other_id", "n_common", "n_union")
        members = lookup_join(
            join.sets, join.distinct.select("digest", "first"), ["digest"]
        )
        members = members.select(
            "doc_id", coalesce("first.doc_id", "doc_id").alias("set_id")
        )
        return steps.result(pairs), steps.result(members)


def count_links(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows similar to it.

    Exact duplicates and repeated rows count, regardless of id. Counts are aggregated per block
    pair, so row pairs are never written out, although members of a near-duplicate cluster are
    still compared pairwise.
    """
    with Steps(docs.sparkSession) as steps:
        join = _Join.prepare(docs, percent, width, steps)
        copy_counts = join.sets.groupBy("digest").agg(count("*").alias("copies"))
        copy_counts = steps.store(
            join.distinct.select("digest", "node").join(copy_counts, "digest")
        )
        join = replace(
            join,
            blocks=steps.store(families.with_copy_counts(join.blocks, copy_counts)),
        )
        neighbor_counts = join.all_block_pairs("copies").mapInArrow(
            partial(_count_neighbors, percent=percent), "node long, partners long"
        )
        totals = copy_counts.join(
            neighbor_counts.groupBy("node").agg(F.sum("partners").alias("near")), "node"
        )
        doc_totals = lookup_join(join.sets, totals.drop("node"), ["digest"])
        return steps.result(
            doc_totals.selectExpr("doc_id", "coalesce(near + copies - 1, 0) AS n_links")
        )


@dataclass(frozen=True)
class _Join:
    """Materialized join inputs: per-row sets, distinct candidate sets, and their family blocks."""

    sets: DataFrame
    distinct: DataFrame
    blocks: DataFrame

    @classmethod
    def prepare(
        cls, docs: DataFrame, percent: int, width: int, steps: Steps
    ) -> "_Join":
        if not 1 <= percent <= 100 or width < 1:
            raise ValueError("percent must be from 1 to 100, and width positive")
        sets = build_shingle_sets(docs, width, percent, steps)
        sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "row_key").alias(
            "first"
        )
        distinct_sets = steps.store(
            sets.filter(size("sketch") > 0)
            .groupBy("digest")
            .agg(
                F.min(struct(sort_key, "node", "sketch", "centrality")).alias("chosen")
            )
            .select("digest", "chosen.*")
        )
        blocks = families.build_family_blocks(
            sets, families.elect_pivots(distinct_sets), percent
        )
        return cls(sets, distinct_sets, steps.store(blocks))

    def block_pairs(self, family_pairs: DataFrame, *extra_columns: str) -> DataFrame:
        """Expand each family pair into all its (``one_block``, ``other_block``) combinations."""
        for side in ("one", "other"):
            blocks = self.blocks.select(
                "family", struct(*families.BLOCK_COLUMNS, *extra_columns)
            )
            family_pairs = lookup_join(
                family_pairs, blocks.toDF(side, f"{side}_block"), [side], "inner"
            )
        return family_pairs

    def all_block_pairs(self, *extra_columns: str) -> DataFrame:
        """Return all candidate block pairs. Pairs within a family appear in both orders."""
        self_pairs = self.blocks.selectExpr(
            "family AS one", "family AS other"
        ).distinct()
        return self.block_pairs(
            find_candidate_family_pairs(self.blocks).union(self_pairs), *extra_columns
        )


def _find_components(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """Label each row with its connected component.

    A family is already connected through its pivot, so only edges between families are needed.
    """
    with Steps(docs.sparkSession) as steps:
        join = _Join.prepare(docs, percent, width, steps)
        edges = join.block_pairs(find_candidate_family_pairs(join.blocks)).mapInArrow(
            partial(_find_family_edges, percent=percent), "one long, other long"
        )
        members = join.blocks.select(explode("nodes").alias("node"), "family")
        pivots = join.blocks.select(col("family").alias("node"))
        # A pivot may itself be a member of another family, which connects the two families.
        pivot_edges = lookup_join(
            members.filter("node != family"), pivots.distinct(), ["node"], "semi"
        )
        roots = connected_components(edges.union(pivot_edges), steps.store).toDF(
            "family", "root"
        )

        set_roots = lookup_join(members, roots, ["family"]).join(join.distinct, "node")
        set_roots = set_roots.select(
            "digest", "first", coalesce("root", "family").alias("root")
        )
        canonical_docs = set_roots.groupBy("root").agg(F.min("first").alias("first"))
        labeled_sets = lookup_join(set_roots.drop("first"), canonical_docs, ["root"])
        return steps.result(
            lookup_join(join.sets, labeled_sets, ["digest"]).select(
                "row_key",
                "doc_id",
                col("size").alias("n_shingles"),
                coalesce("first.doc_id", "doc_id").alias("component_id"),
                (coalesce("first.row_key", "row_key") == col("row_key")).alias(
                    "is_first"
                ),
            )
        )


def _compare_blocks(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[tuple]:
    """Yield each block pair with its member overlap matrix and a mask of the similar pairs."""
    for row in families.iter_records(batches):
        left = families.Block(row["one_block"])
        right = families.Block(row["other_block"])
        overlaps = left.overlaps(right)
        is_similar = families.meets_jaccard_threshold(
            overlaps, left.sizes[:, None], right.sizes, percent
        )
        yield left, right, overlaps, is_similar


def _find_family_edges(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    edges = (
        {"one": left.family, "other": right.family}
        for left, right, _, is_similar in _compare_blocks(batches, percent)
        if is_similar.any()
    )
    return (pa.RecordBatch.from_pylist(list(chunk)) for chunk in batched(edges, 10_000))


def _find_member_edges(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for left, right, overlaps, is_similar in _compare_blocks(batches, percent):
        if left.family == right.family:
            is_similar &= left.nodes[:, None] < right.nodes
        left_idx, right_idx = np.nonzero(is_similar)
        union_sizes = (
            left.sizes[left_idx] + right.sizes[right_idx] - overlaps[is_similar]
        )
        columns = [
            left.nodes[left_idx],
            right.nodes[right_idx],
            overlaps[is_similar],
            union_sizes,
        ]
        yield pa.record_batch(columns, ["one", "other", "n_common", "n_union"])


def _count_neighbors(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for left, right, _, is_similar in _compare_blocks(batches, percent):
        is_similar &= left.nodes[:, None] != right.nodes
        yield pa.record_batch(
            [left.nodes, is_similar @ right.copies], ["node", "partners"]
        )
        if left.family != right.family:
            yield pa.record_batch(
                [right.nodes, left.copies @ is_similar], ["node", "partners"]
            )
