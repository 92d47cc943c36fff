"""Tests for assigning documents to shards balanced by byte size."""

import zlib
from collections import Counter, defaultdict

import pytest

from barrelhouse.llm.queries import shard_manifest
from barrelhouse.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents, with_ids, edge_case_rows, read_sample_rows, text
from tests.support import row_multiset, get_explain_output, collect_tuples


def shard_sizes(sharded_df) -> list[int]:
    """Return the byte size of each non-empty shard, asserting that its slots are contiguous."""
    shards = defaultdict(list)
    for shard, slot, size in collect_tuples(sharded_df.select("shard", "slot", "size")):
        shards[shard].append((slot, size))
    assert list(shards) == sorted(shards)
    for rows in shards.values():
        assert [slot for slot, _ in rows] == list(range(len(rows)))
    return [sum(size for _, size in rows) for rows in shards.values()]


def test_shards_are_balanced_and_colocate_duplicate_texts(spark):
    rows = with_ids([text(i % 1500, 1 + i % 30) for i in range(3000)])
    result = assign_shards(documents(spark, rows), shards=7)
    sizes = shard_sizes(result)
    assert sizes == pytest.approx([sum(sizes) / 7] * 7, rel=0.012)
    assert result.select("text", "shard").distinct().count() == len(
        {row[1] for row in rows}
    )


def test_skewed_group_is_split_across_shards_and_partitions(spark):
    rows = with_ids([text(i if i % 3 else 0, 10) for i in range(3000)])
    result = assign_shards(documents(spark, rows), shards=8)
    sizes = shard_sizes(result)
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.01)
    assert max(row_multiset(result.selectExpr("spark_partition_id()")).values()) < 450


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(1, "same")] * 50, []], ids=["odd", "equal", "none"]
)
def test_each_row_is_assigned_exactly_one_slot(spark, rows):
    result = assign_shards(
        documents(spark, rows, "SIZE", "shard", "slot", "group"), shards=4
    )
    assert sum(shard_sizes(result)) == sum(
        len((row[1] or "").encode()) + 1 for row in rows
    )
    assert row_multiset(
        result.filter("shard BETWEEN 0 AND 3").select("doc_id", "text")
    ) == Counter(rows)


def test_written_shard_assignments_are_independent_of_input_partitioning(
    spark, tmp_path
):
    docs = documents(spark, with_ids([text(i, 5) for i in range(300)]))
    write_shards(docs, str(tmp_path / "shards"), shards=3)
    expected = assign_shards(docs.repartition(5), shards=3)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert row_multiset(written.select(expected.columns)) == row_multiset(expected)


def test_sample_report(spark, sample):
    report = shard_manifest(spark, str(sample))
    assert get_explain_output(report).count(
        "Exchange"
    ) == 1 and "Python" not in get_explain_output(report)
    sizes = shard_sizes(report)
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.05)
    encoded_texts = {
        row["doc_id"]: (row["text"] or "").encode() for row in read_sample_rows(sample)
    }
    assert row_multiset(report.drop("shard", "slot")) == Counter(
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded_texts.items()
    )
