"""Tests that the language model computes weights once, discards counts and avoids rescoring."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barrelhouse.llm import kneser_ney, ngram_counts, perplexity, quality
from barrelhouse.llm.arrays import distinct, from_byte_planes, to_byte_planes
from barrelhouse.llm.documents import row_key
from barrelhouse.llm.hashing import BloomFilter, PackedBloomFilter, mix_bits
from barrelhouse.session import prepare_python_tasks
from barrelhouse.steps import Steps
from tests.llm.corpus import documents, with_ids, zipf_texts
from tests.support import row_multiset


def test_grouped_training_persists_only_weights(spark, monkeypatch, capsys):
    docs = documents(spark, with_ids([*zipf_texts(1, 60), None]))
    ungrouped_model = kneser_ney.train(docs, 2)
    monkeypatch.setattr(ngram_counts, "_WORDS_PER_GROUP", 100)

    with Steps(spark) as steps:
        model = kneser_ney.train(docs, 2, steps)

        model.ngrams.explain()
        assert "Exchange" not in capsys.readouterr().out
        input_files = {Path(urlparse(file).path) for file in model.batches.inputFiles()}
        assert len({file.parent for file in input_files}) == ngram_counts._MAX_GROUPS
        assert set(min(input_files).parents[1].rglob("*.parquet")) == input_files
        assert row_multiset(model.ngrams) == row_multiset(ungrouped_model.ngrams)
        assert row_multiset(model.left_out) == row_multiset(ungrouped_model.left_out)


def test_training_texts_are_not_rescored(spark, monkeypatch):
    scored_counts = []

    def perplexity_spy(*args, **kwargs) -> DataFrame:
        scores = perplexity.perplexity_by_key(*args, **kwargs)
        scored_counts.append(scores.filter("perplexity IS NOT NULL").count())
        return scores

    monkeypatch.setattr(quality, "perplexity_by_key", perplexity_spy)
    docs = documents(spark, with_ids(zipf_texts(1, 30))).withColumn("lang", lit("xx"))
    trusted_ids = spark.range(25).toDF("doc_id")
    broadcast_dir = Path(spark.sparkContext._temp_dir)
    files_before = set(broadcast_dir.iterdir())

    result = quality.classify_quality(docs, trusted_ids, quality.QualityConfig(order=1))

    assert scored_counts == [5]
    assert set(broadcast_dir.iterdir()) <= files_before
    assert result.filter("perplexity > 1 AND n_words > 0").count() == 30


def test_training_texts_are_deduplicated_when_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "_BROADCAST_KEYS", 0)
    docs = documents(
        spark, [(1, "a"), (1, "a"), (1, "b"), (2, None), (3, "a"), (None, "c")]
    )
    texts = quality._get_training_texts(
        docs.filter("doc_id < 3").select(row_key()), docs
    )
    assert row_multiset(texts) == {("a",): 1, ("b",): 1, ("",): 1}


def test_packed_bloom_filter_matches_row_based_filter(spark):
    prepare_python_tasks(spark)
    keys = mix_bits(np.arange(5000, dtype=np.uint64))
    keys_df = spark.createDataFrame(
        [(key,) for key in keys.view(np.int64).tolist()], "key long"
    )
    blocks_df = spark.createDataFrame(PackedBloomFilter.to_blocks(keys))
    packed_filter = PackedBloomFilter(blocks_df, len(keys), 1 << 20)
    assert packed_filter.may_hold(keys).all()
    assert np.array_equal(packed_filter._words, BloomFilter(keys_df, 1 << 20)._words)


@pytest.mark.parametrize("bases", [[], [0], [0, 2**40], [0, 2**63, 2**64 - 50]])
def test_distinct_separates_values_differing_only_in_low_bits(bases):
    values = np.tile(np.array(bases, np.uint64), 300)
    values += np.random.default_rng(0).integers(50, size=len(values), dtype=np.uint64)
    expected = np.unique(values, return_index=True, return_inverse=True)[1:]
    assert all(map(np.array_equal, distinct(values), expected))


@pytest.mark.parametrize("dtype", [np.int32, np.int64])
def test_byte_planes_round_trip(dtype):
    for values in (
        [],
        [0],
        [1, 256, 70_000],
        [np.iinfo(dtype).min, -1, np.iinfo(dtype).max],
    ):
        assert (
            from_byte_planes(to_byte_planes(np.array(values, dtype)), dtype).tolist()
            == values
        )
