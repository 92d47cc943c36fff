"""Tests for the language model against reference Kneser-Ney, and the classifier on held-out labels."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from barrelhouse.llm import kneser_ney, ngram_counts, perplexity, quality
from barrelhouse.llm.quality import QualityConfig, classify_quality
from barrelhouse.llm.tables import read_table, read_trusted_ids
from tests.llm.corpus import (
    documents,
    with_ids,
    edge_case_rows,
    read_sample_rows,
    zipf_texts,
)
from tests.support import row_multiset, make_df, collect_tuples

BEGIN, END = " begin", " end"


class ReferenceNgramModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[length] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text: str | None) -> list[tuple]:
        words = [
            *[BEGIN] * (self.order - 1),
            *re.findall(r"[^ \t-\r]+", text or ""),
            END,
        ]
        return list(zip(*(words[offset:] for offset in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        next_word_counts = self.followers[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        if not next_word_counts:
            return lower_order_prob
        discount = self.discounts[len(ngram)]
        count = next_word_counts.get(ngram[-1], 0)
        backoff_mass = sum(
            discount[min(word_count, 3)] for word_count in next_word_counts.values()
        )
        return (
            count - discount[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_word_counts.values())

    def perplexity(self, text: str | None) -> float:
        ngrams = self.ngrams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


def test_perplexity_matches_reference_model(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "_NGRAMS_PER_SHARD", 2000)
    monkeypatch.setattr(perplexity, "_WORDS_PER_NGRAM", 8)
    training_texts = [*zipf_texts(1, 80), None]
    rows = with_ids(training_texts[:5] + zipf_texts(2, 30)) + edge_case_rows()
    reference = ReferenceNgramModel(training_texts, order=3)
    context = tuple(training_texts[0].split()[:2])
    vocabulary = [*reference.followers[()], "unknown"]
    assert sum(
        reference.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    model = kneser_ney.train(documents(spark, with_ids(training_texts)), order=3)
    result = perplexity.with_perplexity(documents(spark, rows, "perplexity"), model, 50)

    assert row_multiset(result.select("doc_id", "text")) == Counter(rows)
    for text, n_words, actual in collect_tuples(
        result.select("text", "n_words", "perplexity")
    ):
        assert n_words == len(reference.ngrams(text)) - 1
        assert actual == pytest.approx(reference.perplexity(text), rel=1e-5)


@pytest.mark.parametrize("order", [2, 3])
def test_model_and_threshold_use_all_trusted_texts(spark, monkeypatch, order):
    monkeypatch.setattr(ngram_counts, "_WORDS_PER_SHARD", 300)
    monkeypatch.setattr(perplexity, "_NGRAMS_PER_PART", 2000)
    monkeypatch.setattr(perplexity, "_NGRAMS_PER_SHARD", 700)
    trusted_texts = [*dict.fromkeys(zipf_texts(1, 80)), ""]
    rows = (
        with_ids(trusted_texts + trusted_texts[:3] + zipf_texts(2, 20))
        + edge_case_rows()
    )
    docs = documents(spark, rows).withColumn("lang", lit("xx"))
    full_model = ReferenceNgramModel(trusted_texts, order)
    config = QualityConfig(order=order)

    result = classify_quality(
        docs, spark.range(len(trusted_texts)).toDF("doc_id"), config
    ).collect()

    assert len(result) == len(rows)
    for row in result:
        leave_one_out_model = ReferenceNgramModel(
            [text for text in trusted_texts if text != (row.text or "")], order
        )
        leave_one_out_model.discounts = full_model.discounts
        assert row.perplexity == pytest.approx(
            leave_one_out_model.perplexity(row.text), rel=1e-5
        )
    scores = sorted(
        row.score for row in result if row.doc_id in range(len(trusted_texts) - 1)
    )
    quantile = scores[math.ceil(config.quantile * len(scores)) - 1]
    for row in result:
        threshold = row.limit / math.exp(config.allowance / math.sqrt(row.n_words + 1))
        assert quantile <= threshold <= quantile * math.exp(quality._BIN_WIDTH)


def test_single_trusted_text_sets_no_threshold(spark):
    docs = documents(spark, with_ids(["", *zipf_texts(5, 4)])).withColumn(
        "lang", lit("xx")
    )
    result = classify_quality(docs, spark.range(2).toDF("doc_id"))
    assert row_multiset(result.select("limit", "keep")) == {
        (None, True): 4,
        (None, False): 1,
    }
    assert result.filter("perplexity > 1").count() == 5


def test_repetitive_text_is_rejected_despite_low_perplexity(spark):
    clean_texts = zipf_texts(4, 120)
    words = max(clean_texts, key=len).split()
    light_repetition = " ".join(words + words[:12])
    heavy_repetition = " ".join(words[:10] * 30)
    rows = (
        with_ids(
            [
                *clean_texts,
                light_repetition,
                heavy_repetition,
                heavy_repetition,
                f"{words[0]} " * 300,
            ]
        )
        + edge_case_rows()
    )
    docs = documents(spark, rows, "score", "n_echoes").withColumn("lang", lit("xx"))

    result = classify_quality(
        docs, spark.range(120).toDF("doc_id"), QualityConfig(order=2)
    ).collect()

    for row in result:
        doc_words = re.findall(r"[^ \t-\r]+", row.text or "")
        windows = list(
            zip(
                *(
                    doc_words[offset:]
                    for offset in range(perplexity.REPEAT_WINDOW_WORDS)
                )
            )
        )
        assert row.n_echoes == len(windows) - len(set(windows))
    rows_by_id = {row.doc_id: row for row in result}
    assert rows_by_id[120].keep and rows_by_id[120].score == rows_by_id[120].perplexity
    assert rows_by_id[121].perplexity <= rows_by_id[121].limit
    assert not any(rows_by_id[doc_id].keep for doc_id in (121, 122, 123))


def test_training_set_scales_with_trusted_corpus_size(spark):
    def count_training_texts(n_trusted: int, fraction: float) -> int:
        docs = spark.range(n_trusted).selectExpr(
            "id AS doc_id", "lpad(id, 36) AS text", "'' AS lang"
        )
        config = QualityConfig(training_bytes=10_000, training_share=fraction)
        training_rows = quality._select_training_rows(
            quality._extract_metadata(docs, docs), config
        )
        return quality._get_training_texts(training_rows, docs).count()

    assert count_training_texts(1000, fraction=0.1) == pytest.approx(
        100 + 100, rel=0.03
    )
    assert count_training_texts(8000, fraction=0.1) == pytest.approx(
        100 + 800, rel=0.03
    )
    assert count_training_texts(8000, fraction=0) == pytest.approx(100, rel=0.03)


def test_classifier_accuracy_on_held_out_labels(spark, sample):
    trusted_ids = read_trusted_ids(spark, str(sample)).filter("doc_id % 2 = 0")
    result = classify_quality(read_table(spark, str(sample), "documents"), trusted_ids)
    keep_by_id = dict(collect_tuples(result.select("doc_id", "keep")))
    labels = read_sample_rows(sample, "labels")
    high_quality_preds = [
        keep_by_id[row["doc_id"]]
        for row in labels
        if row["quality"] and row["doc_id"] % 2
    ]
    low_quality_preds = [
        keep_by_id[row["doc_id"]] for row in labels if not row["quality"]
    ]
    assert sum(high_quality_preds) / len(high_quality_preds) >= 0.98
    assert sum(low_quality_preds) / len(low_quality_preds) <= 0.15


def test_threshold_is_computed_per_language(spark):
    noise = " ".join(f"#{i}" for i in range(200))
    rows = with_ids([*zipf_texts(3, 120), noise, noise, noise]) + edge_case_rows()
    language = when(col("doc_id") == 122, "new").when(col("doc_id") % 2 == 0, "xx")
    docs = documents(spark, rows, "keep", "LIMIT", "trusted").withColumn(
        "lang", language
    )
    trusted_ids = make_df(spark, [(n,) for n in [*range(120), 0, None]], "doc_id long")

    result = classify_quality(
        docs, trusted_ids, QualityConfig(order=2, training_bytes=16_000)
    )

    assert row_multiset(result.select("doc_id", "text", "trusted")) == Counter(
        (*r, "stale") for r in rows
    )
    keep_by_id = dict(collect_tuples(result.select("doc_id", "keep")))
    assert all(keep_by_id[doc_id] for doc_id in (*range(120), 122))
    assert not any(keep_by_id[doc_id] for doc_id in (120, 121, 9000, 9001, 9002))
    assert collect_tuples(result.filter("`limit` IS NULL").select("doc_id")) == [(122,)]
