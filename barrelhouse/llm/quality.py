"""Classify document quality by perplexity, relative to trusted text in the same language."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    exp,
    greatest,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    struct,
    xxhash64,
)

from barrelhouse.llm import kneser_ney
from barrelhouse.llm.documents import attach, row_key, text_bytes, text_or_empty
from barrelhouse.llm.perplexity import perplexity_by_key
from barrelhouse.operators.joins import lookup_join
from barrelhouse.session import repartition_across_cores
from barrelhouse.steps import Steps

# Order statistics come from log-scale histograms with this bin width, to avoid sorting all of a
# language's rows in one task.
_BIN_WIDTH = 1 / 256
# Bytes of overhead added to each training text's size, which also bounds the number of texts.
_TEXT_OVERHEAD = 64
_BROADCAST_KEYS = 1 << 19


@dataclass(frozen=True)
class QualityConfig:
    """Training and threshold settings for the quality classifier.

    By default, a Kneser-Ney model of the given ``order`` is trained on every distinct trusted text.
    Set ``training_bytes`` to train on a sample: each language's budget is then an equal share of
    that total, plus ``training_share`` of its own trusted bytes.

    Repeating a likely phrase could give a text a low perplexity. Its ``score`` is therefore a
    perplexity in which repeated words (``n_echoes``) beyond the fraction ``free_echoes`` add to the
    loss but not to the word count.

    Training texts get leave-one-out scores, which exclude their own counts. A language's threshold
    is the ``quantile`` of the scores of all its trusted documents. Scores of short texts are noisy,
    so a document's limit is the threshold multiplied by ``exp(allowance / sqrt(words + 1))``.
    """

    order: int = 3
    training_bytes: int | None = None
    training_share: float = 1 / 64
    quantile: float = 0.95
    allowance: float = 8.0
    free_echoes: float = 0.2


def classify_quality(
    docs: DataFrame, trusted_ids: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Add ``n_words``, ``n_echoes``, ``perplexity``, ``score``, ``limit`` and ``keep`` to ``docs``.

    ``trusted_ids`` holds the ``doc_id`` of each known-good document; a null id is never trusted.
    A document is kept if its score is at or below its limit. ``docs`` must have a ``lang`` column,
    in which null is treated as its own language. A language with no trusted words has a null limit,
    so no score is rejected; this applies to every language if only one trusted text has words.
    Null, empty and blank texts are never kept. Duplicate rows get the same result.
    """
    return attach(
        docs, _classify_rows(docs, trusted_ids, config), _key_with_language(row_key())
    )


def drop_low_quality(
    docs: DataFrame, trusted_ids: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``classify_quality`` keeps, unchanged."""
    rejected = (
        _classify_rows(docs, trusted_ids, config).filter("NOT keep").select("row_key")
    )
    return attach(docs, rejected, _key_with_language(row_key()), "anti")


def _key_with_language(key: Column) -> Column:
    return concat_ws("/", key, "lang")


def _classify_rows(
    docs: DataFrame, trusted_ids: DataFrame, config: QualityConfig
) -> DataFrame:
    with Steps(docs.sparkSession, compression="zstd") as steps:
        metadata = steps.store(_extract_metadata(docs, trusted_ids))
        training_rows = steps.store(
            _select_training_rows(metadata.filter("trusted"), config)
        )
        model = kneser_ney.train(
            _get_training_texts(training_rows, docs), config.order, steps
        )
        leave_one_out = steps.store(
            model.left_out.withColumnRenamed("perplexity", "left_out")
        )

        unscored = metadata.join(
            leave_one_out.filter("left_out IS NOT NULL"), "text_hash", "anti"
        )
        scored = metadata.join(
            perplexity_by_key(docs, model, wanted=unscored), "row_key"
        )
        scored = lookup_join(scored, leave_one_out, ["text_hash"])
        scored = scored.withColumn("perplexity", coalesce("left_out", "perplexity"))
        scored = steps.store(scored.withColumn("score", _score(config.free_echoes)))
        no_held_out_score = leave_one_out.filter("left_out IS NULL")
        held_out = scored.filter("trusted AND n_words > 0").join(
            no_held_out_score, "text_hash", "anti"
        )
        limit = col("threshold") * exp(config.allowance / sqrt(col("n_words") + 1))
        within_limit = coalesce(col("score") <= limit, lit(True))
        return steps.result(
            lookup_join(
                scored,
                steps.store(_compute_thresholds(held_out, config.quantile)),
                ["lang"],
            ).select(
                _key_with_language(col("row_key")).alias("row_key"),
                *("n_words", "n_echoes", "perplexity", "score"),
                limit.alias("limit"),
                ((col("n_words") > 0) & within_limit).alias("keep"),
            )
        )


def _score(allowed_repeat_ratio: float) -> Column:
    excess_ratio = greatest(
        col("n_echoes") / (col("n_words") + 1) - allowed_repeat_ratio, lit(0.0)
    )
    return F.pow("perplexity", 1 / (1 - excess_ratio))


def _extract_metadata(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return the metadata and ``trusted`` flag of each distinct row, without its text."""
    metadata = docs.select(
        row_key(),
        "doc_id",
        "lang",
        xxhash64(text_or_empty()).alias("text_hash"),
        (text_bytes() + _TEXT_OVERHEAD).alias("bytes"),
    )
    trusted_flags = (
        trusted_ids.select("doc_id")
        .dropna()
        .distinct()
        .withColumn("trusted", lit(True))
    )
    return lookup_join(metadata.distinct(), trusted_flags, ["doc_id"])


def _hash_to_uniform(text_hash: Column) -> Column:
    """Map a text hash to a uniform value in (0, 1] for deterministic sampling."""
    return (shiftrightunsigned(text_hash, 11) + 1) / 2.0**53


def _select_training_rows(trusted_rows: DataFrame, config: QualityConfig) -> DataFrame:
    """Deduplicate trusted rows by text, sampling by lowest hash if ``training_bytes`` is set."""
    representative = F.min(struct("row_key", "lang", "bytes")).alias("one")
    texts = trusted_rows.groupBy("text_hash").agg(representative)
    if config.training_bytes is None:
        return texts.select("text_hash", "one.row_key")
    sample_key = _hash_to_uniform(col("text_hash"))
    texts = texts.select(
        "text_hash", "one.*", ceil(log(sample_key) / _BIN_WIDTH).alias("bin")
    )
    num_languages = max(1, trusted_rows.select("lang").distinct().count())
    byte_budget = config.training_bytes / num_languages + config.training_share * col(
        "in_all"
    )
    selected_bins = _build_cumulative_histogram(texts, col("bytes")).filter(
        col("so_far") <= byte_budget
    )
    return lookup_join(texts, selected_bins, ["lang", "bin"], "semi").select(
        "text_hash", "row_key"
    )


def _get_training_texts(training_rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the deduplicated texts of the training rows."""
    keys = training_rows.select("row_key")
    texts = docs.select(row_key(), text_or_empty().alias("text"))
    if training_rows.count() <= _BROADCAST_KEYS:
        texts = repartition_across_cores(
            texts.join(broadcast(keys), "row_key", "semi"), "row_key"
        )
    else:
        texts = texts.join(keys, "row_key", "semi")
    # Both branches co-locate duplicate rows, so distinct() needs no extra shuffle.
    return texts.distinct().select("text")


def _compute_thresholds(scored: DataFrame, quantile: float) -> DataFrame:
    """Compute the score quantile per language, rounded up to the upper edge of its bin."""
    binned = scored.withColumn("bin", ceil(log("score") / _BIN_WIDTH))
    upper_bins = _build_cumulative_histogram(binned, lit(1)).filter(
        col("so_far") >= quantile * col("in_all")
    )
    return upper_bins.groupBy("lang").agg(
        exp(F.min("bin") * _BIN_WIDTH).alias("threshold")
    )


def _build_cumulative_histogram(rows: DataFrame, weight: Column) -> DataFrame:
    """Return each language's cumulative (``so_far``) and total (``in_all``) weight per ``bin``."""
    lang_window = Window.partitionBy("lang")
    return rows.groupBy("lang", "bin").agg(
        F.sum(F.sum(weight)).over(lang_window.orderBy("bin")).alias("so_far"),
        F.sum(F.sum(weight)).over(lang_window).alias("in_all"),
    )
