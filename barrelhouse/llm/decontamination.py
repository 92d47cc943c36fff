"""Detect benchmark items in training documents, including edited or paraphrased copies.

Uses a seed-and-extend search, with each item's rare word n-grams as seeds. Tasks extract passages
around candidate seed hits, a join on the seed pairs passages with items, and Smith-Waterman
alignment scores each pair. Only a size-bounded Bloom filter is broadcast, so the benchmark can be
arbitrarily large, and only passages are shuffled, never whole documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    percent_rank,
    posexplode,
    sequence,
    size,
    struct,
)

from barrelhouse.llm.alignment import MATCH, WordSpans, align
from barrelhouse.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    breaks_to_offsets,
    to_lists,
)
from barrelhouse.llm.documents import attach, row_key
from barrelhouse.llm.hashing import BloomFilter
from barrelhouse.llm.words import Words, slice_batches
from barrelhouse.operators.joins import lookup_join
from barrelhouse.session import prepare_python_tasks
from barrelhouse.steps import Steps

# Longer items are aligned in sections with 50% overlap, which bounds the cost per pair.
SECTION_WORDS = 512


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for seed selection and contamination matching.

    A seed is an n-gram of ``seed_words`` words. It is rare if its probability at a given position,
    estimated from corpus word frequencies, is at most ``chance`` and at most ``seed_items`` items
    contain it. Unlike the seed's own corpus count, this estimate barely grows when an item leaks
    many times. The rarer half of an item's seeds is always used.

    An alignment scores +2 per matched word and -1 per substitution, insertion or deletion. It must
    reach the score of a verbatim copy of a fraction ``share`` of the item, with that length clamped
    between ``least_words`` and ``enough_words``. An item shorter than ``least_words`` must match
    in full.
    """

    seed_words: int = 3
    chance: float = 1e-8
    seed_items: int = 20
    share: float = 0.5
    least_words: int = 8
    enough_words: int = 30

    def needed_score(self, item_words: Column) -> Column:
        required_words = greatest(self.share * item_words, lit(self.least_words))
        return MATCH * least(required_words, item_words, lit(self.enough_words))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (item_id, text) found in it.

    Case, punctuation and whitespace are ignored. Each row describes the best alignment, with ties
    broken by earliest position: its ``score``, its ``matched_words`` out of ``item_words``, and
    its span in the document (``start_word`` inclusive, ``end_word`` exclusive). Text shorter than
    a seed, including null or empty text, never matches. Null ids are reported as null, and
    duplicate rows in either table are reported once.
    """
    return _find_matches(docs, benchmark, config).drop("row_key")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag, unchanged."""
    return attach(
        docs, _find_matches(docs, benchmark, config).select("row_key"), how="anti"
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    prepare_python_tasks(docs.sparkSession)
    with Steps(docs.sparkSession) as steps:
        sections = steps.store(_build_sections(benchmark, config.seed_words))
        seeds = steps.store(_select_rare_seeds(docs, sections, config, steps))
        context_words = 2 * (sections.agg(F.max("length")).first()[0] or 0)
        passages = steps.store(
            _extract_candidate_passages(docs, seeds, config.seed_words, context_words)
        )
        alignments = _pairs(passages, seeds, sections).mapInArrow(
            _align_pairs,
            f"""row_key string, doc_id long, item_id {dict(sections.dtypes)["item_id"]},
            item_words int, score long, matched_words long, start_word long, end_word long""",
        )
        alignment = struct(
            "score", "matched_words", "item_words", "start_word", "end_word"
        )
        return steps.result(
            alignments.filter(col("score") >= config.needed_score(col("item_words")))
            .groupBy("row_key", "doc_id", "item_id")
            .agg(
                max_by(alignment, struct("score", -col("start_word"), alignment)).alias(
                    "best"
                )
            )
            .select("row_key", "doc_id", "item_id", "best.*")
        )


def _build_sections(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Split items into sections, each with a unique id and hashed ``words`` and ``ngrams``."""

    def hash_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            words = Words.normalized(texts)
            ngrams, ngram_starts = words.ngrams(seed_words)
            hash_lists = [
                to_lists(words.hashes.view(np.int64), words.offsets),
                to_lists(
                    ngrams.view(np.int64), np.searchsorted(ngram_starts, words.offsets)
                ),
            ]
            yield pa.StructArray.from_arrays(hash_lists, ["words", "ngrams"])

    hashes = arrow_udf(hash_texts, "words array<long>, ngrams array<long>")(
        "text"
    ).alias("hashes")
    items = benchmark.select("item_id", "text").distinct().select("item_id", hashes)
    last_start = greatest(size("hashes.words") - SECTION_WORDS // 2, lit(1))
    starts = explode(sequence(lit(1), last_start, lit(SECTION_WORDS // 2)))
    return (
        items.withColumn("start", starts)
        .select(
            monotonically_increasing_id().alias("section"),
            "item_id",
            size("hashes.words").alias("item_words"),
            F.slice("hashes.words", "start", SECTION_WORDS).alias("words"),
            F.slice("hashes.ngrams", "start", SECTION_WORDS).alias("ngrams"),
        )
        .withColumn("length", size("words"))
    )


def _compute_word_log_probs(
    docs: DataFrame, vocabulary: DataFrame, steps: Steps
) -> DataFrame:
    """Compute the corpus unigram log probability of each ``word`` in ``vocabulary``."""
    vocab_filter = docs.sparkSession.sparkContext.broadcast(BloomFilter(vocabulary))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes = Words.normalized(batch["text"]).hashes
            # Map out-of-vocabulary words to 0 so the counts still sum to the corpus size.
            masked_hashes = (hashes * vocab_filter.value.may_hold(hashes)).view(
                np.int64
            )
            yield pa.record_batch(
                pa.array(masked_hashes).value_counts().flatten(), ["word", "uses"]
            )

    counts = docs.select("text").mapInArrow(count_words, "word long, uses long")
    counts = steps.store(counts.groupBy("word").agg(F.sum("uses").alias("uses")))
    total = counts.agg(F.sum("uses")).first()[0] or 1
    return counts.select("word", log(col("uses") / total).alias("log_chance"))


def _select_rare_seeds(
    docs: DataFrame, sections: DataFrame, config: ContaminationConfig, steps: Steps
) -> DataFrame:
    """Select rare n-grams whose words all occur in the corpus.

    Returns ``seed``, ``section``, ``length`` and ``place`` (the position within the section).
    """
    positions = sections.select(
        "section",
        "length",
        posexplode(arrays_zip("words", "ngrams")).alias("place", "at"),
    ).selectExpr("section", "length", "place", "at.words AS word", "at.ngrams AS seed")
    section_window = Window.partitionBy("section")
    seed_window = section_window.orderBy("place").rowsBetween(0, config.seed_words - 1)
    candidates = (
        lookup_join(
            positions,
            _compute_word_log_probs(docs, positions.select("word"), steps),
            ["word"],
        )
        .withColumn("known_words", count("log_chance").over(seed_window))
        .withColumn("chance", exp(F.sum("log_chance").over(seed_window)))
        .filter(col("known_words") == config.seed_words)
    )
    shared_flags = positions.groupBy("seed").agg(
        (count("*") > config.seed_items).alias("shared")
    )
    is_rare = (col("chance") <= config.chance) & ~col("shared")
    in_rarer_half = (
        percent_rank().over(section_window.orderBy("shared", "chance")) <= 0.5
    )
    return (
        lookup_join(candidates, shared_flags, ["seed"])
        .withColumn("used", is_rare | in_rarer_half)
        .filter("used")
        .select("seed", "section", "length", "place")
    )


def _extract_candidate_passages(
    docs: DataFrame, seeds: DataFrame, seed_words: int, context_words: int
) -> DataFrame:
    """Extract passages extending ``context_words`` around candidate seed hits, with unique ids."""
    seed_filter = docs.sparkSession.sparkContext.broadcast(
        BloomFilter(seeds.select("seed"))
    )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.normalized(batch["text"])
            ngrams, ngram_starts = words.ngrams(seed_words)
            is_hit = seed_filter.value.may_hold(ngrams)
            hit_pos = ngram_starts[is_hit]
            row_idx = words.rows[ngram_starts[is_hit]]
            hits = [ngrams[is_hit].view(np.int64), hit_pos - words.offsets[row_idx]]

            runs = breaks_to_offsets(
                (np.diff(hit_pos) > 2 * context_words) | (np.diff(row_idx) > 0),
                len(hit_pos),
            )
            row_idx = row_idx[runs[:-1]]
            starts = np.maximum(
                hit_pos[runs[:-1]] - context_words, words.offsets[row_idx]
            )
            lengths = (
                np.minimum(
                    hit_pos[runs[1:] - 1] + context_words, words.offsets[row_idx + 1]
                )
                - starts
            )
            content = words.hashes[concat_ranges(starts, lengths)].view(np.int64)
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"].take(row_idx),
                    "doc_id": batch["doc_id"].take(row_idx),
                    "origin": starts - words.offsets[row_idx],
                    "content": to_lists(content, lengths_to_offsets(lengths)),
                    "hits": to_lists(
                        pa.StructArray.from_arrays(hits, ["seed", "at"]), runs
                    ),
                }
            )

    passages = docs.select(row_key(), col("doc_id").cast("long"), "text").mapInArrow(
        extract_passages,
        """row_key string, doc_id long, origin long, content array<long>,
        hits array<struct<seed: long, at: long>>""",
    )
    return passages.withColumn("passage", monotonically_increasing_id())


def _pairs(passages: DataFrame, seeds: DataFrame, sections: DataFrame) -> DataFrame:
    """Pair sections with the passage slices their seeds hit, padded by a section length per side."""
    start = col("at") - col("place")
    length = col("length")
    candidate_spans = (
        passages.select("passage", inline("hits"))
        .join(seeds, "seed")
        .groupBy("passage", "section", floor(start / length))
        .agg(
            F.min(start - length).alias("low"), F.max(start + 2 * length).alias("high")
        )
    )
    low = greatest("low", "origin")
    slice_offset = (low - col("origin")).cast("int")
    slice_length = (col("high") - low).cast("int")
    passage_slice = F.slice("content", slice_offset + 1, slice_length)
    passage_slices = lookup_join(candidate_spans, passages, ["passage"]).select(
        "row_key", "doc_id", "section", low.alias("low"), passage_slice.alias("part")
    )
    return lookup_join(passage_slices, sections.drop("ngrams"), ["section"])


def _align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_word_spans(column: pa.Array) -> WordSpans:
        words, offsets = from_lists(column)
        return WordSpans(words, offsets[:-1], offsets[1:])

    for pairs in batches:
        passage_spans = to_word_spans(pairs["part"])
        best = align(to_word_spans(pairs["words"]), passage_spans)
        shift = pairs["low"].to_numpy() - passage_spans.starts
        yield pa.record_batch(
            {
                **{
                    name: pairs[name]
                    for name in ("row_key", "doc_id", "item_id", "item_words")
                },
                "score": best.score,
                "matched_words": best.matches,
                "start_word": best.start + shift,
                "end_word": best.end + shift,
            }
        )
