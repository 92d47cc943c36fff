"""Detect license texts and notices in documents.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) reduces each template to a few word-trigram
fingerprints, which are stored in an inverted index. A cluster with enough hits near one diagonal
becomes a candidate, and a banded alignment around that diagonal measures template coverage. The
index is broadcast and each document is read once, so no shuffle is needed.
"""

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barrelhouse.llm.alignment import Alignments, WordSpans, align_banded
from barrelhouse.llm.arrays import concat_ranges, run_offsets, breaks_to_offsets
from barrelhouse.llm.hashing import KeyTable, window_hashes
from barrelhouse.llm.license_texts import TEMPLATES
from barrelhouse.llm.words import Words, slice_batches
from barrelhouse.session import prepare_python_tasks

GRAM_WORDS = 3
# An exact match of WINDOW + GRAM_WORDS - 1 words is guaranteed to contain a fingerprint.
WINDOW = 4
MAX_TEMPLATE_BYTES = 16 << 20

_MIN_HIT_RATIO = 0.15
_MAX_BAND_MARGIN = 48
_DIAGONALS_PER_CANDIDATE = 1024


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return one row for each match of a license template in a document.

    The columns are ``doc_id``, ``license``, ``matched_words``, template ``coverage``, and the span
    from ``start`` to ``end`` (code points, end exclusive). Matching ignores ASCII case, punctuation
    and whitespace. When matches overlap, the highest-scoring one is kept; ties are broken by higher
    coverage, then by template order.

    Documents with no match, including null or empty ones, produce no rows. Rows are scanned
    independently, so null ids pass through and duplicate rows produce duplicate matches.
    """
    prepare_python_tasks(docs.sparkSession)
    index = docs.sparkSession.sparkContext.broadcast(_TemplateIndex(templates))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            index.value.scan(batch, min_coverage) for batch in slice_batches(batches)
        )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        scan_partition,
        "doc_id long, license string, matched_words long, coverage double, start long, end long",
    )


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the sliding-window minima, taking the rightmost on ties."""
    reversed_windows = sliding_window_view(hashes, window)[:, ::-1]
    return np.unique(
        np.arange(len(reversed_windows)) + window - 1 - reversed_windows.argmin(axis=1)
    )


class _TemplateIndex:
    def __init__(self, templates: Mapping[str, Sequence[str]]):
        texts = pa.array(
            [text for variants in templates.values() for text in variants], pa.string()
        )
        if not len(texts) or texts.nbytes > MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"There must be templates, of {MAX_TEMPLATE_BYTES} bytes at most"
            )
        words = Words.normalized(texts, ascii_case=True)
        if words.counts.min() < GRAM_WORDS:
            raise ValueError(f"A template needs {GRAM_WORDS} words at least")
        self._names = pa.array(
            [name for name, variants in templates.items() for _ in variants]
        )
        self._words = words.hashes
        self._offsets = words.offsets
        self._lengths = words.counts

        # Short notices have too few trigrams to drop any, so they use a smaller window.
        ngram_hashes = window_hashes(words.hashes, GRAM_WORDS)
        fingerprint_positions = [
            start
            + winnow(ngram_hashes[start : start + count], min(WINDOW, 1 + count // 12))
            for start, count in zip(words.offsets, words.counts - GRAM_WORDS + 1)
        ]
        self._least_hits = np.array(
            [_MIN_HIT_RATIO * len(positions) for positions in fingerprint_positions]
        )
        postings = np.concatenate(fingerprint_positions)
        postings = postings[np.argsort(ngram_hashes[postings])]
        self._templates = words.rows[postings]
        self._places = postings - words.offsets[self._templates]
        self._lists = run_offsets(ngram_hashes[postings])
        self._table = KeyTable(
            ngram_hashes[postings[self._lists[:-1]]], np.arange(len(self._lists) - 1)
        )

    def scan(self, batch: pa.RecordBatch, min_coverage: float) -> pa.RecordBatch:
        words = Words.normalized(batch["text"], ascii_case=True)
        row, template, min_diagonal, max_diagonal = self._candidates(words)
        alignments = align_banded(
            WordSpans(
                self._words, self._offsets[template], self._offsets[template + 1]
            ),
            WordSpans(words.hashes, words.offsets[row], words.offsets[row + 1]),
            min_diagonal,
            max_diagonal,
        )
        coverage = alignments.matches / self._lengths[template]
        ranked = np.lexsort((alignments.start, template, -coverage, -alignments.score))
        selected = _suppress_overlaps(
            ranked[coverage[ranked] >= min_coverage], row, alignments
        )

        utf8_continuations = np.flatnonzero(words.data >> 6 == 2)
        byte_spans = [
            words.starts[alignments.start[selected]],
            words.ends[alignments.end[selected] - 1],
        ]
        text_start, start, end = (
            offsets - np.searchsorted(utf8_continuations, offsets)
            for offsets in (words.text_starts[row[selected]], *byte_spans)
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row[selected]),
                "license": self._names.take(template[selected]),
                "matched_words": alignments.matches[selected],
                "coverage": coverage[selected],
                "start": start - text_start,
                "end": end - text_start,
            }
        )

    def _candidates(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return the row, template and diagonal band of each cluster with enough hits."""
        ngram_hashes, ngram_starts = words.ngrams(GRAM_WORDS)
        found, list_ids = self._table.find(ngram_hashes)
        list_sizes = np.diff(self._lists)[list_ids[found]]
        postings = concat_ranges(self._lists[list_ids[found]], list_sizes)
        positions = np.repeat(ngram_starts[found], list_sizes)
        row = words.rows[positions]
        diagonal = positions - words.offsets[row] - self._places[postings]
        hits = np.stack([diagonal, self._templates[postings], row])
        diagonal, template, row = hits[:, np.lexsort(hits)]

        margin = np.clip(self._lengths[template] // 4, 1, _MAX_BAND_MARGIN)
        chain_breaks = (
            (np.diff(row) != 0)
            | (np.diff(template) != 0)
            | (np.diff(diagonal) > margin[1:])
        )
        chain_offsets = breaks_to_offsets(chain_breaks, len(row))
        drift = diagonal - np.repeat(
            diagonal[chain_offsets[:-1]], np.diff(chain_offsets)
        )
        cluster_offsets = breaks_to_offsets(
            chain_breaks | (np.diff(drift // _DIAGONALS_PER_CANDIDATE) > 0), len(row)
        )
        has_min_hits = (
            np.diff(cluster_offsets) >= self._least_hits[template[cluster_offsets[:-1]]]
        )
        first = cluster_offsets[:-1][has_min_hits]
        last = cluster_offsets[1:][has_min_hits] - 1
        diagonal = diagonal + words.offsets[row]
        return (
            row[first],
            template[first],
            (diagonal - margin)[first],
            (diagonal + margin)[last],
        )


def _suppress_overlaps(
    ranked: np.ndarray, rows: np.ndarray, alignments: Alignments
) -> np.ndarray:
    """Greedily select non-overlapping candidates by rank, and return them in document order."""
    spans_by_row = defaultdict(list)
    for candidate in ranked.tolist():
        spans = spans_by_row[rows[candidate]]
        start = alignments.start[candidate]
        end = alignments.end[candidate]
        index = bisect(spans, (end,))
        if not index or spans[index - 1][1] <= start:
            spans.insert(index, (start, end, candidate))
    return np.array(
        [span[2] for row in sorted(spans_by_row) for span in spans_by_row[row]],
        np.int64,
    )
