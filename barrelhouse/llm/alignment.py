"""Smith-Waterman local alignment of word sequences, vectorized across candidates."""

from dataclasses import dataclass

import numpy as np

from barrelhouse.llm.arrays import run_offsets

MATCH, MISMATCH, GAP = 2, 1, 1

# Each DP cell packs the score, match count and alignment start into one integer. Taking the
# maximum by score therefore propagates the other two fields, so no traceback is needed.
_FIELD_BITS = 21
_FIELD_MASK = (1 << _FIELD_BITS) - 1
_SCORE_UNIT = 1 << 2 * _FIELD_BITS
MAX_PATTERN_WORDS = 1 << 17

_CELLS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class WordSpans:
    """Spans of word hashes, where candidate ``c`` maps to ``words[starts[c] : ends[c]]``."""

    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class Alignments:
    """The best alignment for each candidate, spanning ``words[start:end]`` of the texts."""

    score: np.ndarray
    matches: np.ndarray
    start: np.ndarray
    end: np.ndarray


def align(patterns: WordSpans, texts: WordSpans) -> Alignments:
    """Find the best local alignment of each pattern anywhere in its text."""
    lengths = patterns.ends - patterns.starts
    return align_banded(patterns, texts, texts.starts - lengths, texts.ends)


def align_banded(
    patterns: WordSpans, texts: WordSpans, min_diag: np.ndarray, max_diag: np.ndarray
) -> Alignments:
    """Find each pattern's best local alignment within diagonals ``min_diag`` to ``max_diag``.

    A diagonal is indexed by the text position of the pattern's first word. Patterns are limited to
    ``MAX_PATTERN_WORDS`` words, and bands to eight times as many diagonals.
    """
    lengths = patterns.ends - patterns.starts
    widths = max_diag - min_diag + 1
    if (lengths > MAX_PATTERN_WORDS).any() or (widths > 8 * MAX_PATTERN_WORDS).any():
        raise ValueError("A pattern is too long to align")
    results = np.zeros((4, len(lengths)), np.int64)
    # Bucket candidates by approximate shape to minimize padding.
    shape_keys = np.frexp(lengths)[1] * 64 + np.frexp(widths)[1]
    order = np.argsort(shape_keys)
    for bucket in np.split(order, run_offsets(shape_keys[order]))[1:-1]:
        batch_size = max(1, _CELLS_PER_BATCH // widths[bucket].max())
        for batch in np.split(bucket, range(batch_size, len(bucket), batch_size)):
            results[:, batch] = _fill(
                patterns, texts, batch, min_diag[batch], widths[batch]
            )
    return Alignments(*results)


def _fill(
    patterns: WordSpans,
    texts: WordSpans,
    batch: np.ndarray,
    min_diag: np.ndarray,
    widths: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Fill the DP matrices for a batch, one pattern word at a time. Columns represent diagonals."""
    lengths = (patterns.ends - patterns.starts)[batch]
    columns = np.arange(widths.max())
    candidates = np.arange(len(batch))
    positions = min_diag[:, None] + np.arange(lengths.max() + len(columns))
    text = texts.words.take(positions, mode="clip")
    in_text = (positions >= texts.starts[batch, None]) & (
        positions < texts.ends[batch, None]
    )
    in_band = columns < widths[:, None]
    gap_costs = columns * GAP * _SCORE_UNIT

    cells = np.tile(columns, (len(batch), 1))
    best, best_end = np.zeros((2, len(batch)), np.int64)
    for row in range(lengths.max()):
        word = patterns.words.take(patterns.starts[batch] + row, mode="clip")
        window = slice(row, row + len(columns))
        is_match = (
            (text[:, window] == word[:, None])
            & in_text[:, window]
            & (row < lengths)[:, None]
        )
        next_cells = cells + np.where(
            is_match, MATCH * _SCORE_UNIT + (1 << _FIELD_BITS), -MISMATCH * _SCORE_UNIT
        )
        np.maximum(
            next_cells[:, :-1], cells[:, 1:] - GAP * _SCORE_UNIT, out=next_cells[:, :-1]
        )
        next_cells = np.maximum.accumulate(next_cells + gap_costs, axis=1) - gap_costs
        cells = np.where(
            (next_cells >= _SCORE_UNIT) & in_band, next_cells, columns + row + 1
        )

        best_col = cells.argmax(axis=1)
        improved = cells[candidates, best_col] // _SCORE_UNIT > best // _SCORE_UNIT
        best[improved], best_end[improved] = (
            cells[candidates, best_col][improved],
            best_col[improved] + row + 1,
        )
    return (
        best // _SCORE_UNIT,
        best >> _FIELD_BITS & _FIELD_MASK,
        min_diag + (best & _FIELD_MASK),
        min_diag + best_end,
    )
