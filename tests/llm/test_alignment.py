"""Test batched local alignment against a reference Smith-Waterman implementation."""

import random
from collections import defaultdict

import numpy as np

from barrelhouse.llm.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    WordSpans,
    align,
    align_banded,
)
from barrelhouse.llm.arrays import lengths_to_offsets


def best_score(
    pattern: list[int], text: list[int], lowest: int = -99, highest: int = 99
) -> int:
    scores = defaultdict(int)
    for i, pattern_word in enumerate(pattern):
        for j, text_word in enumerate(text):
            if lowest <= j - i <= highest:
                diagonal = scores[i - 1, j - 1] + (
                    MATCH if pattern_word == text_word else -MISMATCH
                )
                scores[i, j] = max(
                    0, diagonal, scores[i - 1, j] - GAP, scores[i, j - 1] - GAP
                )
    return max(scores.values(), default=0)


def random_stretches(seed: int, max_length: int) -> tuple[list[list[int]], WordSpans]:
    rng = random.Random(seed)
    rows = [rng.choices(range(4), k=rng.randint(1, max_length)) for _ in range(200)]
    offsets = lengths_to_offsets([len(row) for row in rows])
    return rows, WordSpans(np.concatenate(rows), offsets[:-1], offsets[1:])


def test_full_alignment_finds_best_score_and_span():
    (patterns, pattern_spans), (texts, text_spans) = random_stretches(
        1, 15
    ), random_stretches(2, 40)
    best = align(pattern_spans, text_spans)
    assert best.score.tolist() == list(map(best_score, patterns, texts))
    for pattern, score, start, end in zip(patterns, best.score, best.start, best.end):
        assert best_score(pattern, text_spans.words[start:end].tolist()) == score
    assert (MATCH * best.matches >= best.score).all()
    assert (best.matches <= best.end - best.start).all()


def test_banded_alignment_stays_within_band():
    (patterns, pattern_spans), (texts, text_spans) = random_stretches(
        3, 15
    ), random_stretches(4, 40)
    lowest = np.arange(200) % 11 - 5
    highest = lowest + np.arange(200) % 7
    best = align_banded(
        pattern_spans,
        text_spans,
        text_spans.starts + lowest,
        text_spans.starts + highest,
    )
    assert best.score.tolist() == list(
        map(best_score, patterns, texts, lowest, highest)
    )
