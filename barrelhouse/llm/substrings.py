"""Remove duplicate passages from a corpus by doubling the window length at each level.

A long window can repeat only if both of its halves do, so only the shortest windows are counted
across the whole corpus. Two adjacent repeated windows then form a candidate of twice the length,
keyed by combining the keys of its halves (Karp, Miller and Rosenberg, 1972). This continues until
the target length is reached or no candidates remain. Levels after the first neither read nor
shuffle text.

Keys are 64-bit hashes, compared only within a shard selected by a second hash. The collision
probability for a window is therefore about 1e-13, regardless of corpus size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, when

from barrelhouse.llm import repeats
from barrelhouse.llm.arrays import (
    lengths_to_offsets,
    pack,
    row_sums,
    run_offsets,
    breaks_to_offsets,
    to_lists,
)
from barrelhouse.llm.documents import attach, estimate_word_count, row_key
from barrelhouse.llm.hashing import combine_hashes
from barrelhouse.llm.repeats import Occurrences, Repeats
from barrelhouse.llm.words import Words, slice_batches
from barrelhouse.steps import Steps

_SPAN_SCHEMA = "row_key string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, shortest: int = 8
) -> DataFrame:
    """Remove every word that falls within a repeated sequence of ``window`` words.

    Words are split on ASCII whitespace and compared without normalization. All occurrences of a
    repeated window are removed, even within one document, so duplicate texts or rows of at least
    ``window`` words are emptied. Shorter, empty and null texts are unchanged. Each word is removed
    with its trailing whitespace, and all other formatting is preserved.

    Adds ``n_words`` (before removal), ``n_removed``, and ``removed``: the removed spans as word
    offsets, end exclusive. First-level windows have at least ``shortest`` words, because shorter
    ones repeat by chance; this affects only performance.
    """
    if window < 1 or shortest < 1:
        raise ValueError("window and shortest must be positive")
    lengths = _lengths(window, shortest)
    texts_df = docs.select(row_key(), "text")
    with Steps(docs.sparkSession) as steps:
        extract = partial(_extract_initial_windows, length=lengths[0], window=window)
        repeats_df = steps.store(
            repeats.find_repeats(texts_df, extract, estimate_word_count(docs))
        )
        for length, longer in pairwise(lengths):
            if not repeats.count_repeats(repeats_df):
                break
            extend = partial(
                _extend_windows, length=length, longer=longer, window=window
            )
            repeats_df = steps.advance(
                repeats_df, partial(repeats.refine_repeats, derive=extend)
            )
        spans_df = repeats.map_repeats(
            repeats_df, partial(_merge_repeated_spans, window=window), _SPAN_SCHEMA
        )
        spans_df = steps.result(spans_df.distinct())

    has_repeats = col("n_removed") > 0
    deduped_text = arrow_udf(_remove_spans, "string")(
        when(has_repeats, col("text")), "removed"
    )
    return attach(docs, spans_df).withColumn(
        "text", coalesce(when(has_repeats, deduped_text), "text")
    )


def _lengths(window: int, shortest: int) -> list[int]:
    """Return window lengths ending at ``window``, where each n is followed by 2n or 2n - 1."""
    half = (window + 1) // 2
    return (
        [*_lengths(half, shortest), window] if shortest <= half < window else [window]
    )


def _extract_initial_windows(
    rows: pa.RecordBatch, length: int, window: int
) -> Occurrences:
    words = Words.between_spaces(rows["text"])
    keys = left = right = words.hashes
    for shorter, longer in pairwise(_lengths(length, 1)):
        left = keys[: shorter - longer]
        right = keys[longer - shorter :]
        keys = combine_hashes(left, right)
    starts = words.window_starts(length)
    starts = starts[(words.counts >= window)[words.rows[starts]]]

    # Leave an unused slot after each text so that windows from different texts are never adjacent.
    first_slots = words.offsets[:-1] + np.arange(len(rows))
    context = {
        "row_key": rows["row_key"],
        "n_words": words.counts,
        "first_slot": first_slots,
    }
    routing_keys = combine_hashes(right, left)[starts]
    return Occurrences(
        keys[starts],
        starts + words.rows[starts],
        pa.record_batch(context),
        routing_keys,
    )


def _extend_windows(
    found: Repeats, length: int, longer: int, window: int
) -> Occurrences:
    """Build windows of ``longer`` words within repeated spans of at least ``window`` words."""
    runs = run_offsets(found.slots - np.arange(len(found.slots)))
    run_lengths = np.diff(runs)
    shift = longer - length
    ends = np.where(run_lengths + length > window, runs[1:] - shift, 0)
    starts = np.flatnonzero(np.arange(runs[-1]) < np.repeat(ends, run_lengths))
    left = found.keys[starts]
    right = found.keys[starts + shift]
    return Occurrences(
        combine_hashes(left, right),
        found.slots[starts],
        found.context,
        combine_hashes(right, left),
    )


def _merge_repeated_spans(found: Repeats, window: int) -> pa.Table:
    """Merge each text's overlapping or adjacent repeated windows into spans."""
    first_slots = found.context["first_slot"].to_numpy()
    runs = breaks_to_offsets(np.diff(found.slots) > window, len(found.slots))
    starts = found.slots[runs[:-1]]
    ends = found.slots[runs[1:] - 1] + window
    offsets = np.append(np.searchsorted(starts, first_slots), len(starts))
    base_slots = np.repeat(first_slots, np.diff(offsets))
    spans = pa.StructArray.from_arrays(
        [starts - base_slots, ends - base_slots], ["start", "end"]
    )
    return pa.table(
        {
            "row_key": found.context["row_key"],
            "n_words": found.context["n_words"],
            "n_removed": row_sums(ends - starts, offsets),
            "removed": to_lists(spans, offsets),
        }
    )


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for rows in slice_batches(
        pa.record_batch(list(pair), ["text", "removed"]) for pair in batches
    ):
        words = Words.between_spaces(rows["text"])
        spans, row_idx = (
            rows["removed"].flatten(),
            rows["removed"].value_parent_indices().to_numpy(),
        )
        start_words, end_words = (
            words.offsets[row_idx] + field.to_numpy() for field in spans.flatten()
        )
        text_ends = words.text_starts[1:] - 1
        starts = words.starts[start_words]
        ends = np.minimum(
            np.append(words.starts, len(words.data))[end_words], text_ends[row_idx]
        )

        is_boundary = np.zeros(len(words.data), bool)
        is_boundary[starts] = is_boundary[ends] = True
        keep_mask = ~np.logical_xor.accumulate(is_boundary)
        keep_mask[text_ends] = False
        sizes = text_ends - words.text_starts[:-1]
        np.subtract.at(sizes, row_idx, ends - starts)
        yield pack(words.data[keep_mask], lengths_to_offsets(sizes)).view(pa.string())
