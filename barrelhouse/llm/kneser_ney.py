"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), trained with joins.

Texts are split on ASCII whitespace without normalization. Each text is one sequence, padded with
``order - 1`` BOS tokens and followed by an EOS token that is predicted like a word.

The model is stored in additive form. An n-gram's weight is the log ratio of its probability to its
backoff probability, plus the log backoff weight that it applies to the next word. A text's log
probability is then a constant per word plus the weights of all its n-grams, with unseen n-grams
contributing 0. This lets each shard of the model score its n-grams independently.
Keys are larger than weights, so they are recomputed from the words stored alongside the weights.

A model underestimates perplexity on its training data. Each training text is therefore also scored
with its own counts subtracted, which gives leave-one-out scores without holding out any data.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from barrelhouse.llm.arrays import (
    distinct,
    from_byte_planes,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_lists,
    to_byte_planes,
    unpack,
)
from barrelhouse.llm.ngram_counts import (
    TEXT_COLUMNS,
    TEXT_SCHEMA,
    TextBatch,
    NgramLevel,
    FrequencySpectrum,
    count_ngrams,
    follower_counts,
    map_batches,
)
from barrelhouse.operators.joins import union_all
from barrelhouse.session import get_parallelism
from barrelhouse.steps import Steps

MAX_ORDER = 5
# Weights are quantized to multiples of this unit, so sums do not depend on summation order.
WEIGHT_UNIT = 2.0**-22
# Standard discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

# ``owned`` is a bitmask over a batch's keys. ``weight`` and ``uses`` have one value per set bit.
_WEIGHTED_BATCH_SCHEMA = (
    f"{TEXT_SCHEMA}, owned binary, weight array<binary>, uses array<binary>,"
    " left_out array<struct<text_hash long, perplexity double>>"
)
_COLUMN_DTYPES = {"weight": np.int32, "uses": np.int64}
# Unpacking is fast, so smaller tasks would spend much of their time on startup overhead.
_NGRAMS_PER_TASK = 1 << 22


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``batches`` holds the hashed training texts and each n-gram's weight once.

    ``log_unknown`` is the log probability of an unknown word in an unknown context. ``size`` is the
    number of n-grams, excluding those that consist only of BOS tokens.
    """

    batches: DataFrame
    order: int
    log_unknown: float
    size: int

    @property
    def ngrams(self) -> DataFrame:
        """Each n-gram's ``key``, ``weight`` and frequency in the training data (``uses``)."""
        return self.map_ngrams(
            _to_weight_table, "key long, weight int, uses long", "weight", "uses"
        )

    @property
    def left_out(self) -> DataFrame:
        """Each training text's ``text_hash`` and leave-one-out ``perplexity``.

        Discounts are not re-estimated. The perplexity is null if no other text contains a word.
        """
        return self.batches.select(inline("left_out"))

    def map_ngrams(
        self, read: Callable[..., pa.Table], schema: str, *columns: str
    ) -> DataFrame:
        """Apply ``read`` to the keys that each batch owns and their values in ``columns``."""

        def read_batch(batch: TextBatch) -> pa.Table:
            owned = np.unpackbits(unpack(batch.row["owned"], np.uint8)[0]).view(bool)
            keys = batch.keys.take(np.flatnonzero(owned))
            return read(
                keys,
                *(
                    from_byte_planes(batch.row[name], _COLUMN_DTYPES[name])
                    for name in columns
                ),
            )

        num_tasks = max(
            get_parallelism(self.batches.sparkSession), self.size // _NGRAMS_PER_TASK
        )
        batches = self.batches.select(*TEXT_COLUMNS, "owned", *columns).coalesce(
            num_tasks
        )
        return map_batches(batches, self.order, read_batch, schema)


def train(docs: DataFrame, order: int = 3, steps: Steps | None = None) -> LanguageModel:
    """Train a model on all texts in ``docs``. If ``docs`` is empty, every text has probability 1.

    If ``steps`` is given, the model is only valid for the lifetime of ``steps``.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    if steps is None:
        with Steps(docs.sparkSession, compression="zstd") as local_steps:
            model = train(docs, order, local_steps)
            return replace(model, batches=local_steps.result(model.batches))
    counts = count_ngrams(docs, order, steps)
    spectra = counts.spectra
    unknown_prob = _backoff_weight(
        _unigram_follower_counts(spectra[0]), spectra[0]
    ).item() / (spectra[0].distinct + 1)
    add_weights = partial(
        map_batches,
        order=order,
        read=partial(_build_weighted_batch, spectra),
        schema=_WEIGHTED_BATCH_SCHEMA,
    )
    return LanguageModel(
        union_all([steps.advance(group, add_weights) for group in counts.groups]),
        order,
        math.log(unknown_prob),
        sum(spectrum.distinct for spectrum in spectra),
    )


def _to_weight_table(
    keys: np.ndarray, weights: np.ndarray, uses: np.ndarray
) -> pa.Table:
    return pa.table({"key": keys.view(np.int64), "weight": weights, "uses": uses})


def _build_weighted_batch(
    spectra: Sequence[FrequencySpectrum], batch: TextBatch
) -> pa.Table:
    """Replace a batch's counts with n-gram weights, frequencies and leave-one-out perplexities."""
    levels = _build_levels(spectra, batch)
    weights, uses = np.zeros(batch.keys.shape, np.int32), np.zeros(
        batch.keys.shape, np.int64
    )
    for row, (level, weight) in enumerate(
        zip(levels[1:], _compute_weights(spectra, levels))
    ):
        weights[row][level.at], uses[row][level.at] = weight, level.uses * level.owned
    owned = uses > 0
    weights, uses = (values.take(np.flatnonzero(owned)) for values in (weights, uses))
    perplexities = _leave_one_out_perplexity(spectra, batch, levels)
    return pa.table(
        {
            **{name: batch.row[name] for name in TEXT_COLUMNS},
            "owned": [np.packbits(owned).tobytes()],
            "weight": to_byte_planes(weights),
            "uses": to_byte_planes(uses),
            "left_out": to_lists(
                perplexities.to_struct_array(), np.array([0, len(perplexities)])
            ),
        }
    )


def _compute_weights(
    spectra: Sequence[FrequencySpectrum], levels: Sequence[NgramLevel]
) -> Iterator[np.ndarray]:
    """Yield the quantized weights of a batch's n-grams for each length, starting with unigrams."""
    probability = np.array([1 / (spectra[0].distinct + 1)])
    backoff = _backoff_weight(levels[0].followers, spectra[0])
    for length, spectrum in enumerate(spectra, 1):
        lower_level, level = levels[length - 1 : length + 1]
        context = lower_level.ids[level.at - 1]
        suffix = lower_level.ids[level.at]
        backoff_prob = backoff[context] * probability[suffix]
        probability = (
            _discounted_probability(
                level.count, lower_level.followers[0][context], spectrum
            )
            + backoff_prob
        )
        backoff = (
            _backoff_weight(level.followers, spectra[length])
            if length < len(spectra)
            else 1.0
        )
        yield np.rint(
            np.log(probability / backoff_prob * backoff) / WEIGHT_UNIT
        ).astype(np.int32)


def _leave_one_out_perplexity(
    spectra: Sequence[FrequencySpectrum], batch: TextBatch, levels: list[NgramLevel]
) -> pa.RecordBatch:
    """Compute the perplexity of each text in a batch with its own counts subtracted.

    Counts are tracked per (text, n-gram) pair. If no other text contains the n-gram, its suffix's
    continuation count drops by one. Pops from ``levels`` as it goes to free memory.
    """
    offsets = lengths_to_offsets(batch.n_words + 2)
    text_ids = offsets_to_row_indices(offsets)
    bos_positions = offsets[:-1]
    positions, pair_ids = distinct(text_ids * len(text_ids) + levels[-1].ids)
    held_out_count = np.bincount(pair_ids)
    held_out_count[pair_ids[bos_positions]] = 0
    probability = np.zeros(len(text_ids))
    backoff = np.ones(len(text_ids))
    for spectrum in reversed(spectra):
        level, lower_level = levels.pop(), levels[-1]
        lower_positions, lower_pair_ids = distinct(
            text_ids * len(text_ids) + lower_level.ids
        )
        count = level.count[level.ids[positions]]
        context = lower_pair_ids[positions - 1]
        size = len(lower_positions)
        followers = follower_counts(context, count - held_out_count, size)
        followers -= follower_counts(context, count, size)
        followers += lower_level.followers[:, lower_level.ids[lower_positions]]
        probability += (
            backoff
            * _discounted_probability(
                count - held_out_count, followers[0][context], spectrum
            )[pair_ids]
        )
        backoff *= _backoff_weight(followers, spectrum)[context][pair_ids]
        held_out_count = np.bincount(
            lower_pair_ids[positions[(held_out_count > 0) & (held_out_count == count)]],
            minlength=size,
        )
        positions = lower_positions
        pair_ids = lower_pair_ids

    vocab_sizes = followers[1:].sum(axis=0)
    neg_log_prob = -np.log(probability + backoff / (vocab_sizes[text_ids] + 1))
    neg_log_prob[bos_positions] = 0
    perplexity = np.exp(np.bincount(text_ids, neg_log_prob) / (batch.n_words + 1))
    text_hashes = unpack(batch.row["text_hashes"], np.int64)[0]
    columns = [text_hashes, pa.array(perplexity, mask=vocab_sizes <= 1)]
    return pa.record_batch(columns, ["text_hash", "perplexity"])


def _build_levels(
    spectra: Sequence[FrequencySpectrum], batch: TextBatch
) -> list[NgramLevel]:
    """Return a batch's n-gram levels indexed by length. Level 0 is the empty context."""
    zero = np.zeros(1, np.int64)
    ids = np.zeros(len(batch.keys[0]), np.int64)
    empty_context = NgramLevel(
        zero, zero, ids, zero, zero, zero, _unigram_follower_counts(spectra[0])
    )
    return [empty_context, *map(batch.level, range(1, len(spectra) + 1))]


def _unigram_follower_counts(spectrum: FrequencySpectrum) -> np.ndarray:
    n1, n2 = spectrum.having[:2]
    return np.array([[spectrum.total], [n1], [n2], [spectrum.distinct - n1 - n2]])


def _discounted_probability(
    count: np.ndarray, total: np.ndarray, spectrum: FrequencySpectrum
) -> np.ndarray:
    """Return each n-gram's discounted count divided by the total count of its context."""
    discount = np.array([0, *_estimate_discounts(spectrum)])[np.minimum(count, 3)]
    return (count - discount) / np.maximum(total, 1)


def _backoff_weight(followers: np.ndarray, spectrum: FrequencySpectrum) -> np.ndarray:
    """Return the probability mass discounted from each context, or 1 for an unseen context."""
    total, *counts_of_counts = followers
    total_discount = sum(
        discount * num_ngrams
        for discount, num_ngrams in zip(_estimate_discounts(spectrum), counts_of_counts)
    )
    return np.where(total > 0, total_discount / np.maximum(total, 1), 1.0)


def _estimate_discounts(spectrum: FrequencySpectrum) -> Sequence[float]:
    counts_of_counts = spectrum.having
    if not all(counts_of_counts):
        return DEFAULT_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = [
        n - (n + 1) * scale * counts_of_counts[n] / counts_of_counts[n - 1]
        for n in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else DEFAULT_DISCOUNTS
