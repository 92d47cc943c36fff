"""Exact token counts at a fraction of the cost of tokenizing, without shuffling any pre-token.

A text's token count is the sum over its pre-tokens, and most pre-tokens are a few frequent words.
Tasks use a two-tier lookup: a broadcast hash table of frequent pre-tokens, then a worker-local
cache that calls the tokenizer on a miss.
"""

import json
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from barrelhouse.llm.arrays import row_sums, single, unpack
from barrelhouse.llm.hashing import KeyTable, span_hashes
from barrelhouse.llm.pieces import load_pieces
from barrelhouse.llm.segments import SegmentCache, cut_texts, broadcast_vocabulary
from barrelhouse.llm.words import WHITESPACE, slice_batches

_SAMPLE_TASKS = 4

# The split pattern of word-level tokenizers. It drops whitespace and ends a pre-token between
# a letter and a punctuation mark.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_entries: int = 1 << 18,
    sample_rows: int = 10_000,
) -> DataFrame:
    """Add ``n_tokens``, the untruncated token count of each text without added special tokens.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file or a SentencePiece BPE ``.model``.
    Special-token strings in the text are counted as the tokenizer library counts them. Null or
    empty text has zero tokens. Rows are counted independently, so ids and duplicates do not matter.

    The broadcast table holds at most ``table_entries`` entries of up to 30 bytes each, selected
    from about ``sample_rows`` documents. Both parameters affect only performance.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    is_json = tokenizer_path.endswith(".json")

    def get_pre_tokenizer() -> _PreTokenizer:
        return _load_pre_tokenizer(vocabulary.value, is_json)

    fraction = min(1.0, sample_rows / max(1, docs.count()))
    length_lookup = _build_length_lookup(
        docs.select("text").sample(fraction, seed=0), get_pre_tokenizer, table_entries
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(length_lookup)

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pre_tokenizer = get_pre_tokenizer()
        for texts in slice_batches(batches):
            pre_tokens, offsets = pre_tokenizer.split(texts.fill_null(""))
            found, lengths = broadcast_lookup.value.find(_hash_pre_tokens(pre_tokens))
            miss_indices = np.flatnonzero(~found)
            lengths[miss_indices] = pre_tokenizer.lengths(
                pre_tokens.take(miss_indices)
            ).to_numpy()
            yield pa.array(row_sums(lengths, offsets))

    return docs.withColumn("n_tokens", arrow_udf(count_batch_tokens, "long")("text"))


@dataclass(frozen=True)
class _PreTokenizer:
    split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    lengths: SegmentCache


@lru_cache(maxsize=2)
def _load_pre_tokenizer(content: bytes, is_json: bool) -> _PreTokenizer:
    if not is_json:
        pieces = load_pieces(content)
        encode = pieces.merger.encode_one
        length_cache = SegmentCache(
            lambda misses: [len(encode(segment)) for segment in misses], pa.int32()
        )
        return _PreTokenizer(pieces.split, length_cache)

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def compute_lengths(pre_tokens: list[str]) -> list[int]:
        lengths = []
        for start in range(0, len(pre_tokens), 1024):
            chunk = pre_tokens[start : start + 1024]
            encoding = tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            lengths += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(chunk)
            ).tolist()
        return lengths

    split = partial(cut_texts, cuts=_find_safe_boundaries(json.loads(content)))
    return _PreTokenizer(
        split, SegmentCache(compute_lengths, pa.int32(), size=48 << 20)
    )


def _find_safe_boundaries(config: dict) -> np.ndarray:
    """Return a mask of the byte pairs between which the tokenizer always ends a pre-token.

    An unrecognized tokenizer gets no boundaries, so each text is tokenized unsplit.
    """
    boundaries = np.zeros((256, 256), bool)
    steps = [
        *_flatten_steps(config["normalizer"]),
        *_flatten_steps(config["pre_tokenizer"]),
    ]
    has_split_step = any(
        step["type"] == "Split" or step.get("use_regex") for step in steps
    )
    added_tokens = config["added_tokens"]
    unsafe_flags = ("lstrip", "rstrip", "single_word")
    if (
        not has_split_step
        or not all(map(_is_split_safe, steps))
        or any(t[f] for t in added_tokens for f in unsafe_flags)
    ):
        return boundaries
    boundaries[0x21:0x7F, list(WHITESPACE)] = True
    boundaries[np.ix_(list(string.ascii_letters.encode()), list(b'.,;:!?)"'))] = True
    if any(step["type"] == "Split" for step in steps):
        boundaries[:, list(WHITESPACE)] = True
    for token in added_tokens:
        token_bytes = np.frombuffer(token["content"].encode(), np.uint8)
        boundaries[:, token_bytes[1:]] = False
    return boundaries


def _flatten_steps(step: dict | None) -> list[dict]:
    if step and step["type"] == "Sequence":
        children = step.get("normalizers") or step.get("pretokenizers") or []
        return [leaf for child in children for leaf in _flatten_steps(child)]
    return [step] if step else []


def _is_split_safe(step: dict) -> bool:
    """Return whether a step gives the same result when the text is first split at a boundary."""
    match step:
        case {"type": "NFC" | "NFD" | "Lowercase"}:
            return True
        case {"type": "ByteLevel", "add_prefix_space": False}:
            return True
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": " "}:
            return pattern == r"\s+"
        case {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True}:
            return pattern == _WORD_PATTERN
    return False


def _hash_pre_tokens(pre_tokens: pa.Array) -> np.ndarray:
    data, offsets = unpack(pre_tokens, np.uint8)
    return span_hashes(data, offsets[:-1], offsets[1:])


def _build_length_lookup(
    sample_df: DataFrame,
    get_pre_tokenizer: Callable[[], _PreTokenizer],
    max_entries: int,
) -> KeyTable:
    """Build a token-count lookup table by merging each partition's most frequent pre-tokens."""

    def find_frequent_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = get_pre_tokenizer()
        frequencies = pa.schema(
            {"pre_token": pa.string(), "uses": pa.int64()}
        ).empty_table()
        for batch in slice_batches(batches):
            batch_counts = pre_tokenizer.split(batch["text"].fill_null(""))[
                0
            ].value_counts()
            combined = pa.concat_tables(
                [
                    frequencies,
                    pa.table(batch_counts.flatten(), frequencies.column_names),
                ]
            )
            frequencies = _top_by_frequency(combined, ["pre_token"], max_entries)
        frequencies = frequencies.filter(pc.field("uses") > 1)
        pre_tokens = single(frequencies["pre_token"])
        columns = [
            _hash_pre_tokens(pre_tokens).view(np.int64),
            pre_tokenizer.lengths(pre_tokens),
        ]
        yield pa.record_batch(
            [*columns, single(frequencies["uses"])], ["key", "length", "uses"]
        )

    repartitioned_df = sample_df.repartition(_SAMPLE_TASKS)
    partial_counts_df = repartitioned_df.mapInArrow(
        find_frequent_pre_tokens, "key long, length int, uses long"
    )
    top_entries = _top_by_frequency(
        partial_counts_df.toArrow(), ["key", "length"], max_entries
    )
    return KeyTable(
        top_entries["key"].to_numpy().view(np.uint64), top_entries["length"].to_numpy()
    )


def _top_by_frequency(counts: pa.Table, keys: list[str], max_entries: int) -> pa.Table:
    totals = counts.group_by(keys, use_threads=False).aggregate([("uses", "sum")])
    totals = totals.rename_columns({"uses_sum": "uses"})
    return (
        totals.sort_by([("uses", "descending")])[:max_entries]
        if len(totals) > max_entries
        else totals
    )
