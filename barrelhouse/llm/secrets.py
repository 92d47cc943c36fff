"""Detect and redact credentials using only Spark's built-in functions.

Three regexes match the common formats. In addition, every long token goes through the tests in
``randomness``. Tokens shown to be non-random are cleared, and the rest are flagged. Clearing a
token is a discovery in the sense of Benjamini and Hochberg (1995), so their procedure bounds the
fraction of real keys among the cleared tokens. It runs over the distinct tokens of the whole
corpus, stratified by encoding and power-of-two length bucket, because the tests have far more
power on long tokens than on short ones.

The corpus is scanned twice, once for the cutoffs and once for the spans. No text is shuffled.
"""

import math
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    element_at,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from barrelhouse.llm.columns import let, find_match_spans, prefix_scan
from barrelhouse.llm.documents import temp_column_name, text_or_empty
from barrelhouse.llm.randomness import detect_encoding, log_p_value

SECRET_KINDS = ["assign", "access", "hex", "random"]

# Patterns for an assignment to a sensitive name, an access key id, a hex string and any long token.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
HEX_PATTERN = r"[0-9a-f]{16,}"
LONG_TOKEN_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
MIN_ASSIGNED_VALUE_LENGTH = 12

# Bin width of the p-value histogram, in ln p. The last bin also holds all smaller p-values.
_BIN_WIDTH = 0.125
_MAX_BIN = 400


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Add ``secrets``, an array of ``kind``, ``start``, ``end`` and ``value_start`` structs.

    Offsets are in code points, end exclusive. An ``assign`` span includes the name, and its secret
    begins at ``value_start``. Spans of different kinds may overlap. They are sorted by start, then
    in ``SECRET_KINDS`` order. Null and empty texts have no spans. Tokens are deduplicated before
    counting, so ids and duplicate rows do not affect the result.
    """
    cutoffs = _compute_fdr_cutoffs(docs, false_discovery_rate)
    return docs.withColumn("secrets", _find_secret_spans(text_or_empty(), cutoffs))


def redact_secrets(
    docs: DataFrame, marker: str = "[SECRET]", false_discovery_rate: float = 0.01
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``, using one marker for overlapping secrets.

    The name in an assignment is preserved. Texts without secrets, including nulls, are unchanged.
    """
    spans_col = temp_column_name("spans")
    scanned_df = docs.withColumn(
        spans_col,
        _find_secret_spans(
            text_or_empty(), _compute_fdr_cutoffs(docs, false_discovery_rate)
        ),
    )
    redacted = when(
        size(spans_col) > 0, _redact_spans(col("text"), col(spans_col), marker)
    )
    return scanned_df.withColumn("text", coalesce(redacted, "text")).drop(spans_col)


def _score_token(token: Column) -> Column:
    """Return a token's ``stratum`` and p-value ``bin``, or null if no encoding is detected."""

    def build_score(encoding: Column) -> Column:
        stratum = 32 * encoding + floor(log2(length(token) + 0.5))
        p_bin = least(floor(-log_p_value(token, encoding) / _BIN_WIDTH), lit(_MAX_BIN))
        return when(
            encoding.isNotNull(), struct(stratum.alias("stratum"), p_bin.alias("bin"))
        )

    return let(detect_encoding(token), build_score)


def _compute_fdr_cutoffs(
    docs: DataFrame, false_discovery_rate: float
) -> dict[int, int]:
    """Return the lowest bin whose tokens are cleared, for each stratum with discoveries."""
    long_tokens = regexp_extract_all("text", lit(LONG_TOKEN_PATTERN), 0)
    tokens_df = docs.select(explode(long_tokens).alias("token"))
    scored_df = tokens_df.select(
        xxhash64("token"), _score_token(col("token")).alias("test")
    ).distinct()
    histograms = defaultdict(dict)
    # Safe to collect: at most one row per encoding, length bucket and bin.
    for stratum, p_bin, count in (
        scored_df.groupBy("test.stratum", "test.bin").count().collect()
    ):
        if stratum is not None:
            histograms[stratum][p_bin] = count

    cutoffs = {}
    for stratum, histogram in histograms.items():
        bins = sorted(histogram, reverse=True)
        total = sum(histogram.values())
        for p_bin, rank in zip(bins, accumulate(map(histogram.get, bins))):
            if math.exp(-p_bin * _BIN_WIDTH) <= false_discovery_rate * rank / total:
                cutoffs[stratum] = p_bin
    return cutoffs


def _find_secret_spans(text: Column, cutoffs: dict[int, int]) -> Column:
    entries = {-1: 0, **cutoffs}.items()
    cutoff_map = create_map(
        *(lit(part).cast("long") for entry in entries for part in entry)
    )

    def get_value_length(match: Column) -> Column:
        return length(regexp_extract(match["match"], ASSIGNMENT_PATTERN, 2))

    def is_flagged(score: Column) -> Column:
        cutoff = coalesce(
            try_element_at(cutoff_map, score["stratum"]), lit(_MAX_BIN + 1)
        )
        return score["bin"] < cutoff

    def label_matches(matches: Column, kind: str) -> Column:
        def build_span(match: Column) -> Column:
            value_start = (
                match["end"] - get_value_length(match)
                if kind == "assign"
                else match["start"]
            )
            return struct(
                match["start"].alias("start"),
                lit(SECRET_KINDS.index(kind)).alias("kind"),
                match["end"].alias("end"),
                value_start.alias("value_start"),
            )

        return transform(matches, build_span)

    def decode_kind(span: Column) -> Column:
        offsets = (span[name].alias(name) for name in ("start", "end", "value_start"))
        return struct(lit(SECRET_KINDS)[span["kind"]].alias("kind"), *offsets)

    assignments, access_keys, hex_strings, tokens = (
        find_match_spans(text, pattern)
        for pattern in (
            ASSIGNMENT_PATTERN,
            ACCESS_KEY_PATTERN,
            HEX_PATTERN,
            LONG_TOKEN_PATTERN,
        )
    )
    assignments = F.filter(
        assignments, lambda match: get_value_length(match) >= MIN_ASSIGNED_VALUE_LENGTH
    )
    tokens = F.filter(
        tokens, lambda match: let(_score_token(match["match"]), is_flagged)
    )
    spans = concat(
        *map(
            label_matches, (assignments, access_keys, hex_strings, tokens), SECRET_KINDS
        )
    )
    return transform(sort_array(spans), decode_kind)


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Redact by slicing a character array, as each ``substring`` would rescan from the start."""

    def rebuild_text(chars: Column, secrets: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(secret: Column, index: Column) -> Column:
            segment = concat(slice_text(max_ends[index], secret[0]), lit(marker))
            return when(secret[0] >= max_ends[index], segment)

        suffix = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(secrets, build_segment), ""), suffix)

    def redact_sorted(secrets: Column) -> Column:
        ends = prefix_scan(transform(secrets, lambda secret: secret[1]), greatest)
        return let(
            concat(array(lit(0)), ends),
            lambda max_ends: let(
                split(text, ""), lambda chars: rebuild_text(chars, secrets, max_ends)
            ),
        )

    bounds = transform(spans, lambda span: array(span["value_start"], span["end"]))
    return let(sort_array(bounds), redact_sorted)
