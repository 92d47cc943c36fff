"""Tests for secret detection and redaction. All keys, tokens and passwords here are fake."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, inline

from barrelhouse.llm.queries import secret_spans
from barrelhouse.llm.randomness import ENCODINGS, log_p_value
from barrelhouse.llm.secrets import redact_secrets, scan_secrets
from tests.llm.corpus import documents, with_ids, edge_case_rows, read_sample_rows
from tests.support import row_multiset, make_df, get_explain_output, collect_tuples

# Secret kind -> (regex, capture group to check, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
FRAGMENTS = [
    *(
        "token",
        "Api_Key",
        "PASSWORD",
        "ſecret",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
    ),
    *("AKIA", "ABCDEFG", "0123abcd", "beef", "x.y-z"),
]
STRUCTURED = [
    "internationalizations",
    "getUserAccountBalanceForYear2024",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "docs/reference/getting/started",
    "MAXIMUM_NUMBER_OF_CONNECTIONS",
    "0000000000000000000000ff",
]


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_key(seed: int, encoding: str, length: int) -> str:
    return "".join(
        random.Random(f"{seed} {encoding}").choices(ENCODINGS[encoding], k=length)
    )


def test_pattern_spans_match_python_regex(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=80)) for _ in range(400)]
    texts += [
        "token=token: abcdefghijklmnop",
        "é 0123456789abcdef" * 700,
        "AKIA" + "Z" * 14,
    ]
    rows = with_ids(texts) + edge_case_rows()
    actual = collect_tuples(scan_secrets(documents(spark, rows, "secrets")))
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for _, text, spans in actual:
        regex_spans = [
            (s["kind"], s["start"], s["end"]) for s in spans if s["kind"] != "random"
        ]
        assert regex_spans == pattern_spans(text)


def test_random_key_p_values_are_approximately_uniform(spark):
    keys = [
        (random_key(n, name, 40), index)
        for index, name in enumerate(ENCODINGS)
        for n in range(250)
    ]
    keys_df = make_df(spark, keys, "token string, encoding int")
    log_p_values = [
        row[0]
        for row in collect_tuples(
            keys_df.select(log_p_value(col("token"), col("encoding")))
        )
    ]
    for alpha, tolerance in [(0.01, 0.012), (0.1, 0.03), (0.5, 0.05)]:
        rejection_rate = sum(value <= math.log(alpha) for value in log_p_values) / len(
            log_p_values
        )
        assert rejection_rate == pytest.approx(alpha, abs=tolerance)


def test_reports_random_keys_but_not_structured_tokens(spark):
    keys = [
        random_key(n, name, length)
        for name in ENCODINGS
        for length in (24, 64)
        for n in range(9)
    ]
    docs = documents(spark, with_ids([f"é {token} ." for token in keys + STRUCTURED]))
    spans = (
        scan_secrets(docs).select("text", inline("secrets")).filter("kind = 'random'")
    )
    reported = {text[start:end] for text, _, start, end, _ in collect_tuples(spans)}
    assert reported <= set(keys) and len(reported) >= 0.98 * len(keys)


def test_redaction_replaces_overlapping_secrets_once(spark):
    hex_key = random_key(1, "hex", 40)
    base62_key = random_key(2, "base62", 32)
    cases = {
        f'😀 token = "{hex_key}" and {base62_key}.': '😀 token = "[SECRET]" and [SECRET].',
        f"password: x.{hex_key}.{hex_key}": "password: [SECRET]",
        f"{hex_key} " * 600: "[SECRET] " * 600,
        "password: short": "password: short",
    }
    result = redact_secrets(documents(spark, with_ids(list(cases)) + edge_case_rows()))
    assert row_multiset(result) == Counter(
        with_ids(list(cases.values())) + edge_case_rows()
    )


def test_empty_input(spark):
    assert scan_secrets(documents(spark, [])).collect() == []


def test_sample_report(spark, sample):
    report = secret_spans(spark, str(sample))
    assert not re.search("Python|Arrow|Exchange", get_explain_output(report))
    report_by_id = {row[0]: row[1:] for row in collect_tuples(report)}
    for row in read_sample_rows(sample):
        spans = pattern_spans(row["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        *counts, digest, all_spans = report_by_id.pop(row["doc_id"])
        assert counts == [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(all_spans.split(",")) and bool(
            all_spans
        ) == bool(spans)
    assert not report_by_id
