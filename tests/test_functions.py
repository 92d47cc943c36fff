"""Tests for column expressions, using Python reference logic and synthetic malformed input."""

import csv
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col, lit
from barrelhouse.functions.decimals import (
    average,
    exact_add,
    exact_multiply,
    exact_subtract,
)
from barrelhouse.functions.parsing import to_date, to_measure
from barrelhouse.functions.paths import decode_path, safe_relative_path
from barrelhouse.functions.text import normalize_label
from tests.support import make_df, settings, collect_tuples

EXACT_CONTEXT = Context(prec=200, rounding=ROUND_HALF_UP)
BILLIONTH = Decimal("1e-9")
MAX_DECIMAL = Decimal("9" * 29 + "." + "9" * 9)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def apply(spark, request):
    """Yield a function that evaluates an expression on strings, with ANSI mode on and off."""

    def evaluate(expr_fn, texts):
        df = make_df(spark, [(text,) for text in texts], "text string")
        return [value for (value,) in collect_tuples(df.select(expr_fn(col("text"))))]

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate


def random_texts(tokens, count=4000, token_limit=7):
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randrange(token_limit))) for _ in range(count)
    ]


def test_to_date_parses_day_first_and_iso_formats(apply):
    valid = {
        "01/02/1960": date(1960, 2, 1),
        "1/2/1960": date(1960, 2, 1),
        " \t29/02/2020\r\n": date(2020, 2, 29),
        "2020-3-1\n": date(2020, 3, 1),
        "0001-01-01": date(1, 1, 1),
        "10/10/1582": date(1582, 10, 10),
    }
    assert apply(to_date, valid) == list(valid.values())


def test_to_date_returns_null_for_invalid_input(apply):
    invalid = [
        "31/02/2020",
        "29/02/1900",
        "0/1/2020",
        "1/13/2020",
        "01/01/0000",
        "0000-01-01",
    ]
    invalid += [
        "2020",
        "2020-03",
        "2020/03/01",
        "01/02/60",
        "001/1/2020",
        "+2020-01-01",
        "",
        None,
    ]
    invalid += ["2020-03-01 10:00:00", "2020-03-01T", "\x0c2020-03-01"]
    invalid += ["١/٢/٢٠٢٠", "prod_date"]
    assert set(apply(to_date, invalid)) == {None}


def test_to_measure_handles_boundary_values(apply):
    expected = {
        "0.0000000005": BILLIONTH,
        "-0.0000000005": -BILLIONTH,
        "0.00000000049999999999999999999999999999999999": 0,
        "5e-10": BILLIONTH,
        "1e-999999999": 0,
        "1e-99999999999999": 0,
        "0e50": 0,
        "0" * 60 + "1.5": Decimal("1.5"),
        str(MAX_DECIMAL): MAX_DECIMAL,
        f"{MAX_DECIMAL}5": None,
        "1e29": None,
        "1e999999999": None,
        "1e2147483647": None,
        "1e99999999999999": None,
        "NaN": None,
        "Infinity": None,
        "1,5": None,
        "1d": None,
    }
    assert dict(zip(expected, apply(to_measure, expected))) == expected


def test_to_measure_matches_python_decimal(apply):
    def parse(text):
        stripped = text.strip(" \t\r\n")
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", stripped):
            return None
        value = Decimal(stripped)
        return (
            value.quantize(BILLIONTH, context=EXACT_CONTEXT)
            if value.copy_abs() < 10**29
            else None
        )

    texts = random_texts(list("0159.eE+- \n"))
    assert apply(to_measure, texts) == [parse(text) for text in texts]


def test_normalize_label_matches_python_and_is_idempotent(apply):
    def normalize(text):
        base_chars = "".join(c for c in text.upper() if not 0x300 <= ord(c) <= 0x36F)
        unaccented = base_chars.translate(str.maketrans("ÁÉÍÓÚÜÑ", "AEIOUUN"))
        return re.sub(r"[ \t\r\n]+", " ", unaccented).strip(" ") or None

    tokens = [
        *'AbñÜéçß 1-"\t\n\r',
        "\N{COMBINING ACUTE ACCENT}",
        "\N{NO-BREAK SPACE}",
        "𝔼",
    ]
    texts = [*random_texts(tokens), "WORD " * 20_000 + "END"]
    normalized = apply(normalize_label, texts)
    assert normalized == [normalize(text) for text in texts]
    assert apply(normalize_label, normalized) == normalized


def test_exact_arithmetic_preserves_decimal_scale(spark, apply):
    large_value = Decimal("3" * 29 + ".000000001")
    pairs = [
        (BILLIONTH, BILLIONTH),
        (large_value, -BILLIONTH),
        (Decimal(0), large_value),
        (None, BILLIONTH),
    ]
    df = make_df(spark, pairs, "a decimal(38,9), b decimal(38,9)")
    a, b = col("a"), col("b")
    result_df = df.select(
        exact_add(a, b), exact_subtract(a, b), exact_multiply(a, lit(3))
    )
    assert {dtype for _, dtype in result_df.dtypes} == {"decimal(38,9)"}
    assert collect_tuples(result_df) == [
        *[
            (
                EXACT_CONTEXT.add(x, y),
                EXACT_CONTEXT.subtract(x, y),
                EXACT_CONTEXT.multiply(x, 3),
            )
            for x, y in pairs[:3]
        ],
        (None, None, None),
    ]


def test_averages_round_half_away_from_zero(spark):
    cases = [
        (BILLIONTH, 2),
        (-BILLIONTH, 2),
        (BILLIONTH, 3),
        (Decimal(20), 3),
        (Decimal(1), 0),
    ]
    df = make_df(spark, cases, "total decimal(38,9), n int")
    averages = [
        value for (value,) in collect_tuples(df.select(average(df.total, df.n)))
    ]
    assert averages == [BILLIONTH, -BILLIONTH, 0, Decimal("6.666666667"), None]


def test_decode_path_preserves_plus_signs(apply):
    assert apply(decode_path, ["file:/a%20b+c%2520é.csv"]) == ["file:/a b+c%20é.csv"]


def test_upload_names_are_sanitized_to_unique_non_hidden_relative_paths(apply):
    tokens = ["/", "..", "_", ".", "a", "é", ":", "x://", ".csv"]
    names = sorted({*random_texts(tokens), "n" * 999})
    paths = apply(safe_relative_path, names)
    assert len(set(paths)) == len(names)
    for name, path in zip(names, paths):
        assert name.endswith(".csv") == path.endswith(".csv")
        assert all(
            re.fullmatch(r"[A-Za-z0-9-][\w.-]{0,254}", part) for part in path.split("/")
        )
