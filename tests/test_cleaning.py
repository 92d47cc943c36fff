"""Tests for row-level operators that no query exercises in isolation."""

import itertools
from datetime import date, datetime
from decimal import Decimal

import pytest

from barrelhouse import GAS, schemas
from barrelhouse.operators.casting import (
    get_valid_rows,
    cast_strict,
    parse_dates,
    parse_measures,
)
from barrelhouse.operators.cleaning import (
    normalize_column_names,
    project_columns,
    surrogate_key,
)
from barrelhouse.sources.extract import Extract
from tests.support import get_final_plan, make_df, collect_tuples


def test_normalizes_and_projects_columns(spark):
    df = normalize_column_names(
        make_df(spark, [(1, 2, 3)], "` Prod  Date` int, OIL int, x int")
    )
    assert df.columns == ["prod_date", "oil", "x"]
    projected_df = project_columns(df, {"oil": "amount", "prod_date": "day"})
    assert projected_df.toArrow().to_pylist() == [{"amount": 2, "day": 1}]


def test_parsers_cast_non_string_columns(spark):
    df = make_df(
        spark,
        [(datetime(1960, 2, 1, 23), 3e-05)],
        "prod_date timestamp_ntz, gas double",
    )
    parsed_df = parse_measures(parse_dates(df), ["gas"])
    assert collect_tuples(parsed_df) == [(date(1960, 2, 1), Decimal("0.00003"))]


def test_required_column_is_parsed_once(spark, odd_extract):
    plan = get_final_plan(get_valid_rows(Extract(spark, odd_extract).raw(GAS), GAS))
    assert plan.count("$3-$2-$1") == 1


def test_strict_cast_preserves_nulls_and_raises_on_blank_strings(spark):
    def cast_row(**row):
        return collect_tuples(cast_strict(make_df(spark, [row], schemas.raw(GAS)), GAS))

    assert set(*cast_row(gas="-1")) == {None, -1}
    with pytest.raises(Exception, match="Unreadable nitrogen: ' '"):
        cast_row(gas="1", nitrogen=" ")


def test_surrogate_keys_do_not_collide(spark):
    values = [None, "", "-", "a", "A", "aa", "1:a", "a1:", ":", "0:", "null"]
    keys_df = make_df(
        spark, list(itertools.product(values, repeat=3)), "x string, y string, z string"
    )
    hashed_df = surrogate_key(keys_df, keys_df.columns).filter(
        "surrogate_key RLIKE '^[0-9a-f]{64}$'"
    )
    assert hashed_df.select("surrogate_key").distinct().count() == len(values) ** 3
