"""Row-level cleaning transformations. None of them triggers a shuffle."""

import re
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, sha2, struct

from barrelhouse.feeds import HISTORY_CUTOFF, KEY
from barrelhouse.functions.decimals import zero_if_null
from barrelhouse.functions.predicates import any_of, all_not_null
from barrelhouse.functions.text import (
    WHITESPACE,
    WHITESPACE_PATTERN,
    is_not_blank,
    encode_composite_key,
    normalize_label,
)


def project_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns named by the keys of ``mapping``, in order, renamed to its values."""
    return df.select(*mapping).toDF(*mapping.values())


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, replacing each run of inner whitespace with ``_``."""
    names = (name.strip(WHITESPACE).lower() for name in df.columns)
    return df.toDF(*(re.sub(WHITESPACE_PATTERN, "_", name) for name in names))


def drop_blank_rows(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows in which all of the given string columns are null or blank."""
    return raw_df.filter(any_of(is_not_blank(col(name)) for name in columns))


def drop_computed_nulls(df: DataFrame, computed_columns: Sequence[str]) -> DataFrame:
    """Drop rows with nulls in expensive computed columns without evaluating them twice.

    Predicate pushdown would copy the expressions into a filter at the scan and evaluate them
    twice, even for rows that a join is about to drop. A generator blocks the pushdown.
    """
    pushdown_barrier = inline(array(struct(*computed_columns)))
    other_columns = [name for name in df.columns if name not in computed_columns]
    return (
        df.select(*other_columns, pushdown_barrier)
        .filter(all_not_null(computed_columns))
        .select(df.columns)
    )


def fill_null_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Replace null measures with 0. Negative values are left for the quality checks to flag."""
    return df.withColumns({name: zero_if_null(name) for name in measures})


def drop_recent_zeros(
    df: DataFrame, measures: Sequence[str], cutoff: date = HISTORY_CUTOFF
) -> DataFrame:
    """Drop rows on or after ``cutoff`` that have no nonzero measure. The comparison is exact."""
    has_production = any_of(col(name) != 0 for name in measures)
    return df.filter((col("prod_date") < cutoff) | has_production)


def normalize_labels(
    df: DataFrame, columns: Sequence[str] = ("field", "operator")
) -> DataFrame:
    """Normalize case, whitespace and accents in label columns."""
    return df.withColumns({name: normalize_label(col(name)) for name in columns})


def surrogate_key(df: DataFrame, columns: Sequence[str] = KEY) -> DataFrame:
    """Add a SHA-256 ``surrogate_key`` that rows share if and only if their ``columns`` match."""
    return df.withColumn("surrogate_key", sha2(encode_composite_key(*columns), 256))
