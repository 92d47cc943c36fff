"""Helpers for keying corpus rows and joining results back to them."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit, octet_length, xxhash64

from barrelhouse.operators.joins import lookup_join


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    return octet_length(text_or_empty()).cast("long")


def row_key() -> Column:
    """Build a compact, non-null join key that identifies a row by its id and text hash."""
    return concat_ws(":", xxhash64(text_or_empty()), "doc_id").alias("row_key")


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"{prefix}_{uuid4().hex}"


def estimate_word_count(docs: DataFrame) -> int:
    """Estimate the corpus word count for shard sizing, assuming six bytes per word."""
    return (docs.agg(F.sum(text_bytes())).first()[0] or 0) // 6


def attach(
    docs: DataFrame,
    results: DataFrame,
    join_key: Column | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``docs`` to ``results`` on ``row_key``. Other result columns replace same-named ones."""
    key_col = temp_column_name("row_key")
    keyed_docs = docs.withColumn(key_col, row_key() if join_key is None else join_key)
    results = results.withColumnRenamed("row_key", key_col)
    return lookup_join(
        keyed_docs.drop(*set(results.columns) - {key_col}), results, [key_col], how
    ).drop(key_col)
