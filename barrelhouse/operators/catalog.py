"""Match facts against the field catalog and derive dimensions from facts.

The catalog is stored as delivered, so it may contain duplicate or null fields. Every join
here first deduplicates it to one row per field.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    when,
)

from barrelhouse.operators.joins import lookup_join

_ATTRIBUTES = ("basin", "location")


def get_catalog_fields(catalog: DataFrame) -> DataFrame:
    """Return the distinct non-null ``field`` values in the catalog."""
    return catalog.filter("field IS NOT NULL").select("field").distinct()


def in_catalog(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return rows whose field is in the catalog."""
    return lookup_join(rows, get_catalog_fields(catalog), ["field"], "left_semi")


def out_of_catalog(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return rows whose field is null or missing from the catalog."""
    return lookup_join(rows, get_catalog_fields(catalog), ["field"], "left_anti")


def summarize_uncataloged_production(
    facts_df: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the row count, total production and date range per domain and uncataloged field."""
    field_stats_df = facts_df.groupBy("domain", "field").agg(
        count("*").alias("row_count"),
        F.sum("amount").alias("measure_sum"),
        F.min("prod_date").alias("first_date"),
        F.max("prod_date").alias("last_date"),
    )
    return out_of_catalog(field_stats_df, catalog)


def enrich_from_catalog(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fill null basins and locations from unambiguous catalog values, and add ``in_catalog``."""

    def get_unambiguous_value(name: str) -> Column:
        return when(F.min(name) == F.max(name), F.min(name)).alias(f"listed_{name}")

    lookup_df = (
        catalog.filter("field IS NOT NULL")
        .groupBy("field")
        .agg(*map(get_unambiguous_value, _ATTRIBUTES), lit(True).alias("listed"))
    )
    fill_exprs = {name: coalesce(name, f"listed_{name}") for name in _ATTRIBUTES}
    enriched_df = lookup_join(rows, lookup_df, ["field"]).withColumns(fill_exprs)
    return enriched_df.select(*rows.columns, isnotnull("listed").alias("in_catalog"))


def find_duplicate_fields(catalog: DataFrame) -> DataFrame:
    """Return fields with multiple catalog rows. A ``variants`` of 1 means exact duplicates."""
    variants_df = (
        catalog.filter("field IS NOT NULL").groupBy("field", *_ATTRIBUTES).count()
    )
    field_counts_df = variants_df.groupBy("field").agg(
        F.sum("count").alias("row_count"), count("*").alias("variants")
    )
    return field_counts_df.filter("row_count > 1")


def extract_dimension(rows: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-null value as ``label``, with its field count and date range."""
    grouped = rows.filter(isnotnull(column)).groupBy(col(column).alias("label"))
    return grouped.agg(
        count_distinct("field").alias("field_count"),
        F.min("prod_date").alias("first_date"),
        F.max("prod_date").alias("last_date"),
    )
