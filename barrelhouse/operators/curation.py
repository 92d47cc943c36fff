"""Stricter silver-layer rules for users who need deduplicated figures.

These rules change results, so the standard layers do not apply them.
"""

from pyspark.sql import DataFrame

from barrelhouse.feeds import GAS, KEY, OIL, Feed
from barrelhouse.operators.catalog import in_catalog
from barrelhouse.operators.cleaning import (
    drop_recent_zeros,
    normalize_labels,
    fill_null_measures,
)
from barrelhouse.operators.joins import union_all
from barrelhouse.operators.revisions import get_latest_rows
from barrelhouse.operators.unify import gas_total, liquids_total


def curate_feed(bronze_df: DataFrame, catalog: DataFrame, feed: Feed) -> DataFrame:
    """Normalize labels, keep the latest row per key for cataloged fields, and drop recent zeros.

    Zero rows are dropped last, so that a correction to zero also removes the row it supersedes.
    """
    versions_df = bronze_df.select(*feed.columns, "file_modified_at", "ingested_at")
    cataloged_df = in_catalog(
        normalize_labels(versions_df), normalize_labels(catalog, ["field"])
    )
    latest_df = get_latest_rows(fill_null_measures(cataloged_df, feed.measures)).select(
        *feed.columns
    )
    return drop_recent_zeros(latest_df, feed.measures)


def curated_unified(
    oil_df: DataFrame, gas_df: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Merge the curated oil and gas feeds into one row per key, including keys with null labels."""
    combined_df = union_all(
        [curate_feed(oil_df, catalog, OIL), curate_feed(gas_df, catalog, GAS)]
    )
    measures = [*OIL.measures, *GAS.measures]
    merged_df = combined_df.groupBy(*KEY).max(*measures).toDF(*KEY, *measures)
    return gas_total(liquids_total(merged_df))
