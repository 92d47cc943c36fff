"""Incremental updates to silver and gold tables that rewrite only the data affected by new rows."""

from calendar import monthrange
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from barrelhouse.feeds import GAS, KEY, OIL, Feed
from barrelhouse.operators.joins import lookup_join, union_all
from barrelhouse.operators.marts import MONTHLY_GROUP, monthly_summary, with_calendar
from barrelhouse.operators.revisions import (
    apply_corrections,
    get_latest_rows,
    get_latest_measures,
)
from barrelhouse.operators.unify import aggregate_by_key, silver_unified
from barrelhouse.runs import Run
from barrelhouse.session import materialize
from barrelhouse.sources.lake import Lake
from barrelhouse.sources.layout import NULL_PARTITION
from barrelhouse.sources.versions import WriteId


def refresh_monthly_mart(lake: Lake, since: datetime) -> None:
    """Recompute the monthly groups that have a bronze row ingested at or after ``since``.

    A new row changes the join fan-out of its key's existing rows, so sums cannot be incremented.
    Recomputed groups record their ``last_ingested_at``; the column is null for the others.
    """
    new_rows = with_calendar(lake.facts().filter(col("ingested_at") >= lit(since)))
    last_ingested_at = F.max("ingested_at").alias("last_ingested_at")
    ingest_times = materialize(new_rows.groupBy(*MONTHLY_GROUP).agg(last_ingested_at))
    groups = ingest_times.select(*MONTHLY_GROUP)
    facts = lake.facts(_get_month_partitions(lake, groups))
    affected = lookup_join(with_calendar(facts), groups, MONTHLY_GROUP, "left_semi")
    recomputed = lookup_join(
        monthly_summary(aggregate_by_key(affected)), ingest_times, MONTHLY_GROUP
    )
    mart = lake.mart("monthly")
    mart.replace_matching(
        groups, recomputed, mart.layout.partitions_of(groups), add_columns=True
    )


def read_refreshed_mart(lake: Lake, since: datetime) -> DataFrame:
    """Read the monthly mart, flagging groups ``refreshed`` by rows ingested at or after ``since``."""
    is_refreshed = coalesce(col("last_ingested_at") >= lit(since), lit(False))
    return (
        lake.mart("monthly")
        .read()
        .withColumn("refreshed", is_refreshed)
        .drop("last_ingested_at")
    )


def refresh_unified(
    lake: Lake, new_rows: DataFrame, once: WriteId | None = None
) -> None:
    """Recompute the unified rows for the business keys in ``new_rows`` from stored silver tables."""
    unified = lake.unified()
    if not unified.exists():
        unified.replace(
            silver_unified(lake.silver(OIL).read(), lake.silver(GAS).read()), once
        )
        return
    keys = new_rows.select(*KEY).distinct()
    partitions = unified.layout.partitions_of(new_rows)
    oil, gas = (
        lookup_join(lake.silver(feed).read(partitions), keys, KEY, "left_semi")
        for feed in (OIL, GAS)
    )
    unified.replace_matching(keys, silver_unified(oil, gas), partitions, once)


def merge_latest(
    lake: Lake, feed: Feed, rows: DataFrame, once: WriteId | None = None
) -> None:
    """Upsert bronze rows into the latest-row-per-key table. Rows may arrive out of order."""
    table = lake.latest(feed)
    if not table.exists():
        table.append(get_latest_rows(rows), once)
        return
    updates = materialize(get_latest_rows(rows))
    keys = updates.select(*KEY)
    partitions = table.layout.partitions_of(updates)
    existing = lookup_join(table.read(partitions), keys, KEY, "left_semi")
    table.replace_matching(
        keys, get_latest_rows(union_all([existing, updates])), partitions, once
    )


def merge_corrections(lake: Lake, feed: Feed, rows: DataFrame, run: Run) -> None:
    """Upsert typed rows into the corrected table, updating existing keys only from newer files."""
    table = lake.corrected(feed)
    updates, partitions = get_latest_measures(rows, feed), None
    if table.exists():
        updates = materialize(updates)
        partitions = table.layout.partitions_of(updates)
    table.update(
        lambda existing: apply_corrections(existing, updates, feed, run), partitions
    )


def _get_month_partitions(lake: Lake, groups: DataFrame) -> set[str]:
    """Return the fact partitions for the monthly groups. Collects only one row per month."""
    months = groups.select("year", "month").dropna().distinct().collect()
    periods = (
        (date(*month, 1), date(*month, monthrange(*month)[1])) for month in months
    )
    return lake.partitioning.of_periods(periods) | {NULL_PARTITION}
