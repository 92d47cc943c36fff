"""Bronze keeps every delivery of a figure. These operators choose among them and compare them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from barrelhouse.feeds import KEY, SORT_KEY, Feed
from barrelhouse.functions.decimals import exact_subtract
from barrelhouse.operators.cleaning import fill_null_measures
from barrelhouse.operators.joins import lookup_join, new, old, upsert
from barrelhouse.runs import Run
from barrelhouse.session import materialize

_VERSION_ORDER = ("file_modified_at", "ingested_at", "source_file")


def deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """The greatest row of each key by ``order_by``, and then by its other columns; null is least.

    This is an aggregate and not a window, so a key with many rows shrinks before the shuffle.

    Args:
        count_as: The name of an added column that counts the key's rows.
    """
    rest = [name for name in rows.columns if name not in (*keys, *order_by)]
    winners = rows.groupBy(*keys).agg(
        F.max(struct(*order_by, *rest)).alias("_row"), count("*").alias("_count")
    )
    columns = [name if name in keys else f"_row.{name}" for name in rows.columns]
    return winners.select(
        *columns, *([col("_count").alias(count_as)] if count_as else [])
    )


def get_latest_rows(bronze: DataFrame, count_as: str | None = None) -> DataFrame:
    """For each business key, its row from the newest file version and then the newest load."""
    return deduplicate(bronze, SORT_KEY, ["file_modified_at", "ingested_at"], count_as)


def get_latest_rates(bronze: DataFrame, feed: Feed) -> DataFrame:
    """The current figure of each business key: the main measure of its latest row."""
    versions = bronze.select(*KEY, "file_modified_at", "ingested_at", feed.main_measure)
    return get_latest_rows(versions).select(*KEY, feed.main_measure)


def find_superseded_loads(bronze: DataFrame) -> DataFrame:
    """The ``source_file`` and ``run_id`` of every load of a file but its last."""
    loads = bronze.groupBy("source_file", "run_id").agg(
        F.max("ingested_at").alias("loaded_at")
    )
    last = deduplicate(loads, ["source_file"], ["loaded_at", "run_id"])
    return lookup_join(loads, last, loads.columns, "left_anti").drop("loaded_at")


def get_latest_measures(rows: DataFrame, feed: Feed) -> DataFrame:
    """For each business key, the measures that its newest file states, with 0 for null."""
    figures = fill_null_measures(
        rows.select(*feed.columns, "file_modified_at"), feed.measures
    )
    return deduplicate(figures, SORT_KEY, ["file_modified_at"])


def apply_corrections(
    target: DataFrame, figures: DataFrame, feed: Feed, run: Run
) -> DataFrame:
    """Merge ``stated_figures`` into a table of such: insert new keys, update from newer files.

    The target's ``last_change`` and ``changed_by`` record what happened to a row, and in which run.
    """
    stated = {name: new(name) for name in (*feed.measures, "file_modified_at")}
    changed = {**stated, "changed_by": lit(run.id)}
    return upsert(
        target,
        figures,
        SORT_KEY,
        update_when=new("file_modified_at") > old("file_modified_at"),
        updates={**changed, "last_change": lit("updated")},
        inserts={**changed, "last_change": lit("inserted")},
    )


def find_restatements(bronze: DataFrame, measure: str) -> DataFrame:
    """Every delivery that changed the figure of a business key, with the delivery before it.

    A delivery that repeats a key counts with its greatest value.
    """
    # Few keys are ever restated, and a narrow first pass finds them. A clash of hashes only lets
    # an unchanged key through.
    hashed = bronze.withColumn("key_hash", xxhash64(*KEY))
    spans = hashed.groupBy("key_hash").agg(
        (F.min(measure) < F.max(measure)).alias("varies")
    )
    restated = materialize(spans.filter("varies").select("key_hash"))
    deliveries = (
        lookup_join(hashed, restated, ["key_hash"], "left_semi")
        .groupBy(*KEY, *_VERSION_ORDER)
        .agg(F.max(measure).alias(measure))
    )
    compared = _with_preceding_max(
        deliveries, KEY, _VERSION_ORDER, struct(*_VERSION_ORDER, measure)
    )
    figure = col(measure)
    previous = col(f"before.{measure}")
    return compared.filter(figure != previous).select(
        *deliveries.columns,
        previous.alias(f"previous_{measure}"),
        col("before.source_file").alias("previous_file"),
        exact_subtract(figure, previous).alias(f"{measure}_change"),
    )


def find_late_arrivals(facts: DataFrame) -> DataFrame:
    """For each run, the rows dated before the latest day that their field had already loaded."""
    load = ["domain", "field", "ingested_at"]
    loads = (
        facts.filter("field IS NOT NULL")
        .groupBy(*load)
        .agg(F.max("prod_date").alias("newest"))
    )
    marks = _with_preceding_max(
        loads, ["domain", "field"], ["ingested_at"], col("newest")
    )
    behind = datediff("before", "prod_date").cast("long")
    return (
        lookup_join(facts, marks.filter("before IS NOT NULL").drop("newest"), load)
        .groupBy("domain", "run_id")
        .agg(
            count("*").alias("row_count"),
            count_if(behind > 0).alias("late_rows"),
            F.max(when(behind > 0, behind)).alias("max_days_late"),
        )
    )


def _with_preceding_max(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Add, as ``before``, the greatest value among the earlier rows of the same key.

    ``order`` is unique within a key and starts with a timestamp. No task sees the whole history
    of a key: it is cut into days, and only one value for each day is carried from day to day.
    """
    day = expr(f"unix_seconds({order[0]}) div 86400").alias("day")
    # Grouping, joining and windowing on one struct lets all three share a partitioning.
    dated = rows.withColumn("_stretch", struct(struct(*keys).alias("key"), day))

    def earlier(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    earlier_days = earlier(Window.partitionBy("_stretch.key").orderBy("_stretch.day"))
    carried = (
        dated.groupBy("_stretch")
        .agg(F.max(value).alias("_greatest"))
        .select("_stretch", F.max("_greatest").over(earlier_days).alias("_carried"))
    )
    earlier_that_day = F.max(value).over(
        earlier(Window.partitionBy("_stretch").orderBy(*order))
    )
    return dated.join(carried, "_stretch").select(
        *rows.columns, greatest(earlier_that_day, col("_carried")).alias("before")
    )
