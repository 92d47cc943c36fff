"""Lake lifecycle scenarios: repeat deliveries, mid-batch failure and bronze changes after a build.

Each query runs a scenario on a new lake using the library's standard jobs and returns the
final stored state. The scenarios serve as trial runs on an extract of real data.
"""

from contextlib import suppress
from datetime import UTC, datetime
from functools import partial, reduce
from uuid import uuid4

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from barrelhouse.feeds import FEEDS, GAS, Feed
from barrelhouse.functions.decimals import exact_add
from barrelhouse.operators.joins import lookup_join, union_all
from barrelhouse.operators.marts import SUMMARIES, explode_mart_periods, union_marts
from barrelhouse.plans.catch_up import rebuild_changed
from barrelhouse.plans.layers import build_marts, build_silver, folder_to_marts
from barrelhouse.plans.maintenance import purge_superseded
from barrelhouse.plans.quality import check_stored
from barrelhouse.queries.workspace import RUN, RUN_NEXT_DAY, create_empty_lake
from barrelhouse.runs import Run
from barrelhouse.schemas import MEASURE_TYPE
from barrelhouse.session import run_concurrently, materialize, new_scratch_path
from barrelhouse.sources.arrivals import build_file_stream_reader
from barrelhouse.sources.extract import Extract
from barrelhouse.sources.lake import Lake
from barrelhouse.sources.uploads import deliver_as_named
from barrelhouse.streaming.ingest import stream_deliveries

# The initial build includes only bronze rows ingested before this cutoff.
FIRST_BUILD_AT = datetime(2025, 1, 9, tzinfo=UTC)

# Each delivery contains the remaining files modified before its cutoff; None means no cutoff.
DELIVERIES = {
    "b1": datetime(2025, 1, 6, tzinfo=UTC),
    "b2": datetime(2025, 1, 9, tzinfo=UTC),
    "b3": datetime(2025, 1, 9, 12, tzinfo=UTC),
    "b4": None,
}

# Feed and mart columns that contribute to a table's oil and gas totals.
_SUM_COLUMNS = {
    "oil_sum": ("oil", "oil_sum"),
    "gas_sum": ("gas", "nitrogen", "gas_sum"),
}


def landing_folder_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on a landing folder, rerun after new uploads, and return all marts."""
    extract = Extract(spark, data_dir)
    lake = create_empty_lake(spark)
    landing_dir = new_scratch_path(spark, "landing")
    for uploads, run in [
        (extract.uploads(), RUN),
        (extract.later_uploads(), RUN_NEXT_DAY),
    ]:
        deliver_as_named(uploads, landing_dir)
        folder_to_marts(lake, landing_dir, run)
    return _read_marts(lake)


def incremental_layers_rebuild(
    spark: SparkSession, data_dir: str, purged_year: int = 2020
) -> DataFrame:
    """Rebuild incrementally after bronze appends and a purge of one year's superseded rows.

    Returns all marts. ``last_change`` is 2 for a period with purged rows, otherwise 1 if rows
    were appended after the initial build, otherwise 0.
    """
    extract = Extract(spark, data_dir)
    lake = create_empty_lake(spark)
    for predicate in (~_is_late(), _is_late()):
        _append_bronze(lake, extract, predicate)
        rebuild_changed(lake)
    run_concurrently(
        spark, [partial(purge_superseded, lake, feed, purged_year) for feed in FEEDS]
    )
    rebuild_changed(lake)

    source_rows = extract.facts().select(
        "prod_date", _is_late().alias("gained"), lit(1).alias("rows")
    )
    row_deltas = union_all(
        [source_rows, lake.facts().select("prod_date", lit(-1).alias("rows"))]
    )
    change_code = (
        when(F.sum("rows") > 0, 2).when(bool_or("gained"), 1).otherwise(0).cast("long")
    )
    periods = explode_mart_periods(
        row_deltas.groupBy("prod_date").agg(change_code.alias("change"))
    )
    changes = periods.groupBy("mart", "period_start").agg(
        F.max("change").alias("last_change")
    )
    return lookup_join(
        _read_marts(lake), materialize(changes), ["mart", "period_start"]
    )


def named_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all tables as SQL views, rebuild with late rows, and return each view's totals."""
    extract = Extract(spark, data_dir)
    lake = _build_lake_without_late_rows(extract)
    views = lake.publish_views(prefix=f"lake_{uuid4().hex[:8]}_")
    _append_bronze(lake, extract, _is_late())
    build_silver(lake)
    build_marts(lake)
    return union_all(
        _aggregate_view(spark, view, *table) for table, view in views.items()
    )


def stored_layers_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to bronze after a build and run all data quality checks, which flag the stale marts."""
    extract = Extract(spark, data_dir)
    lake = _build_lake_without_late_rows(extract)
    _append_bronze(lake, extract, _is_late())
    return check_stored(Lake(spark, lake.root)).report


def stream_resume_mid_batch(
    spark: SparkSession, data_dir: str, stop_in: str = "b3"
) -> DataFrame:
    """Stream the gas files in four deliveries, failing one between its bronze and run log writes.

    Returns the run log after recovery, joined with each run's bronze row count and gas total.
    """
    lake = create_empty_lake(spark)
    landing = Extract(spark, data_dir).landing()
    notifications_dir = new_scratch_path(spark, "notices")
    interrupted_runs = []
    run_id_cases = (
        when(_modified_before(cutoff), run_id) for run_id, cutoff in DELIVERIES.items()
    )
    notifications = landing.inventory([GAS]).withColumns(
        {"run_id": coalesce(*run_id_cases), "run_at": lit(RUN.at)}
    )

    def fail_once(run: Run) -> None:
        if run.id == stop_in and not interrupted_runs:
            interrupted_runs.append(run)
            raise InterruptedError(f"Stopped on purpose in {run.id}")

    def run_stream() -> None:
        stream = build_file_stream_reader(spark, notifications.schema).parquet(
            notifications_dir
        )
        checkpoint = lake.checkpoint("gas_deliveries")
        query = stream_deliveries(
            lake, GAS, stream, landing, checkpoint, after_store=fail_once
        )
        query.awaitTermination()

    for run_id in DELIVERIES:
        delivery = notifications.filter(col("run_id") == run_id).hint("rebalance")
        delivery.write.mode("append").parquet(notifications_dir)
        if run_id == stop_in:
            # Suppress the injected failure; any other failure will recur on restart.
            with suppress(StreamingQueryException):
                run_stream()
        run_stream()

    bronze_by_run = lake.bronze(GAS).read().groupBy("run_id")
    run_totals = bronze_by_run.agg(
        count("*").alias("stored_rows"), F.sum("gas").alias("gas_sum")
    )
    return (
        lake.run_log()
        .read()
        .join(run_totals, "run_id", "left")
        .fillna({"stored_rows": 0})
    )


def _is_late() -> Column:
    return col("ingested_at") >= lit(FIRST_BUILD_AT)


def _modified_before(cutoff: datetime | None) -> Column:
    return col("file_modified_at") < lit(cutoff) if cutoff else lit(True)


def _append_bronze(lake: Lake, extract: Extract, predicate: Column) -> None:
    def append_feed(feed: Feed) -> None:
        lake.bronze(feed).append(extract.bronze(feed).filter(predicate))

    run_concurrently(lake.spark, [partial(append_feed, feed) for feed in FEEDS])


def _build_lake_without_late_rows(extract: Extract) -> Lake:
    lake = create_empty_lake(extract.spark)
    lake.catalog().replace(extract.catalog())
    _append_bronze(lake, extract, ~_is_late())
    build_silver(lake)
    build_marts(lake)
    return lake


def _read_marts(lake: Lake) -> DataFrame:
    return union_marts({period: lake.mart(period).read() for period in SUMMARIES})


def _aggregate_view(
    spark: SparkSession, view: str, layer: str, table_name: str
) -> DataFrame:
    view_cols = spark.table(view).columns
    cols_by_total = {
        total: [name for name in cols if name in view_cols]
        for total, cols in _SUM_COLUMNS.items()
    }
    sum_exprs = [
        f"coalesce(sum({name}), 0) AS {name}"
        for cols in cols_by_total.values()
        for name in cols
    ]
    aggregated = spark.sql(
        f"SELECT {', '.join(['count(*) AS row_count', *sum_exprs])} FROM {view}"
    )
    total_cols = (
        (reduce(exact_add, map(col, cols)) if cols else lit(None))
        .cast(MEASURE_TYPE)
        .alias(total)
        for total, cols in cols_by_total.items()
    )
    label_cols = lit(layer).alias("layer"), lit(table_name).alias("table_name")
    return aggregated.select(*label_cols, "row_count", *total_cols)
