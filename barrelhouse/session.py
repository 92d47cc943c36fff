"""Spark session setup, shared scratch storage and concurrent job submission."""

import os
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has min/max statistics, which enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A load generates more classes than the default cache size of 100, and later loads reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

SINGLE_MACHINE_SETTINGS = {
    # Small writes still span many partition directories, so avoid coalescing them into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # On a local disk, listing from the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
}

# Lower Spark's 64 MB default, because each task holds several copies of a batch off-heap.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_SIZE = "5m"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings, leaving sizing to ``spark-submit``."""
    builder = SparkSession.builder.appName("barrelhouse")
    if master:
        builder = builder.master(master)
    config = {**SESSION_SETTINGS, **(settings or {})}
    spark = builder.config(map=config).getOrCreate()
    if _is_local(spark):
        for name, value in SINGLE_MACHINE_SETTINGS.items():
            spark.conf.set(name, config.get(name, value))
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that all executors can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barrelhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared storage, so they are computed once and survive executor loss.

    This also gives Spark accurate size statistics. It can then plan a broadcast join for a small
    result up front, instead of shuffling the other side before discovering the size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def repartition_across_cores(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Repartition across all cores ahead of an expensive per-row operation.

    Adaptive query execution (AQE) sizes tasks by input bytes, so it would coalesce a short list of
    large files into one task. An explicit partition count prevents this.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *columns)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores."""
    default_parallelism = spark.sparkContext.defaultParallelism
    if _is_local(spark):
        return default_parallelism
    # An autoscaling cluster may currently have only a few cores.
    return max(default_parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def prepare_python_tasks(spark: SparkSession) -> None:
    """Limit the Arrow batch size and make this package importable by Python workers.

    An explicitly configured batch size is preserved. ``PYTHONPATH`` is only updated in local mode:
    on a cluster, the package is either installed or shipped with ``--py-files``.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_SIZE)
    environment = spark.sparkContext.environment
    import_root = str(Path(__file__).parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _is_local(spark) and import_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, import_root])


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], object]]
) -> None:
    """Run independent steps concurrently, waiting for all to finish before raising any failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    failures = [future.exception() for future in futures if future.exception()]
    if failures:
        for failure in failures[1:]:
            failures[0].add_note(f"A step beside this one failed too: {failure!r}")
        raise failures[0]


@contextmanager
def configured(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting.

    Only the context that changed the value restores it, so overlapping contexts don't leak it.
    """
    previous_value = spark.conf.get(setting)
    try:
        if previous_value != value:
            spark.conf.set(setting, value)
        yield
    finally:
        if previous_value != value:
            spark.conf.set(setting, previous_value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"
