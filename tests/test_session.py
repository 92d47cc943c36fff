"""Scratch space and concurrent steps."""

from datetime import datetime
from types import SimpleNamespace

import pyarrow as pa
import pytest

from barrelhouse import Run
from barrelhouse.session import (
    run_concurrently,
    materialize,
    prepare_python_tasks,
    shared_folder,
)


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"})
    assert shared_folder(session) == "hdfs:///scratch"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session(master, {}))


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(5))
    assert df.count() == 5
    assert all(
        shared_folder(spark).removeprefix("file:") in path for path in df.inputFiles()
    )


def test_all_steps_run_before_failure_is_raised(spark):
    completed = []
    with pytest.raises(ZeroDivisionError, match="KeyError"):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: {}["key"], lambda: completed.append(True)]
        )
    assert completed


def test_run_timestamp_requires_time_zone():
    with pytest.raises(ValueError, match="time zone"):
        Run("r", datetime(2025, 1, 10))


def test_python_tasks_receive_wide_rows_in_small_arrow_batches(spark):
    prepare_python_tasks(spark)
    wide_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    batch_sizes_df = wide_df.mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size long",
    )
    assert max(row.size for row in batch_sizes_df.collect()) < 6 << 20
