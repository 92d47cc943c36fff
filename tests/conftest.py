"""Shared test fixtures."""

import os
from pathlib import Path

import pytest

from barrelhouse.session import build_session
from barrelhouse.sources.lake import Lake
from tests.odd_extract import write_edge_case_extract
from tests.support import LandingFolder


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            # The optimizing JIT compiler costs more than it saves on thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample extracts sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_extract(tmp_path_factory) -> str:
    return write_edge_case_extract(tmp_path_factory.mktemp("odd"), seed=7)


@pytest.fixture(params=["sample", "odd"])
def extract(request) -> str:
    """Parametrize a test over the smallest sample extract and the edge-case extract."""
    if request.param == "odd":
        return request.getfixturevalue("odd_extract")
    return str(request.getfixturevalue("data_root") / "sf0.001")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def inbox(spark, tmp_path) -> LandingFolder:
    return LandingFolder(spark, tmp_path / "landing")
