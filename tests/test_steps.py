"""Cleanup of intermediate tables."""

import pytest

from barrelhouse import session
from barrelhouse.sources.filesystem import Location
from barrelhouse.steps import Steps


@pytest.fixture
def shared(spark, tmp_path, monkeypatch) -> Location:
    """Return an isolated shared folder that no other job writes to."""
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    return Location(spark, str(tmp_path))


def test_cleanup_keeps_only_result_even_when_job_fails(spark, shared):
    initial_entries = set(shared.matches("*"))
    with pytest.raises(ZeroDivisionError), Steps(spark) as steps:
        result_df = steps.result(steps.store(spark.range(10)).filter("id > 6"))
        raise ZeroDivisionError
    assert result_df.count() == 3
    assert [
        name.split("-")[0] for name in set(shared.matches("*")) ^ initial_entries
    ] == ["result"]


def test_advance_keeps_only_latest_table(spark, shared):
    with Steps(spark) as steps:
        numbers_df = steps.store(spark.range(10))
        for _ in range(3):
            numbers_df = steps.advance(
                numbers_df, lambda df: df.selectExpr("2 * id AS id")
            )
        assert len(shared.matches("steps-*/*")) == 1
        assert numbers_df.groupBy().max().first()[0] == 72
