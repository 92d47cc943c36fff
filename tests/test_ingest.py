"""Ingestion from a real landing folder across multiple runs, including interrupted runs."""

from datetime import date

import pytest

from barrelhouse import FEEDS, GAS, OIL
from barrelhouse.plans.ingest import FeedLoad, LoadOptions, ingest
from barrelhouse.plans.intake import BadRows
from barrelhouse.plans.layers import landing_to_marts
from barrelhouse.plans.maintenance import (
    commit_expired_claims,
    purge_superseded,
    replay_dates,
)
from barrelhouse.session import run_concurrently
from tests.support import row_multiset, make_csv_text, run_at, collect_tuples

REPLACE_OPTIONS = LoadOptions(replace_reloads=True)


def read_run_counts(lake, domain="oil"):
    """Return the claimed, processed and rejected file counts and the loaded row count by run ID."""
    rows = collect_tuples(lake.run_log().read().filter(f"domain = '{domain}'"))
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[2:6] for row in rows}


def read_bronze_amounts(lake, feed=OIL):
    return sorted(
        collect_tuples(lake.bronze(feed).read().select(feed.main_measure, "run_id"))
    )


def test_incremental_ingest_over_five_runs(lake, inbox):
    inbox.put("a b.csv", make_csv_text(OIL, 1, 2, 3, "N/D"))
    inbox.put("notes.txt", make_csv_text(OIL, 9))
    ingest(lake, inbox, run_at("first"), [OIL])
    ingest(lake, inbox, run_at("idle", 1), [OIL])
    inbox.put("sub/c.csv", make_csv_text(OIL, 4, 5))
    inbox.put("bad.csv", make_csv_text(OIL, 1, day="31/02/2020"))
    inbox.put("empty.csv", "")
    ingest(lake, inbox, run_at("more", 2), [OIL])
    ingest(lake, inbox, run_at("retry", 3), [OIL])
    inbox.put("a b.csv", make_csv_text(OIL, 1, 2, 6), age_days=0)
    ingest(lake, inbox, run_at("changed", 4), [OIL])

    assert read_run_counts(lake) == {
        "first": (1, 1, 0, 3),
        "idle": (0, 0, 0, 0),
        "more": (3, 1, 2, 2),
        "retry": (2, 0, 2, 0),
        "changed": (3, 1, 2, 3),
    }
    assert [amount for amount, _ in read_bronze_amounts(lake)] == [
        1,
        1,
        2,
        2,
        3,
        4,
        5,
        6,
    ]
    for _ in range(2):
        purge_superseded(lake, OIL)
        assert [amount for amount, _ in read_bronze_amounts(lake)] == [1, 2, 4, 5, 6]


@pytest.mark.parametrize("steps_taken", [1, 2, 3, 4])
def test_interrupted_run_resumes_with_same_run_id(lake, inbox, steps_taken):
    inbox.put("a.csv", make_csv_text(OIL, 1, 2))
    load = FeedLoad(lake, inbox, OIL, run_at("r"))
    for step in (load.claim, load.store, load.commit, load.log)[:steps_taken]:
        step()
    inbox.put("too late for this run.csv", make_csv_text(OIL, 3))
    ingest(lake, inbox, run_at("r", 5), [OIL])
    assert read_bronze_amounts(lake) == [(1, "r"), (2, "r")]
    assert read_run_counts(lake) == {"r": (1, 1, 0, 2)}


@pytest.mark.parametrize("steps_taken", [1, 2, 3])
def test_replace_reloads_keeps_one_copy_per_file_when_interrupted(
    lake, inbox, steps_taken
):
    inbox.put("a.csv", make_csv_text(OIL, 1))
    inbox.put("emptied.csv", make_csv_text(OIL, 5))
    ingest(lake, inbox, run_at("first"), [OIL], REPLACE_OPTIONS)
    inbox.put("a.csv", make_csv_text(OIL, 2), age_days=0)
    inbox.put("emptied.csv", "", age_days=0)

    interrupted_load = FeedLoad(lake, inbox, OIL, run_at("stopped", 1), REPLACE_OPTIONS)
    for step in (
        interrupted_load.claim,
        interrupted_load.store,
        interrupted_load.commit,
    )[:steps_taken]:
        step()
        assert read_bronze_amounts(lake) in (
            [(1, "first"), (5, "first")],
            [(2, "stopped")],
        )
    ingest(lake, inbox, run_at("later", 62), [OIL], REPLACE_OPTIONS)
    assert read_bronze_amounts(lake) == [
        (2, "stopped" if steps_taken == 3 else "later")
    ]


def test_run_that_lost_its_lease_commits_nothing(lake, inbox):
    inbox.put("a.csv", make_csv_text(OIL, 1))
    slow_load = FeedLoad(lake, inbox, OIL, run_at("slow"))
    slow_load.claim()
    ingest(lake, inbox, run_at("patient", 60.9), [OIL])
    ingest(lake, inbox, run_at("successor", 61), [OIL])
    slow_load.execute()
    assert read_bronze_amounts(lake) == [(1, "successor")]
    assert read_run_counts(lake) == {
        "patient": (0,) * 4,
        "successor": (1, 1, 0, 1),
        "slow": (0,) * 4,
    }


def test_concurrent_runs_load_each_file_once(spark, lake, inbox):
    for amount in (1, 2):
        inbox.put(f"{amount}.csv", make_csv_text(OIL, amount))
    run_concurrently(
        spark, [FeedLoad(lake, inbox, OIL, run_at(run_id)).execute for run_id in "abc"]
    )
    assert [amount for amount, _ in read_bronze_amounts(lake)] == [1, 2]
    assert sorted(read_run_counts(lake).values()) == [
        (0, 0, 0, 0),
        (0, 0, 0, 0),
        (2, 2, 0, 2),
    ]


def test_committing_expired_claims_avoids_reloading_stored_rows(lake, inbox):
    inbox.put("a.csv", make_csv_text(OIL, 1, 2))
    interrupted_load = FeedLoad(lake, inbox, OIL, run_at("stopped"))
    interrupted_load.claim()
    interrupted_load.store()
    later_run = run_at("later", 61)
    commit_expired_claims(lake, later_run.at)
    ingest(lake, inbox, later_run, [OIL])
    assert read_bronze_amounts(lake) == [(1, "stopped"), (2, "stopped")]


def test_replayed_files_are_reloaded(lake, inbox):
    inbox.put("2019.csv", make_csv_text(OIL, 1, day="31/12/2019"))
    inbox.put("2020.csv", make_csv_text(OIL, 2, day="01/01/2020"))
    ingest(lake, inbox, run_at("first"), [OIL])
    replay_dates(lake, inbox.inventory(FEEDS), date(2020, 1, 1), date(2020, 12, 31))
    ingest(lake, inbox, run_at("again", 1), [OIL], REPLACE_OPTIONS)
    assert read_bronze_amounts(lake) == [(1, "first"), (2, "again")]


def test_full_refresh_drops_deleted_files_for_its_feed_only(lake, inbox):
    inbox.put("oil.csv", make_csv_text(OIL, 1))
    inbox.put("kept.csv", make_csv_text(GAS, 2), GAS)
    file_to_delete = inbox.put("vanished.csv", make_csv_text(GAS, 3), GAS)
    ingest(lake, inbox, run_at("first"))
    file_to_delete.unlink()
    ingest(lake, inbox, run_at("full", 1), [GAS], LoadOptions(full_refresh=True))

    assert (read_bronze_amounts(lake, OIL), read_bronze_amounts(lake, GAS)) == (
        [(1, "first")],
        [(2, "full")],
    )
    assert sorted(
        collect_tuples(lake.manifest().read().select("domain", "run_id", "status"))
    ) == [
        ("gas", "full", "processed"),
        ("oil", "first", "processed"),
    ]


def test_file_deleted_after_claim_does_not_block_other_files(lake, inbox):
    inbox.put("kept.csv", make_csv_text(OIL, 1))
    file_to_delete = inbox.put("vanished.csv", make_csv_text(OIL, 2))
    load = FeedLoad(lake, inbox, OIL, run_at("r"))
    load.claim()
    file_to_delete.unlink()
    load.execute()
    assert read_run_counts(lake) == {"r": (2, 1, 1, 1)}


def test_loads_matching_files_with_hidden_or_special_names(lake, inbox):
    names = (
        "good.csv",
        "_c.csv",
        ".hidden.csv",
        "_late/b.csv",
        "2025-01-10T12:00.csv",
        "é.csv",
    )
    for name in names:
        inbox.put(name, make_csv_text(OIL, 1))
    ingest(lake, inbox, run_at("first"), [OIL])
    ingest(lake, inbox, run_at("idle", 1), [OIL])
    assert read_run_counts(lake) == {"first": (6, 6, 0, 6), "idle": (0, 0, 0, 0)}


def test_every_input_row_is_loaded_or_quarantined(lake, inbox):
    inbox.put("a.csv", make_csv_text(OIL, 1, " N/D", -2) + "someday,,,,,3\n")
    ingest(lake, inbox, run_at("r"), [OIL], LoadOptions(bad_rows=BadRows.QUARANTINE))
    assert read_bronze_amounts(lake) == [(-2, "r"), (1, "r")]
    assert set(
        collect_tuples(
            lake.quarantine(OIL).read().select("prod_date", "oil", "reject_reason")
        )
    ) == {
        ("01/02/2020", " N/D", "bad_measure"),
        ("someday", "3", "bad_date"),
    }


def test_strict_load_reports_invalid_value_and_fully_loads_other_files(lake, inbox):
    inbox.put("good.csv", make_csv_text(GAS, 1) + ",B1,onshore,F9,OP1,,\n", GAS)
    inbox.put("bad.csv", make_csv_text(GAS, 2, "3,1;5"), GAS)
    ingest(lake, inbox, run_at("r"), [GAS], LoadOptions(bad_rows=BadRows.REFUSE_FILE))
    stored_rows = set(
        collect_tuples(lake.bronze(GAS).read().select("prod_date", "gas"))
    )
    assert stored_rows == {(date(2020, 2, 1), 1), (None, None)}
    errors_df = (
        lake.screening(GAS).read().filter("NOT accepted").select("error_message")
    )
    assert collect_tuples(errors_df) == [("Unreadable nitrogen: '1;5'",)]
    assert read_run_counts(lake, "gas") == {"r": (2, 1, 1, 2)}


def test_new_measure_evolves_oil_schema_but_not_gas_schema(lake, inbox):
    ingest(lake, inbox, run_at("creates the tables", -1))
    feeds = [feed.with_measures("water") for feed in FEEDS]
    for feed in feeds:
        inbox.put("a.csv", f"prod_date,{feed.main_measure},water\n1/1/2020,1,7\n", feed)
    ingest(lake, inbox, run_at("r"), feeds)
    assert collect_tuples(lake.bronze(OIL).read().select("water")) == [(7,)]
    assert "water" not in lake.bronze(GAS).read().columns


def test_failed_feed_blocks_only_its_downstream_tables(lake, inbox, monkeypatch):
    inbox.put("oil.csv", make_csv_text(OIL, 1))
    inbox.put("gas.csv", make_csv_text(GAS, 2), GAS)
    original_read = inbox.read

    def read_oil_only(feed, files):
        if feed == GAS:
            raise OSError("gas is unreachable")
        return original_read(feed, files)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="unreachable"):
        patch.setattr(inbox, "read", read_oil_only)
        landing_to_marts(lake, inbox, run_at("r"))
    assert lake.silver(OIL).exists()
    assert not any(
        table.exists()
        for table in (lake.silver(GAS), lake.unified(), lake.mart("daily"))
    )

    for run in (run_at("r"), run_at("idle", 1)):
        landing_to_marts(lake, inbox, run)
        assert row_multiset(lake.mart("daily").read()) == {
            (date(2020, 2, 1), 1, 2, 0): 1
        }
