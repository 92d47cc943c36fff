"""End-to-end CLI tests, from Spanish-language source files to validated marts."""

from datetime import UTC, date, datetime

import pytest

from barrelhouse import GAS, OIL
from barrelhouse.cli import main
from barrelhouse.plans.incremental import read_refreshed_mart
from tests.support import make_csv_text, collect_tuples

LABEL_HEADER = "Fecha,Cuenca,Ubicacion,Campo,Operador"


@pytest.fixture
def command(lake):
    return lambda *args: main([*map(str, args), "--lake", lake.root])


def test_builds_and_validates_marts_from_csv_files(command, lake, tmp_path, capsys):
    files = {
        "in/oil/a.csv": f"{LABEL_HEADER},Petroleo_Mbd\n01/02/1960,B,onshore,Águila,OP,1.5\n",
        "in/gas/a.csv": f"{LABEL_HEADER},Gas natural sin nitrogeno MMpcd\n01/02/1960,B,onshore,X,OP,2\n",
        "catalog.csv": "cuenca,ubicacion,campo\nB,onshore,AGUILA\n",
        "repeats.csv": "campo\nAGUILA\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())

    landing_args = ["--landing", tmp_path / "in", "--path-pattern", "%/{domain}/%"]
    assert command("run", *landing_args) == 0
    assert collect_tuples(lake.mart("daily").read()) == [(date(1960, 2, 1), 1.5, 2, 0)]

    command("catalog", tmp_path / "catalog.csv")
    command("rebuild", "--curated")
    assert collect_tuples(lake.mart("daily", curated=True).read()) == [
        (date(1960, 2, 1), 1.5, 0, 0)
    ]
    assert command("check") == 0
    command("catalog", tmp_path / "catalog.csv", tmp_path / "repeats.csv")
    assert command("check") == 1
    assert "false" in capsys.readouterr().out

    command("reconcile", *landing_args)
    output = capsys.readouterr().out
    assert (output.count("true"), output.count("false"), output.count("|1960|")) == (
        5,
        0,
        0,
    )


def test_reports_run_against_live_lake(command, lake, inbox):
    inbox.put("a.csv", make_csv_text(OIL, 1))
    command("run", "--landing", inbox.root, "--feed", "oil", "--incremental")
    assert collect_tuples(lake.mart("annual").read().select("oil_sum")) == [(1,)]
    inbox.put("a.csv", make_csv_text(OIL, 2))
    command("inventory", "--landing", inbox.root)
    command("report", "bookkeeping.inventory_drift")
    report_df = lake.table("gold", "reports/inventory_drift").read()
    assert collect_tuples(report_df.select("drift")) == [("content_changed",)]

    with pytest.raises(LookupError, match="only an extract has gas_raw"):
        command("report", "silver.drop_blank_rows")
    with pytest.raises(SystemExit):
        command("report", "silver.no_such_query")


def test_replay_reloads_files_and_cleanup_removes_duplicates(
    command, lake, inbox, capsys
):
    inbox.put("a.csv", make_csv_text(OIL, 1))
    landing_args = ["--landing", inbox.root, "--feed", "oil"]
    command(
        "load", *landing_args, "--run-id", "first", "--run-time", "2025-01-10T12:00"
    )
    command("rebuild")
    command("replay", "2020-01-01", "2020-12-31", *landing_args)
    command("due", *landing_args)
    command("status")
    output = capsys.readouterr().out
    assert "retry" in output and "failed" in output

    command("load", *landing_args, "--run-id", "again", "--no-checksums")
    command("refresh", "2025-01-11")
    mart_df = read_refreshed_mart(lake, datetime(2025, 1, 11, tzinfo=UTC))
    assert collect_tuples(mart_df.select("oil_sum", "refreshed")) == [(2, True)]
    assert command("check", "--freshness") == 1
    command("sql", "SELECT concat('sum ', int(oil_sum)) FROM gold_monthly")
    assert "sum 2" in capsys.readouterr().out
    for subcommand in ("recover", "purge", "compact"):
        command(subcommand)
    assert collect_tuples(lake.bronze(OIL).read().select("oil", "run_id")) == [
        (1, "again")
    ]


def test_stream_appends_to_attached_extract(command, lake, inbox, odd_extract):
    command("attach", odd_extract)
    initial_count = lake.bronze(GAS).read().count()
    inbox.put("a.csv", make_csv_text(GAS, 1, 2), GAS)
    command("stream", "--landing", inbox.root)
    assert lake.bronze(GAS).read().count() == initial_count + 2
