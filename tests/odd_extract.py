"""Generate a small extract consisting mostly of edge-case rows.

All data is synthetic, and much of it is deliberately malformed. Values are sampled from short
lists so that duplicate keys, tied timestamps and overlapping files are common.
"""

import random
import unicodedata
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from barrelhouse import FEEDS, Feed, schemas
from tests.support import NOON, write_parquet

BASINS = ["North", "North", "North", "South", "north ", "", None]
LOCATIONS = ["onshore", "onshore", "onshore", "offshore", "Onshore", None]
FIELDS = ["ÁGUILA"] * 5 + ["BETA"] * 4
FIELDS += ["AGUILA", " águila\t", "AGUIL", "AGUI", "BETA-2", "BETA-3"]
FIELDS += [
    unicodedata.normalize("NFD", "ÁGUILA"),
    "B𝔼TA",
    "BＥTA",
    "A",
    "B",
    "",
    " ",
    None,
]
OPERATORS = ["ACME"] * 5
OPERATORS += ['ÑU "SUR", S.A.', 'nu  "sur", s.a.', "Straße", "LONG " * 120, "", None]

DAYS = [
    date(1, 1, 1),
    date(1582, 10, 10),
    date(1969, 12, 31),
    date(1974, 12, 31),
    date(1975, 1, 1),
]
DAYS += [date(2019, 6, 30), date(2019, 7, 1), date(2020, 6, 30), date(2020, 7, 1)]
DAYS += [date(9999, 12, 31)]
DAYS += [date(2020, 2, day) for day in (1, 2, 29)] * 6 + [
    date(2021, 3, day) for day in (1, 9, 31)
]

AMOUNTS = [
    "0",
    "0",
    "0.000000001",
    "-0.000000001",
    "1",
    "1",
    "2.5",
    "3.333333333",
    "-999",
    "100",
]
AMOUNTS += ["100.000000001", "2500", "123456789012.123456789"]

BAD_DATES = ["31/02/2020", "01/02/60", "2020", "2020-03-01 rev", "01/01/0000"]
BAD_DATES += ["٠١/٠٢/٢٠٢٠", "", " "]
EDGE_CASE_NUMBERS = [".5", "5.", "+3e-05", "1E+2", " 7\t"]
EDGE_CASE_NUMBERS += ["0.0000000005", "-0.0000000005", "0.0000000004"]
BAD_NUMBERS = [
    "1,5",
    "N/D",
    "NaN",
    "1e29",
    "1_000",
    "1d",
    "0x10",
    ".",
    "e5",
    "１",
    "",
    " ",
]

TIMES = [
    datetime(2024, 6, 30, 23, 59, 59, 999999, UTC),
    datetime(2024, 7, 1, tzinfo=UTC),
]
TIMES += [datetime(2024, 7, 1, 9, tzinfo=UTC), datetime(2025, 1, 9, tzinfo=UTC)]
CLAIM_AGES = [timedelta(minutes=m) for m in (-5, 5, 31, 61, 600)] + [
    timedelta(seconds=3659.999)
]
STATUSES = (
    ["processing"] * 3
    + ["processed"] * 3
    + ["processed_with_errors", "failed", "rejected"]
)
RUNS = ["007", "7", "run a", "run/é"]
CHECKSUMS = ["aa", "bb", None]

FILE_NAMES = [
    "a.csv",
    "b c+d.csv",
    "é%20.csv",
    "x/y/z.csv",
    "_hidden.csv",
    "[1]{*}?.csv",
]
FILE_NAMES += ["t:1.csv", "../up.csv", "a.csv/inner.csv", "n" * 300 + ".csv", ".csv"]
FILE_NAMES += ["A.CSV", "notes.txt"]


def write_edge_case_extract(output_dir: Path, seed: int, n_rows: int = 900) -> str:
    """Write all extract tables as Parquet and return the output directory."""
    draw = random.Random(seed)
    tables = {
        "file_inventory": (
            [_random_inventory_row(draw, *file) for file in _sample_files(draw)],
            schemas.INVENTORY,
        ),
        "load_manifest": (
            [_random_manifest_row(draw, *file) for file in _sample_files(draw)],
            schemas.MANIFEST_SCHEMA,
        ),
        "run_log": (
            [_random_run_log_row(draw) for _ in range(9)],
            schemas.RUN_LOG_SCHEMA,
        ),
        "field_catalog": (
            [_random_labels(draw) for _ in range(12)],
            schemas.CATALOG_SCHEMA,
        ),
        "upload_files": (_random_upload_rows(draw), schemas.UPLOADS_SCHEMA),
    }
    for feed in FEEDS:
        raw_rows, bronze_rows = (
            [make_row(draw, feed) for _ in range(n_rows)]
            for make_row in (_raw, _random_bronze_row)
        )
        tables[f"{feed.domain}_raw"] = (raw_rows + raw_rows[:40], schemas.raw(feed))
        tables[f"{feed.domain}_bronze"] = (
            bronze_rows + bronze_rows[:40],
            schemas.bronze(feed),
        )
    later_uploads = [
        upload | {"source_file": upload["source_file"].replace("/x/", "/_late/")}
        for upload in _random_upload_rows(draw)
        if upload["domain"] != "catalog" and draw.random() < 0.8
    ]
    tables["later_uploads"] = (later_uploads, schemas.UPLOADS_SCHEMA)
    for name, (records, schema) in tables.items():
        write_parquet(output_dir / f"{name}.parquet", records, schema)
    return str(output_dir)


def _paths(domain: str) -> list[str]:
    production_paths = [
        f"lake://in/staging/{domain}/production/{name}" for name in FILE_NAMES
    ]
    return [*production_paths, f"lake://in/staging/{domain}/archive/a.csv"]


def _sample_files(draw: random.Random) -> list[tuple[str, str]]:
    files = [(path, feed.domain) for feed in FEEDS for path in _paths(feed.domain)]
    files += [
        (_paths("oil")[0], "gas"),
        (_paths("gas")[0], "OIL"),
        (_paths("water")[0], "water"),
    ]
    return [file for file in [*files, (_paths("oil")[1], "")] if draw.random() < 0.85]


def _random_inventory_row(draw: random.Random, path: str, domain: str) -> dict:
    version = {
        "file_modified_at": draw.choice(TIMES[1:3]),
        "md5_hash": draw.choice(CHECKSUMS),
    }
    return {"source_file": path, "domain": domain, **version}


def _random_manifest_row(draw: random.Random, path: str, domain: str) -> dict:
    return _random_inventory_row(draw, path, domain) | {
        "status": draw.choice([*STATUSES, "on hold"]),
        "run_id": draw.choice([*RUNS, "stored nothing"]),
        "claimed_at": NOON - draw.choice(CLAIM_AGES),
        "processed_at": draw.choice([None, *TIMES]),
        "row_count_loaded": draw.choice([None, 0, 0, 16, 17]),
        "error_message": draw.choice([None, "line one\nline two"]),
    }


def _random_run_log_row(draw: random.Random) -> dict:
    return {
        "run_id": draw.choice([*RUNS, "idle", "idle"]),
        "domain": draw.choice(["oil", "gas", "water"]),
        **dict.fromkeys(["files_claimed", "files_processed", "files_rejected"], 1),
        "rows_loaded": draw.choice([0, 0, 5]),
        "run_status": "SUCCESS",
        "event_timestamp": draw.choice(TIMES),
    }


def _random_labels(draw: random.Random) -> dict:
    choices = {
        "basin": BASINS,
        "location": LOCATIONS,
        "field": FIELDS,
        "operator": OPERATORS,
    }
    return {name: draw.choice(values) for name, values in choices.items()}


def _random_bronze_row(draw: random.Random, feed: Feed) -> dict:
    measures = [
        name
        for name in feed.measures
        if name == feed.main_measure or draw.random() < 0.5
    ]
    return {
        "prod_date": draw.choice(DAYS),
        **_random_labels(draw),
        **{name: Decimal(draw.choice(AMOUNTS)) for name in measures},
        "source_file": draw.choice(_paths(feed.domain)),
        "file_modified_at": draw.choice(TIMES),
        "run_id": draw.choice(RUNS),
        "ingested_at": draw.choice(TIMES),
    }


def _raw(draw: random.Random, feed: Feed) -> dict:
    paths = _paths(feed.domain)
    path = draw.choice(paths[1:])
    if draw.random() < 0.03:
        return {"source_file": path, "basin": draw.choice([None, "", " \t\r\n"])}
    invalid_rate = {paths[1]: 0, paths[2]: 1}.get(path, 0.15)

    def sample_value(valid_values: list, invalid_values: list) -> str | None:
        return draw.choice(
            [*invalid_values, None] if draw.random() < invalid_rate else valid_values
        )

    day = draw.choice(DAYS)
    year = f"{day.year:04}"
    date_strings = [
        day.isoformat(),
        f"{day.day}/{day.month}/{year}",
        f" {year}-{day.month}-1\r",
    ]
    measures = {
        name: sample_value(AMOUNTS + EDGE_CASE_NUMBERS, BAD_NUMBERS)
        for name in feed.measures
    }
    return {
        "source_file": path,
        "prod_date": sample_value(date_strings, BAD_DATES),
        **_random_labels(draw),
        **measures,
    }


def _random_upload_rows(draw: random.Random) -> list[dict]:
    feeds_by_domain = {feed.domain: feed for feed in FEEDS} | {"catalog": FEEDS[0]}
    return [
        _random_inventory_row(draw, path, domain)
        | {"content": _random_csv_text(draw, feed.with_measures("water"))}
        for domain, feed in feeds_by_domain.items()
        for path in _paths(domain)
    ]


def _random_csv_text(draw: random.Random, feed: Feed) -> str:
    bom = draw.choice(["", "\N{BYTE ORDER MARK}"])
    newline = draw.choice(["\n", "\r\n"])
    if draw.random() < 0.15:
        return draw.choice(["", bom, f"{bom} {newline}{newline}\t"])
    columns = [name for name in feed.columns if draw.random() < 0.9]
    columns += draw.sample(["field", "remark", "remark", ""], draw.randrange(3))
    if draw.random() < 0.4:
        draw.shuffle(columns)

    def randomize_header_name(name: str) -> str:
        return draw.choice(
            [name, name.upper(), f" {name.replace('_', ' \t').title()} "]
        )

    def format_line(cells: list) -> str:
        def maybe_quote(text: str) -> str:
            skip_quoting = "," not in text and '"' not in text and draw.random() < 0.8
            return text if skip_quoting else '"' + text.replace('"', '""') + '"'

        return ",".join(maybe_quote(text or "") for text in cells)

    header = format_line([randomize_header_name(name) for name in columns])
    lines = []
    for _ in range(draw.choice([0, 3, 25, 25])):
        row = _raw(draw, feed)
        cells = [row.get(name) for name in columns]
        malformed_lines = [
            header,
            "",
            " \t",
            ",,",
            "#,\\",
            format_line(cells[:3]),
            format_line([*cells, "surplus"]),
        ]
        lines.append(
            draw.choice(malformed_lines) if draw.random() < 0.25 else format_line(cells)
        )
    return (
        bom
        + draw.choice(["", f"{newline} {newline}"])
        + newline.join([header, *lines, ""])
    )
