"""Tests for listing and reading files on disk. The malformed content is synthetic."""

import hashlib
from datetime import timedelta

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem

from barrelhouse import FEEDS, OIL
from barrelhouse.sources.lines import CHUNK_BYTES
from barrelhouse.sources.listing import ENTRIES_PER_BATCH, list_files, walk_folders
from tests.support import NOON, row_multiset, make_csv_text, make_df, collect_tuples

BOM = "\N{BYTE ORDER MARK}"

# Maps each file name to its content and the expected records for columns a and b.
FILES = {
    "plain": ("a,b\n1,2\n", [("1", "2")]),
    "swapped": ("B , A\n1,2", [("2", "1")]),
    "marked": (f'{BOM}\r\n \r\n"a",b\r\n"x,""y""", z \r\n\r\n', [('x,"y"', " z ")]),
    "ragged": ('a,b\n1\n1,2,3\n"",\n', [("1", None), ("1", "2"), (None, None)]),
    "repeats": (
        "a,c,a\n1,2,3\na,c,a\n1,2,3\n",
        [("1", None), ("a", None), ("1", None)],
    ),
    "return": ("a,b\r\nx\ry,#\\\r\n", [("x\ry", "#\\")]),
    "non-characters": ("a,b\n\ufffeF\uffffX,2\n", [("\ufffeF\uffffX", "2")]),
    "controls": ("a,b\n\x0c\n\x1a", [("\x0c", None), ("\x1a", None)]),
    "late header": (" \r\n" * (CHUNK_BYTES // 2) + " b,a\n1,2\n", [("2", "1")]),
    "_hidden at 12:00": ("a\n1\r", [("1\r", None)]),
    "header only": ("a,b\n", []),
    "empty": ("", []),
}


def expected_records(prefix):
    records = [
        (f"{prefix}{name}.csv", *row)
        for name, (_, rows) in FILES.items()
        for row in rows
    ]
    return sorted(records, key=str)


def test_inventory_lists_empty_and_nested_files_with_checksums(inbox):
    contents = {
        "a b+c%20[1].csv": "é",
        "empty.csv": "",
        "1/2/3/4/5/6/deep.csv": "x" * 3_000_000,
    }
    paths = {name: inbox.put(name, text) for name, text in contents.items()}
    inbox.put("notes.txt", "x")
    inbox.put("../archive/old.csv", "x")
    assert set(collect_tuples(inbox.inventory(FEEDS))) == {
        (
            f"file:{paths[name]}",
            "oil",
            NOON - timedelta(days=1),
            len(text.encode()),
            hashlib.md5(text.encode()).hexdigest(),
        )
        for name, text in contents.items()
    }


@pytest.mark.parametrize("entries_per_task", [0, 6, 1000])
def test_listing_is_complete_for_any_task_size(spark, inbox, entries_per_task):
    names = ["y.csv", "z.csv", "x/y.csv", "x/z.csv"]
    paths = [inbox.put(f"{folder}/{name}", "x") for folder in "123" for name in names]
    listing_df = list_files(spark, inbox.root, entries_per_task).select("path")
    assert row_multiset(listing_df) == {(f"file:{path}",): 1 for path in paths}


def test_deep_subtree_is_listed_by_multiple_tasks(spark, inbox):
    paths = [inbox.put(f"only/one/branch/{i}/a.csv", "x") for i in range(60)]
    listing = collect_tuples(
        list_files(spark, inbox.root, 4).selectExpr("path", "spark_partition_id()")
    )
    assert sorted(path for path, _ in listing) == sorted(
        f"file:{path}" for path in paths
    )
    assert len({partition_id for _, partition_id in listing}) > 1


def test_flat_folder_is_listed_in_bounded_batches(tmp_path):
    for i in range(ENTRIES_PER_BATCH + 5):
        (tmp_path / f"{i}.csv").touch()
    root_entry = {
        "path": [str(tmp_path)],
        "is_folder": [True],
        "modified_ns": [0],
        "size_bytes": [0],
    }
    batches = walk_folders(
        LocalFileSystem(), [pa.record_batch(root_entry)], allowance=1
    )
    assert list(map(len, batches)) == [ENTRIES_PER_BATCH, 5]


def test_only_changed_files_are_rehashed(spark, inbox):
    inbox.put("same.csv", "x")
    inbox.put("changed.csv", "x")
    inventory_df = inbox.inventory([OIL]).replace(
        hashlib.md5(b"x").hexdigest(), "remembered"
    )
    snapshot_df = spark.createDataFrame(inventory_df.toArrow())
    inbox.put("changed.csv", "y", age_days=0.5)
    hashes = set(collect_tuples(inbox.inventory([OIL], snapshot_df).select("md5_hash")))
    assert hashes == {("remembered",), (hashlib.md5(b"y").hexdigest(),)}


def test_only_requested_files_are_opened(spark, inbox):
    requested_path = inbox.put("wanted {a,b}*.csv", make_csv_text(OIL, 1, 2))
    # A self-referencing symlink, so any attempt to open or list it fails.
    requested_path.with_name("other.csv").symlink_to("other.csv")
    df = inbox.read(
        OIL, make_df(spark, [(f"file:{requested_path}",)], "source_file string")
    )
    assert row_multiset(df.select("oil")) == {("1",): 1, ("2",): 1}
