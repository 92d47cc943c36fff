"""Distributed listing and checksumming of a directory tree.

Spark's ``binaryFile`` source skips empty files, which the manifest must report, and names starting
with ``_`` or ``.``, which data providers use. It also loads a whole file into memory to hash it.
"""

import hashlib
import os
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, substr

from barrelhouse.operators.joins import union_all
from barrelhouse.session import (
    materialize,
    prepare_python_tasks,
    repartition_across_cores,
)
from barrelhouse.sources.filesystem import TaskFolder

Batches = Iterator[pa.RecordBatch]

ENTRIES_PER_BATCH = 4096
_ENTRY_SCHEMA = "path string, is_folder boolean, modified_ns long, size_bytes long"


def list_files(
    spark: SparkSession,
    root: str,
    entries_per_task: int = 10_000,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """List the ``path``, ``file_modified_at`` and ``size_bytes`` of files at or under ``root``.

    Each task traverses directories breadth-first until it has seen ``entries_per_task`` entries.
    Unvisited directories are redistributed across the executors until none remain. The limit
    doubles on each pass to reduce the number of passes. ``store`` materializes each pass's result.
    """
    prepare_python_tasks(spark)
    folder = TaskFolder.of(spark, root)

    def run_pass(folders: DataFrame, allowance: int) -> DataFrame:
        walk_partition = partial(walk_folders, folder.filesystem, allowance=allowance)
        # Materialize: a recomputed task could stop at a different point and produce duplicates.
        return store(folders.mapInArrow(walk_partition, _ENTRY_SCHEMA))

    root_df = spark.range(1, numPartitions=1).select(
        lit(folder.base).alias("path"),
        lit(True).alias("is_folder"),
        col("id").alias("modified_ns"),
        col("id").alias("size_bytes"),
    )
    pass_dfs = [run_pass(root_df, entries_per_task)]
    while not (unvisited_df := pass_dfs[-1].filter("is_folder")).isEmpty():
        pass_dfs.append(
            run_pass(
                repartition_across_cores(unvisited_df, "path"),
                max(1, entries_per_task) << len(pass_dfs),
            )
        )
    relative_path = substr("path", lit(len(folder.base) + 1))
    return (
        union_all(pass_dfs)
        .filter("NOT is_folder")
        .select(
            concat(lit(folder.uri), relative_path).alias("path"),
            expr("timestamp_micros(modified_ns div 1000)").alias("file_modified_at"),
            "size_bytes",
        )
    )


def walk_folders(filesystem: FileSystem, folders: Batches, allowance: int) -> Batches:
    """Traverse ``folders`` breadth-first, yielding files and any directories left unvisited.

    No further directories are opened once ``allowance`` entries have been listed.
    """

    def iter_entries(queue: deque[dict]) -> Iterator[dict]:
        nonlocal allowance
        while queue and allowance > 0:
            for entry in _list_entries(filesystem, queue.popleft()["path"]):
                allowance -= 1
                if entry["is_folder"] and allowance > 0:
                    queue.append(entry)
                else:
                    yield entry
        yield from queue

    for batch in folders:
        for entries in batched(
            iter_entries(deque(batch.to_pylist())), ENTRIES_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(entries), batch.schema)


def _list_entries(filesystem: FileSystem, path: str) -> Iterator[dict]:
    """Yield a directory's entries, or a single entry if ``path`` is a file.

    Only locally mounted directories can be listed lazily.
    """

    def make_entry(
        name: str, is_folder: bool, modified_ns: int | None, size: int | None
    ) -> dict:
        metadata = {"modified_ns": modified_ns or 0, "size_bytes": size or 0}
        return {"path": name, "is_folder": is_folder, **metadata}

    if isinstance(filesystem, LocalFileSystem) and os.path.isdir(path):
        with os.scandir(path) as children:
            for child in children:
                with suppress(FileNotFoundError):
                    status = child.stat()
                    yield make_entry(
                        child.path, child.is_dir(), status.st_mtime_ns, status.st_size
                    )
        return
    path_info = filesystem.get_file_info(path)
    for info in (
        [path_info]
        if path_info.is_file
        else filesystem.get_file_info(FileSelector(path))
    ):
        yield make_entry(
            info.path, info.type == FileType.Directory, info.mtime_ns, info.size
        )


def fill_checksums(files_df: DataFrame, root: str) -> DataFrame:
    """Compute ``md5_hash`` where it is null, reading each file in chunks."""
    prepare_python_tasks(files_df.sparkSession)
    folder = TaskFolder.of(files_df.sparkSession, root)

    def compute_md5(path: str) -> str | None:
        digest = hashlib.md5(usedforsecurity=False)
        with suppress(FileNotFoundError), folder.open(path) as file:
            while chunk := file.read(1 << 20):
                digest.update(chunk)
            return digest.hexdigest()
        return None

    def add_checksums(batches: Batches) -> Batches:
        for batch in batches:
            entries = zip(
                batch["path"].to_pylist(), batch["md5_hash"].to_pylist(), strict=True
            )
            hashes = [
                existing_hash or compute_md5(path) for path, existing_hash in entries
            ]
            index = batch.schema.get_field_index("md5_hash")
            yield batch.set_column(
                index, "md5_hash", pa.array(hashes, batch.schema[index].type)
            )

    return repartition_across_cores(files_df, "path").mapInArrow(
        add_checksums, files_df.schema
    )
