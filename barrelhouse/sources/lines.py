"""Read the files listed in a DataFrame as line-aligned chunks.

Spark's readers need all paths on the driver, skip names starting with ``_`` or ``.``, and fail on
some other names. Tasks therefore open files directly, as they do for listing and checksumming.
"""

import codecs
import re
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence
from pyspark.sql.types import StructType

from barrelhouse.functions.text import WHITESPACE
from barrelhouse.session import prepare_python_tasks, repartition_across_cores
from barrelhouse.sources.filesystem import TaskFolder

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 4 << 20

_LINE_END = re.compile(b"\n")
_NON_WHITESPACE = re.compile(f"[^{WHITESPACE}]".encode())
_SEARCH_BYTES = 1 << 16


def read_chunks(
    files_df: DataFrame, root: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read each ``path`` at or under ``root`` into rows of its ``header`` and a ``body`` chunk.

    The header is the first non-blank line, including its line terminator but no byte-order mark.
    The chunks cover the rest of the file and are distributed across all executors. Missing files
    and files with nothing after the header produce no rows.
    """
    prepare_python_tasks(files_df.sparkSession)
    folder = TaskFolder.of(files_df.sparkSession, root)

    def add_headers(batches: Batches) -> Batches:
        for batch in batches:
            header_info = [
                _locate_body(folder, path) for path in batch["path"].to_pylist()
            ]
            column_types = {
                "header": pa.binary(),
                "start": pa.int64(),
                "end": pa.int64(),
            }
            for (name, data_type), values in zip(
                column_types.items(), zip(*header_info)
            ):
                batch = batch.append_column(name, pa.array(values, data_type))
            yield batch

    def add_bodies(batches: Batches) -> Batches:
        for batch in batches:
            bodies, buffered_bytes = [], 0
            for num_read, chunk in enumerate(
                batch.select(["path", "start", "end"]).to_pylist(), 1
            ):
                bodies.append(_read_lines(folder, **chunk))
                buffered_bytes += len(bodies[-1])
                if buffered_bytes >= chunk_bytes or num_read == len(batch):
                    batch_slice = batch[num_read - len(bodies) : num_read]
                    yield batch_slice.append_column(
                        "body", pa.array(bodies, pa.binary())
                    )
                    bodies, buffered_bytes = [], 0

    header_schema = _extend_schema(files_df, "header binary, start long, end long")
    start_offsets = explode(sequence("start", col("end") - 1, lit(chunk_bytes)))
    ranges_df = (
        repartition_across_cores(files_df, "path")
        .mapInArrow(add_headers, header_schema)
        .filter("start < end")
        .withColumn("start", start_offsets)
        .withColumn("end", least("end", col("start") + chunk_bytes))
    )
    chunks_df = repartition_across_cores(ranges_df, "path", "start").mapInArrow(
        add_bodies, _extend_schema(ranges_df, "body binary")
    )
    string_cols = {name: col(name).cast("string") for name in ("header", "body")}
    return chunks_df.withColumns(string_cols).drop("start", "end")


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])


def _locate_body(folder: TaskFolder, path: str) -> tuple[bytes, int, int]:
    """Return a file's header and the start and end byte offsets of its body."""
    with suppress(FileNotFoundError), folder.open(path) as file:
        bom = codecs.BOM_UTF8
        line_start = offset = len(bom) if file.read(len(bom)) == bom else 0
        file.seek(offset)
        while block := file.read(_SEARCH_BYTES):
            content = _NON_WHITESPACE.search(block)
            if (
                line_end := block.rfind(b"\n", 0, content.start() if content else None)
            ) >= 0:
                line_start = offset + line_end + 1
            if content:
                body_start = _find_next_line_start(file, offset + content.start())
                return (
                    file.read_at(body_start - line_start, line_start),
                    body_start,
                    file.size(),
                )
            offset += len(block)
    return b"", 0, 0


def _read_lines(folder: TaskFolder, path: str, start: int, end: int) -> bytes:
    """Read all lines starting in the byte range ``[start, end)`` in full, even past ``end``."""
    with folder.open(path) as file:
        start, end = _find_next_line_start(file, start - 1), _find_next_line_start(
            file, end - 1
        )
        return file.read_at(end - start, start)


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the offset just past the first line feed at or after ``offset``, or the EOF offset."""
    file.seek(offset)
    while block := file.read(_SEARCH_BYTES):
        if match := _LINE_END.search(block):
            return offset + match.end()
        offset += len(block)
    return offset
