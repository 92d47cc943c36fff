"""Filesystem operations not provided by the DataFrame API."""

import re
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a pattern."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


@dataclass(frozen=True)
class TaskFolder:
    """A directory handle for Python tasks, mapping Spark's ``uri`` to PyArrow's ``base`` path."""

    uri: str
    filesystem: pyarrow.fs.FileSystem
    base: str

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "TaskFolder":
        uri = Location(spark, path).uri
        arrow_uri = quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@")
        return cls(uri, *pyarrow.fs.FileSystem.from_uri(arrow_uri))

    def locate(self, uri: str) -> str:
        """Convert a URI at or under this directory to a PyArrow path."""
        return self.base + uri[len(self.uri) :]

    def open(self, uri: str) -> pyarrow.NativeFile:
        return self.filesystem.open_input_file(self.locate(uri))


class Location:
    """A base path on Spark's configured Hadoop filesystem. Names are relative to this path."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(path)
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(root).toString().rstrip("/")

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in ascending order."""
        return [self._name(status) for status in self._glob(pattern)]

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file, failing if it already exists."""
        stream = self._fs.create(self._path(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_folder(self, name: str, new_name: str) -> None:
        """Rename a directory. If the destination already exists, its files are preserved."""
        self._fs.rename(self._path(name), self._path(new_name))

    def _path(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")

    def _glob(self, pattern: str):
        return (
            self._fs.globStatus(self._hadoop_path(f"{escape_glob(self.uri)}/{pattern}"))
            or []
        )

    def _name(self, status) -> str:
        return status.getPath().toString()[len(self.uri) + 1 :]
