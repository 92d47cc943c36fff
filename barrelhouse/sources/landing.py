"""Landing zones from which source files are ingested."""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from barrelhouse.feeds import Feed
from barrelhouse.operators.manifest import filter_paths, filter_claimed_rows
from barrelhouse.sources.csv_files import Aliases, read_csv_files
from barrelhouse.sources.filesystem import Location
from barrelhouse.sources.listing import fill_checksums, list_files


class Landing(Protocol):
    """Interface for listing and selectively reading source files."""

    def inventory(
        self, feeds: Sequence[Feed], known: DataFrame | None = None
    ) -> DataFrame:
        """List the feeds' production files, one per row, with modification time and checksum.

        ``known`` is a previous inventory or the manifest. Its checksums may be reused for files
        whose modification time has not changed.
        """

    def read(self, feed: Feed, files_df: DataFrame) -> DataFrame:
        """Read each ``source_file`` in ``files_df`` as strings, keeping ``files_df``'s columns."""


class StagedLanding:
    """Source files staged by another system as a listing table and one raw table per domain."""

    def __init__(self, listing_df: DataFrame, raw_by_domain: Mapping[str, DataFrame]):
        self._listing = listing_df
        self._raw = raw_by_domain

    def inventory(
        self, feeds: Sequence[Feed], known: DataFrame | None = None
    ) -> DataFrame:
        return filter_paths(self._listing, feeds)

    def read(self, feed: Feed, files_df: DataFrame) -> DataFrame:
        raw_df = self._raw[feed.domain].select("source_file", *feed.columns)
        return filter_claimed_rows(raw_df, files_df)


class FolderLanding:
    """A directory tree of CSV files with arbitrary names. Missing files produce no rows.

    Args:
        aliases: Alternative header names for columns.
        checksums: Whether to compute the MD5 of new and modified files, which takes an extra read.
        suffix: Filename suffix of the files to include.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        aliases: Aliases = None,
        checksums: bool = True,
        suffix: str = ".csv",
    ):
        self.spark = spark
        self.root = Location(spark, root).uri
        self.aliases = aliases
        self.checksums = checksums
        self.suffix = suffix

    def inventory(
        self, feeds: Sequence[Feed], known: DataFrame | None = None
    ) -> DataFrame:
        files_df = self.production_files(list_files(self.spark, self.root), feeds)
        join_keys = ["source_file", "domain", "file_modified_at"]
        if known is None:
            files_df = files_df.withColumn("md5_hash", lit(None).cast("string"))
        else:
            files_df = files_df.join(
                known.select(*join_keys, "md5_hash"), join_keys, "left"
            )
        if self.checksums:
            files_df = fill_checksums(files_df, self.root)
        return files_df.select(*join_keys, "size_bytes", "md5_hash")

    def read(self, feed: Feed, files_df: DataFrame) -> DataFrame:
        paths_df = files_df.withColumn("path", self._path_of(col("source_file")))
        return read_csv_files(paths_df, self.root, feed.columns, self.aliases).drop(
            "path"
        )

    def production_files(
        self, listing_df: DataFrame, feeds: Sequence[Feed]
    ) -> DataFrame:
        """Filter a listing to the feeds' files, adding ``source_file`` and ``domain``."""
        candidates_df = listing_df.filter(col("path").endswith(self.suffix))
        return filter_paths(self._identify(candidates_df, feeds), feeds)

    def _identify(self, listing_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
        """Add ``source_file`` and explode each file into one row per candidate ``domain``."""
        domains = explode(lit([feed.domain for feed in feeds]))
        return listing_df.select(
            "*", col("path").alias("source_file"), domains.alias("domain")
        )

    def _path_of(self, source_file: Column) -> Column:
        return source_file
