"""Readers for extracts: warehouse staging and bronze tables exported as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barrelhouse import schemas
from barrelhouse.feeds import FEEDS, Feed
from barrelhouse.operators.unify import union_feeds
from barrelhouse.sources.arrivals import FILES_PER_BATCH, build_file_stream_reader
from barrelhouse.sources.filesystem import Location, escape_glob
from barrelhouse.sources.lake import Lake
from barrelhouse.sources.landing import StagedLanding
from barrelhouse.sources.tables import TableNotFoundError


class Extract:
    """A directory of read-only tables, each a Parquet file or a directory of Parquet files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def raw(self, feed: Feed) -> DataFrame:
        """Read the raw records of all files in a feed's landing directory, as strings."""
        return self._read(f"{feed.domain}_raw", schemas.raw(feed))

    def bronze(self, feed: Feed) -> DataFrame:
        """Read the bronze rows loaded by previous runs."""
        return self._read(f"{feed.domain}_bronze", schemas.bronze(feed))

    def facts(self) -> DataFrame:
        """Union both feeds' bronze rows, with ``domain`` and the primary measure as ``amount``."""
        return union_feeds({feed: self.bronze(feed) for feed in FEEDS})

    def inventory(self) -> DataFrame:
        """Read the file listing of the landing directories."""
        return self._read("file_inventory", schemas.INVENTORY)

    def manifest(self) -> DataFrame:
        """Read the load status of every file claimed so far."""
        return self._read("load_manifest", schemas.MANIFEST_SCHEMA)

    def run_log(self) -> DataFrame:
        """Read the log of completed runs."""
        return self._read("run_log", schemas.RUN_LOG_SCHEMA)

    def catalog(self) -> DataFrame:
        """Read the master list of fields."""
        return self._read("field_catalog", schemas.CATALOG_SCHEMA)

    def uploads(self) -> DataFrame:
        """Read the uploads pending in the inbox, as whole files."""
        return self._read("upload_files", schemas.UPLOADS_SCHEMA)

    def later_uploads(self) -> DataFrame:
        """Read subsequent uploads as whole files, some of which replace earlier uploads."""
        return self._read("later_uploads", schemas.UPLOADS_SCHEMA)

    def landing(self) -> StagedLanding:
        """Return a landing source backed by the inventory and raw tables."""
        return StagedLanding(
            self.inventory(), {feed.domain: self.raw(feed) for feed in FEEDS}
        )

    def attach_to(self, lake: Lake) -> Lake:
        """Bootstrap a new lake by attaching the extract's manifest, run log and bronze tables."""
        lake.manifest().attach(self._path("load_manifest"))
        lake.run_log().attach(self._path("run_log"))
        for feed in FEEDS:
            lake.bronze(feed).attach(self._path(f"{feed.domain}_bronze"))
        return lake

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(escape_glob(self._path(name)))


class StreamedExtract(Extract):
    """An extract that reads its tables as streams, ingesting Parquet files as they arrive."""

    def __init__(
        self, spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
    ):
        super().__init__(spark, folder)
        self.files_per_batch = files_per_batch

    def _read(self, name: str, schema: StructType) -> DataFrame:
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        pattern = f"{escape_glob(self.folder)}/{{{name}.parquet}}"
        return build_file_stream_reader(
            self.spark, schema, self.files_per_batch
        ).parquet(pattern)


class LakeView(Extract):
    """The ``Extract`` interface over a lake's current tables. Lakes do not store raw tables."""

    def _read(self, name: str, schema: StructType) -> DataFrame:
        lake = Lake(self.spark, self.folder)
        tables = {
            **{f"{feed.domain}_bronze": lake.bronze(feed) for feed in FEEDS},
            "file_inventory": lake.inventory(),
            "load_manifest": lake.manifest(),
            "run_log": lake.run_log(),
            "field_catalog": lake.catalog(),
        }
        if name not in tables:
            raise TableNotFoundError(
                f"{self.folder} is a lake, and only an extract has {name}"
            )
        return tables[name].read().select(schema.names)


def open_tables(spark: SparkSession, folder: str) -> Extract:
    """Open a directory's tables for reading, detecting whether it is an extract or a lake."""
    is_lake = Location(spark, str(folder)).matches("bronze/*/_versions")
    return LakeView(spark, folder) if is_lake else Extract(spark, folder)
