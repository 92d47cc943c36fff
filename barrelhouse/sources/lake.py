"""Table definitions for the production data lake, with one directory per layer."""

from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from barrelhouse import schemas
from barrelhouse.feeds import FEEDS, Feed
from barrelhouse.operators.marts import ANNUAL_GROUP, DAILY_GROUP, MONTHLY_GROUP
from barrelhouse.operators.unify import union_feeds
from barrelhouse.sources.layout import FactPartitions, Layout
from barrelhouse.sources.tables import Partitions, Table, TableNotFoundError

LAYERS = ("staging", "bronze", "silver", "gold")

_MART_LAYOUTS = {
    "daily": Layout(DAILY_GROUP),
    # Partitioned because it is the largest mart and is refreshed incrementally.
    "monthly": Layout(
        MONTHLY_GROUP, partition_name="prod_year", partition_value="year"
    ),
    "annual": Layout(ANNUAL_GROUP),
}


class Lake:
    """The lake tables under one root directory.

    Args:
        grain: Partition granularity of fact tables: ``year``, ``month`` or ``day``. Partitions
            written at another grain remain readable, but cannot be pruned until compacted.
        buckets: Number of hash buckets on ``field`` per date partition. Updates rewrite whole
            partitions, so use several buckets for a lake updated by streaming jobs.
    """

    def __init__(
        self, spark: SparkSession, root: str, grain: str = "year", buckets: int = 1
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partitioning = FactPartitions(grain, buckets)
        self.layout = self.partitioning.layout
        self._views: dict[str, tuple[Table, str]] = {}

    def table(
        self,
        layer: str,
        name: str,
        layout: Layout | None = None,
        schema: StructType | None = None,
    ) -> Table:
        """Return a table by layer and name."""
        if layer not in LAYERS:
            raise ValueError(
                f"The layer must be one of {', '.join(LAYERS)}, not {layer!r}"
            )
        path = f"{self.root}/{layer}/{name}"
        table = Table(
            self.spark, path, layout, schema, lambda: self._refresh_view(table.path)
        )
        return table

    def main_tables(self) -> dict[tuple[str, str], Table]:
        """Return the tables exposed for queries and checks, keyed by layer and public name."""
        return {
            **{
                ("bronze", f"{feed.domain}_bronze"): self.bronze(feed) for feed in FEEDS
            },
            **{
                ("silver", f"{feed.domain}_silver"): self.silver(feed) for feed in FEEDS
            },
            ("silver", "unified"): self.unified(),
            ("silver", "field_catalog"): self.catalog(),
            **{("gold", period): self.mart(period) for period in _MART_LAYOUTS},
        }

    def publish_views(self, prefix: str = "") -> dict[tuple[str, str], str]:
        """Register the main tables as temp views, such as ``bronze_oil``, and return the names.

        No data is copied. Views refresh on every write through this instance; call this again after
        writes by other processes. Partitioned tables expose an extra partition column, such as
        ``prod_year``. Filtering on it, or on a fact table's date, enables partition pruning.
        """
        view_names = {}
        for (layer, name), table in self.main_tables().items():
            view_names[layer, name] = (
                f"{prefix}{layer}_{name.removesuffix(f'_{layer}')}"
            )
            self._views[table.path] = table, view_names[layer, name]
            with suppress(TableNotFoundError):
                self._refresh_view(table.path)
        return view_names

    def inventory(self) -> Table:
        """Return the latest stored listing of the landing directory."""
        return self.table("staging", "file_inventory")

    def manifest(self) -> Table:
        """Return the file load status table, partitioned so each feed is rewritten separately."""
        layout = Layout(partition_name="feed", partition_value="domain")
        return self.table("staging", "load_manifest", layout, schemas.MANIFEST_SCHEMA)

    def run_log(self) -> Table:
        """Return the run log, with one row per completed run and feed."""
        return self.table("staging", "run_log", schema=schemas.RUN_LOG_SCHEMA)

    def build_progress(self) -> Table:
        """Return the single-row table of bronze versions last processed into silver and gold."""
        return self.table(
            "staging", "build_progress", schema=schemas.BUILD_PROGRESS_SCHEMA
        )

    def quarantine(self, feed: Feed) -> Table:
        """Return the table of rows rejected during type casting, with their raw values."""
        return self.table("staging", f"{feed.domain}_quarantine", Layout(sparse=True))

    def screening(self, feed: Feed) -> Table:
        """Return per-file validation results from strict loads, with errors for rejected files."""
        return self.table("staging", f"{feed.domain}_screening")

    def quality_log(self) -> Table:
        """Return the table of data quality check results for all runs."""
        return self.table("staging", "quality_log")

    def file_quality(self) -> Table:
        """Return the table of accepted, rejected and suspect row counts per streamed file."""
        buckets = self.partitioning.buckets
        bucket = f"pmod(hash(source_file), {buckets})"
        layout = Layout(
            partition_name=f"file_bucket{buckets}", partition_value=bucket, sparse=True
        )
        return self.table("staging", "file_quality", layout)

    def bronze(self, feed: Feed) -> Table:
        """Return the table of typed rows as loaded, with lineage columns."""
        return self.table("bronze", feed.domain, self.layout, schemas.bronze(feed))

    def silver(self, feed: Feed, gathered: bool = False) -> Table:
        """Return the table of keys and zero-filled measures. See ``Layout`` for ``gathered``."""
        layout = replace(self.layout, gathered=gathered)
        return self.table("silver", feed.domain, layout, schemas.silver(feed))

    def latest(self, feed: Feed) -> Table:
        """Return the table holding the latest bronze row per business key."""
        return self.table(
            "silver", f"{feed.domain}_latest", self.layout, schemas.bronze(feed)
        )

    def corrected(self, feed: Feed) -> Table:
        """Return the table of measures per business key, with all corrections merged so far."""
        name = f"{feed.domain}_corrected"
        return self.table("silver", name, self.layout, schemas.corrected(feed))

    def unified(self, curated: bool = False) -> Table:
        """Return the combined oil and gas table, as loaded or under the stricter curated rules."""
        return self.table(
            "silver", "curated_unified" if curated else "unified", self.layout
        )

    def catalog(self) -> Table:
        """Return the master list of fields."""
        return self.table(
            "silver", "field_catalog", Layout(sparse=True), schemas.CATALOG_SCHEMA
        )

    def dimension(self, feed: Feed, column: str) -> Table:
        """Return the dimension table holding the distinct values of a feed column."""
        return self.table("silver", f"{feed.domain}_{column}s")

    def mart(self, period: str, curated: bool = False) -> Table:
        """Return the ``daily``, ``monthly`` or ``annual`` summary of either unified table."""
        name = f"curated_{period}_summary" if curated else f"{period}_summary"
        return self.table("gold", name, _MART_LAYOUTS[period])

    def live_totals(self) -> Table:
        """Return the table of national totals by production date, built from streamed rows."""
        return self.table("gold", "live_daily_totals")

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this lake."""
        return f"{self.root}/checkpoints/{stream_name}"

    def facts(self, partitions: Partitions = None) -> DataFrame:
        """Union both feeds' bronze rows, with ``domain`` and the primary measure as ``amount``."""
        return union_feeds({feed: self.bronze(feed).read(partitions) for feed in FEEDS})

    def read_dates(self, table: Table, start_date: date, end_date: date) -> DataFrame:
        """Read an inclusive date range from a fact table, scanning only matching partitions."""
        df = table.read_partitioned().filter(
            self.partitioning.covering(start_date, end_date)
        )
        return df.filter(
            col("prod_date").between(start_date.isoformat(), end_date.isoformat())
        )

    def _refresh_view(self, path: str) -> None:
        if path in self._views:
            table, view_name = self._views[path]
            prune = (
                self.partitioning.prunable_by_date
                if table.layout == self.layout
                else None
            )
            table.read_partitioned(prune).createOrReplaceTempView(view_name)
