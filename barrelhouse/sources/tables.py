"""Versioned Parquet tables with atomic writes and snapshot isolation for readers.

Spark cannot overwrite a folder that it is reading, and a job that fails during an overwrite
leaves a partial table. So every write goes to a new folder and is committed when a version file
references it. Nothing is ever deleted; ``unused_folders`` lists candidates for a retention job.
"""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace
from pyspark.sql.types import StructType

from barrelhouse.functions.paths import decode_path
from barrelhouse.operators.joins import lookup_join, union_all
from barrelhouse.sources.filesystem import Location, escape_glob
from barrelhouse.sources.layout import MIXED, Layout
from barrelhouse.sources.versions import (
    Folder,
    Version,
    WriteId,
    get_latest_version,
    publish_version,
)

Partitions = Collection[str] | None

# A partitioned write's folder is named key=value so that partition discovery works below it.
_WRITE_ID_COLUMN = "write_id"

# Above this many folders per partition, compaction is worth the shuffle.
_FEW_FOLDERS = 4


class TableNotFoundError(LookupError):
    """A table without a declared schema was read before its first write."""


class Table:
    """A versioned Parquet table.

    ``once`` is an idempotency key: a write that is already committed is skipped. ``partitions``
    enables partition pruning; the caller guarantees that no rows outside them are affected.
    Concurrent writers are safe where folder renames are atomic, as on HDFS and local disks.
    Elsewhere, use one writer at a time. ``on_write`` is called after each write by this instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout | None = None,
        schema: StructType | None = None,
        on_write: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.layout = layout or Layout()
        self._location = Location(spark, path)
        self._unwritten = Version(schema=schema)
        self._on_write = on_write

    @property
    def path(self) -> str:
        return self._location.uri

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return self.version() > 0

    def version(self) -> int:
        """Return the current version number, which equals the number of committed writes."""
        return self._current().number

    def partitions(self) -> set[str]:
        """Return the non-empty partitions, with ``MIXED`` for folders outside the layout."""
        return {
            self.layout.partition_of_folder(f.path) for f in self._current().folders
        }

    def is_gathered(self, partitions: Partitions = None) -> bool:
        """Return whether the partitions follow the layout and each spans at most a few folders."""
        folders = self._within(self._current(), partitions)
        counts = Counter(self.layout.partition_of_folder(f.path) for f in folders)
        return MIXED not in counts and max(counts.values(), default=0) <= _FEW_FOLDERS

    def changed_since(self, version: int) -> set[str]:
        """Return the partitions, including ``MIXED``, that may have changed after ``version``."""
        return {
            name
            for name, number in self._current().changed_in.items()
            if number > version
        }

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        version = self._current()
        return self._scan(version, self._within(version, partitions))

    def read_partitioned(
        self, prune: Callable[[DataFrame, set[str]], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current snapshot with its partition column, so filters can prune partitions.

        ``prune`` is called with the scan of the folders in the layout and their partition values.
        """
        version = self._current()
        mixed_folders = self._within(version, ())
        mixed_df = self.layout.with_partition(self._scan(version, mixed_folders))
        if not (partition_folders := version.folders_except(mixed_folders)):
            return mixed_df
        schema = StructType(list(mixed_df.schema)).add(_WRITE_ID_COLUMN, "string")
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        rows = reader.parquet(*self._patterns(partition_folders)).select(
            mixed_df.columns
        )
        if prune:
            rows = prune(
                rows,
                {self.layout.partition_of_folder(f.path) for f in partition_folders},
            )
        return union_all([rows, mixed_df]) if mixed_folders else rows

    def read_since(self, *write_ids: WriteId) -> DataFrame:
        """Read all current folders added at or after the earliest of the given writes."""
        version = self._current()
        min_version = min(map(version.made_by, write_ids), default=version.number + 1)
        return self._scan(
            version, [f for f in version.folders if f.added_in >= min_version]
        )

    def attach(self, path: str) -> None:
        """Register an existing Parquet file or unpartitioned folder in place, without copying."""
        source = Location(self.spark, path)
        if source.matches("*=*"):
            raise ValueError(
                f"{path} is partitioned; read it and append its rows instead"
            )
        uri = source.uri
        schema = (
            self._current().schema or self.spark.read.parquet(escape_glob(uri)).schema
        )
        self._publish([uri], schema, WriteId(uri), keep=lambda current: current.folders)

    def replace(self, rows: DataFrame, once: WriteId | None = None) -> None:
        """Overwrite the table's data and schema with ``rows``."""
        if not self._current().includes(once):
            self._publish(self._write(rows), rows.schema, once, keep=lambda current: ())

    def append(
        self, rows: DataFrame, once: WriteId | None = None, add_columns: bool = False
    ) -> None:
        """Append rows. Columns not in the table's schema are ignored unless ``add_columns`` is set.

        An added column reads as null in existing rows, which are not rewritten.
        """
        version = self._current()
        if not version.includes(once):
            rows = _conform_to_schema(rows, version.schema, add_columns)
            self._publish(
                self._write(rows),
                rows.schema,
                once,
                keep=lambda current: current.folders,
            )

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Partitions = None,
        once: WriteId | None = None,
    ) -> None:
        """Replace the rows with ``transform(rows)``, which must pass unaffected rows through."""

        def plan_rewrite(version: Version) -> tuple[Sequence[Folder], DataFrame]:
            folders = self._within(version, partitions)
            return folders, transform(self._scan(version, folders))

        self._rewrite(plan_rewrite, partitions, once)

    def replace_matching(
        self,
        keys: DataFrame,
        rows: DataFrame,
        partitions: Partitions = None,
        once: WriteId | None = None,
        add_columns: bool = False,
    ) -> None:
        """Upsert atomically: delete the rows matching ``keys`` on its columns and insert ``rows``.

        Only folders that contain a match are rewritten. ``keys`` should have no duplicates.
        """

        def plan_rewrite(version: Version) -> tuple[Sequence[Folder], DataFrame]:
            new_df = _conform_to_schema(rows, version.schema, add_columns)
            folders = self._folders_holding(
                keys, version, self._within(version, partitions)
            )
            if not folders:
                return folders, new_df
            unmatched_df = lookup_join(
                self._scan(version, folders), keys, keys.columns, "left_anti"
            )
            return folders, unmatched_df.unionByName(new_df, allowMissingColumns=True)

        self._rewrite(plan_rewrite, partitions, once)

    def remove_matching(self, keys: DataFrame) -> None:
        """Delete the rows matching ``keys``. See ``replace_matching``."""
        self.replace_matching(keys, self._scan(self._current(), []))

    def compact(self, partitions: Partitions = None) -> None:
        """Merge appended and attached folders into one per partition, in the table's layout.

        Concurrent appends are allowed. A concurrent rewrite of the same folders takes precedence.
        """
        snapshot = self._current()
        inputs = self._within(snapshot, partitions)
        rows = self._scan(snapshot, inputs)

        def get_retained_folders(current: Version) -> Sequence[Folder] | None:
            return (
                current.folders_except(inputs)
                if set(inputs) <= set(current.folders)
                else None
            )

        self._publish(self._write(rows), rows.schema, None, get_retained_folders)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from earlier versions and failed or in-progress writes."""
        referenced_paths = {folder.path for folder in self._current().folders}
        all_paths = [
            path
            for write_dir in self._location.matches("data/*")
            for path in self._location.matches(f"{write_dir}/*=*") or [write_dir]
        ]
        return [self._uri(path) for path in all_paths if path not in referenced_paths]

    def _current(self) -> Version:
        return get_latest_version(self._location) or self._unwritten

    def _uri(self, path: str) -> str:
        return f"{self.path}/{path}" if path.startswith("data/") else path

    def _within(self, version: Version, partitions: Partitions) -> list[Folder]:
        if partitions is None:
            return list(version.folders)
        selected = {*partitions, MIXED}
        return [
            f
            for f in version.folders
            if self.layout.partition_of_folder(f.path) in selected
        ]

    def _scan(self, version: Version, folders: Sequence[Folder]) -> DataFrame:
        if version.schema is None:
            raise TableNotFoundError(f"No table has been written at {self.path}")
        if not folders:
            null_columns = [
                lit(None).cast(f.dataType).alias(f.name) for f in version.schema
            ]
            return self.spark.range(0).select(null_columns).limit(0)
        return self.spark.read.schema(version.schema).parquet(*self._patterns(folders))

    def _patterns(self, folders: Sequence[Folder]) -> list[str]:
        return [escape_glob(self._uri(folder.path)) for folder in folders]

    def _folders_holding(
        self, keys: DataFrame, version: Version, folders: Sequence[Folder]
    ) -> list[Folder]:
        if not folders:
            return []
        existing_df = self._scan(version, folders).select(
            *keys.columns, "_metadata.file_path"
        )
        matched_df = lookup_join(
            existing_df.distinct(), keys, keys.columns, "left_semi"
        )
        files_df = matched_df.select("file_path").distinct()
        parents_df = files_df.select(
            regexp_replace(decode_path("file_path"), "/[^/]*$", "")
        )
        parents = {parent for (parent,) in parents_df.distinct().collect()}
        # An attached path may be a single file, which is matched by its parent folder.
        return [
            f
            for f in folders
            if parents & {self._uri(f.path), f.path.rpartition("/")[0]}
        ]

    def _write(self, rows: DataFrame) -> list[str]:
        """Write rows to a new, uncommitted location and return the folders written."""
        is_partitioned = self.layout.partition_name is not None
        write_dir = (
            f"data/{_WRITE_ID_COLUMN}={uuid4().hex}"
            if is_partitioned
            else f"data/{uuid4().hex}"
        )
        self.layout.write(rows, self._uri(write_dir))
        return (
            self._location.matches(f"{write_dir}/*=*")
            if is_partitioned
            else [write_dir]
        )

    def _rewrite(
        self,
        plan_rewrite: Callable[[Version], tuple[Sequence[Folder], DataFrame]],
        partitions: Partitions,
        once: WriteId | None,
    ) -> None:
        """Replace folders with new rows, retrying if a concurrent writer changed the partitions."""
        while not (snapshot := self._current()).includes(once):
            replaced_folders, rows = plan_rewrite(snapshot)

            def get_retained_folders(current: Version) -> Sequence[Folder] | None:
                unchanged = self._within(current, partitions) == self._within(
                    snapshot, partitions
                )
                return current.folders_except(replaced_folders) if unchanged else None

            if self._publish(
                self._write(rows), rows.schema, once, get_retained_folders
            ):
                return

    def _publish(
        self,
        new_paths: Sequence[str],
        schema: StructType,
        once: WriteId | None,
        keep: Callable[[Version], Sequence[Folder] | None],
    ) -> bool:
        """Commit ``new_paths`` plus the folders from ``keep``; return False if it returns None."""
        while not (current := self._current()).includes(once):
            retained = keep(current)
            if retained is None:
                return False
            number = current.number + 1
            changed_paths = [
                *new_paths,
                *(f.path for f in current.folders_except(retained)),
            ]
            changes = dict.fromkeys(
                map(self.layout.partition_of_folder, changed_paths), number
            )
            version = Version(
                number=number,
                schema=_merge_schemas(current.schema if retained else None, schema),
                folders=(*retained, *(Folder(path, number) for path in new_paths)),
                writers=current.writers
                | ({once.writer: (once.sequence, number)} if once else {}),
                changed_in=current.changed_in | changes,
            )
            if publish_version(self._location, version):
                break
        self._on_write()
        return True


def _merge_schemas(existing: StructType | None, incoming: StructType) -> StructType:
    """Return the existing fields followed by any new incoming fields, all nullable."""
    existing = existing or StructType()
    new_fields = [field for field in incoming if field.name not in existing.names]
    return StructType([*existing, *new_fields]).toNullable()


def _conform_to_schema(
    rows: DataFrame, schema: StructType | None, add_columns: bool
) -> DataFrame:
    return rows.to(
        schema if schema and not add_columns else _merge_schemas(schema, rows.schema)
    )
