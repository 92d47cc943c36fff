"""Version metadata files that record which Parquet folders make up a table."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql.types import StructType

from barrelhouse.sources.filesystem import Location


class WriteId(NamedTuple):
    """Idempotency key for a write: a run id, or a streaming query id and batch id."""

    writer: str
    sequence: int = 0


class Folder(NamedTuple):
    """A folder of Parquet files, and the number of the version that added it."""

    path: str
    added_in: int


@dataclass(frozen=True)
class Version:
    """Metadata for one table snapshot.

    Attributes:
        writers: For each writer, its last sequence number and the version that write committed.
        changed_in: For each partition, the last version that added or removed one of its folders.
    """

    number: int = 0
    schema: StructType | None = None
    folders: tuple[Folder, ...] = ()
    writers: dict[str, tuple[int, int]] = field(default_factory=dict)
    changed_in: dict[str, int] = field(default_factory=dict)

    def folders_except(self, excluded: Iterable[Folder]) -> list[Folder]:
        """Return this version's folders that are not in ``excluded``."""
        excluded_set = set(excluded)
        return [folder for folder in self.folders if folder not in excluded_set]

    def includes(self, write_id: WriteId | None) -> bool:
        """Return whether the write is already committed."""
        if write_id is None or write_id.writer not in self.writers:
            return False
        last_sequence, _ = self.writers[write_id.writer]
        return write_id.sequence <= last_sequence

    def made_by(self, write_id: WriteId) -> int:
        """Return the version number that the write committed, or 0 if it is not recorded."""
        sequence, number = self.writers.get(write_id.writer, (None, 0))
        return number if sequence == write_id.sequence else 0


def get_latest_version(table: Location) -> Version | None:
    """Return the current version, or None if the table has never been written."""
    number = _find_latest_version_number(table)
    if not number:
        return None
    metadata = json.loads(table.read_text(f"{_folder(number)}/table.json"))
    return Version(
        number=metadata["number"],
        schema=StructType.fromJson(metadata["schema"]),
        folders=tuple(Folder(*folder) for folder in metadata["folders"]),
        writers={
            writer: tuple(last_write)
            for writer, last_write in metadata["writers"].items()
        },
        changed_in=metadata["changed_in"],
    )


def publish_version(table: Location, version: Version) -> bool:
    """Commit a version with one rename; return False if another writer took its number first.

    This renames a folder rather than a file, because a rename never replaces a non-empty folder.
    In a race, the losing draft ends up inside the winner's folder; reading back detects this.
    """
    payload = json.dumps({**vars(version), "schema": version.schema.jsonValue()})
    draft_dir = f"_versions/draft-{uuid4().hex}"
    version_dir = _folder(version.number)
    table.create_text(f"{draft_dir}/table.json", payload)
    table.rename_folder(draft_dir, version_dir)
    return table.read_text(f"{version_dir}/table.json") == payload


def _find_latest_version_number(table: Location) -> int:
    """Use exponential search to avoid a listing; versions are numbered from 1 without gaps."""
    upper_bound = 1
    while table.exists(_folder(upper_bound)):
        upper_bound *= 2
    first_missing = bisect_left(
        range(upper_bound),
        True,
        lo=upper_bound // 2 + 1,
        key=lambda n: not table.exists(_folder(n)),
    )
    return first_missing - 1


def _folder(number: int) -> str:
    return f"_versions/{number:012d}"
