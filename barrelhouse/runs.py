"""Metadata that identifies a single job run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4


@dataclass(frozen=True)
class Run:
    """A run ID and the timestamp applied to everything the run writes.

    Jobs use this timestamp instead of the system clock so that task retries and reruns
    produce identical rows.
    """

    id: str
    at: datetime

    def __post_init__(self) -> None:
        if self.at.tzinfo is None:
            raise ValueError(f"The time of run {self.id!r} needs a time zone")

    @classmethod
    def start(cls, run_id: str | None = None, at: datetime | None = None) -> Run:
        """Create a run, defaulting to a random UUID and the current UTC time."""
        return cls(run_id or str(uuid4()), at or datetime.now(UTC))
