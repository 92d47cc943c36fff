"""Policies for handling rows that fail type casting during a load."""

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barrelhouse.feeds import LINEAGE_COLUMNS, Feed
from barrelhouse.operators.casting import (
    get_valid_rows,
    cast_strict,
    get_rejected_rows,
    validate_files,
    add_lineage_columns,
)
from barrelhouse.operators.joins import lookup_join
from barrelhouse.runs import Run
from barrelhouse.sources.lake import Lake
from barrelhouse.sources.versions import WriteId


class BadRows(StrEnum):
    """How to handle malformed input.

    ``DROP`` discards rows that lack a valid date or main measure. ``QUARANTINE`` writes those rows
    to a separate table. ``REFUSE_FILE`` rejects the entire file if any of its values is malformed,
    and records the error.
    """

    DROP = "drop"
    QUARANTINE = "quarantine"
    REFUSE_FILE = "refuse-file"


def apply_bad_row_policy(
    lake: Lake, feed: Feed, raw: DataFrame, run: Run, policy: BadRows, write_id: WriteId
) -> DataFrame:
    """Write any quarantined rows or file validation results, then return the rows for bronze."""
    lineage_cols = [name for name in LINEAGE_COLUMNS if name in raw.columns]
    raw = add_lineage_columns(raw.select(*feed.columns, *lineage_cols), run)
    match BadRows(policy):
        case BadRows.DROP:
            return get_valid_rows(raw, feed)
        case BadRows.QUARANTINE:
            lake.quarantine(feed).append(
                get_rejected_rows(raw, feed), write_id, add_columns=True
            )
            return get_valid_rows(raw, feed)
        case BadRows.REFUSE_FILE:
            validation_log = lake.screening(feed)
            validation_log.append(
                add_lineage_columns(validate_files(raw, feed), run), write_id
            )
            results = validation_log.read_since(write_id).filter(
                col("run_id") == run.id
            )
            accepted_files = results.filter("accepted").select("source_file")
            return cast_strict(
                lookup_join(raw, accepted_files, ["source_file"], "left_semi"), feed
            )


def load_rows(
    lake: Lake, feed: Feed, raw: DataFrame, run: Run, policy: BadRows
) -> None:
    """Append raw rows to bronze, bypassing the manifest. Idempotent per run."""
    write_id = WriteId(run.id)
    rows = apply_bad_row_policy(lake, feed, raw, run, policy, write_id)
    lake.bronze(feed).append(rows, write_id, feed.accepts_new_columns)
