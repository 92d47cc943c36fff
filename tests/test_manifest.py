"""Claiming and committing files in the ingestion manifest."""

from datetime import timedelta

from barrelhouse import OIL, schemas
from barrelhouse.operators.manifest import (
    claim_files,
    get_claimed_files,
    commit_manifest,
    get_pending_files,
    is_claimed_by,
    run_summary,
)
from barrelhouse.operators.unify import union_feeds
from tests.support import NOON, bronze, make_bronze_row, make_df, run_at, collect_tuples

RUN = run_at("now")
YESTERDAY = NOON - timedelta(days=1)
ONE_MICROSECOND = timedelta(microseconds=1)


def listed(name, **changes):
    version = {"file_modified_at": YESTERDAY, "md5_hash": "old"}
    return {"source_file": name, "domain": "oil", **version, **changes}


def known(name, status, claim_age=timedelta(days=1), **changes):
    claim = {"status": status, "run_id": "earlier", "claimed_at": NOON - claim_age}
    commit = {
        "processed_at": YESTERDAY,
        "row_count_loaded": 9,
        "error_message": "old error",
    }
    return listed(name) | claim | commit | changes


MANIFEST = [
    known("done", "processed"),
    known("modified", "processed"),
    known("put back", "processed"),
    known("other checksum", "processed"),
    known("failed", "failed"),
    known("rejected", "rejected"),
    known("no rows", "processed_with_errors"),
    known("held", "processing", timedelta(minutes=61) - ONE_MICROSECOND),
    known("abandoned", "processing", timedelta(minutes=61)),
    known("held but modified", "processing", timedelta(minutes=5)),
    known("gone", "failed"),
    known("other domain", "processed", domain="gas"),
]
INVENTORY = [
    *map(listed, ["new", "done", "failed", "rejected", "no rows", "held", "abandoned"]),
    listed("modified", file_modified_at=YESTERDAY + ONE_MICROSECOND, md5_hash="new"),
    listed("put back", file_modified_at=YESTERDAY - ONE_MICROSECOND),
    listed("other checksum", md5_hash="new"),
    listed("held but modified", file_modified_at=NOON),
    listed("other domain"),
]
EXPECTED_CLAIM_REASONS = {
    "new": "new",
    "other domain": "new",
    "modified": "modified",
    "held but modified": "modified",
    "failed": "retry",
    "rejected": "retry",
    "no rows": "retry",
    "abandoned": "expired_lease",
}


def tables(spark):
    return make_df(spark, MANIFEST, schemas.MANIFEST_SCHEMA), make_df(
        spark, INVENTORY, schemas.INVENTORY
    )


def test_pending_files_have_expected_claim_reasons(spark):
    assert (
        dict(
            collect_tuples(
                get_pending_files(*tables(spark), NOON).select("source_file", "reason")
            )
        )
        == EXPECTED_CLAIM_REASONS
    )


def test_claim_updates_only_pending_files(spark):
    manifest_df = claim_files(*tables(spark), RUN)
    assert {
        name for name, _ in collect_tuples(get_claimed_files(manifest_df, RUN, "oil"))
    } == set(EXPECTED_CLAIM_REASONS)

    rows_after_claim = manifest_df.toArrow().to_pylist()
    assert len(rows_after_claim) == len(MANIFEST) + 2
    for row in MANIFEST:
        assert (row in rows_after_claim) == (
            row["source_file"] not in EXPECTED_CLAIM_REASONS or row["domain"] == "gas"
        )


def test_claim_updates_file_version_and_preserves_last_commit(spark):
    manifest_df = claim_files(*tables(spark), RUN).orderBy("source_file")
    claim = ("processing", "now", NOON)
    assert collect_tuples(manifest_df.filter("source_file IN ('modified', 'new')")) == [
        (
            "modified",
            "oil",
            YESTERDAY + ONE_MICROSECOND,
            "new",
            *claim,
            YESTERDAY,
            9,
            None,
        ),
        ("new", "oil", YESTERDAY, "old", *claim, None, None, None),
    ]


def test_commit_counts_only_rows_from_current_run(spark):
    current_row = make_bronze_row(oil=1, source_file="new", run_id="now")
    earlier_row = make_bronze_row(oil=1, source_file="failed")
    facts_df = union_feeds(
        {OIL: bronze(spark, OIL, current_row, current_row, earlier_row)}
    )
    manifest_df = commit_manifest(
        claim_files(*tables(spark), RUN), facts_df, is_claimed_by(RUN, "oil"), NOON
    )

    outcomes_df = manifest_df.select(
        "source_file", "status", "row_count_loaded", "error_message"
    )
    assert set(
        collect_tuples(outcomes_df.filter("source_file IN ('new', 'failed', 'held')"))
    ) == {
        ("new", "processed", 2, None),
        ("failed", "processed_with_errors", 0, "ALL_ROWS_REJECTED_OR_EMPTY"),
        ("held", "processing", 9, "old error"),
    }
    for domain, counts in {"oil": (8, 1, 7, 2), "gas": (0, 0, 0, 0)}.items():
        log_rows = collect_tuples(run_summary(manifest_df, RUN, domain))
        assert log_rows == [("now", domain, *counts, "SUCCESS", NOON)]
