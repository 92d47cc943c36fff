"""DuckDB SQL equivalents of the ``bookkeeping`` queries."""

from barrelhouse.queries.shared_sql import FACTS, NOON, after_claim, after_commit, due

_EXPIRED = f"status = 'processing' AND claimed_at <= {NOON} - INTERVAL 61 MINUTE"
_ABANDONED = f"domain IN ('oil', 'gas') AND {_EXPIRED}"

_FILE_ROWS = (
    f"FROM {FACTS} f WHERE f.domain = m.domain AND f.source_file = m.source_file"
)
_RUN_ROW_COUNT = f"(SELECT count(*) {_FILE_ROWS} AND f.run_id = m.run_id)"

DUE_FILES_PREVIEW = f"""
SELECT source_file, domain, i.file_modified_at,
       CASE WHEN status IS NULL THEN 'new'
            WHEN i.file_modified_at > m.file_modified_at THEN 'modified'
            WHEN status = 'processing' THEN 'expired_lease' ELSE 'retry' END AS reason,
       status AS previous_status, run_id AS previous_run_id
FROM {due("load_manifest", NOON)} i LEFT JOIN load_manifest m USING (source_file, domain)
"""

OPEN_CLAIM_PROGRESS = f"""
SELECT source_file, domain, run_id, {_RUN_ROW_COUNT} AS row_count
FROM load_manifest m WHERE status = 'processing'
"""

MANIFEST_CLAIM_FILES = f"SELECT * FROM {after_claim('load_manifest', 'r2', NOON)}"

MANIFEST_COMMIT_STOPPED_RUNS = f"""
SELECT * FROM {after_commit("load_manifest", _ABANDONED, _RUN_ROW_COUNT, NOON)}
"""

REPLAY_FILES = f"""
SELECT * REPLACE (
    if(status = 'processed'
       AND EXISTS (FROM file_inventory WHERE domain = m.domain AND source_file = m.source_file)
       AND EXISTS ({_FILE_ROWS} AND year(prod_date) = 2020),
       'failed', status) AS status
) FROM load_manifest m
"""

BRONZE_PURGE_SUPERSEDED = """
SELECT * FROM oil_bronze
QUALIFY run_id = first(run_id) OVER (
    PARTITION BY source_file ORDER BY ingested_at DESC, run_id DESC
)
"""

MANIFEST_AUDIT = f"""
SELECT domain, status, count(*) AS files, coalesce(sum(row_count_loaded), 0)::BIGINT AS rows_loaded,
       count(*) FILTER ({_EXPIRED}) AS expired_claims,
       min(claimed_at) AS oldest_claim, max(processed_at) AS last_processed_at
FROM load_manifest GROUP BY domain, status
"""

INVENTORY_DRIFT = """
SELECT source_file, domain,
       CASE WHEN m.status IS NULL THEN 'new'
            WHEN i.file_modified_at IS NULL THEN 'gone'
            WHEN i.file_modified_at > m.file_modified_at THEN 'newer'
            WHEN i.file_modified_at < m.file_modified_at THEN 'older'
            WHEN i.md5_hash <> m.md5_hash THEN 'content_changed'
            ELSE 'unchanged' END AS drift,
       status,
       (SELECT count(*) FROM file_inventory o
        WHERE o.domain = i.domain AND o.md5_hash = i.md5_hash AND o.source_file <> i.source_file
       ) AS copies
FROM file_inventory i FULL JOIN load_manifest m USING (source_file, domain)
"""

FILE_LOAD_RECONCILIATION = f"""
SELECT *, CASE WHEN row_count_loaded IS DISTINCT FROM stored_rows THEN 'count_mismatch'
               WHEN other_run_rows > 0 THEN 'loaded_again' ELSE 'ok' END AS verdict
FROM (
    SELECT source_file, domain, row_count_loaded, {_RUN_ROW_COUNT} AS stored_rows,
           (SELECT count(*) {_FILE_ROWS} AND f.run_id <> m.run_id) AS other_run_rows
    FROM load_manifest m
    WHERE domain IN ('oil', 'gas') AND status IN ('processed', 'processed_with_errors')
)
"""

RUN_LOG_RECONCILIATION = f"""
WITH logged AS (
    SELECT run_id, domain, count(*) AS entries, max(rows_loaded) AS logged_rows
    FROM run_log GROUP BY ALL
), held AS (
    SELECT run_id, domain, count(*) AS n, count(DISTINCT source_file) AS files
    FROM {FACTS} GROUP BY ALL
)
SELECT run_id, domain, coalesce(entries, 0) AS log_rows, logged_rows,
       coalesce(n, 0) AS stored_rows, coalesce(files, 0) AS stored_files,
       CASE WHEN log_rows = 0 THEN 'unlogged'
            WHEN logged_rows <> stored_rows THEN 'count_mismatch'
            WHEN log_rows > 1 THEN 'logged_again' ELSE 'ok' END AS verdict
FROM logged FULL JOIN held USING (run_id, domain)
"""
