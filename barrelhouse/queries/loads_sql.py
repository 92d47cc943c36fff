"""DuckDB reference SQL for the ``loads`` queries."""

from barrelhouse.queries.shared_sql import (
    ACCEPTED,
    HALF_PAST_ONE,
    HALF_PAST_TWELVE,
    KEY,
    NOON,
    PRODUCTION_FILES,
    after_claim,
    after_load,
    as_date,
    as_measure,
    due,
    bronze_after_load,
    new_bronze_rows,
)

BRONZE_OIL_INGEST = f"SELECT * FROM {bronze_after_load('oil')}"

BRONZE_GAS_INGEST = f"SELECT * FROM {bronze_after_load('gas')}"

BRONZE_FULL_REFRESH = f"SELECT * FROM {new_bronze_rows('gas', PRODUCTION_FILES)}"

INGEST_REPLACING_RELOADS = f"""
WITH claims AS (FROM {due("load_manifest", NOON)} WHERE domain = 'gas')
SELECT * FROM {new_bronze_rows("gas", "claims")}
UNION ALL BY NAME
SELECT * FROM gas_bronze ANTI JOIN claims USING (source_file)
"""

MANIFEST_AFTER_INGEST = f"SELECT * FROM {after_load('load_manifest', 'r2', NOON)}"

RUN_LOG_REPEATED_RUNS = f"""
WITH after_r2 AS {after_load("load_manifest", "r2", NOON)},
after_r3 AS {after_load("after_r2", "r3", HALF_PAST_TWELVE)},
closed AS (FROM after_r2 WHERE run_id = 'r2' UNION ALL FROM after_r3 WHERE run_id = 'r3'),
runs(run_id, domain, event_timestamp) AS (VALUES
    ('r2', 'oil', {NOON}), ('r2', 'gas', {NOON}),
    ('r3', 'oil', {HALF_PAST_TWELVE}), ('r3', 'gas', {HALF_PAST_TWELVE})
)
SELECT run_id, domain, count(status) AS files_claimed,
       count(*) FILTER (status = 'processed') AS files_processed,
       count(*) FILTER (status = 'processed_with_errors') AS files_rejected,
       coalesce(sum(row_count_loaded), 0)::BIGINT AS rows_loaded,
       'SUCCESS' AS run_status, event_timestamp
FROM runs LEFT JOIN closed USING (run_id, domain) GROUP BY run_id, domain, event_timestamp
UNION ALL BY NAME
SELECT * FROM run_log
"""

INGEST_RESTART_AFTER_STOP = f"""
WITH after_r2 AS {after_claim("load_manifest", "r2", NOON)},
after_r3 AS {after_load("after_r2", "r3", HALF_PAST_TWELVE)},
after_r4 AS {after_load("after_r3", "r4", HALF_PAST_ONE)}
SELECT source_file, run_id, status, row_count_loaded, sum(oil) AS oil_sum
FROM after_r4 LEFT JOIN {ACCEPTED} USING (domain, source_file)
WHERE domain = 'oil' AND run_id IN ('r3', 'r4') GROUP BY ALL
"""

QUARANTINE_REJECTED_ROWS = f"""
SELECT {KEY}, oil, liquids, condensate, source_file, file_modified_at,
       'r2' AS run_id, {NOON} AS ingested_at,
       if({as_date("prod_date")} IS NULL, 'bad_date', 'bad_measure') AS reject_reason
FROM oil_raw LEFT JOIN (FROM file_inventory WHERE domain = 'oil') USING (source_file)
WHERE {as_date("prod_date")} IS NULL OR {as_measure("oil")} IS NULL
"""

STRICT_CAST_GATE = f"""
WITH graded AS (
    SELECT source_file, {as_measure("gas")} AS amount,
           prod_date IS NOT NULL AND {as_date("prod_date")} IS NULL
           OR gas IS NOT NULL AND {as_measure("gas")} IS NULL
           OR nitrogen IS NOT NULL AND {as_measure("nitrogen")} IS NULL AS bad
    FROM gas_raw
)
SELECT source_file, count(*) AS row_count, count(*) FILTER (bad) AS bad_rows,
       bad_rows = 0 AS accepted, if(accepted, row_count, 0) AS rows_stored,
       if(accepted, sum(amount), NULL) AS gas_sum
FROM graded GROUP BY source_file
"""
