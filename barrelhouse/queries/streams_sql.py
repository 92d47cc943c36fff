"""DuckDB reference SQL for the ``streams`` queries."""

from barrelhouse.queries.files_sql import CSV_FILES_TO_BRONZE
from barrelhouse.queries.shared_sql import (
    ACCEPTED,
    KEY,
    MEASURES,
    accepted,
    cast_raw_rows,
    unified,
)

# Rows written by streaming ingestion, excluding each micro-batch's ID and timestamp.
STREAMED_OIL_ROWS = f"""
SELECT {KEY}, oil, liquids, condensate, source_file, file_modified_at
FROM {accepted("oil_raw", MEASURES["oil"])}
LEFT JOIN (FROM file_inventory WHERE domain = 'oil') USING (source_file)
WHERE source_file LIKE '%/staging/oil/production/%.csv'
"""

STREAM_CSV_INGEST = (
    f"SELECT * EXCLUDE (run_id, ingested_at) FROM ({CSV_FILES_TO_BRONZE})"
)

STREAM_DAILY_TOTALS = f"""
SELECT prod_date, count(oil) AS oil_rows, count(gas) AS gas_rows, sum(oil) AS oil_sum,
       coalesce(sum(gas + coalesce(nitrogen, 0)), 0) AS gas_sum,
       sum(coalesce(condensate, 0)) FILTER (domain = 'oil') AS condensate_sum
FROM {ACCEPTED} GROUP BY prod_date
"""

STREAM_FILE_QUALITY = f"""
WITH graded AS (
    SELECT 'oil' AS domain, oil AS amount, least(oil, liquids, condensate) AS lowest, *
    FROM {cast_raw_rows("oil_raw", MEASURES["oil"])}
    UNION ALL BY NAME
    SELECT 'gas' AS domain, gas AS amount, least(gas, nitrogen) AS lowest, *
    FROM {cast_raw_rows("gas_raw", MEASURES["gas"])}
)
SELECT domain, source_file, count(*) AS rows_read,
       count(*) FILTER (prod_date IS NULL) AS bad_dates,
       count(*) FILTER (prod_date IS NOT NULL AND amount IS NULL) AS bad_measures,
       count(*) FILTER (good) AS rows_accepted,
       count(*) FILTER (good AND lowest < 0) AS negative_rows,
       count(*) FILTER (good AND (field IS NULL OR operator IS NULL)) AS unlabeled_rows
FROM (SELECT *, prod_date IS NOT NULL AND amount IS NOT NULL AS good FROM graded)
GROUP BY ALL
"""

STREAM_LATEST_PER_KEY = f"""
SELECT * FROM gas_bronze
QUALIFY row_number() OVER (
    PARTITION BY {KEY}
    ORDER BY file_modified_at DESC, ingested_at DESC, gas DESC, nitrogen DESC NULLS LAST,
             source_file DESC, run_id DESC
) = 1
"""

STREAM_UNIFY_FEEDS = f"SELECT * FROM {unified()}"
