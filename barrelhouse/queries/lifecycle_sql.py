"""DuckDB SQL equivalents of the ``lifecycle`` queries."""

from barrelhouse.queries.files_sql import csv_columns
from barrelhouse.queries.quality_sql import check_report
from barrelhouse.queries.shared_sql import (
    FACTS,
    KEY,
    MEASURES,
    NOON,
    PRODUCTION_FILES,
    accepted,
    annual,
    daily,
    monthly,
    unified,
)

_LATE = "ingested_at >= TIMESTAMPTZ '2025-01-09 00:00:00+00'"
_EARLY_FEEDS = [f"(FROM {domain}_bronze WHERE NOT {_LATE})" for domain in MEASURES]
_MARTS = {
    "daily": (daily, "prod_date"),
    "monthly": (monthly, "year, month, basin, location, operator"),
    "annual": (annual, "year, basin, location, operator"),
}

_ALL_MARTS = f"""(
    SELECT mart, period_start, basin, location, operator,
           oil_sum, gas_sum, condensate_sum, oil_daily_avg, gas_daily_avg
    FROM (
        SELECT 'daily' AS mart, prod_date AS period_start, * FROM {daily("paired")}
        UNION ALL BY NAME
        SELECT 'monthly' AS mart, make_date(year, month, 1) AS period_start, *
        FROM {monthly("paired")}
        UNION ALL BY NAME
        SELECT 'annual' AS mart, make_date(year, 1, 1) AS period_start, * FROM {annual("paired")}
    )
)"""


def _loaded_rows(domain: str, uploads: str) -> str:
    files = (
        f"(FROM {uploads} WHERE source_file LIKE '%/staging/{domain}/production/%.csv')"
    )
    return accepted(
        csv_columns(files, [*KEY.split(", "), *MEASURES[domain]]), MEASURES[domain]
    )


def _loaded_in_two_runs(domain: str) -> str:
    return f"""(
        WITH first_load AS {_loaded_rows(domain, "upload_files")}, due AS (
            SELECT now.* FROM final_files now LEFT JOIN upload_files earlier USING (source_file)
            WHERE now.file_modified_at > earlier.file_modified_at
               OR source_file NOT IN (SELECT source_file FROM first_load)
        )
        FROM first_load UNION ALL FROM {_loaded_rows(domain, "due")}
    )"""


LANDING_FOLDER_TO_MARTS = f"""
WITH final_files AS (
    FROM later_uploads
    UNION ALL BY NAME
    FROM upload_files ANTI JOIN later_uploads USING (source_file)
), paired AS {unified(_loaded_in_two_runs("oil"), _loaded_in_two_runs("gas"))}
SELECT * FROM {_ALL_MARTS}
"""

INCREMENTAL_LAYERS_REBUILD = f"""
WITH marked AS (
    SELECT *, CASE
        WHEN year(prod_date) = 2020 AND run_id <> first(run_id) OVER (
            PARTITION BY domain, source_file ORDER BY ingested_at DESC, run_id DESC
        ) THEN 2
        WHEN {_LATE} THEN 1 ELSE 0
    END::BIGINT AS change
    FROM {FACTS}
), paired AS {unified(*(f"(FROM marked WHERE domain = '{d}' AND change < 2)" for d in MEASURES))},
changes AS (
    SELECT mart, period_start::DATE AS period_start, max(change) AS last_change
    FROM (
        SELECT change, unnest(['daily', 'monthly', 'annual']) AS mart, unnest([
            prod_date, date_trunc('month', prod_date), date_trunc('year', prod_date)
        ]) AS period_start
        FROM marked
    ) GROUP BY ALL
)
SELECT * FROM {_ALL_MARTS} JOIN changes USING (mart, period_start)
"""

_OIL = "coalesce(sum(oil), 0)"
_GAS = "coalesce(sum(gas), 0) + coalesce(sum(nitrogen), 0)"
_MART_TOTALS = "coalesce(sum(oil_sum), 0)", "coalesce(sum(gas_sum), 0)"

NAMED_LAYER_TABLES = "\nUNION ALL\n".join(
    f"""SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count,
               ({oil})::DECIMAL(38, 9) AS oil_sum, ({gas})::DECIMAL(38, 9) AS gas_sum
        FROM {relation}"""
    for layer, name, relation, oil, gas in [
        ("bronze", "oil_bronze", "oil_bronze", _OIL, "NULL"),
        ("bronze", "gas_bronze", "gas_bronze", "NULL", _GAS),
        ("silver", "oil_silver", "oil_bronze", _OIL, "NULL"),
        ("silver", "gas_silver", "gas_bronze", "NULL", _GAS),
        ("silver", "unified", unified(), _OIL, _GAS),
        ("silver", "field_catalog", "field_catalog", "NULL", "NULL"),
        *(
            ("gold", name, mart(unified()), *_MART_TOTALS)
            for name, (mart, _) in _MARTS.items()
        ),
    ]
)

STORED_LAYERS_CHECK = f"FROM ({check_report(*_EARLY_FEEDS)})" + "".join(f"""
    UNION ALL
    SELECT '{name}', 'up_to_date', 'key', count(*), count(*) = 0 FROM (
        WITH built AS {mart(unified(*_EARLY_FEEDS))}, due AS {mart(unified())}
        SELECT DISTINCT {group_keys}
        FROM ((FROM built EXCEPT FROM due) UNION ALL (FROM due EXCEPT FROM built))
    )""" for name, (mart, group_keys) in _MARTS.items())

STREAM_RESUME_MID_BATCH = f"""
WITH files AS (
    SELECT source_file, count(gas) AS loaded, sum(gas) AS gas_sum, CASE
        WHEN file_modified_at < TIMESTAMPTZ '2025-01-06 00:00:00+00' THEN 'b1'
        WHEN file_modified_at < TIMESTAMPTZ '2025-01-09 00:00:00+00' THEN 'b2'
        WHEN file_modified_at < TIMESTAMPTZ '2025-01-09 12:00:00+00' THEN 'b3' ELSE 'b4'
    END AS run_id
    FROM {PRODUCTION_FILES} LEFT JOIN {accepted("gas_raw", MEASURES["gas"])} USING (source_file)
    WHERE domain = 'gas' GROUP BY ALL
)
SELECT run_id, 'gas' AS domain, count(*) AS files_claimed,
       count(*) FILTER (loaded > 0) AS files_processed,
       count(*) FILTER (loaded = 0) AS files_rejected, sum(loaded)::BIGINT AS rows_loaded,
       'SUCCESS' AS run_status, {NOON} AS event_timestamp,
       sum(loaded)::BIGINT AS stored_rows, sum(gas_sum) AS gas_sum
FROM files GROUP BY run_id
"""
