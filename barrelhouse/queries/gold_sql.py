"""DuckDB SQL equivalents of the ``gold`` queries."""

from barrelhouse.queries.shared_sql import (
    FACTS,
    KEY,
    MEASURES,
    SUMS,
    annual,
    daily,
    bronze_after_load,
    monthly,
    normalized,
    unified,
)


def _curated(domain: str) -> str:
    measures = MEASURES[domain]
    return f"""(
        FROM (
            FROM (
                SELECT * REPLACE (
                    {normalized("field")} AS field, {normalized("operator")} AS operator,
                    {", ".join(f"coalesce({name}, 0) AS {name}" for name in measures)}
                ) FROM {domain}_bronze
            )
            WHERE field IN (SELECT {normalized("field")} FROM field_catalog)
            QUALIFY row_number() OVER (
                PARTITION BY {KEY}
                ORDER BY (file_modified_at, ingested_at, {", ".join(measures)}) DESC
            ) = 1
        )
        WHERE year(prod_date) < 1975 OR {" OR ".join(f"{name} <> 0" for name in measures)}
    )"""


def _before_july_2024(table: str) -> str:
    return f"(FROM {table} WHERE ingested_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')"


LANDING_TO_MARTS_RUN = f"""
SELECT * FROM {monthly(unified(bronze_after_load("oil"), bronze_after_load("gas")))}
"""

GOLD_DAILY_SUMMARY = f"SELECT * FROM {daily(unified())}"

GOLD_MONTHLY_SUMMARY = f"SELECT * FROM {monthly(unified())}"

GOLD_ANNUAL_SUMMARY = f"SELECT * FROM {annual(unified())}"

CURATED_MONTHLY_SUMMARY = (
    f"SELECT * FROM {monthly(unified(_curated('oil'), _curated('gas')))}"
)

INCREMENTAL_MART_REFRESH = f"""
SELECT *, EXISTS (
    FROM {FACTS} f
    WHERE ingested_at >= TIMESTAMPTZ '2025-01-09 00:00:00+00'
      AND year(prod_date) = m.year AND month(prod_date) = m.month
      AND f.basin IS NOT DISTINCT FROM m.basin
      AND f.location IS NOT DISTINCT FROM m.location
      AND f.operator IS NOT DISTINCT FROM m.operator
) AS refreshed
FROM {monthly(unified())} m
"""

PRODUCTION_ROLLUP = f"""
SELECT (4 - bit_count(grouping(year, basin, location, operator)))::BIGINT AS depth,
       year, basin, location, operator, {SUMS}
FROM (SELECT year(prod_date) AS year, * FROM {unified()})
GROUP BY ROLLUP (year, basin, location, operator) HAVING count(*) > 0
"""

ANNUAL_SUMMARY_AS_OF = f"""
SELECT n.year, n.basin, n.location, n.operator,
       t.oil_sum AS oil_sum_then, n.oil_sum AS oil_sum_now,
       t.gas_sum AS gas_sum_then, n.gas_sum AS gas_sum_now
FROM {annual(unified())} n
LEFT JOIN {annual(unified(_before_july_2024("oil_bronze"), _before_july_2024("gas_bronze")))} t
  ON n.year = t.year AND n.basin IS NOT DISTINCT FROM t.basin
 AND n.location IS NOT DISTINCT FROM t.location AND n.operator IS NOT DISTINCT FROM t.operator
"""

ANNUAL_SUMMARY_LINEAGE = f"""
SELECT year(prod_date) AS year, basin, location, operator,
       count(*) FILTER (domain = 'oil') AS oil_rows, count(*) FILTER (domain = 'gas') AS gas_rows,
       list_sort(list(DISTINCT source_file)) AS source_files,
       count(DISTINCT run_id) AS run_count, max(ingested_at) AS last_ingested_at
FROM {FACTS} GROUP BY ALL
"""

ANNUAL_SUMMARY_SOURCES = f"""
SELECT year(prod_date) AS year, basin, location, operator, source_file, run_id,
       count(*) FILTER (domain = 'oil') AS oil_rows, count(*) FILTER (domain = 'gas') AS gas_rows,
       max(ingested_at) AS last_ingested_at
FROM {FACTS} GROUP BY ALL
"""
