"""DuckDB reference SQL for the ``silver`` queries."""

from barrelhouse.queries.shared_sql import (
    FACTS,
    KEY,
    new_bronze_rows,
    normalized,
    silver,
    strip_whitespace,
    unified,
)

SILVER_OIL_BUILD = f"SELECT * FROM {silver('oil_bronze', 'oil')}"

SILVER_GAS_BUILD = f"SELECT * FROM {silver('gas_bronze', 'gas')}"

SILVER_UNIFIED_BUILD = f"SELECT * FROM {unified()}"

SILVER_UPSERT_CORRECTIONS = f"""
WITH both_sides AS (
    SELECT true AS is_target, * FROM gas_bronze
    UNION ALL BY NAME
    SELECT false AS is_target, * FROM {new_bronze_rows("gas", "file_inventory")}
)
SELECT {KEY}, gas, coalesce(nitrogen, 0) AS nitrogen, file_modified_at,
       CASE WHEN is_target THEN 'kept'
            WHEN bool_or(is_target) OVER (PARTITION BY {KEY}) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM both_sides
QUALIFY row_number() OVER (
    PARTITION BY {KEY}
    ORDER BY file_modified_at DESC, is_target DESC, gas DESC, coalesce(nitrogen, 0) DESC
) = 1
"""

PARTITIONED_RANGE_READ = """
SELECT field, operator, count(*) AS row_count, sum(oil) AS oil_sum,
       min(prod_date) AS first_date, max(prod_date) AS last_date
FROM oil_bronze WHERE prod_date BETWEEN DATE '2019-07-01' AND DATE '2020-06-30' GROUP BY ALL
"""

DIMENSION_TABLES = f"""
SELECT domain, dimension, label, count(DISTINCT field) AS field_count,
       min(prod_date) AS first_date, max(prod_date) AS last_date
FROM (
    SELECT *, unnest(['operator', 'basin']) AS dimension, unnest([operator, basin]) AS label
    FROM {FACTS}
)
WHERE label IS NOT NULL GROUP BY ALL
"""

DROP_BLANK_ROWS = f"""
SELECT source_file, {KEY}, gas, nitrogen FROM gas_raw
WHERE {strip_whitespace(f"concat({KEY}, gas, nitrogen)")} <> ''
"""

NORMALIZE_LABELS = f"""
SELECT prod_date, basin, location, {normalized("field")} AS field,
       {normalized("operator")} AS operator, oil, liquids, condensate
FROM oil_bronze
"""

DEDUPLICATE_LATEST = f"""
SELECT *, count(*) OVER (PARTITION BY {KEY}) AS versions FROM oil_bronze
QUALIFY row_number() OVER (
    PARTITION BY {KEY}
    ORDER BY file_modified_at DESC, ingested_at DESC, oil DESC, liquids DESC NULLS LAST,
             condensate DESC NULLS LAST, source_file DESC, run_id DESC
) = 1
"""

DROP_RECENT_ZEROS = f"""
SELECT * FROM {silver("oil_bronze", "oil")}
WHERE NOT (year(prod_date) >= 1975 AND oil = 0 AND liquids = 0 AND condensate = 0)
"""

FACTS_IN_CATALOG = f"""
SELECT {KEY}, oil, liquids, condensate FROM oil_bronze SEMI JOIN field_catalog USING (field)
"""

ENRICH_FROM_CATALOG = """
WITH entries AS (
    SELECT field,
           if(count(DISTINCT basin) = 1, any_value(basin), NULL) AS basin,
           if(count(DISTINCT location) = 1, any_value(location), NULL) AS location
    FROM field_catalog GROUP BY field
)
SELECT prod_date, coalesce(g.basin, e.basin) AS basin, coalesce(g.location, e.location) AS location,
       g.field, operator, gas, nitrogen, e.field IS NOT NULL AS in_catalog
FROM gas_bronze g LEFT JOIN entries e ON g.field = e.field
"""

SURROGATE_KEYS = f"""
SELECT domain, {KEY}, amount,
       sha256(array_to_string([
           coalesce(strlen(part) || ':' || part, '-')
           FOR part IN [prod_date::VARCHAR, basin, location, field, operator]
       ], '')) AS surrogate_key
FROM {FACTS}
"""
