"""DuckDB SQL equivalents of the ``files`` queries."""

from barrelhouse.queries.shared_sql import (
    KEY,
    MEASURES,
    NOON,
    accepted,
    as_date,
    as_measure,
    strip_whitespace,
)


def _parse_csv_line(line: str) -> str:
    return f"""[
        nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ]"""


def _csv_files(uploads: str) -> str:
    return rf"""(
        SELECT source_file, domain, file_modified_at, lines[2:] AS records,
               coalesce([
                   coalesce(regexp_replace(lower({strip_whitespace("title")}), '[ \t\r\n]+', '_', 'g'), '')
                   FOR title IN {_parse_csv_line("lines[1]")}
               ], []) AS names
        FROM (
            SELECT *, [
                line
                FOR line IN str_split_regex(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n')
                IF {strip_whitespace("line")} <> ''
            ] AS lines
            FROM {uploads} WHERE source_file LIKE '%.csv'
        )
    )"""


def _csv_records(uploads: str) -> str:
    return f"""(
        SELECT * EXCLUDE (record), {_parse_csv_line("record")} AS cells
        FROM (SELECT * EXCLUDE (records), unnest(records) AS record FROM {_csv_files(uploads)})
    )"""


def csv_columns(uploads: str, columns: list[str]) -> str:
    """Build a subquery that selects the given columns from the ``.csv`` files in ``uploads``."""
    select_list = ", ".join(
        f"cells[list_position(names, '{name}')] AS {name}" for name in columns
    )
    return f"(SELECT source_file, file_modified_at, {select_list} FROM {_csv_records(uploads)})"


def _domain_csv_columns(domain: str, columns: list[str]) -> str:
    return csv_columns(f"(FROM upload_files WHERE domain = '{domain}')", columns)


def _uploaded_oil(measures: tuple[str, ...]) -> str:
    return f"""(
        SELECT {KEY}, {", ".join(measures)}, source_file, file_modified_at,
               'r2' AS run_id, {NOON} AS ingested_at
        FROM {accepted(_domain_csv_columns("oil", [*KEY.split(", "), *measures]), measures)}
    )"""


_CSV_FILES = _csv_files("upload_files")
_RECORDS = _csv_records("upload_files")

FILE_INVENTORY_SCAN = """
SELECT source_file, domain, file_modified_at, strlen(content) AS size_bytes,
       md5(content) AS md5_hash
FROM upload_files
WHERE domain IN ('oil', 'gas') AND source_file LIKE '%/staging/' || domain || '/production/%.csv'
"""

CSV_SCAN_RAW = f"""
SELECT * EXCLUDE (file_modified_at) FROM {_domain_csv_columns("gas", [*KEY.split(", "), *MEASURES["gas"]])}
"""

CSV_FILES_TO_BRONZE = f"""
SELECT * FROM {_uploaded_oil(MEASURES["oil"])}
WHERE source_file LIKE '%/staging/oil/production/%.csv'
"""

CSV_HEADER_CHECK = f"""
WITH headers AS (
    SELECT source_file, domain, [name FOR name IN names IF name <> ''] AS column_names,
           string_split('{KEY}', ', ')
           || if(domain = 'oil', ['oil', 'liquids', 'condensate'], ['gas', 'nitrogen']) AS expected
    FROM {_CSV_FILES} WHERE domain IN ('oil', 'gas')
), without_repeats AS (
    SELECT *, [name FOR name, i IN column_names IF list_position(column_names, name) = i] AS seen
    FROM headers
)
SELECT source_file, domain, column_names,
       [name FOR name IN expected IF NOT list_contains(seen, name)] AS missing_columns,
       [name FOR name IN seen IF NOT list_contains(expected, name)] AS added_columns,
       [name FOR name IN seen IF list_contains(expected, name)]
       <> [name FOR name IN expected IF list_contains(seen, name)] AS reordered
FROM without_repeats
"""

CSV_INFER_TYPES = f"""
WITH named AS (
    SELECT source_file, unnest(list_distinct(names)) AS column_name
    FROM {_CSV_FILES} WHERE domain IN ('oil', 'gas')
), all_cells AS (
    SELECT source_file, column_name, cells[list_position(names, column_name)] AS cell
    FROM named LEFT JOIN {_RECORDS} USING (source_file) WHERE column_name <> ''
)
SELECT source_file, column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN count({as_date("cell")}) = count(cell) THEN 'date'
            WHEN count({as_measure("cell")}) = count(cell) THEN 'double'
            ELSE 'string' END AS detected_type,
       count(cell) AS filled_cells
FROM all_cells GROUP BY source_file, column_name
"""

FIELD_CATALOG_LOAD = f"""
SELECT basin, location, field FROM {_domain_csv_columns("catalog", ["basin", "location", "field"])}
"""

BRONZE_SCHEMA_EVOLUTION = f"""
SELECT * FROM oil_bronze
UNION ALL BY NAME
SELECT * FROM {_uploaded_oil((*MEASURES["oil"], "water"))}
"""
