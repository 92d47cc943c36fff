"""DuckDB reference SQL for the ``quality`` queries."""

from barrelhouse.queries.shared_sql import (
    FACTS,
    KEY,
    MEASURES,
    annual,
    as_date,
    as_measure,
    daily,
    monthly,
    normalized,
    silver,
    unified,
)

_UNION = "\nUNION ALL\n"
_REQUIRED = "prod_date field operator"
_LINEAGE = "source_file file_modified_at run_id ingested_at"
_MART_SUMS = "oil_sum gas_sum condensate_sum"
_GROUP_DUPLICATES = "GROUP BY ALL HAVING row_count > 1"

_VIOLATIONS = {
    "not_null": "FROM {table} WHERE {column} IS NULL",
    "non_negative": "FROM {table} WHERE {column} < 0",
    "unique": "SELECT {column}, count({column}) AS row_count FROM {table} "
    + _GROUP_DUPLICATES,
    "unique_key": f"SELECT {KEY}, count(*) AS row_count FROM {{table}} "
    + _GROUP_DUPLICATES,
}

_CHECKED_COLUMNS = {
    "oil_bronze": {
        "not_null": f"{_REQUIRED} {_LINEAGE}",
        "non_negative": "oil liquids condensate",
    },
    "gas_bronze": {
        "not_null": f"{_REQUIRED} {_LINEAGE}",
        "non_negative": "gas nitrogen",
    },
    "oil_silver": {"not_null": _REQUIRED, "non_negative": "oil liquids condensate"},
    "gas_silver": {"not_null": _REQUIRED, "non_negative": "gas nitrogen"},
    "unified": {
        "not_null": _REQUIRED,
        "non_negative": "liquids_total gas_total",
        "unique_key": "key",
    },
    "daily": {
        "not_null": "prod_date",
        "non_negative": _MART_SUMS,
        "unique": "prod_date",
    },
    "monthly": {"not_null": "year month", "non_negative": _MART_SUMS},
    "annual": {"not_null": "year", "non_negative": _MART_SUMS},
    "field_catalog": {"not_null": "field", "unique": "field"},
}


def _for_each_check(
    projection: str, oil: str = "oil_bronze", gas: str = "gas_bronze"
) -> str:
    checks_sql = "\nUNION ALL BY NAME\n".join(
        f"""SELECT '{table}' AS table_name, '{check}' AS check_name, '{column}' AS column_name,
                   {projection}
            FROM ({_VIOLATIONS[check].format(table=table, column=column)})"""
        for table, checks in _CHECKED_COLUMNS.items()
        for check, columns in checks.items()
        for column in columns.split()
    )
    return f"""
        WITH oil_silver AS {silver(oil, "oil")},
        gas_silver AS {silver(gas, "gas")}, unified AS {unified(oil, gas)},
        daily AS {daily("unified")}, monthly AS {monthly("unified")}, annual AS {annual("unified")}
        {checks_sql}
    """


def check_report(oil: str, gas: str) -> str:
    """Return SQL for per-check failure counts, deriving silver and marts from the given bronze."""
    return _for_each_check("count(*) AS failures, count(*) = 0 AS passed", oil, gas)


QUALITY_SUITE_REPORT = check_report("oil_bronze", "gas_bronze")

QUALITY_SUITE_VIOLATIONS = _for_each_check("*")


def _profile(table: str, date_expr: str, measure: str) -> str:
    return f"""(
        SELECT count(*) AS n, min({date_expr}) AS first_date, max({date_expr}) AS last_date,
               count(*) - count({measure}) AS missing
        FROM {table}
    )"""


STAGING_BRONZE_RECONCILIATION = _UNION.join(f"""
    SELECT '{domain}' AS domain, '{measure}' AS measure, s.n AS staging_rows, b.n AS bronze_rows,
           s.first_date AS staging_first_date, b.first_date AS bronze_first_date,
           s.last_date AS staging_last_date, b.last_date AS bronze_last_date,
           s.missing AS staging_nulls, b.missing AS bronze_nulls, s IS NOT DISTINCT FROM b AS agrees
    FROM {_profile(f"{domain}_raw", as_date("prod_date"), measure)} s
    POSITIONAL JOIN {_profile(f"{domain}_bronze", "prod_date", measure)} b
    """ for domain, measures in MEASURES.items() for measure in measures)

LAYER_TOTALS_RECONCILIATION = f"""
WITH amounts AS (
    SELECT false AS paired, prod_date, oil, condensate, gas + coalesce(nitrogen, 0) AS gas
    FROM {FACTS}
    UNION ALL
    SELECT true, prod_date, oil, condensate, gas_total FROM {unified()}
), cells AS (
    SELECT paired, year(prod_date) AS year, unnest(['oil', 'condensate', 'gas']) AS measure,
           unnest([oil, condensate, gas]) AS amount
    FROM amounts
)
SELECT year, measure, coalesce(sum(amount) FILTER (NOT paired), 0) AS silver_sum,
       coalesce(sum(amount) FILTER (paired), 0) AS daily_sum,
       daily_sum AS monthly_sum, daily_sum AS annual_sum, daily_sum - silver_sum AS overcount
FROM cells GROUP BY year, measure
"""


def _conformance(domain: str, column: str, expected_type: str, cast_expr: str) -> str:
    return f"""
        SELECT '{domain}' AS domain, '{column}' AS column_name, '{expected_type}' AS expected_type,
               count(*) FILTER ({column} IS NULL) AS null_cells,
               count({cast_expr}) AS converted_cells,
               count(*) - null_cells - converted_cells AS failed_cells
        FROM {domain}_raw
    """


TYPE_CONFORMANCE_CHECK = _UNION.join(
    _conformance(domain, *column_spec)
    for domain, measures in MEASURES.items()
    for column_spec in [
        ("prod_date", "date", as_date("prod_date")),
        *[
            (name, "string", name)
            for name in ("basin", "location", "field", "operator")
        ],
        *[(name, "decimal(38,9)", as_measure(name)) for name in measures],
    ]
)

UNREADABLE_VALUE_COUNTS = _UNION.join(
    f"""SELECT '{domain}' AS domain, '{column}' AS column_name, {column} AS text,
               count(*) AS cell_count, min(source_file) AS example_file
        FROM {domain}_raw WHERE {column} IS NOT NULL AND {cast_fn(column)} IS NULL GROUP BY ALL"""
    for domain, measures in MEASURES.items()
    for column, cast_fn in {
        "prod_date": as_date,
        **dict.fromkeys(measures, as_measure),
    }.items()
)

ACCEPTED_VALUES_CHECK = f"""
SELECT domain, 'location' AS column_name, location AS bad_value, count(*) AS row_count
FROM {FACTS} WHERE location NOT IN ('onshore', 'offshore') GROUP BY ALL
UNION ALL
SELECT domain, 'basin', basin, count(*)
FROM {FACTS} ANTI JOIN field_catalog USING (basin) WHERE basin IS NOT NULL GROUP BY ALL
"""

NEGATIVE_MEASURE_ROWS = _UNION.join(
    f"""SELECT '{domain}' AS domain, {KEY}, source_file, run_id,
               '{measure}' AS measure, {measure} AS amount
        FROM {domain}_bronze WHERE {measure} < 0"""
    for domain, measures in MEASURES.items()
    for measure in measures
)

MISSING_LABEL_ROWS = _UNION.join(
    f"""SELECT domain, {KEY}, source_file, run_id, '{label}' AS column_name
        FROM {FACTS} WHERE {label} IS NULL""" for label in ("field", "operator")
)

UNIFIED_REPEATED_KEYS = f"""
SELECT {KEY}, count(*) FILTER (domain IS NULL) AS unified_rows,
       count(*) FILTER (domain = 'oil') AS oil_rows, count(*) FILTER (domain = 'gas') AS gas_rows
FROM (FROM {FACTS} UNION ALL BY NAME FROM {unified()})
GROUP BY {KEY} HAVING unified_rows > 1
"""

SMALLEST_POSITIVE_VALUES = f"""
SELECT domain, row_number() OVER (
           PARTITION BY domain
           ORDER BY amount, prod_date, basin NULLS FIRST, location NULLS FIRST,
                    field NULLS FIRST, operator NULLS FIRST
       ) AS place, {KEY}, amount
FROM {FACTS} WHERE amount > 0 QUALIFY place <= 20
"""

HISTORIC_ROWS_CHECK = f"""
SELECT {KEY}, oil, liquids, condensate, source_file, run_id FROM oil_bronze
WHERE year(prod_date) < 1975
"""

# Candidate rows for the audit samples.
AUDIT_CANDIDATES = _UNION.join(
    f"""SELECT '{audit}' AS audit, count(*) OVER () AS candidates, {KEY}, oil, liquids, condensate
        FROM oil_bronze WHERE {condition}"""
    for audit, condition in [
        ("negative", "least(oil, liquids, condensate) < 0"),
        ("historic", "year(prod_date) < 1975"),
    ]
)

RATE_OUTLIERS = f"""
SELECT domain, {KEY}, source_file, amount, quantile_disc(amount, 0.5) OVER peers AS median_amount
FROM {FACTS} WHERE field IS NOT NULL AND amount > 0
WINDOW peers AS (PARTITION BY domain, field, year(prod_date))
QUALIFY count(*) OVER peers >= 5 AND amount > 100 * median_amount
"""

CATALOG_REPEATED_FIELDS = """
SELECT field, count(*) AS row_count, count(DISTINCT [basin, location]) AS variants
FROM field_catalog WHERE field IS NOT NULL GROUP BY field HAVING count(*) > 1
"""

FACTS_OUT_OF_CATALOG = f"""
SELECT domain, field, count(*) AS row_count, sum(amount) AS measure_sum,
       min(prod_date) AS first_date, max(prod_date) AS last_date
FROM {FACTS} ANTI JOIN field_catalog USING (field) GROUP BY ALL
"""


def _single_edit_pairs(labels: str) -> str:
    """Return SQL for all ordered pairs of labels with an edit distance of 1."""
    return f"""(
        WITH shortened AS (
            SELECT label, place, label[:place - 1] || label[place + 1:] AS rest
            FROM (SELECT label, unnest(range(1, length(label) + 1)) AS place FROM {labels})
        ), pairs AS (
            SELECT a.label AS one, b.label AS other
            FROM shortened a JOIN shortened b USING (place, rest) WHERE a.label <> b.label
            UNION
            SELECT a.label, b.label FROM shortened a JOIN {labels} b ON a.rest = b.label
        )
        SELECT one, other FROM pairs UNION SELECT other, one FROM pairs
    )"""


CATALOG_NEAR_MATCHES = f"""
WITH unlisted AS (
    SELECT field, {normalized("field")} AS label, count(*) AS row_count
    FROM {FACTS} ANTI JOIN field_catalog USING (field) WHERE field IS NOT NULL GROUP BY field
), entries AS (SELECT field AS catalog_field, {normalized("field")} AS label FROM field_catalog),
spellings AS (SELECT label FROM unlisted UNION SELECT label FROM entries),
near AS (
    SELECT label AS one, label AS other, 0::BIGINT AS distance FROM spellings
    UNION ALL SELECT *, 1 FROM {_single_edit_pairs("spellings")}
)
SELECT field, row_count, catalog_field, distance
FROM unlisted u LEFT JOIN (near JOIN entries e ON other = e.label) ON one = u.label
QUALIFY row_number() OVER (PARTITION BY field ORDER BY distance, catalog_field) = 1
"""

LABEL_ALIAS_GROUPS = f"""
WITH RECURSIVE used AS (
    SELECT label_kind, {normalized("spelling")} AS label, count(*) AS row_count
    FROM (
        SELECT unnest(['field', 'operator']) AS label_kind, unnest([field, operator]) AS spelling
        FROM {FACTS}
    )
    WHERE label IS NOT NULL GROUP BY ALL
), links AS (
    SELECT a.label_kind, one, other FROM {_single_edit_pairs("used")}
    JOIN used a ON a.label = one JOIN used b ON b.label = other AND b.label_kind = a.label_kind
), reach AS (
    SELECT label_kind, label, label AS reached FROM used
    UNION
    SELECT r.label_kind, r.label, l.other
    FROM reach r JOIN links l ON l.label_kind = r.label_kind AND l.one = r.reached
)
SELECT u.label_kind, u.label, u.row_count,
       first(o.label ORDER BY o.row_count DESC, o.label) AS canonical_label, count(*) AS group_size
FROM used u JOIN reach r USING (label_kind, label)
JOIN used o ON o.label_kind = r.label_kind AND o.label = r.reached
GROUP BY u.label_kind, u.label, u.row_count
"""
