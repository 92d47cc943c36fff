"""DuckDB SQL fragments shared by the reference queries.

The reference queries use the most direct formulation, with explicit joins and plain window
functions, and share no constants with the Spark code, so they validate it independently.
"""

KEY = "prod_date, basin, location, field, operator"
MEASURES = {"oil": ("oil", "liquids", "condensate"), "gas": ("gas", "nitrogen")}

NOON = "TIMESTAMPTZ '2025-01-10 12:00:00+00'"
HALF_PAST_TWELVE = "TIMESTAMPTZ '2025-01-10 12:30:00+00'"
HALF_PAST_ONE = "TIMESTAMPTZ '2025-01-10 13:30:00+00'"

FACTS = """(
    SELECT 'oil' AS domain, oil AS amount, * FROM oil_bronze
    UNION ALL BY NAME
    SELECT 'gas' AS domain, gas AS amount, * FROM gas_bronze
)"""

PRODUCTION_FILES = """(
    SELECT * FROM file_inventory
    WHERE domain IN ('oil', 'gas')
      AND source_file LIKE '%/staging/' || domain || '/production/%.csv'
)"""


def strip_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(13))"


def as_date(text: str) -> str:
    """Return SQL that parses a string as a date, yielding null if invalid."""
    trimmed = strip_whitespace(text)
    return rf"""CASE
        WHEN regexp_matches({trimmed}, '^0000|0000$') THEN NULL
        WHEN regexp_full_match({trimmed}, '\d\d?/\d\d?/\d\d\d\d') THEN try_strptime({trimmed}, '%d/%m/%Y')
        WHEN regexp_full_match({trimmed}, '\d\d\d\d-\d\d?-\d\d?') THEN try_strptime({trimmed}, '%Y-%m-%d')
    END::DATE"""


def as_measure(text: str) -> str:
    """Return SQL that parses a string as a decimal, yielding null if invalid."""
    trimmed = strip_whitespace(text)
    return rf"""CASE WHEN regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN TRY_CAST({trimmed} AS DECIMAL(38, 9)) END"""


def normalized(label: str) -> str:
    """Return SQL that normalizes a label's case, accents and whitespace."""
    upper = f"upper(replace({label}, 'ß', 'SS'))"
    without_marks = rf"regexp_replace({upper}, '[\x{{0300}}-\x{{036F}}]', '', 'g')"
    unaccented = f"translate({without_marks}, 'ÁÉÍÓÚÜÑ', 'AEIOUUN')"
    return (
        rf"nullif(trim(regexp_replace({unaccented}, '[ \t\r\n]+', ' ', 'g'), ' '), '')"
    )


def decimal_divide(total: str, count: str) -> str:
    """Return SQL that divides a decimal by a count, rounding half away from zero.

    Uses integer arithmetic because DuckDB's ``/`` would return a double.
    """
    scaled_total = f"(abs({total}) * 1000000000)::HUGEINT"
    rounded = f"sign({total}) * ((2 * {scaled_total} + {count}) // (2 * {count}))"
    return f"(({rounded})::DECIMAL(28, 0) * 0.000000001)::DECIMAL(38, 9)"


def cast_raw_rows(raw: str, measures: tuple[str, ...]) -> str:
    """Return SQL that casts the date and measure columns of all raw rows."""
    casts = ", ".join(f"{as_measure(name)} AS {name}" for name in measures)
    return (
        f"(SELECT * REPLACE ({as_date('prod_date')} AS prod_date, {casts}) FROM {raw})"
    )


def accepted(raw: str, measures: tuple[str, ...]) -> str:
    """Return SQL for the typed rows whose date and main measure are both non-null."""
    return f"""(
        SELECT * FROM {cast_raw_rows(raw, measures)}
        WHERE prod_date IS NOT NULL AND {measures[0]} IS NOT NULL
    )"""


ACCEPTED = f"""(
    SELECT 'oil' AS domain, * FROM {accepted("oil_raw", MEASURES["oil"])}
    UNION ALL BY NAME
    SELECT 'gas' AS domain, * FROM {accepted("gas_raw", MEASURES["gas"])}
)"""


def due(manifest: str, now: str) -> str:
    """Return SQL for claimable inventory rows, with the manifest columns a claim preserves."""
    return f"""(
        SELECT i.*, m.processed_at, m.row_count_loaded
        FROM {PRODUCTION_FILES} i LEFT JOIN {manifest} m USING (domain, source_file)
        WHERE m.status IS NULL
           OR m.file_modified_at < i.file_modified_at
           OR m.status IN ('failed', 'rejected', 'processed_with_errors')
           OR m.status = 'processing' AND m.claimed_at <= {now} - INTERVAL 61 MINUTE
    )"""


def after_claim(manifest: str, run_id: str, now: str) -> str:
    """Return SQL for the manifest after a run claims the eligible files of both feeds."""
    return f"""(
        WITH claims AS {due(manifest, now)}
        SELECT source_file, domain, file_modified_at, md5_hash, 'processing' AS status,
               '{run_id}' AS run_id, {now} AS claimed_at, processed_at, row_count_loaded,
               NULL::VARCHAR AS error_message
        FROM claims
        UNION ALL BY NAME
        SELECT * FROM {manifest} ANTI JOIN claims USING (domain, source_file)
    )"""


def after_commit(manifest: str, condition: str, row_count: str, now: str) -> str:
    """Return SQL for the manifest after committing matching entries with their row counts.

    ``condition`` and ``row_count`` can reference the manifest through the alias ``m``.
    """
    return f"""(
        WITH counted AS (SELECT *, {condition} AS closing, {row_count} AS n FROM {manifest} m)
        SELECT * EXCLUDE (closing, n) FROM counted WHERE NOT closing
        UNION ALL BY NAME
        SELECT * EXCLUDE (closing, n) REPLACE (
            if(n > 0, 'processed', 'processed_with_errors') AS status,
            {now} AS processed_at,
            n AS row_count_loaded,
            if(n > 0, NULL, 'ALL_ROWS_REJECTED_OR_EMPTY') AS error_message
        ) FROM counted WHERE closing
    )"""


def after_load(manifest: str, run_id: str, now: str) -> str:
    """Return SQL for the manifest after a run loads both feeds."""
    row_count = f"""(
        SELECT count(*) FROM {ACCEPTED} WHERE domain = m.domain AND source_file = m.source_file
    )"""
    claimed_by_run = f"run_id = '{run_id}' AND status = 'processing'"
    return after_commit(
        after_claim(manifest, run_id, now), claimed_by_run, row_count, now
    )


def new_bronze_rows(domain: str, files: str) -> str:
    """Return SQL for the bronze rows that run r2 ingests from the given inventory entries."""
    return f"""(
        SELECT {KEY}, {", ".join(MEASURES[domain])}, source_file, file_modified_at,
               'r2' AS run_id, {NOON} AS ingested_at
        FROM {accepted(f"{domain}_raw", MEASURES[domain])} JOIN {files} USING (source_file)
        WHERE domain = '{domain}'
    )"""


def bronze_after_load(domain: str) -> str:
    """Return SQL for a feed's bronze table after run r2 appends its eligible files."""
    new_rows = new_bronze_rows(domain, due("load_manifest", NOON))
    return f"(FROM {new_rows} UNION ALL BY NAME FROM {domain}_bronze)"


def silver(bronze: str, domain: str) -> str:
    """Return SQL that selects the business key and measures, filling null measures with 0."""
    measure_exprs = ", ".join(
        f"coalesce({name}, 0) AS {name}" for name in MEASURES[domain]
    )
    return f"(SELECT {KEY}, {measure_exprs} FROM {bronze})"


def unified(oil: str = "oil_bronze", gas: str = "gas_bronze") -> str:
    """Return SQL for the full outer join of silver oil and gas on the business key."""
    return f"""(
        SELECT {KEY}, oil, liquids, condensate, gas, nitrogen,
               coalesce(oil + condensate, 0) AS liquids_total,
               coalesce(gas + nitrogen, 0) AS gas_total
        FROM {silver(oil, "oil")} FULL JOIN {silver(gas, "gas")} USING ({KEY})
    )"""


SUMS = (
    "sum(oil) AS oil_sum, sum(gas_total) AS gas_sum, sum(condensate) AS condensate_sum"
)


def daily(rows: str) -> str:
    """Return SQL that aggregates unified rows into the daily mart."""
    return f"(SELECT prod_date, {SUMS} FROM {rows} GROUP BY ALL)"


def monthly(rows: str) -> str:
    """Return SQL that aggregates unified rows into the monthly mart."""
    return f"""(
        SELECT * EXCLUDE (dates),
               {decimal_divide("oil_sum", "dates")} AS oil_daily_avg,
               {decimal_divide("gas_sum", "dates")} AS gas_daily_avg
        FROM (
            SELECT year(prod_date) AS year, month(prod_date) AS month, basin, location, operator,
                   {SUMS}, count(DISTINCT prod_date) AS dates
            FROM {rows} GROUP BY ALL
        )
    )"""


def annual(rows: str) -> str:
    """Return SQL that aggregates unified rows into the annual mart."""
    return f"""(
        SELECT year(prod_date) AS year, basin, location, operator, {SUMS} FROM {rows} GROUP BY ALL
    )"""
