"""DuckDB SQL equivalents of the ``analytics`` queries."""

from barrelhouse.queries.shared_sql import (
    FACTS,
    KEY,
    MEASURES,
    decimal_divide,
    normalized,
)

_LATEST_OIL = f"""(
    FROM oil_bronze QUALIFY row_number() OVER (
        PARTITION BY {KEY} ORDER BY file_modified_at DESC, ingested_at DESC, oil DESC
    ) = 1
)"""

_OIL_DAILY_AVG = decimal_divide("sum(oil)", "count(DISTINCT prod_date)")

TOP_FIELDS_BY_YEAR = f"""
SELECT year, basin,
       row_number() OVER (PARTITION BY year, basin ORDER BY oil_daily_avg DESC, field) AS place,
       field, oil_daily_avg
FROM (
    SELECT year(prod_date) AS year, basin, field, {_OIL_DAILY_AVG} AS oil_daily_avg
    FROM {_LATEST_OIL} WHERE field IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 10
"""

OPERATOR_YEAR_OVER_YEAR = f"""
WITH totals AS (
    SELECT year(prod_date) AS year, operator, sum(oil) AS oil_sum FROM {_LATEST_OIL} GROUP BY ALL
)
SELECT t.year, t.operator, t.oil_sum,
       t.oil_sum / nullif(sum(t.oil_sum) OVER (PARTITION BY t.year), 0) AS national_share,
       p.oil_sum AS previous_oil_sum, (t.oil_sum - p.oil_sum) / nullif(p.oil_sum, 0) AS growth
FROM totals t
LEFT JOIN totals p ON p.year = t.year - 1 AND p.operator IS NOT DISTINCT FROM t.operator
"""

FIELD_CUMULATIVE_VOLUME = f"""
WITH monthly_rates AS (
    SELECT field, date_trunc('month', prod_date)::DATE AS month_start,
           {_OIL_DAILY_AVG} AS oil_daily_avg
    FROM {_LATEST_OIL} WHERE field IS NOT NULL GROUP BY ALL
)
SELECT *, oil_daily_avg * day(last_day(month_start)) AS volume,
       sum(volume) OVER (PARTITION BY field ORDER BY month_start) AS cumulative_volume
FROM monthly_rates
"""

FIELD_DECLINE_FIT = f"""
WITH points AS (
    SELECT field, prod_date, ln(total) AS y,
           (prod_date - min(prod_date) OVER (PARTITION BY field)) / 365.25 AS t
    FROM (SELECT field, prod_date, sum(oil) AS total FROM {_LATEST_OIL} GROUP BY ALL)
    WHERE field IS NOT NULL AND total > 0
), fits AS (
    SELECT field, regr_intercept(y, t) AS a, regr_slope(y, t) AS b
    FROM points GROUP BY field HAVING count(*) >= 12
)
SELECT field, count(*) AS point_count, min(prod_date) AS first_date,
       exp(a) AS initial_rate, exp(b) AS yearly_factor,
       exp(sqrt(avg(pow(y - a - b * t, 2)))) AS scatter_factor
FROM points JOIN fits USING (field) GROUP BY field, a, b
"""

FIELD_OPERATOR_HISTORY = f"""
WITH reports AS (
    SELECT field, prod_date, min(operator) AS operator
    FROM (
        SELECT {normalized("field")} AS field, {normalized("operator")} AS operator, prod_date
        FROM {FACTS}
    )
    WHERE field IS NOT NULL AND operator IS NOT NULL GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY field ORDER BY prod_date)
            - row_number() OVER (PARTITION BY field, operator ORDER BY prod_date) AS tenure
    FROM reports
)
SELECT field, min(prod_date) AS valid_from,
       lead(min(prod_date)) OVER (PARTITION BY field ORDER BY min(prod_date)) AS valid_to,
       operator, count(*) AS report_dates
FROM numbered GROUP BY field, operator, tenure
"""

REPORTING_GAPS = f"""
SELECT domain, field, (reported + INTERVAL 1 MONTH)::DATE AS gap_start,
       (resumed - INTERVAL 1 MONTH)::DATE AS gap_end,
       date_diff('month', reported, resumed) - 1 AS missing_months
FROM (
    SELECT *, lead(reported) OVER (PARTITION BY domain, field ORDER BY reported) AS resumed
    FROM (SELECT DISTINCT domain, field, date_trunc('month', prod_date) AS reported FROM {FACTS})
)
WHERE field IS NOT NULL AND missing_months > 0
"""

FEED_COVERAGE = f"""
SELECT year(prod_date) AS year, operator,
       count(*) FILTER (feeds = ['gas', 'oil']) AS matched_keys,
       count(*) FILTER (feeds = ['oil']) AS oil_only_keys,
       count(*) FILTER (feeds = ['gas']) AS gas_only_keys,
       count(*) FILTER (feeds IS NULL) AS null_keys
FROM (
    SELECT {KEY},
           if(basin || location || field || operator IS NULL, NULL,
              list_sort(list(DISTINCT domain))) AS feeds
    FROM {FACTS} GROUP BY {KEY}
)
GROUP BY ALL
"""

RESTATEMENT_HISTORY = f"""
SELECT *, lag(oil) OVER history AS previous_oil, lag(source_file) OVER history AS previous_file,
       oil - previous_oil AS oil_change
FROM (
    SELECT {KEY}, file_modified_at, ingested_at, source_file, max(oil) AS oil
    FROM oil_bronze GROUP BY ALL
)
WINDOW history AS (PARTITION BY {KEY} ORDER BY file_modified_at, ingested_at, source_file)
QUALIFY oil <> previous_oil
"""

LATE_ARRIVAL_REPORT = f"""
SELECT domain, run_id, count(*) AS row_count, count(*) FILTER (behind > 0) AS late_rows,
       max(behind) FILTER (behind > 0) AS max_days_late
FROM (
    SELECT domain, run_id,
           if(field IS NULL, NULL, max(prod_date) OVER (
               PARTITION BY domain, field ORDER BY epoch_us(ingested_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - prod_date) AS behind
    FROM {FACTS}
)
GROUP BY ALL
"""

# Exact reference values for the approximate distinct counts.
DISTINCT_COUNTS = f"""
SELECT year(prod_date) AS year, count(*) AS row_count, count(DISTINCT field) AS fields,
       count(DISTINCT operator) AS operators, count(DISTINCT ({KEY})) AS keys
FROM {FACTS} GROUP BY ROLLUP (year(prod_date))
"""

# Input values for the quantiles, in ascending order.
POSITIVE_RATES = (
    f"SELECT domain, basin, amount FROM {FACTS} WHERE amount > 0 ORDER BY amount"
)

_MONTHLY_RATES = f"""(
    SELECT *, row_number() OVER (PARTITION BY field ORDER BY month_start DESC) AS age,
           count(*) OVER (PARTITION BY field) AS all_months
    FROM (
        SELECT field, date_trunc('month', prod_date)::DATE AS month_start,
               sum(oil) / count(DISTINCT prod_date) AS rate
        FROM {_LATEST_OIL} GROUP BY ALL
    )
    WHERE field IS NOT NULL AND rate > 0
)"""

# Holdout months for the forecast backtest.
HELD_OUT_RATES = f"""
SELECT field, month_start, rate AS actual_rate FROM {_MONTHLY_RATES}
WHERE all_months >= 36 AND age <= 12
"""

# Naive baseline forecast: carry forward the last rate before the holdout period.
LAST_RATE_FORECAST = f"""
SELECT tested.*, known.rate AS forecast_rate
FROM ({HELD_OUT_RATES}) tested JOIN {_MONTHLY_RATES} known USING (field) WHERE known.age = 13
"""

# The fields and months that the outlook covers.
OUTLOOK_MONTHS = f"""
SELECT field, (month_start + to_months(unnest(range(1, 13))::INTEGER))::DATE AS month_start
FROM {_MONTHLY_RATES} WHERE all_months >= 24 AND age = 1
"""


def _current(domain: str) -> str:
    measures = MEASURES[domain]
    coalesced_measures = ", ".join(
        f"coalesce({name}, 0) AS {name}" for name in measures
    )
    return f"""(
        FROM (SELECT * REPLACE ({coalesced_measures}) FROM {domain}_bronze) QUALIFY row_number() OVER (
            PARTITION BY {KEY} ORDER BY (file_modified_at, ingested_at, {", ".join(measures)}) DESC
        ) = 1
    )"""


FIELD_GAS_LIQUIDS_RATIO = f"""
SELECT field, year(prod_date) AS year, count(*) AS paired_keys,
       sum(oil + condensate) AS liquids_sum, sum(gas + nitrogen) AS gas_sum,
       if(liquids_sum > 0, 1000 * gas_sum::DOUBLE / liquids_sum, NULL) AS gas_liquids_ratio,
       if(gas_sum > 0, sum(nitrogen)::DOUBLE / gas_sum, NULL) AS nitrogen_share
FROM {_current("oil")} JOIN {_current("gas")} USING ({KEY})
GROUP BY 1, 2
"""
