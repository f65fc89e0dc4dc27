"""Plain SQL equivalents of the queries in :mod:`wellpanel.plans.revisions`."""

from wellpanel.plans.report_sql import PRIMARY_METRICS

MEASURE_COLUMNS_SQL = (
    "life_ladder, log_gdp_per_capita, healthy_life_expectancy_at_birth"
)

KEYED_REVISIONS = """
SELECT DISTINCT * REPLACE (year::BIGINT AS year) FROM history_revisions
WHERE country_name IS NOT NULL AND year IS NOT NULL
"""

WINNING_REVISIONS = f"""
SELECT * FROM ({KEYED_REVISIONS})
QUALIFY row_number() OVER (
    PARTITION BY country_name, year ORDER BY issued_at DESC, revision_id DESC
) = 1
"""

HISTORY_UPSERT = f"""
WITH deciding AS ({WINNING_REVISIONS})
SELECT country_name, year, {MEASURE_COLUMNS_SQL}, revision_id FROM deciding WHERE change_type <> 'delete'
UNION ALL
SELECT country_name, year, {MEASURE_COLUMNS_SQL}, NULL
FROM wellbeing_history ANTI JOIN deciding USING (country_name, year)
"""

REVISION_VALIDITY_PERIODS = f"""
SELECT revision_id, country_name, year, {MEASURE_COLUMNS_SQL}, issued_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM (
    SELECT *, lead(issued_at) OVER (
        PARTITION BY country_name, year ORDER BY issued_at, revision_id
    ) AS valid_to
    FROM ({KEYED_REVISIONS})
)
WHERE change_type <> 'delete'
"""

GDP_MEAN_BY_VINTAGE = f"""
WITH vintages AS (
    SELECT DISTINCT date_trunc('month', received_at)::DATE AS vintage FROM history_revisions
),
deciding AS (
    SELECT * FROM ({KEYED_REVISIONS}) JOIN vintages ON date_trunc('month', received_at) <= vintage
    WHERE year = 2020
    QUALIFY row_number() OVER (
        PARTITION BY vintage, country_name ORDER BY issued_at DESC, revision_id DESC
    ) = 1
),
published AS (
    SELECT *, unnest((SELECT list(vintage) FROM vintages)) AS vintage
    FROM wellbeing_history WHERE year = 2020
),
known AS (
    SELECT vintage, log_gdp_per_capita FROM deciding WHERE change_type <> 'delete'
    UNION ALL
    SELECT vintage, log_gdp_per_capita
    FROM published ANTI JOIN deciding USING (vintage, country_name)
)
SELECT vintage, count(log_gdp_per_capita) AS n_values, avg(log_gdp_per_capita) AS mean_gdp
FROM vintages LEFT JOIN known USING (vintage) GROUP BY vintage
"""

REPORT_AS_OF_OCTOBER = f"""
WITH received AS (SELECT * FROM history_revisions WHERE received_at < TIMESTAMP '2021-10-01'),
revised AS MATERIALIZED (WITH history_revisions AS (FROM received) FROM ({HISTORY_UPSERT}))
FROM (WITH wellbeing_history AS (FROM revised) {PRIMARY_METRICS})
"""
