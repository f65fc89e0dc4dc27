"""Plain SQL equivalents of the queries in :mod:`wellpanel.plans.quality`."""

from wellpanel.columns import ALL_MEASURES, COUNTRY, HISTORY_NAMES, REGION, YEAR
from wellpanel.plans.names_sql import CURRENT_COUNTRY_NAMES
from wellpanel.plans.panel_sql import (
    BEST_YEARLY_SCORES,
    HISTORY_ROWS,
    PANEL,
    SNAPSHOT_ROWS,
)

_NUMERIC_PROFILE_TEMPLATE = """
SELECT '{source}' AS source, '{name}' AS column_name, count({name}) AS n, avg({name}) AS mean,
       stddev_samp({name}) AS stddev, min({name})::DOUBLE AS min_value,
       max({name})::DOUBLE AS max_value, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text
FROM wellbeing_{source}
"""

_STRING_PROFILE_TEMPLATE = """
SELECT '{source}', '{name}', count({name}), NULL, NULL, NULL, NULL, min({name}), max({name})
FROM wellbeing_{source}
"""

INPUT_PROFILE = "UNION ALL".join(
    template.format(source=source, name=column)
    for template, source, columns in (
        (_NUMERIC_PROFILE_TEMPLATE, "snapshot", ALL_MEASURES),
        (
            _NUMERIC_PROFILE_TEMPLATE,
            "history",
            [YEAR, *(HISTORY_NAMES.get(m, m) for m in ALL_MEASURES)],
        ),
        (_STRING_PROFILE_TEMPLATE, "snapshot", [COUNTRY, REGION]),
        (_STRING_PROFILE_TEMPLATE, "history", [COUNTRY]),
    )
    for column in columns
)

PANEL_GRAIN_VIOLATIONS = f"""
SELECT country_name, year, count(*) AS n_rows, count(*) FILTER (in_snapshot) AS n_snapshot_rows,
       count(DISTINCT [ladder_score, logged_gdp_per_capita, healthy_life_expectancy]) AS n_versions,
       min(ladder_score) AS min_score, max(ladder_score) AS max_score
FROM (
    SELECT *, true AS in_snapshot FROM ({SNAPSHOT_ROWS})
    UNION ALL SELECT *, false FROM ({HISTORY_ROWS})
)
GROUP BY country_name, year HAVING count(*) > 1
"""

SOURCE_RECONCILIATION = """
WITH s AS (
    SELECT country_name, count(*) AS n, max(ladder_score) AS score
    FROM wellbeing_snapshot GROUP BY country_name
),
h AS (
    SELECT country_name, count(*) AS n, max(year) AS last_year,
           max(life_ladder) FILTER (year = 2021) AS score
    FROM wellbeing_history GROUP BY country_name
)
SELECT country_name,
       CASE WHEN h.n IS NULL THEN 'snapshot_only' WHEN s.n IS NULL THEN 'history_only' ELSE 'both'
       END AS status,
       coalesce(s.n, 0) AS snapshot_rows, coalesce(h.n, 0) AS history_rows,
       h.last_year::BIGINT AS last_history_year, s.score <> h.score AS differs_in_2021
FROM s FULL JOIN h USING (country_name) WHERE country_name IS NOT NULL
"""

COUNTRY_COVERAGE = f"""
WITH gaps AS (
    SELECT country_name, year,
           year - lag(year) OVER (PARTITION BY country_name ORDER BY year) - 1 AS gap
    FROM ({BEST_YEARLY_SCORES})
)
SELECT country_name, min(year) AS first_year, max(year) AS last_year, count(year) AS years_scored,
       coalesce(sum(gap), 0)::BIGINT AS years_missing, coalesce(max(gap), 0) AS longest_gap
FROM (SELECT DISTINCT country_name FROM ({PANEL}) WHERE country_name IS NOT NULL)
LEFT JOIN gaps USING (country_name)
GROUP BY country_name
"""

SCORE_OUTLIERS = f"""
SELECT *, median(abs(ladder_score - median_score)) OVER own AS median_deviation
FROM (
    SELECT country_name, year, ladder_score,
           median(ladder_score) OVER (PARTITION BY country_name) AS median_score
    FROM ({PANEL}) WHERE country_name IS NOT NULL AND ladder_score IS NOT NULL
)
WINDOW own AS (PARTITION BY country_name)
QUALIFY count(*) OVER own >= 5
    AND 0.6745 * abs(ladder_score - median_score) / nullif(median_deviation, 0) > 3.5
"""

CLEANED_PANEL = f"""
WITH dated AS (SELECT * FROM ({PANEL}) WHERE year IS NOT NULL),
names AS (
    SELECT name, sum(n) AS n, nfc_normalize(lower(trim(name, ' '))) AS folded
    FROM (
        SELECT country_name AS name, 1 AS n FROM dated
        UNION ALL SELECT new_name, 0 FROM country_renames
    )
    WHERE trim(name, ' ') <> ''
    GROUP BY name
),
spellings AS (
    SELECT folded AS today, trim(first(name ORDER BY n DESC, name), ' ') AS spelling
    FROM names GROUP BY folded
),
folded_renames AS (
    SELECT nullif(nfc_normalize(lower(trim(old_name, ' '))), '') AS old_name,
           nullif(nfc_normalize(lower(trim(new_name, ' '))), '') AS new_name, since_year
    FROM country_renames
)
SELECT spelling AS country_name, year,
       avg(ladder_score) FILTER (score_fits) AS ladder_score,
       avg(logged_gdp_per_capita) FILTER (gdp_fits) AS logged_gdp_per_capita,
       avg(healthy_life_expectancy) FILTER (life_fits) AS healthy_life_expectancy,
       count(*) AS n_rows,
       count(*) FILTER (NOT score_fits) + count(*) FILTER (NOT gdp_fits)
           + count(*) FILTER (NOT life_fits) AS n_implausible
FROM (
    SELECT *, ladder_score BETWEEN 0 AND 10 AS score_fits,
           logged_gdp_per_capita BETWEEN 4 AND 14 AS gdp_fits,
           healthy_life_expectancy BETWEEN 20 AND 100 AS life_fits
    FROM dated
)
JOIN names ON name = country_name
LEFT JOIN ({CURRENT_COUNTRY_NAMES.replace("country_renames", "folded_renames")})
    ON old_name = folded
JOIN spellings ON today = coalesce(current_name, folded)
GROUP BY 1, 2
"""
