"""Plain SQL equivalents of the jobs in :mod:`wellpanel.plans.trends`."""

from wellpanel.plans.panel_sql import BEST_YEARLY_SCORES, PANEL, SCORED_ROWS

_KEYED_ROWS = (
    f"SELECT * FROM ({PANEL}) WHERE country_name IS NOT NULL AND year IS NOT NULL"
)

COUNTRY_MEANS_SINCE = f"""
SELECT country_name, avg(healthy_life_expectancy) AS avg_healthy_life_expectancy,
       count(healthy_life_expectancy) AS n_values, count(country_name) AS num_registers
FROM ({PANEL}) WHERE year > 2016 GROUP BY country_name
"""

YEARLY_MEAN_CHANGES = f"""
WITH means AS (
    SELECT year, measure, count(value) AS n_values, avg(value) AS mean_value
    FROM ({PANEL}) UNPIVOT INCLUDE NULLS (
        value FOR measure IN (ladder_score, logged_gdp_per_capita, healthy_life_expectancy)
    )
    WHERE year IS NOT NULL GROUP BY year, measure
)
SELECT m.*, (m.mean_value - base.mean_value) / nullif(base.mean_value, 0) * 100 AS pct_change
FROM means AS m LEFT JOIN means AS base ON base.measure = m.measure AND base.year = m.year - 1
"""

LIKE_FOR_LIKE_GDP_CHANGE = """
WITH base AS (
    SELECT country_name, avg(log_gdp_per_capita) AS b FROM wellbeing_history
    WHERE year = 2020 AND country_name IS NOT NULL GROUP BY country_name
),
target AS (
    SELECT country_name, avg(logged_gdp_per_capita) AS t FROM wellbeing_snapshot
    WHERE country_name IS NOT NULL GROUP BY country_name
)
SELECT count(b + t) AS n_matched,
       count(b) FILTER (t IS NULL) AS n_base_only,
       count(t) FILTER (b IS NULL) AS n_target_only,
       avg(b) FILTER (t IS NOT NULL) AS base_mean,
       avg(t) FILTER (b IS NOT NULL) AS target_mean,
       (target_mean - base_mean) / nullif(base_mean, 0) * 100 AS pct_change
FROM base FULL JOIN target USING (country_name)
"""

COUNTRY_YEAR_OVER_YEAR = f"""
SELECT *, (ladder_score - previous_score) / nullif(previous_score, 0) * 100 AS pct_change
FROM (
    SELECT *, lag(year) OVER own AS previous_year, lag(ladder_score) OVER own AS previous_score
    FROM ({BEST_YEARLY_SCORES}) WINDOW own AS (PARTITION BY country_name ORDER BY year)
)
"""

ROLLING_LIFE_EXPECTANCY = f"""
SELECT country_name, year,
       avg(healthy_life_expectancy) OVER span AS avg_healthy_life_expectancy,
       count(*) OVER span AS num_registers
FROM ({_KEYED_ROWS})
WINDOW span AS (PARTITION BY country_name ORDER BY year RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)
QUALIFY row_number() OVER (PARTITION BY country_name, year) = 1
"""

INTERPOLATED_PANEL = f"""
WITH known AS (
    SELECT country_name, year, max(logged_gdp_per_capita) AS gdp FROM ({_KEYED_ROWS})
    WHERE logged_gdp_per_capita IS NOT NULL GROUP BY country_name, year
),
calendar AS (
    SELECT country_name, unnest(generate_series(min(year), max(year))) AS year
    FROM known GROUP BY country_name
)
SELECT c.country_name, c.year,
       if(a.year = b.year, a.gdp, a.gdp + (b.gdp - a.gdp) * (c.year - a.year) / (b.year - a.year))
           AS logged_gdp_per_capita,
       a.year <> b.year AS is_filled
FROM calendar AS c
ASOF JOIN known AS a ON a.country_name = c.country_name AND c.year >= a.year
ASOF JOIN known AS b ON b.country_name = c.country_name AND c.year <= b.year
"""

_LATEST_VALUE_TEMPLATE = """
first({0} ORDER BY year DESC, {0} DESC) FILTER ({0} IS NOT NULL) AS {0},
max(year) FILTER (keyed.{0} IS NOT NULL) AS {1}
"""

LATEST_KNOWN_VALUES = f"""
SELECT country_name,
       {_LATEST_VALUE_TEMPLATE.format("ladder_score", "ladder_year")},
       {_LATEST_VALUE_TEMPLATE.format("logged_gdp_per_capita", "gdp_year")},
       {_LATEST_VALUE_TEMPLATE.format("healthy_life_expectancy", "life_year")}
FROM ({_KEYED_ROWS}) AS keyed GROUP BY country_name
"""

_YEAR_COLUMNS = ", ".join(
    f"avg(ladder_score) FILTER (year = {year}) AS y{year}" for year in range(2005, 2022)
)

LADDER_BY_YEAR_WIDE = f"""
SELECT country_name, {_YEAR_COLUMNS}
FROM ({PANEL}) WHERE country_name IS NOT NULL GROUP BY country_name
"""

COUNTRY_TREND_SLOPES = f"""
SELECT country_name, n_rows, if(abs(slope) < 1e-9, 0, slope) AS slope,
       mean_score + lines.slope * (2021 - mean_year) AS fitted_2021
FROM (
    SELECT country_name, count(*) AS n_rows, avg(ladder_score) AS mean_score,
           avg(year) AS mean_year,
           if(min(year) < max(year), regr_slope(ladder_score, year), NULL) AS slope
    FROM ({SCORED_ROWS}) GROUP BY country_name
) AS lines
"""

GDP_CHANGE_DECOMPOSITION = """
WITH base AS (
    SELECT country_name, log_gdp_per_capita AS gdp FROM wellbeing_history
    WHERE year = 2020 AND gdp IS NOT NULL
),
target AS (
    SELECT country_name, logged_gdp_per_capita AS gdp FROM wellbeing_snapshot WHERE gdp IS NOT NULL
),
means AS (
    SELECT (SELECT avg(gdp) FROM base) AS old,
           (SELECT avg(gdp) FROM base SEMI JOIN target USING (country_name)) AS old_stayers,
           (SELECT avg(gdp) FROM target SEMI JOIN base USING (country_name)) AS new_stayers,
           (SELECT avg(gdp) FROM target) AS new
)
SELECT (new - old) / nullif(old, 0) * 100 AS pct_change,
       (old_stayers - old) / nullif(old, 0) * 100 AS from_leavers,
       (new_stayers - old_stayers) / nullif(old, 0) * 100 AS from_stayers,
       (new - new_stayers) / nullif(old, 0) * 100 AS from_entrants
FROM means
"""
