"""Plain SQL equivalents of the queries in :mod:`wellpanel.plans.regions`."""

from wellpanel.plans.panel_sql import CONTINENT_CASE_EXPR, PANEL

REGION_ROWS = """
SELECT regional_indicator, country_name, ladder_score FROM wellbeing_snapshot
WHERE regional_indicator = 'Middle East and North Africa'
"""

DISTINCT_REGIONS = """
SELECT regional_indicator, count(*) AS n_rows FROM wellbeing_snapshot GROUP BY regional_indicator
"""

LABEL_CONTINENT = f"""
SELECT regional_indicator, country_name, ladder_score, {CONTINENT_CASE_EXPR} AS continent
FROM wellbeing_snapshot
"""

COUNTRY_REGIONS = """
SELECT country_name, min(regional_indicator) AS regional_indicator
FROM wellbeing_snapshot GROUP BY country_name
"""

_PANEL_WITH_CONTINENTS = f"""
SELECT *, {CONTINENT_CASE_EXPR} AS continent
FROM ({PANEL}) LEFT JOIN ({COUNTRY_REGIONS}) USING (country_name)
"""

CONTINENT_YEAR_MEANS = f"""
SELECT continent, year, count(*) AS n_rows, avg(ladder_score) AS avg_ladder_score,
       avg(logged_gdp_per_capita) AS avg_logged_gdp_per_capita,
       avg(healthy_life_expectancy) AS avg_healthy_life_expectancy
FROM ({_PANEL_WITH_CONTINENTS}) GROUP BY continent, year
"""

CONTINENT_MOST_FREQUENT_LEADER = f"""
SELECT continent, country_name, count(DISTINCT year) AS wins
FROM (
    SELECT * FROM ({_PANEL_WITH_CONTINENTS})
    WHERE country_name IS NOT NULL AND year IS NOT NULL AND ladder_score IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY continent, year ORDER BY ladder_score DESC) = 1
)
GROUP BY continent, country_name
QUALIFY row_number() OVER (PARTITION BY continent ORDER BY wins DESC, country_name) = 1
"""

CONTINENT_REGION_ROLLUP = f"""
SELECT CASE grouping(continent, regional_indicator)
           WHEN 0 THEN 'region' WHEN 1 THEN 'continent' ELSE 'world'
       END AS summary_level,
       continent, regional_indicator, count(*) AS n_rows,
       count(DISTINCT country_name) AS n_countries, avg(ladder_score) AS avg_ladder_score,
       max(ladder_score) AS max_ladder_score
FROM ({LABEL_CONTINENT}) GROUP BY ROLLUP (continent, regional_indicator)
"""

CONTINENT_VARIANCE_DECOMPOSITION = f"""
SELECT year, count(*) AS n_values, var_pop(continent_mean) AS variance_between,
       var_pop(ladder_score - continent_mean) AS variance_within,
       variance_between / nullif(round(var_pop(ladder_score), 15), 0) AS share_between
FROM (
    SELECT *, avg(ladder_score) OVER (PARTITION BY year, continent) AS continent_mean
    FROM ({_PANEL_WITH_CONTINENTS}) WHERE year IS NOT NULL AND ladder_score IS NOT NULL
)
GROUP BY year
"""
