"""Shared fragments for the DuckDB reference queries in the ``*_sql`` modules.

The queries read the input tables by name and favour clarity and correctness over performance.
"""

SNAPSHOT_ROWS = """
SELECT country_name, 2021::BIGINT AS year, ladder_score, logged_gdp_per_capita,
       healthy_life_expectancy
FROM wellbeing_snapshot
"""

HISTORY_ROWS = """
SELECT country_name, year::BIGINT AS year, life_ladder AS ladder_score,
       log_gdp_per_capita AS logged_gdp_per_capita,
       healthy_life_expectancy_at_birth AS healthy_life_expectancy
FROM wellbeing_history
"""

PANEL = f"{SNAPSHOT_ROWS} UNION ALL {HISTORY_ROWS}"

SCORED_ROWS = f"""
SELECT country_name, year, ladder_score FROM ({PANEL})
WHERE country_name IS NOT NULL AND year IS NOT NULL AND ladder_score IS NOT NULL
"""

BEST_YEARLY_SCORES = f"""
SELECT country_name, year, max(ladder_score) AS ladder_score FROM ({SCORED_ROWS}) GROUP BY ALL
"""

# Map a row to its continent using the country names and region keywords of the published report.
CONTINENT_CASE_EXPR = """
CASE
    WHEN country_name IN ('Australia', 'New Zealand') THEN 'Oceania'
    WHEN contains(regional_indicator, 'Middle East') AND coalesce(country_name, '') NOT IN (
        'Lybia', 'Morocco', 'Algeria', 'Tunisia', 'Palestinian Territories', 'Egypt'
    ) THEN 'Asia'
    WHEN contains(regional_indicator, 'Africa') THEN 'Africa'
    WHEN contains(regional_indicator, 'America') THEN 'America'
    WHEN contains(regional_indicator, 'Asia') THEN 'Asia'
    WHEN contains(regional_indicator, 'Europe') THEN 'Europe'
    WHEN contains(regional_indicator, 'Commonwealth') THEN 'Unknown'
    ELSE 'Not classified'
END
"""
