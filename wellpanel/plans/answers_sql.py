"""Reference SQL for the jobs in :mod:`wellpanel.plans.answers`."""

from wellpanel.plans.panel_sql import CONTINENT_CASE_EXPR, HISTORY_ROWS, PANEL

HAPPIEST_COUNTRY = """
SELECT country_name, ladder_score FROM wellbeing_snapshot
ORDER BY ladder_score DESC NULLS LAST, country_name NULLS LAST LIMIT 1
"""

LEADERS_BY_CONTINENT = f"""
SELECT continent, country_name, ladder_score, regional_indicator,
       rank() OVER (PARTITION BY continent ORDER BY ladder_score DESC NULLS LAST)
           AS happy_by_continent_rank
FROM (SELECT *, {CONTINENT_CASE_EXPR} AS continent FROM wellbeing_snapshot)
QUALIFY happy_by_continent_rank = 1
"""

MOST_FREQUENT_LEADER = f"""
SELECT country_name, count(*) AS wins
FROM (
    SELECT country_name FROM ({PANEL})
    QUALIFY rank() OVER (PARTITION BY year ORDER BY ladder_score DESC NULLS LAST) = 1
)
GROUP BY country_name ORDER BY wins DESC, country_name NULLS LAST LIMIT 1
"""

RANK_OF_TOP_GDP = f"""
SELECT *, rank() OVER (ORDER BY ladder_score DESC NULLS LAST) AS happiness_ranking
FROM ({HISTORY_ROWS}) WHERE year = 2020
ORDER BY logged_gdp_per_capita DESC NULLS LAST, country_name NULLS LAST,
         ladder_score DESC NULLS LAST, healthy_life_expectancy DESC NULLS LAST
LIMIT 1
"""

GDP_PERIOD_CHANGE = """
SELECT base_mean, target_mean,
       (target_mean - base_mean) / nullif(base_mean, 0) * 100 AS pct_change,
       CASE sign(round(pct_change, 10))
           WHEN 1 THEN 'increase' WHEN -1 THEN 'decrease' WHEN 0 THEN 'unchanged'
       END AS direction
FROM (
    SELECT (SELECT avg(log_gdp_per_capita) FROM wellbeing_history WHERE year = 2020) AS base_mean,
           (SELECT avg(logged_gdp_per_capita) FROM wellbeing_snapshot) AS target_mean
)
"""

TOP_MEAN_LIFE_EXPECTANCY = f"""
SELECT country_name, avg(healthy_life_expectancy) AS avg_healthy_life_expectancy,
       count(country_name) AS num_registers
FROM ({PANEL}) WHERE year > 2016
GROUP BY country_name
ORDER BY round(avg_healthy_life_expectancy, 10) DESC NULLS LAST, country_name NULLS LAST LIMIT 1
"""

WINNER_LIFE_EXPECTANCY_2019 = f"""
SELECT country_name, year, healthy_life_expectancy FROM ({PANEL})
WHERE year = 2019 AND country_name = (SELECT country_name FROM ({TOP_MEAN_LIFE_EXPECTANCY}))
"""
