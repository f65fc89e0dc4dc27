"""Plain SQL equivalents of the queries in :mod:`wellpanel.plans.rankings`."""

from wellpanel.plans.panel_sql import BEST_YEARLY_SCORES, HISTORY_ROWS, PANEL

RANK_WITHIN_YEAR = f"""
SELECT country_name, year, ladder_score,
       rank() OVER (PARTITION BY year ORDER BY ladder_score DESC NULLS LAST) AS year_rank
FROM ({PANEL})
"""

LEADERS_PER_YEAR = f"""
SELECT year, country_name, ladder_score FROM ({RANK_WITHIN_YEAR}) WHERE year_rank = 1
"""

LEADER_WIN_COUNTS = f"""
SELECT country_name, count(*) AS wins, count(DISTINCT year) AS years_won,
       min(year) AS first_win, max(year) AS last_win
FROM ({LEADERS_PER_YEAR}) GROUP BY country_name
"""

TOP_K_ROWS = f"""
SELECT row_number() OVER (
           ORDER BY ladder_score DESC NULLS LAST, country_name NULLS LAST, year NULLS LAST
       ) AS place,
       country_name, year, ladder_score
FROM ({PANEL}) QUALIFY place <= 10
"""

TOP_COUNTRIES_HISTORY = f"""
{HISTORY_ROWS}
WHERE country_name IN (
    SELECT country_name FROM wellbeing_snapshot
    QUALIFY ladder_score = max(ladder_score) OVER (PARTITION BY regional_indicator)
)
"""

RANK_WITHIN_REGION = """
SELECT country_name, regional_indicator, ladder_score,
       rank() OVER (ORDER BY ladder_score DESC NULLS LAST) AS world_rank,
       rank() OVER (own_region ORDER BY ladder_score DESC NULLS LAST) AS region_rank,
       avg(ladder_score) OVER own_region AS region_mean,
       max(ladder_score) OVER own_region - ladder_score AS gap_to_leader
FROM wellbeing_snapshot WINDOW own_region AS (PARTITION BY regional_indicator)
"""

TOP_GDP_RANK_BY_YEAR = f"""
SELECT year, country_name, logged_gdp_per_capita, ladder_score,
       rank() OVER (own_year ORDER BY ladder_score DESC NULLS LAST) AS happiness_ranking,
       count(*) OVER own_year AS n_rows
FROM ({PANEL}) WHERE year IS NOT NULL
WINDOW own_year AS (PARTITION BY year)
QUALIFY row_number() OVER (
    own_year ORDER BY logged_gdp_per_capita DESC NULLS LAST, country_name NULLS LAST,
                      ladder_score DESC NULLS LAST
) = 1
"""

RANK_MOVERS = """
WITH earlier AS (
    SELECT country_name, rank() OVER (ORDER BY max(life_ladder) DESC) AS rank_2020
    FROM wellbeing_history
    WHERE year = 2020 AND country_name IS NOT NULL AND life_ladder IS NOT NULL
    GROUP BY country_name
),
later AS (
    SELECT country_name, rank() OVER (ORDER BY max(ladder_score) DESC) AS rank_2021
    FROM wellbeing_snapshot WHERE country_name IS NOT NULL AND ladder_score IS NOT NULL
    GROUP BY country_name
)
SELECT *, rank_2020 - rank_2021 AS places_gained FROM earlier JOIN later USING (country_name)
"""

TOP_DECILE_STREAKS = f"""
WITH top_tenth AS (
    SELECT country_name, year FROM ({BEST_YEARLY_SCORES})
    QUALIFY 10 * (rank() OVER (PARTITION BY year ORDER BY ladder_score DESC) - 1)
          < count(*) OVER (PARTITION BY year)
)
SELECT country_name, min(year) AS first_year, max(year) AS last_year, count(*) AS n_years
FROM (
    SELECT *, year - row_number() OVER (PARTITION BY country_name ORDER BY year) AS run
    FROM top_tenth
)
GROUP BY country_name, run
"""

DECILE_TRANSITIONS = f"""
WITH placed AS (
    SELECT country_name, year,
           (rank() OVER (PARTITION BY year ORDER BY ladder_score DESC) - 1) * 10
               // count(*) OVER (PARTITION BY year) + 1 AS decile
    FROM ({BEST_YEARLY_SCORES})
)
SELECT a.decile AS from_decile, b.decile AS to_decile, count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY a.decile) AS share
FROM placed a JOIN placed b ON a.country_name = b.country_name AND a.year + 1 = b.year
GROUP BY a.decile, b.decile
"""
