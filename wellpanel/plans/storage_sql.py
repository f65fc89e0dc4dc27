"""Plain SQL equivalents of the jobs in :mod:`wellpanel.plans.storage`."""

from wellpanel.columns import ALL_MEASURES, HISTORY_NAMES
from wellpanel.plans.panel_sql import HISTORY_ROWS, PANEL, SNAPSHOT_ROWS

HARMONISED_PANEL = PANEL

HISTORY_THROUGH_CSV = """
SELECT nullif(country_name, '') AS country_name, year::BIGINT AS year, life_ladder,
       log_gdp_per_capita, healthy_life_expectancy_at_birth
FROM wellbeing_history
"""

PUBLISHED_SCORES = (
    "SELECT country_name, regional_indicator, ladder_score FROM wellbeing_snapshot"
)

EDITION_ROLLOVER = (
    f"{SNAPSHOT_ROWS} UNION ALL {HISTORY_ROWS} WHERE year IS DISTINCT FROM 2021"
)

_BASE_AND_NEW_VALUES = " UNION ALL ".join(f"""
    SELECT '{measure}' AS measure, base, new
    FROM (
        SELECT country_name, max({HISTORY_NAMES.get(measure, measure)}) AS base
        FROM wellbeing_history WHERE year = 2020 GROUP BY 1
    )
    FULL JOIN (SELECT country_name, max({measure}) AS new FROM wellbeing_snapshot GROUP BY 1)
        USING (country_name)
    WHERE country_name IS NOT NULL
    UNION ALL SELECT '{measure}', NULL, NULL
    """ for measure in ALL_MEASURES)

EDITION_AUDIT = f"""
WITH sides AS ({_BASE_AND_NEW_VALUES}),
counts AS (
    SELECT measure, count(base) AS n_base, count(new) AS n_new,
           count(base) FILTER (new IS NULL) AS n_lost
    FROM sides GROUP BY measure
),
gaps AS (
    SELECT measure, abs(sum(weight) OVER (PARTITION BY measure ORDER BY x)) AS gap
    FROM (
        SELECT measure, unnest([base, new]) AS x, unnest([n_new, -n_base]) AS weight
        FROM sides JOIN counts USING (measure)
    )
    WHERE x IS NOT NULL AND weight <> 0
),
audit AS (
    SELECT counts.*, gap / (n_base * n_new) AS drift,
           coalesce(20 * gap <= n_base * n_new AND 5 * n_lost <= n_base, false) AS passed
    FROM counts LEFT JOIN (SELECT measure, max(gap) AS gap FROM gaps GROUP BY 1) USING (measure)
)
SELECT *, if(bool_and(passed) OVER (), (SELECT count(*) FROM wellbeing_snapshot), 0) AS n_published
FROM audit
"""
