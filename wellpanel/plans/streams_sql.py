"""SQL for the expected output of :mod:`wellpanel.plans.streams` after processing the full feed."""

from wellpanel.plans.regions_sql import COUNTRY_REGIONS
from wellpanel.plans.revisions_sql import (
    WINNING_REVISIONS,
    MEASURE_COLUMNS_SQL,
    HISTORY_UPSERT,
    KEYED_REVISIONS,
)

LATEST_REVISIONS = f"""
SELECT country_name, year, {MEASURE_COLUMNS_SQL}, revision_id, issued_at
FROM ({WINNING_REVISIONS}) WHERE change_type <> 'delete'
"""

YEARLY_LEADERS = f"""
SELECT DISTINCT year, country_name, life_ladder AS ladder_score FROM ({HISTORY_UPSERT})
WHERE country_name IS NOT NULL AND year IS NOT NULL
QUALIFY life_ladder = max(life_ladder) OVER (PARTITION BY year)
"""

REGION_YEAR_MEANS = f"""
SELECT regional_indicator, year, count(*) AS n_countries, avg(life_ladder) AS avg_ladder_score
FROM ({LATEST_REVISIONS}) LEFT JOIN ({COUNTRY_REGIONS}) USING (country_name)
GROUP BY regional_indicator, year
"""

DAILY_REVISION_COUNTS = """
SELECT issued_at::DATE AS issue_day,
       count(*) FILTER (NOT is_late) AS n_on_time,
       count(*) FILTER (NOT is_late AND change_type = 'delete') AS n_deletes,
       count(*) FILTER (is_late) AS n_late
FROM (
    SELECT DISTINCT *, received_at > issued_at + INTERVAL 168 HOURS AS is_late
    FROM history_revisions
)
GROUP BY issue_day
"""

REVISION_ALERTS = f"""
SELECT revision_id, country_name, year, published_score, life_ladder AS revised_score,
       (life_ladder - published_score) / nullif(published_score, 0) * 100 AS pct_change
FROM ({KEYED_REVISIONS})
JOIN (
    SELECT country_name, year, max(life_ladder) AS published_score
    FROM wellbeing_history GROUP BY country_name, year
) USING (country_name, year)
WHERE change_type <> 'delete' AND abs(pct_change) > 10
"""
