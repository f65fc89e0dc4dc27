"""Plain SQL equivalents of the exact statistics in :mod:`wellpanel.plans.statistics`."""

from itertools import combinations

from wellpanel.columns import ALL_MEASURES, HISTORY_NAMES
from wellpanel.plans.panel_sql import PANEL

_PAIR_CORRELATION_TEMPLATE = """
SELECT '{0}' AS measure_a, '{1}' AS measure_b, count(*) AS n_rows,
       if(min({0}) < max({0}) AND min({1}) < max({1}), corr({0}, {1}), NULL) AS correlation
FROM wellbeing_history WHERE {0} IS NOT NULL AND {1} IS NOT NULL
"""

MEASURE_CORRELATIONS = "UNION ALL".join(
    _PAIR_CORRELATION_TEMPLATE.format(*pair)
    for pair in combinations(
        sorted(HISTORY_NAMES.get(name, name) for name in ALL_MEASURES), 2
    )
)

GDP_HAPPINESS_RANK_AGREEMENT = f"""
SELECT year, count(*) AS n_rows,
       if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS rank_correlation
FROM (
    SELECT year,
           rank() OVER (PARTITION BY year ORDER BY ladder_score)
               + (count(*) OVER (PARTITION BY year, ladder_score) - 1) / 2 AS a,
           rank() OVER (PARTITION BY year ORDER BY logged_gdp_per_capita)
               + (count(*) OVER (PARTITION BY year, logged_gdp_per_capita) - 1) / 2 AS b
    FROM ({PANEL})
    WHERE year IS NOT NULL AND ladder_score IS NOT NULL AND logged_gdp_per_capita IS NOT NULL
)
GROUP BY year
"""
