"""Plain SQL equivalent of the report in :mod:`wellpanel.plans.report`."""

from wellpanel.plans import answers_sql as answers

PRIMARY_METRICS = f"""
SELECT 'Ejercicio1' AS folder, NULL::VARCHAR AS continent, country_name, ladder_score AS figure
FROM ({answers.HAPPIEST_COUNTRY})
UNION ALL
SELECT 'Ejercicio2', continent, country_name, ladder_score FROM ({answers.LEADERS_BY_CONTINENT})
UNION ALL
SELECT 'Ejercicio3', NULL, country_name, wins FROM ({answers.MOST_FREQUENT_LEADER})
UNION ALL
SELECT 'Ejercicio4', NULL, country_name, happiness_ranking FROM ({answers.RANK_OF_TOP_GDP})
UNION ALL
SELECT 'Ejercicio5', NULL, NULL, pct_change FROM ({answers.GDP_PERIOD_CHANGE})
UNION ALL
SELECT 'Ejercicio6_1', NULL, country_name, avg_healthy_life_expectancy
FROM ({answers.TOP_MEAN_LIFE_EXPECTANCY})
UNION ALL
SELECT 'Ejercicio6_2', NULL, country_name, healthy_life_expectancy
FROM ({answers.WINNER_LIFE_EXPECTANCY_2019})
"""
