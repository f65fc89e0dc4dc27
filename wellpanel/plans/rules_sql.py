"""Plain SQL equivalents of the queries in :mod:`wellpanel.plans.rules`."""

_RULE_MATCHES_CTE = """
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM wellbeing_snapshot),
matches AS (
    SELECT row_no, rule_set, rule_id, rule_label,
           row_number() OVER (PARTITION BY row_no, rule_set ORDER BY rule_no, rule_id) = 1 AS wins
    FROM numbered JOIN label_rules
      ON (region_contains IS NULL OR contains(regional_indicator, region_contains))
     AND (only_countries IS NULL OR list_contains(only_countries, country_name))
     AND list_contains(except_countries, country_name) IS NOT TRUE
),
winners AS (SELECT * FROM matches WHERE wins)
"""

LABEL_BY_RULE_TABLE = f"""
{_RULE_MATCHES_CTE}
SELECT rule_set, country_name, regional_indicator, rule_id,
       coalesce(rule_label, 'Not classified') AS label
FROM (
    SELECT *, unnest((SELECT list(DISTINCT rule_set) FROM label_rules)) AS rule_set FROM numbered
)
LEFT JOIN winners USING (row_no, rule_set)
"""

RULE_COVERAGE_AUDIT = f"""
{_RULE_MATCHES_CTE}
SELECT rule_id, rule_set, count(row_no) AS n_matched, count(*) FILTER (wins) AS n_won,
       CASE WHEN n_matched = 0 THEN 'dead' WHEN n_won = 0 THEN 'hidden' ELSE 'active' END AS status
FROM label_rules LEFT JOIN matches USING (rule_id, rule_set)
GROUP BY rule_id, rule_set
"""

RELABEL_IMPACT = f"""
{_RULE_MATCHES_CTE}
SELECT coalesce(c.rule_label, 'Not classified') AS current_label,
       coalesce(p.rule_label, 'Not classified') AS proposed_label,
       count(*) AS n_rows, count(DISTINCT country_name) AS n_countries,
       avg(ladder_score) AS avg_ladder_score
FROM numbered
LEFT JOIN (SELECT * FROM winners WHERE rule_set = 'current') AS c USING (row_no)
LEFT JOIN (SELECT * FROM winners WHERE rule_set = 'proposed') AS p USING (row_no)
GROUP BY ALL
"""
