"""Reference SQL for the jobs in :mod:`wellpanel.plans.names` that can be expressed in SQL."""

COUNTRY_NAME_GROUPS = """
WITH RECURSIVE links AS (
    SELECT old_name AS a, new_name AS b FROM country_renames
    UNION SELECT new_name, old_name FROM country_renames
),
reach(name, other) AS (
    SELECT a, a FROM (SELECT a FROM links UNION SELECT country_name FROM wellbeing_history)
    WHERE a IS NOT NULL
    UNION
    SELECT name, b FROM reach JOIN links ON a = other WHERE b IS NOT NULL
)
SELECT name AS country_name, min(other) AS group_name, count(*) AS n_names,
       coalesce(sum(n_rows), 0)::BIGINT AS group_rows
FROM reach
LEFT JOIN (
    SELECT country_name AS other, count(*) AS n_rows FROM wellbeing_history GROUP BY country_name
) USING (other)
GROUP BY name
"""

CURRENT_COUNTRY_NAMES = """
WITH RECURSIVE successors AS (
    SELECT old_name, new_name FROM country_renames WHERE old_name <> new_name
    QUALIFY row_number() OVER (
        PARTITION BY old_name ORDER BY since_year DESC NULLS LAST, new_name
    ) = 1
),
reach(origin, name) AS (
    SELECT old_name, new_name FROM successors
    UNION
    SELECT origin, new_name FROM reach JOIN successors ON old_name = name
)
SELECT origin AS old_name, max(name) FILTER (new_name IS NULL) AS current_name,
       if(current_name IS NULL, NULL, count(*)) AS n_steps, current_name IS NULL AS in_cycle
FROM reach LEFT JOIN successors ON successors.old_name = name
GROUP BY origin
"""
