"""Reference SQL for the jobs in :mod:`wellpanel.plans.deliveries`."""

from wellpanel.plans.report_sql import PRIMARY_METRICS

_NUMBER_PATTERN = r"'-?[0-9]+(\.[0-9]+)?'"
_NUMBER_OR_MISSING_PATTERN = r"'|NA|-?[0-9]+(\.[0-9]+)?'"

# A line is well formed if and only if its comma-terminated fields concatenate to the whole line
# plus a trailing comma.
_PARSED_LINES = """
SELECT * EXCLUDE (pieces),
       CASE WHEN array_to_string(pieces, '') = line_text || ',' THEN [
           CASE WHEN piece LIKE '"%' THEN replace(piece[2:-3], '""', '"') ELSE left(piece, -1) END
           FOR piece IN pieces
       ] END AS fields
FROM (
    SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),') AS pieces
    FROM csv_lines WHERE line_text <> ''
)
"""

CSV_HEADER_NAMES = f"""
SELECT *, count(*) OVER (PARTITION BY file_id, canonical_name) > 1 AS collides
FROM (
    SELECT *, replace(lower(trim(raw_name, ' ')), ' ', '_') AS normalised_name,
           CASE normalised_name
               WHEN 'life_ladder' THEN 'ladder_score'
               WHEN 'log_gdp_per_capita' THEN 'logged_gdp_per_capita'
               WHEN 'healthy_life_expectancy_at_birth' THEN 'healthy_life_expectancy'
               ELSE normalised_name
           END AS canonical_name
    FROM (
        SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS raw_name
        FROM ({_PARSED_LINES}) WHERE line_no = 1
    )
)
"""

CSV_COLUMN_TYPES = f"""
WITH headers AS ({CSV_HEADER_NAMES}),
cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell
    FROM ({_PARSED_LINES})
    JOIN (SELECT file_id, count(*) AS n_fields FROM headers GROUP BY file_id) USING (file_id)
    WHERE line_no > 1 AND len(fields) = n_fields
),
counts AS (
    SELECT file_id, column_no,
           count(*) FILTER (cell NOT IN ('', 'NA')) AS n_values,
           count(*) FILTER (cell IN ('', 'NA')) AS n_missing,
           n_values - count(*) FILTER (regexp_full_match(cell, {_NUMBER_PATTERN})) AS n_text,
           count(*) FILTER (contains(cell, '.') OR length(ltrim(cell, '-')) > 18) AS n_wide
    FROM headers LEFT JOIN cells USING (file_id, column_no)
    GROUP BY file_id, column_no
)
SELECT file_id, column_no,
       CASE WHEN n_text > 0 OR n_values = 0 THEN 'string' WHEN n_wide = 0 THEN 'bigint'
            ELSE 'double' END AS inferred_type,
       n_values, n_missing, n_text
FROM counts
"""

CHECKED_LINES = f"""
WITH headers AS (
    SELECT file_id, list(canonical_name ORDER BY column_no) AS names, bool_or(collides) AS collides
    FROM ({CSV_HEADER_NAMES}) GROUP BY file_id
),
texts AS (
    SELECT *, file_kind = 'snapshot' AS is_snapshot,
           if(is_snapshot, '2021', fields[list_position(names, 'year')]) AS year_text,
           fields[list_position(names, 'ladder_score')] AS score_text,
           fields[list_position(names, 'logged_gdp_per_capita')] AS gdp_text,
           fields[list_position(names, 'healthy_life_expectancy')] AS life_text
    FROM ({_PARSED_LINES}) LEFT JOIN headers USING (file_id) WHERE line_no > 1
)
SELECT file_id, line_no, file_kind,
       nullif(fields[list_position(names, 'country_name')], '') AS country_name,
       if(is_snapshot, nullif(fields[list_position(names, 'regional_indicator')], ''), NULL)
           AS regional_indicator,
       try_cast(year_text AS BIGINT) AS year,
       try_cast(score_text AS DOUBLE) AS ladder_score,
       try_cast(gdp_text AS DOUBLE) AS logged_gdp_per_capita,
       try_cast(life_text AS DOUBLE) AS healthy_life_expectancy,
       CASE
           WHEN names IS NULL OR collides OR NOT list_has_all(names, [
               'country_name', 'ladder_score', 'logged_gdp_per_capita', 'healthy_life_expectancy',
               if(is_snapshot, 'regional_indicator', 'year')
           ]) THEN 'bad_header'
           WHEN fields IS NULL OR len(fields) <> len(names) THEN 'malformed'
           WHEN NOT regexp_full_match(year_text, '|NA|[0-9]{{4}}') THEN 'bad_year'
           WHEN NOT regexp_full_match(score_text, {_NUMBER_OR_MISSING_PATTERN})
             OR NOT regexp_full_match(gdp_text, {_NUMBER_OR_MISSING_PATTERN})
             OR NOT regexp_full_match(life_text, {_NUMBER_OR_MISSING_PATTERN}) THEN 'bad_number'
       END AS reason,
       line_text
FROM texts
"""

CSV_INGEST_PANEL = f"""
SELECT * EXCLUDE (reason, line_text) FROM ({CHECKED_LINES}) WHERE reason IS NULL
"""

CSV_QUARANTINE = f"""
SELECT file_id, line_no, reason, line_text FROM ({CHECKED_LINES}) WHERE reason IS NOT NULL
"""

REPORT_FROM_CSV = f"""
WITH loaded AS MATERIALIZED ({CSV_INGEST_PANEL}),
wellbeing_snapshot AS (SELECT * EXCLUDE (year) FROM loaded WHERE file_kind = 'snapshot'),
wellbeing_history AS (
    SELECT country_name, year, ladder_score AS life_ladder,
           logged_gdp_per_capita AS log_gdp_per_capita,
           healthy_life_expectancy AS healthy_life_expectancy_at_birth
    FROM loaded WHERE file_kind <> 'snapshot'
)
{PRIMARY_METRICS}
"""
