"""SQL equivalents of the jobs that parse and profile raw lines."""

from heatrank.plans.assignment_sql import IN_BOX


def parse_decimal_sql(expr: str) -> str:
    """Build a SQL expression that parses ``expr`` as a plain decimal, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+([.][0-9]+)?') THEN {expr}::DOUBLE END"


def span(start: int, end: int) -> str:
    """Build a SQL expression for a trimmed substring of ``line``, or null if blank."""
    return f"nullif(trim(line[{start}:{end}], ' '), '')"


GAZETTEER_CELLS = r"""
gazetteer_fields AS (
    SELECT file_name, line_no, line,
           [CASE WHEN regexp_full_match(field, '"([^"]|"")*"')
                 THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1)]
               AS fields
    FROM gazetteer_lines
),
headers AS (
    SELECT file_name, min(line_no) AS header_no, arg_min(fields, line_no) AS names
    FROM gazetteer_fields GROUP BY file_name
),
cells AS (
    SELECT file_name, line_no, unnest(names) AS column_name, nullif(unnest(fields), '') AS text
    FROM gazetteer_fields JOIN headers USING (file_name)
    WHERE line_no > header_no AND line <> '' AND len(fields) <= len(names)
)"""

CITIES = f"""{GAZETTEER_CELLS},
cities AS (
    SELECT max(text) FILTER (column_name = 'name') AS name,
           max({parse_decimal_sql("text")}) FILTER (column_name = 'lat') AS lat,
           max({parse_decimal_sql("text")}) FILTER (column_name = 'lon') AS lon
    FROM cells GROUP BY file_name, line_no HAVING bool_or(column_name = 'typ' AND text = 'Stadt')
)"""

STATIONS = f"""
stations AS (
    SELECT {span(1, 11)} AS station_id, {parse_decimal_sql(span(13, 20))} AS latitude,
           {parse_decimal_sql(span(22, 30))} AS longitude, {parse_decimal_sql(span(32, 37))} AS elevation,
           {span(39, 40)} AS state, {span(42, 71)} AS station_name, {span(73, 75)} AS gsn_flag,
           {span(77, 79)} AS hcn_crn_flag, {span(81, 85)} AS wmo_id
    FROM station_lines WHERE trim(line, ' ') <> ''
)"""

PARSED_OBSERVATIONS = f"""
parsed AS (
    SELECT file_name, line_no, line, fields[1] AS station_id,
           CASE WHEN regexp_full_match(fields[2], '[0-9]{{8}}') AND fields[2] >= '0001'
                THEN try_strptime(fields[2], '%Y%m%d')::DATE END AS obs_date,
           fields[3] AS element, {parse_decimal_sql("fields[4]")} AS value,
           fields[5] AS m_flag, fields[6] AS q_flag, fields[7] AS s_flag, fields[8] AS obs_time,
           CASE WHEN line = '' THEN 'empty'
                WHEN len(fields) > 8 THEN 'too_many_fields'
                WHEN obs_date IS NULL THEN 'bad_date'
                WHEN fields[4] IS NOT NULL AND value IS NULL THEN 'bad_value'
                ELSE 'accepted' END AS verdict
    FROM (SELECT *, [nullif(field, '') FOR field IN string_split(line, ',')] AS fields
          FROM observation_lines)
)"""

NEAR_STATIONS = f"""{CITIES}, {STATIONS},
near AS (SELECT * FROM stations JOIN cities ON {IN_BOX} WHERE station_id IS NOT NULL)"""

INFER_COLUMN_TYPES = f"""
WITH {GAZETTEER_CELLS},
counted AS (
    SELECT column_name, count(text) AS filled,
           count(text) - count({parse_decimal_sql("text")}) AS non_numeric,
           count(text) FILTER (contains(text, '.') OR try_cast(text AS BIGINT) IS NULL)
               AS non_integer
    FROM (SELECT column_name, text FROM cells UNION ALL SELECT unnest(names), NULL FROM headers)
    GROUP BY column_name
)
SELECT column_name,
       CASE WHEN filled = 0 OR non_numeric > 0 THEN 'string'
            WHEN non_integer = 0 THEN 'bigint' ELSE 'double' END AS inferred_type,
       filled, non_numeric
FROM counted"""

INFER_FIXED_WIDTH_LAYOUT = """
WITH marks AS (
    SELECT file_name, line_no, position
    FROM (SELECT *, unnest(range(1, length(line) + 1)) AS position FROM station_lines)
    WHERE line[position] NOT IN (' ', chr(9))
),
runs AS (
    SELECT *, position - dense_rank() OVER (PARTITION BY file_name ORDER BY position) AS run
    FROM marks
)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY run)::INT AS field_no,
       min(position)::INT AS start_pos, max(position)::INT AS end_pos,
       count(DISTINCT line_no) AS filled_lines
FROM runs GROUP BY file_name, run"""

SCAN_FIXED_WIDTH = f"WITH {STATIONS} SELECT * FROM stations"

COLUMN_CONVERTERS = f"""
WITH {PARSED_OBSERVATIONS},
timed AS (
    SELECT *, CASE WHEN regexp_full_match(obs_time, '[0-9]{{4}}') THEN obs_time::INT END AS clock
    FROM parsed WHERE verdict NOT IN ('empty', 'too_many_fields')
)
SELECT station_id, obs_date, element, value / 10 AS amount,
       CASE WHEN clock <= 2400 AND clock % 100 < 60 THEN clock // 100 * 60 + clock % 100 END
           AS minute_of_day
FROM timed"""

QUARANTINE_ROWS = f"""
WITH {PARSED_OBSERVATIONS}
SELECT file_name, line_no, line, verdict AS reject_reason
FROM parsed WHERE verdict NOT IN ('empty', 'accepted')"""

LOAD_AUDIT = f"""
WITH {NEAR_STATIONS}, {PARSED_OBSERVATIONS},
judged AS (
    SELECT file_name,
           CASE WHEN verdict = 'empty' THEN 'empty'
                WHEN verdict <> 'accepted' THEN 'rejected'
                WHEN element IS DISTINCT FROM 'TMAX' THEN 'other'
                WHEN station_id IN (SELECT station_id FROM near) THEN 'loaded'
                WHEN station_id IN (SELECT station_id FROM stations) THEN 'far'
                ELSE 'unlisted' END AS outcome
    FROM parsed
)
SELECT file_name, count(*) AS total_lines,
       count(*) FILTER (outcome = 'empty') AS empty_lines,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'other') AS other_element,
       count(*) FILTER (outcome = 'unlisted') AS unlisted_station,
       count(*) FILTER (outcome = 'far') AS far_station,
       count(*) FILTER (outcome = 'loaded') AS loaded
FROM judged GROUP BY file_name"""
