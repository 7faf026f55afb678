"""DuckDB reference SQL for :mod:`gaugebook.queries.files`."""

from gaugebook.queries.common_sql import (
    METER_LINES,
    NAMED_FILES,
    PARSED_TIMES,
    months_between,
    parse_timestamp,
)
from gaugebook.schemas import METER_COLUMNS, REPORT_COLUMNS

_FIELD = '(?:"(?:[^"]|"")*"|[^,"]*)'

FETCH_OUTCOMES = """
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY station, start_date, end_date ORDER BY response_id) AS n,
           count(*) OVER (PARTITION BY station, start_date, end_date) AS recorded
    FROM service_responses)
SELECT station, start_date, end_date, n::INT AS attempts, status,
       coalesce(status = 200, false) AS succeeded,
       CASE WHEN status = 200 THEN strlen(coalesce(body, '')) END AS body_bytes,
       CASE WHEN status = 200 THEN sha256(coalesce(body, '')) END AS body_sha256
FROM attempts
WHERE n = 3 OR n = recorded OR (status <> 429 AND status NOT BETWEEN 500 AND 599)
QUALIFY row_number() OVER (PARTITION BY station, start_date, end_date ORDER BY n) = 1
"""


def csv_records(from_clause: str, columns: tuple[str, ...] = REPORT_COLUMNS) -> str:
    """Return SQL that parses valid CSV observation records from ``from_clause``, per ``response_id``."""
    select_list = ", ".join(
        f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
        for name in columns
    )
    return rf"""
WITH lines AS (
    SELECT response_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT response_id, regexp_split_to_array(body, '\r?\n') AS parts
          FROM {from_clause})),
split AS (
    SELECT *, [CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(line || ',', '({_FIELD}),', 1)] AS fields
    FROM lines WHERE regexp_full_match(line, '{_FIELD}(?:,{_FIELD})*')),
headers AS (SELECT response_id, [lower(f) FOR f IN fields] AS header FROM split WHERE line_no = 1)
SELECT response_id, row_number() OVER (PARTITION BY response_id ORDER BY line_no) AS record_no,
       {select_list}
FROM split JOIN headers USING (response_id)
WHERE line_no > 1 AND line <> '' AND len(fields) <= len(header)
  AND list_has_all(header, ['station', 'date'])
"""


def has_observation_header(body: str) -> str:
    """Return a SQL predicate checking that ``body`` has a valid CSV header with station and date columns."""
    header = rf"lower(regexp_split_to_array({body}, '\r?\n')[1])"
    names = f"[regexp_replace(f, '^\"(.*)\"$', '\\1') FOR f IN regexp_extract_all({header} || ',', '({_FIELD}),', 1)]"
    return f"regexp_full_match({header}, '{_FIELD}(?:,{_FIELD})*') AND list_has_all({names}, ['station', 'date'])"


DOWNLOADED_RECORDS = csv_records("service_responses WHERE status = 200")

ALL_METER_LINES = f"""
WITH {METER_LINES}
SELECT folder, file_name, meter_id, ts, kwh, flag FROM meter_lines WHERE ends_with(file_name, '.csv')
"""

HEADER_LAYOUTS = rf"""
WITH files AS (
    SELECT 'weather' AS feed, coalesce(body, '') AS content, {list(REPORT_COLUMNS)} AS expected
    FROM service_responses WHERE status = 200
    UNION ALL
    SELECT 'meter', content, {list(METER_COLUMNS)} FROM meter_files WHERE ends_with(file_name, '.csv')),
layouts AS (
    SELECT feed, expected, regexp_split_to_array(content, '\r?\n')[1] AS header, count(*) AS files
    FROM files GROUP BY ALL),
named AS (
    SELECT *, CASE WHEN header = '' THEN []
                   ELSE list_distinct(string_split(lower(replace(header, '"', '')), ',')) END AS found
    FROM layouts)
SELECT feed, header, files,
       coalesce(array_to_string(list_sort([n FOR n IN expected IF NOT list_contains(found, n)]), ','),
                '') AS missing_columns,
       coalesce(array_to_string(list_sort([n FOR n IN found IF NOT list_contains(expected, n)]), ','),
                '') AS extra_columns
FROM named
"""

MONTHS_WITHOUT_DATA = rf"""
WITH {NAMED_FILES},
dated AS (
    SELECT folder, date_trunc('month', file_date)::DATE AS month_start,
           len([l FOR l IN regexp_split_to_array(content, '\r?\n')[2:] IF l <> '']) > 0 AS has_data
    FROM named_files WHERE file_date IS NOT NULL),
months AS (
    SELECT folder, {months_between("min(month_start)", "max(month_start)")} AS month_start
    FROM dated GROUP BY folder)
SELECT folder, month_start, last_day(month_start) AS month_end,
       CASE WHEN count(has_data) = 0 THEN 'no_file' ELSE 'empty_file' END AS issue
FROM months LEFT JOIN dated USING (folder, month_start)
GROUP BY folder, month_start HAVING NOT coalesce(bool_or(has_data), false)
"""

REQUESTED_ARCHIVE_ROWS = f"""
WITH {PARSED_TIMES}
SELECT seq, station, date, report_type, source, hourlydrybulbtemperature, hourlywindspeed
FROM timed
WHERE EXISTS (SELECT 1 FROM range_requests r
              WHERE r.station = timed.station AND timed.date::DATE BETWEEN start_date AND end_date)
"""

LANDED_ROWS = f"""
SELECT seq, coalesce(strftime({parse_timestamp("date")}, '%Y-%m'), 'unknown') AS obs_month,
       {", ".join(f"nullif({name}, '') AS {name}" for name in REPORT_COLUMNS)}
FROM raw_observations
"""
