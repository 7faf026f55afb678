"""DuckDB SQL equivalents of the queries in :mod:`gaugebook.queries.steps`."""

from gaugebook.queries.common_sql import (
    PARSED_CATALOG,
    HAS_NUMERIC_SOURCE,
    IS_REPORT,
    METER_LINES,
    NAMED_FILES,
    STATION_NAMES,
    NUMBER,
    REPORTS,
    DEDUPED_REPORTS,
    typed_measures,
)
from gaugebook.schemas import MEASURES

_REPORT_KEYS = "seq, station, date, report_type, source"
_DIRTY_FLAGS = ", ".join(
    f"bool_or({name} <> '' AND NOT regexp_full_match({name}, '{NUMBER}')) AS dirty_{name}"
    for name in MEASURES
)
_SCRUBBED = ", ".join(
    f"if(dirty_{name}, regexp_replace({name}, '[^0-9.]', '', 'g'), {name}) AS {name}"
    for name in MEASURES
)
_REQUEST_DAYS = """request_days AS (
    SELECT request, station, start_date AS first_day,
           unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT *, row_number() OVER () AS request FROM range_requests)
    WHERE start_date <= end_date)"""

PUBLISHED_ENTRIES = f"""
WITH {PARSED_CATALOG}
SELECT row_number() OVER (ORDER BY line_no) + 7 AS entry_no, token[1] AS awsmsc, token[2] AS wban,
       coalesce(array_to_string(token[3:], ' '), '') AS name
FROM tokens QUALIFY len(token) >= 2
"""

METER_FILE_TEXT = f"""
WITH {METER_LINES},
cells AS (
    SELECT folder, file_name, line_no, nullif(fields[place], '') AS value, lower(header[place]) AS name,
           row_number() OVER (PARTITION BY folder, file_name, line_no, name ORDER BY place) AS turn
    FROM (SELECT *, generate_subscripts(header, 1) AS place FROM meter_text WHERE ends_with(file_name, '.csv')))
SELECT * EXCLUDE (folder, file_name, line_no)
FROM (PIVOT cells ON if(turn = 1, name, name || '#' || turn) USING first(value) GROUP BY folder, file_name, line_no)
"""

AREA_ENTRIES = """
SELECT * FROM stations
WHERE contains(name, 'HOUSTON') OR station IN (SELECT awsmsc || wban FROM extra_stations)
"""

REPORT_ROWS = f"SELECT {_REPORT_KEYS} FROM raw_observations WHERE {IS_REPORT}"

ROWS_WITH_STATION_NAME = f"""
WITH {STATION_NAMES} SELECT seq, station, station_name FROM raw_observations JOIN names USING (station)
"""

DEDUPED_BY_TEXT_PRIORITY = f"WITH {DEDUPED_REPORTS} SELECT {_REPORT_KEYS} FROM winners"

DEDUPED_BY_NUMERIC_PRIORITY = f"""
WITH {REPORTS}
SELECT seq, station, date, report_type, source::BIGINT AS source
FROM reports WHERE {HAS_NUMERIC_SOURCE}
QUALIFY row_number() OVER (PARTITION BY station, date ORDER BY source::BIGINT DESC, seq DESC) = 1
"""

FILE_SCRUBBED_OBSERVATIONS = f"""
WITH {DEDUPED_REPORTS}, {STATION_NAMES},
files AS (SELECT file_id, {_DIRTY_FLAGS} FROM raw_observations GROUP BY file_id),
scrubbed AS (SELECT {_REPORT_KEYS}, {_SCRUBBED} FROM winners JOIN files USING (file_id))
SELECT station, station_name, date, report_type, source, {typed_measures()}
FROM scrubbed JOIN names USING (station)
"""

LAST_DAYS = f"WITH {REPORTS} SELECT station, max(date)::DATE AS last_day FROM reports GROUP BY 1"

COMPLETE_DAY_OBSERVATIONS = f"""
{DEDUPED_BY_TEXT_PRIORITY} QUALIFY date::DATE < max(date::DATE) OVER (PARTITION BY station)
"""

COMPLETE_DAY_SUMMARY = f"""
WITH {STATION_NAMES}
SELECT station, station_name, min(date) AS min_date, max(date) AS max_date, count(*) AS rows_added
FROM ({COMPLETE_DAY_OBSERVATIONS}) JOIN names USING (station) GROUP BY ALL
"""

STORED_WATERMARKS = """
SELECT station, max(date) AS mark, mark::DATE + 1 AS start_date FROM stored_observations GROUP BY 1
"""

FOLDER_WATERMARKS = f"""
WITH {NAMED_FILES}
SELECT folder, max(file_date) AS mark,
       CASE WHEN mark > DATE '2023-02-01' THEN (mark + INTERVAL 1 MONTH)::DATE
            ELSE DATE '2023-02-01' END AS start_date
FROM named_files GROUP BY folder
"""

REQUESTED_DAYS = f"""
WITH {_REQUEST_DAYS}
SELECT station, day, count(*) AS requests FROM request_days WHERE station IS NOT NULL GROUP BY ALL
"""

REQUESTED_MONTHS = f"""
WITH {_REQUEST_DAYS}
SELECT station, min(day) AS start_date, max(day) AS end_date,
       datediff('month', first_day, day)::INT + 1 AS chunk_no
FROM request_days GROUP BY request, station, chunk_no
"""

SORTED_OBSERVATIONS = (
    "SELECT * FROM stored_observations ORDER BY date, source NULLS LAST"
)
