"""DuckDB reference SQL for :mod:`gaugebook.queries.imports`."""

from gaugebook.queries.common_sql import (
    AREA,
    CLEAN,
    PARSED_CATALOG,
    HAS_NUMERIC_SOURCE,
    IS_REPORT,
    METER_LINES,
    METER_CHUNKS,
    STATION_NAMES,
    RANGES,
    REPORTS,
    parse_measure,
    months_between,
    parse_timestamp,
    typed_measures,
)
from gaugebook.queries.files_sql import (
    DOWNLOADED_RECORDS,
    csv_records,
    has_observation_header,
)
from gaugebook.schemas import REPORT_COLUMNS

_LOADED = f"""{CLEAN}, {RANGES},
loaded AS (
    SELECT clean.* EXCLUDE (seq) FROM clean JOIN ranges USING (station)
    WHERE date::DATE BETWEEN start_date AND end_date
    QUALIFY date::DATE < max(date::DATE) OVER (PARTITION BY station))"""

_DEDUPED_BY_NUMERIC_PRIORITY = f"""{REPORTS}, {STATION_NAMES},
numeric_winners AS (
    SELECT station, station_name, date, report_type, source::BIGINT AS source, {typed_measures()}
    FROM reports JOIN names USING (station) WHERE {HAS_NUMERIC_SOURCE}
    QUALIFY row_number() OVER (PARTITION BY station, date ORDER BY source::BIGINT DESC, seq DESC) = 1)"""

AREA_LOAD_SUMMARY = f"""
WITH {_LOADED}, {AREA}
SELECT station, station_name, min(date) AS min_date, max(date) AS max_date
FROM loaded SEMI JOIN area USING (station) GROUP BY ALL
"""

OBSERVATIONS_AFTER_IMPORT = f"""
WITH {_LOADED}
SELECT * FROM stored_observations UNION ALL SELECT * FROM loaded
"""

OBSERVATIONS_FROM_FILES = f"""
WITH {PARSED_CATALOG},
records AS (SELECT * REPLACE ({parse_timestamp("date")} AS date) FROM ({DOWNLOADED_RECORDS})),
names AS (SELECT station, arg_min(name, row_no) AS station_name FROM edition GROUP BY 1)
SELECT station, station_name, date, report_type, source, {typed_measures()}
FROM records JOIN names USING (station)
WHERE {IS_REPORT} AND date::DATE BETWEEN DATE '2000-01-01' AND DATE '2024-01-10'
QUALIFY date::DATE < max(date::DATE) OVER (PARTITION BY station)
    AND row_number() OVER (
        PARTITION BY station, date
        ORDER BY source DESC NULLS LAST, response_id DESC, record_no DESC) = 1
"""


def _build_service_run_ctes(n: int, stored_table: str, responses_table: str) -> str:
    """Build the CTEs for run ``n``'s requests (``requests<n>``) and added rows (``loaded<n>``).

    The enclosing query must define a ``names`` CTE with the stations to import.
    """
    return f"""chunks{n} AS (
    SELECT station, month, greatest(first_day, month) AS first_day,
           least(last_day(month), DATE '2024-01-10') AS final_day
    FROM (
        SELECT *, {months_between("first_day", "DATE '2024-01-10'")} AS month
        FROM (SELECT station, coalesce(max(date)::DATE + 1, DATE '2000-01-01') AS first_day
              FROM names LEFT JOIN {stored_table} USING (station) GROUP BY station)
        WHERE first_day <= DATE '2024-01-10')),
endings{n} AS (
    SELECT station, month, response_id, body, coalesce(status = 200 AND {has_observation_header("body")}, false) AS ok
    FROM (
        SELECT *, row_number() OVER (PARTITION BY station, month ORDER BY response_id) AS n,
               count(*) OVER (PARTITION BY station, month) AS recorded
        FROM {responses_table})
    WHERE n = 3 OR n = recorded OR (status <> 429 AND status NOT BETWEEN 500 AND 599)
    QUALIFY row_number() OVER (PARTITION BY station, month ORDER BY n) = 1),
requests{n} AS MATERIALIZED (
    SELECT *, min(first_day) FILTER (NOT ok) OVER (PARTITION BY station) AS failed_from
    FROM chunks{n} LEFT JOIN endings{n} USING (station, month)),
records{n} AS (
    SELECT * REPLACE ({parse_timestamp("date")} AS date)
    FROM ({csv_records(f"requests{n} WHERE ok", (*REPORT_COLUMNS, "hourlycloudbase"))})),
loaded{n} AS MATERIALIZED (
    SELECT station, station_name, date, report_type, source, {typed_measures()},
           trunc({parse_measure("hourlycloudbase")})::BIGINT AS hourlycloudbase
    FROM records{n} JOIN requests{n} USING (response_id, station) JOIN names USING (station)
    WHERE {IS_REPORT} AND date::DATE BETWEEN first_day AND final_day AND coalesce(first_day < failed_from, true)
    QUALIFY date::DATE < max(date::DATE) OVER (PARTITION BY station)
        AND row_number() OVER (PARTITION BY station, date ORDER BY source DESC NULLS LAST, record_no DESC) = 1)"""


_FIRST_RUN = f"""answers AS (SELECT *, date_trunc('month', start_date)::DATE AS month FROM monthly_responses),
{_build_service_run_ctes(1, "stored_observations", "answers")}"""

ROWS_AFTER_TWO_DOWNLOADS = f"""
WITH {STATION_NAMES}, {_FIRST_RUN},
stored AS (SELECT station, date FROM stored_observations UNION ALL SELECT station, date FROM loaded1),
last_answers AS (SELECT * FROM answers QUALIFY response_id = max(response_id) OVER (PARTITION BY station, month)),
{_build_service_run_ctes(2, "stored", "last_answers")}
SELECT * EXCLUDE (hourlycloudbase), 1 AS run_no FROM loaded1
UNION ALL SELECT * EXCLUDE (hourlycloudbase), 2 FROM loaded2
"""

OBSERVATIONS_WITH_CLOUD_BASE = f"""
WITH {AREA},
names AS (
    SELECT station, arg_min(name, row_no) AS station_name FROM stations SEMI JOIN area USING (station) GROUP BY 1),
{_FIRST_RUN}
SELECT * FROM stored_observations UNION ALL BY NAME SELECT * FROM loaded1
"""

NEW_STATION_LOADS = f"""
WITH extra_stations AS (FROM main.extra_stations WHERE false), {PARSED_CATALOG},
names AS (
    SELECT station, arg_min(name, row_no) AS station_name FROM edition ANTI JOIN stations USING (station) GROUP BY 1),
{_FIRST_RUN},
asked AS (SELECT station, count(*) AS n, min(failed_from) AS failed_from FROM requests1 GROUP BY 1)
SELECT station, station_name, coalesce(n, 0) AS requests, failed_from,
       count(date) AS rows_added, min(date) AS min_date, max(date) AS max_date
FROM names LEFT JOIN asked USING (station) LEFT JOIN loaded1 USING (station, station_name)
GROUP BY ALL
"""

WEEKLY_LOADS = f"""
WITH RECURSIVE {REPORTS},
runs(run_date, station, start_date, rows_added, min_date, max_date) AS (
    SELECT DISTINCT DATE '2023-11-29', station, DATE '2000-01-01', 0::BIGINT,
           NULL::TIMESTAMP, NULL::TIMESTAMP
    FROM stations
    UNION ALL
    SELECT run_date, station, start_date, count(DISTINCT stored), min(stored), max(stored)
    FROM (
        SELECT run.*,
               CASE WHEN date::DATE < max(date::DATE) OVER (PARTITION BY run.station)
                    THEN date END AS stored
        FROM (SELECT run_date + 7 AS run_date, station,
                     coalesce(max_date::DATE + 1, start_date) AS start_date
              FROM runs WHERE runs.run_date < DATE '2024-01-10') AS run
        LEFT JOIN reports ON reports.station = run.station AND received_at::DATE <= run_date
                         AND date::DATE BETWEEN start_date AND run_date)
    GROUP BY ALL)
SELECT * FROM runs WHERE rows_added > 0
"""

CATALOG_ENTRIES = f"WITH {PARSED_CATALOG} SELECT * FROM edition"

EXTRA_STATION_HISTORY = f"""
WITH {_DEDUPED_BY_NUMERIC_PRIORITY}
SELECT * FROM numeric_winners
WHERE station IN (SELECT awsmsc || wban FROM extra_stations) AND year(date) BETWEEN 1980 AND 2023
"""

AREA_HISTORY = f"""
WITH {_DEDUPED_BY_NUMERIC_PRIORITY}
SELECT * FROM numeric_winners
WHERE station IN (SELECT station FROM stations WHERE contains(name, 'HOUSTON'))
  AND year(date) BETWEEN 2020 AND 2023
ORDER BY source
"""

METER_LINES_AFTER_IMPORT = f"""
WITH {METER_LINES}, {METER_CHUNKS},
written AS (
    SELECT meter_id AS folder, strftime(start_date, '%Y%m%d.csv') AS file_name,
           nullif(meter_id, '') AS meter_id, ts, kwh, nullif(flag, '') AS flag
    FROM pieces JOIN meter_intervals USING (meter_id) WHERE ts::DATE BETWEEN start_date AND end_date)
SELECT * FROM written
UNION ALL
SELECT folder, file_name, meter_id, ts, kwh, flag
FROM meter_lines ANTI JOIN written USING (folder, file_name) WHERE file_date IS NOT NULL
"""
