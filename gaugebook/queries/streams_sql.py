"""DuckDB SQL that reproduces the final results of :mod:`gaugebook.queries.streams`."""

from gaugebook.queries.common_sql import CLEAN, METER_LINES, REPORTS, typed_measures

DATED_METER_LINES = f"""
WITH {METER_LINES}
SELECT folder, file_date, ts, kwh, flag FROM meter_lines WHERE file_date IS NOT NULL
"""

CLOSED_DAY_OBSERVATIONS = f"""
WITH {REPORTS},
timely AS (
    SELECT *, date::DATE + INTERVAL 96 HOUR AS deadline FROM reports
    WHERE received_at >= date AND received_at < deadline)
SELECT station, date, report_type, source, {typed_measures()}
FROM timely WHERE deadline <= (SELECT max(date) FROM timely)
QUALIFY row_number() OVER (PARTITION BY station, date ORDER BY source DESC NULLS LAST, seq DESC) = 1
"""

RANKED_OBSERVATIONS = f"WITH {CLEAN} SELECT * FROM clean"

STATION_PROGRESS = f"""
WITH {REPORTS}
SELECT station, count(*) AS reports, min(date) AS first_time, max(date) AS last_time,
       max(date)::DATE + 1 AS resume_date,
       first(seq ORDER BY date DESC, source DESC NULLS LAST, seq DESC) AS last_seq
FROM reports WHERE date <= received_at GROUP BY station
"""

CLOSED_MONTH_TOTALS = """
WITH timely AS (
    SELECT *, date_trunc('month', ts)::DATE AS month_start,
           month_start + INTERVAL 1 MONTH + INTERVAL 72 HOUR AS deadline
    FROM meter_intervals WHERE received_at < deadline
    QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY seq DESC) = 1)
SELECT meter_id, month_start, count(*) AS readings, count(*) FILTER (flag = 'E') AS estimated_readings,
       sum(kwh) AS kwh_sum
FROM timely WHERE kwh IS NOT NULL AND deadline <= (SELECT max(received_at) FROM meter_intervals)
GROUP BY ALL
"""

STATION_OUTAGES = """
SELECT station, received_at AS silent_since, received_at + INTERVAL 96 HOUR AS alert_at,
       lead(received_at) OVER (PARTITION BY station ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT station, received_at FROM raw_observations WHERE station IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM raw_observations)) > alert_at
"""
