"""DuckDB SQL equivalents of the queries in :mod:`gaugebook.queries.planning`."""

from gaugebook.queries.common_sql import (
    AREA,
    METER_CHUNKS,
    NAMED_FILES,
    STATION_NAMES,
    RANGES,
    months_between,
)
from gaugebook.schemas import SERVICE_MEASURES

STATION_REQUESTS = f"""
WITH {RANGES}, {STATION_NAMES}, {AREA}
SELECT station, start_date, end_date, station IN (SELECT station FROM area) AS selected,
       concat('https://weather.example/data/v1?dataset=local-climatological-data',
              '{"".join(f"&dataTypes={name}" for name in SERVICE_MEASURES)}',
              '&stations=', station, '&startDate=', start_date, '&endDate=', end_date) AS url,
       concat(station_name, '_', start_date, '_', end_date, '.csv') AS batch_name
FROM ranges JOIN names USING (station)
"""

MONTHLY_CHUNKS = f"""
WITH {RANGES},
chunks AS (
    SELECT station, greatest(start_date, month) AS start_date,
           least(end_date, last_day(month)) AS end_date
    FROM (SELECT *, {months_between("start_date", "end_date")} AS month
          FROM ranges WHERE start_date <= end_date))
SELECT station, (row_number() OVER (PARTITION BY station ORDER BY start_date))::INT AS chunk_no,
       start_date, end_date, (end_date - start_date + 1)::INT AS days
FROM chunks
"""

PENDING_METER_MONTHS = f"""
WITH {NAMED_FILES}, {METER_CHUNKS}
SELECT *, strftime(start_date, '%m/%d/%Y') AS start_text, strftime(end_date, '%m/%d/%Y') AS end_text,
       strftime(start_date, '%Y%m%d.csv') AS file_name,
       (start_date + INTERVAL 1 MONTH)::DATE - 1 AS span_end
FROM pieces
"""

MISSING_RANGES = """
WITH wanted AS (
    SELECT station, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
    FROM range_requests WHERE station IS NOT NULL AND start_date <= end_date
    EXCEPT SELECT station, date::DATE FROM stored_observations),
runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY station ORDER BY day))::INT AS run FROM wanted)
SELECT station, min(day) AS start_date, max(day) AS end_date, count(*)::INT AS days
FROM runs GROUP BY station, run
"""

MATCHING_ENTRIES = " UNION ALL ".join(
    f"""SELECT '{pattern}' AS pattern, row_no, station, name
        FROM stations WHERE regexp_matches(name, '{pattern}')"""
    for pattern in ("HOUSTON", "SUGAR", "^HOUSTON[ /]")
)
