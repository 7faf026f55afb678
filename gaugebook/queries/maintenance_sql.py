"""DuckDB reference SQL for :mod:`gaugebook.queries.maintenance`."""

from gaugebook.queries.common_sql import (
    CLEAN,
    PARSED_CATALOG,
    METER_LINES,
    STATION_NAMES,
    READINGS,
)

_KEY = "station, station_name, date"

BATCH_VALIDATION_RESULTS = f"""
WITH {CLEAN},
batch_keys AS (
    SELECT {_KEY}, count(*) AS copies FROM clean JOIN range_requests USING (station)
    WHERE date::DATE BETWEEN start_date AND end_date GROUP BY ALL),
batches AS (
    SELECT station, sum(copies)::BIGINT AS batch_rows, count(*) FILTER (copies > 1) AS repeated_keys,
           count(report_type) AS stored_keys, repeated_keys = 0 AND stored_keys = 0 AS appended
    FROM batch_keys LEFT JOIN stored_observations USING ({_KEY}) GROUP BY station)
SELECT *, (SELECT count(*) FROM stored_observations s WHERE s.station = batches.station)
          + CASE WHEN appended THEN batch_rows ELSE 0 END AS rows_after
FROM batches
"""

REPLAY_COUNTS = f"""
WITH {CLEAN}
SELECT station, station_name, count(s.report_type) AS rows_before,
       count(*) FILTER (s.report_type IS NULL) AS rows_added,
       count(seq) FILTER (s.report_type IS NOT NULL) AS rows_skipped, count(*) AS rows_after
FROM stored_observations s FULL JOIN clean USING ({_KEY}) GROUP BY ALL
"""

MERGED_OBSERVATIONS = f"""
WITH {CLEAN},
offered AS (SELECT * EXCLUDE (seq) FROM clean),
matched AS (SELECT * FROM offered SEMI JOIN stored_observations USING ({_KEY}))
SELECT *, 'kept' AS outcome FROM stored_observations ANTI JOIN offered USING ({_KEY})
UNION ALL SELECT *, 'inserted' FROM offered ANTI JOIN stored_observations USING ({_KEY})
UNION ALL SELECT *, 'unchanged' FROM (FROM matched INTERSECT FROM stored_observations)
UNION ALL SELECT *, 'updated' FROM (FROM matched EXCEPT FROM stored_observations)
"""

OBSERVATIONS_WITH_CURRENT_NAMES = f"""
WITH {STATION_NAMES},
named AS (
    SELECT s.*, coalesce(names.station_name, first_value(s.station_name) OVER (
        PARTITION BY station ORDER BY date DESC, s.station_name DESC)) AS current_name
    FROM stored_observations s LEFT JOIN names USING (station)),
kept AS (
    SELECT * FROM named
    QUALIFY row_number() OVER (
        PARTITION BY station, date ORDER BY station_name = current_name DESC, station_name DESC) = 1)
SELECT * EXCLUDE (current_name) REPLACE (current_name AS station_name) FROM kept
"""

CATALOG_CHANGES = f"""
WITH {PARSED_CATALOG},
earlier AS (SELECT station, arg_min(name, row_no) AS old_name FROM stations GROUP BY 1),
later AS (SELECT station, arg_min(name, row_no) AS new_name FROM edition GROUP BY 1)
SELECT station, coalesce(new_name, old_name) AS name, old_name, new_name,
       CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'delisted'
            WHEN old_name <> new_name THEN 'renamed' ELSE 'unchanged' END AS outcome
FROM earlier FULL JOIN later USING (station)
"""

MERGED_READINGS = f"""
WITH {METER_LINES}, {READINGS},
downloaded AS (
    SELECT folder AS meter_id, ts, kwh, flag, line_no FROM meter_lines
    WHERE file_date IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY folder, ts ORDER BY file_name DESC, line_no DESC) = 1)
SELECT meter_id, ts, CASE WHEN seq IS NULL THEN d.kwh ELSE p.kwh END AS kwh,
       CASE WHEN seq IS NULL THEN d.flag ELSE p.flag END AS flag, d.kwh AS old_kwh,
       CASE WHEN line_no IS NULL THEN 'inserted' WHEN seq IS NULL THEN 'kept'
            WHEN d.kwh IS DISTINCT FROM p.kwh OR d.flag IS DISTINCT FROM p.flag THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM downloaded d FULL JOIN published p USING (meter_id, ts)
"""

REPAIRED_METER_MONTHS = f"""
WITH {METER_LINES}, {READINGS},
held AS (SELECT * FROM meter_lines WHERE file_date IS NOT NULL),
marks AS (SELECT folder AS meter_id, max(file_date) AS mark FROM named_files GROUP BY 1),
short AS (
    SELECT meter_id AS folder, date_trunc('month', ts)::DATE AS month_start, count(*) AS rows_added, sum(kwh) AS added
    FROM published JOIN marks USING (meter_id) SEMI JOIN meters USING (meter_id)
    WHERE ts >= DATE '2023-02-01' AND ts < DATE '2024-01-01' AND date_trunc('month', ts) < mark + INTERVAL 1 MONTH
      AND NOT EXISTS (SELECT 1 FROM held WHERE held.folder = published.meter_id AND held.ts = published.ts)
    GROUP BY ALL),
targets AS (
    SELECT short.*, coalesce(max(file_name), strftime(month_start, '%Y%m%d.csv')) AS file_name
    FROM short LEFT JOIN named_files
      ON named_files.folder = short.folder AND date_trunc('month', file_date) = month_start
    GROUP BY short.folder, month_start, rows_added, added)
SELECT folder, month_start, file_name, rows_added, rows_added + count(line_no) AS rows_after,
       coalesce(added + sum(kwh), added, sum(kwh)) AS kwh_after
FROM targets LEFT JOIN held USING (folder, file_name)
GROUP BY folder, month_start, file_name, rows_added, added
"""
