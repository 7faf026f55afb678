"""DuckDB SQL equivalents of the queries in :mod:`gaugebook.queries.audits`."""

from gaugebook.queries.common_sql import (
    DISTINCT_STORED,
    RANGES,
    READINGS,
    REPORTS,
    DEDUPED_REPORTS,
    months_between,
    typed_measures,
)
from gaugebook.schemas import MEASURES

_CHANGED_MEASURES = ", ".join(
    f"CASE WHEN w.{name} IS DISTINCT FROM s.{name} THEN '{name}' END"
    for name in MEASURES
)

STATION_LAGS = f"""
WITH {REPORTS}, {RANGES}
SELECT ranges.station, mark AS last_stored, (end_date - mark::DATE)::INT AS days_behind,
       max(date) AS last_reported,
       count(DISTINCT date::DATE) FILTER (date::DATE >= start_date) AS pending_days
FROM ranges LEFT JOIN reports ON reports.station = ranges.station AND date::DATE <= end_date
GROUP BY ALL
"""

DAY_GAPS = """
WITH absent AS (
    SELECT station, unnest(generate_series(min(date)::DATE, max(date)::DATE, INTERVAL 1 DAY))::DATE
           AS day
    FROM stored_observations GROUP BY station
    EXCEPT SELECT station, date::DATE FROM stored_observations),
runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY station ORDER BY day))::INT AS run FROM absent)
SELECT station, min(day) AS start_date, max(day) AS end_date, count(*)::INT AS days
FROM runs GROUP BY station, run
"""

HOUR_COVERAGE = """
WITH life AS (
    SELECT station, unnest(generate_series(min(date)::DATE, max(date)::DATE, INTERVAL 1 DAY))::DATE
           AS day
    FROM stored_observations GROUP BY station),
seen AS (
    SELECT station, date::DATE AS day, count(DISTINCT hour(date)) AS hours
    FROM stored_observations GROUP BY ALL)
SELECT station, date_trunc('month', day)::DATE AS month_start, 24 * count(*) AS expected_hours,
       coalesce(sum(hours), 0)::BIGINT AS observed_hours,
       count(*) FILTER (hours = 24) AS complete_days, observed_hours / expected_hours AS coverage
FROM life LEFT JOIN seen USING (station, day) GROUP BY 1, 2
"""

MISSED_REPORTS = f"""
WITH {DEDUPED_REPORTS}, {DISTINCT_STORED},
passed AS (
    SELECT station, date, seq, {typed_measures()} FROM winners
    WHERE date::DATE <= (SELECT max(date)::DATE FROM stored_observations s
                         WHERE s.station = winners.station))
SELECT station, date, seq, CASE WHEN station_name IS NULL THEN 'absent' ELSE 'changed' END AS issue,
       CASE WHEN station_name IS NOT NULL THEN concat_ws(',', {_CHANGED_MEASURES}) END AS changed_measures
FROM passed w LEFT JOIN distinct_stored s USING (station, date)
WHERE changed_measures IS DISTINCT FROM ''
"""

INTERVAL_COVERAGE = f"""
WITH {READINGS},
settled AS (
    SELECT *, date_trunc('month', ts)::DATE AS month_start FROM readings WHERE ts < DATE '2024-01-01'),
months AS (
    SELECT meter_id, {months_between("min(ts)", "max(ts)")} AS month_start FROM settled GROUP BY 1),
slots AS (
    SELECT *, unnest(range(month_start::TIMESTAMP, month_start + INTERVAL 1 MONTH, INTERVAL 15 MINUTE))
           AS ts
    FROM months),
gaps AS (
    SELECT meter_id, month_start, count(*) AS length
    FROM (SELECT *, epoch(ts) / 900 - row_number() OVER (PARTITION BY meter_id ORDER BY ts) AS gap
          FROM slots ANTI JOIN settled USING (meter_id, ts))
    GROUP BY meter_id, month_start, gap),
longest AS (SELECT meter_id, month_start, max(length) AS length FROM gaps GROUP BY ALL)
SELECT meter_id, month_start, 96 * day(last_day(month_start)) AS expected_intervals,
       count(*) FILTER (on_grid) AS present_intervals,
       count(*) FILTER (on_grid AND flag = 'E') AS estimated_intervals,
       count(*) FILTER (NOT on_grid) AS off_grid_readings, coalesce(max(length), 0) AS longest_gap,
       present_intervals = expected_intervals AS complete
FROM months LEFT JOIN settled USING (meter_id, month_start)
            LEFT JOIN longest USING (meter_id, month_start)
GROUP BY meter_id, month_start
"""

RULE_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT station, station_name, date, '{rule}' AS rule_name, {measure} AS reading
        FROM stored_observations WHERE {predicate}"""
    for rule, measure, predicate in [
        (
            "temperature_range",
            "hourlydrybulbtemperature",
            "reading < -80 OR reading > 135",
        ),
        ("humidity_range", "hourlyrelativehumidity", "reading < 0 OR reading > 100"),
        ("direction_range", "hourlywinddirection", "reading < 0 OR reading > 360"),
        (
            "dew_above_air",
            "hourlydewpointtemperature",
            "nullif(reading, 0) > nullif(hourlydrybulbtemperature, 0)",
        ),
        (
            "gust_below_wind",
            "hourlywindgustspeed",
            "nullif(reading, 0) < hourlywindspeed",
        ),
    ]
)

STUCK_RUNS = f"""
WITH {DISTINCT_STORED},
steps AS (
    SELECT station, date, temperature,
           coalesce(temperature <> lag(temperature) OVER w
                    OR date > lag(date) OVER w + INTERVAL 3 HOUR, true) AS opens
    FROM distinct_stored WHERE temperature IS NOT NULL
    WINDOW w AS (PARTITION BY station ORDER BY date)),
runs AS (SELECT *, sum(opens::INT) OVER (PARTITION BY station ORDER BY date) AS run FROM steps)
SELECT station, min(date) AS start_time, max(date) AS end_time, temperature, count(*) AS readings
FROM runs GROUP BY station, run, temperature HAVING end_time >= start_time + INTERVAL 12 HOUR
"""
