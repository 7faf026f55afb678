"""DuckDB SQL equivalents of the queries in :mod:`gaugebook.queries.weather`."""

from gaugebook.queries.common_sql import AREA, DAY_TEMPERATURES, DISTINCT_STORED

_HOURS = f"""{DISTINCT_STORED},
hours AS (
    SELECT station, date_trunc('hour', date) AS hour_start, avg(temperature) AS value
    FROM distinct_stored WHERE temperature IS NOT NULL GROUP BY ALL)"""

DAILY_SUMMARY = f"""
WITH {DISTINCT_STORED},
rain AS (
    SELECT station, day, sum(amount) AS precipitation
    FROM (SELECT station, date::DATE AS day, hour(date), max(hourlyprecipitation) AS amount
          FROM distinct_stored GROUP BY ALL)
    GROUP BY ALL)
SELECT station, day, count(*) AS reports, min(temperature) AS temp_min, max(temperature) AS temp_max,
       avg(temperature) AS temp_mean,
       first(date ORDER BY temperature DESC, date) FILTER (temperature IS NOT NULL) AS temp_max_at,
       precipitation, greatest(max(hourlywindspeed), max(hourlywindgustspeed)) AS wind_max
FROM (SELECT *, date::DATE AS day FROM distinct_stored) JOIN rain USING (station, day)
GROUP BY ALL
"""

DEGREE_DAYS = f"""
WITH {DAY_TEMPERATURES},
months AS (
    SELECT station, date_trunc('month', day)::DATE AS month_start, count(*) AS days,
           sum(greatest(65 - temperature, 0)) AS heating_degree_days,
           sum(greatest(temperature - 65, 0)) AS cooling_degree_days
    FROM day_temperatures GROUP BY ALL)
SELECT *, sum(heating_degree_days) OVER w AS heating_ytd, sum(cooling_degree_days) OVER w AS cooling_ytd
FROM months WINDOW w AS (PARTITION BY station, year(month_start) ORDER BY month_start)
"""

HOURLY_GRID = f"""
WITH {_HOURS},
grid AS (
    SELECT station, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS slot
    FROM hours GROUP BY station),
bordered AS (
    SELECT grid.*, a.value AS earlier, b.value AS later, datediff('hour', a.hour_start, slot) AS step,
           datediff('hour', a.hour_start, b.hour_start) AS span
    FROM grid ASOF JOIN hours a ON a.station = grid.station AND slot >= a.hour_start
              ASOF JOIN hours b ON b.station = grid.station AND slot <= b.hour_start)
SELECT station, slot AS hour_start,
       CASE WHEN span = 0 THEN earlier
            WHEN span <= 7 THEN earlier + (later - earlier) * step / span END AS temperature,
       CASE WHEN span = 0 THEN 'observed' WHEN span <= 7 THEN 'interpolated' ELSE 'missing' END AS origin
FROM bordered
"""

AREA_TEMPERATURES = f"""
WITH {_HOURS}, {AREA}
SELECT hour_start, count(*) AS station_count, avg(value) AS temp_mean, median(value) AS temp_median,
       min(value) AS temp_min, max(value) AS temp_max
FROM hours SEMI JOIN area USING (station) GROUP BY hour_start
"""

TEMPERATURE_ANOMALIES = f"""
WITH {DAY_TEMPERATURES}
SELECT station, d.day, d.temperature,
       count(*) FILTER (d.day - o.day BETWEEN 1 AND 30) AS trailing_days,
       avg(o.temperature) FILTER (d.day - o.day BETWEEN 1 AND 30) AS trailing_mean,
       avg(o.temperature) FILTER (month(o.day) = month(d.day)) AS month_normal,
       d.temperature - month_normal AS anomaly,
       coalesce(d.temperature > max(o.temperature) FILTER (
           month(o.day) = month(d.day) AND o.day < d.day), false) AS record_high
FROM day_temperatures d JOIN day_temperatures o USING (station) GROUP BY 1, 2, 3
"""

RAIN_EVENTS = """
WITH wet AS (
    SELECT station, date_trunc('hour', date) AS slot, max(hourlyprecipitation) AS amount
    FROM stored_observations GROUP BY ALL HAVING amount > 0),
steps AS (
    SELECT *, coalesce(slot >= lag(slot) OVER (PARTITION BY station ORDER BY slot) + INTERVAL 7 HOUR,
                       true) AS opens
    FROM wet),
events AS (SELECT *, sum(opens::INT) OVER (PARTITION BY station ORDER BY slot) AS event FROM steps)
SELECT station, min(slot) AS first_hour, max(slot) AS last_hour, count(*) AS wet_hours,
       sum(amount) AS total, max(amount) AS peak, first(slot ORDER BY amount DESC, slot) AS peak_hour
FROM events GROUP BY station, event
"""

CLIPPED_TEMPERATURES = f"""
WITH RECURSIVE {DISTINCT_STORED},
passes(station, month_start, rounds, size, temperatures) AS (
    SELECT station, date_trunc('month', date)::DATE, 0, count(*), list(temperature::HUGEINT)
    FROM distinct_stored WHERE temperature IS NOT NULL GROUP BY 1, 2
    UNION ALL
    SELECT station, month_start, rounds + 1, size,
           [t FOR t IN temperatures
            IF (n * t - total) * (n * t - total) <= 9 * (n * squares - total * total)] AS remaining
    FROM (SELECT *, len(temperatures) AS n, list_sum(temperatures) AS total,
                 list_sum([t * t FOR t IN temperatures]) AS squares FROM passes)
    WHERE len(remaining) < n)
SELECT station, month_start, len(temperatures) AS kept, size - len(temperatures) AS removed, rounds,
       list_avg(temperatures) AS temp_mean, list_min(temperatures)::BIGINT AS temp_min,
       list_max(temperatures)::BIGINT AS temp_max
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY station, month_start)
"""

STATION_SITES = """
WITH RECURSIVE links AS (
    SELECT a.station, b.station AS other FROM stations a JOIN stations b USING (awsmsc)
    WHERE awsmsc <> '999999'
    UNION
    SELECT a.station, b.station FROM stations a JOIN stations b USING (wban) WHERE wban <> '99999'),
reach(station, other) AS (
    SELECT station, station FROM stations
    UNION SELECT reach.station, links.other FROM reach JOIN links ON links.station = reach.other),
spans AS (
    SELECT station AS other, min(date) AS earliest, max(date) AS latest
    FROM stored_observations GROUP BY 1)
SELECT station, min(other) AS site_id, count(DISTINCT other) AS site_size,
       min(earliest) AS site_first, max(latest) AS site_last
FROM reach LEFT JOIN spans USING (other) GROUP BY station
"""
