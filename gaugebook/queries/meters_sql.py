"""DuckDB SQL equivalents of the queries in :mod:`gaugebook.queries.meters`."""

from gaugebook.queries.common_sql import DAY_TEMPERATURES, READINGS

_WEATHER_DAYS = f"""{READINGS}, {DAY_TEMPERATURES},
weather_days AS (
    SELECT * FROM (
        SELECT meter_id, ts::DATE AS day, sum(kwh) AS net, sum(greatest(kwh, 0)) AS used
        FROM readings WHERE on_grid GROUP BY ALL HAVING count(*) = 96)
    JOIN meters USING (meter_id) JOIN day_temperatures USING (station, day))"""

MONTHLY_USAGE = f"""
WITH {READINGS}
SELECT meter_id, date_trunc('month', ts)::DATE AS month_start, count(*) AS readings,
       coalesce(sum(kwh) FILTER (kwh > 0), 0) AS kwh_used,
       coalesce(-sum(kwh) FILTER (kwh < 0), 0) AS kwh_exported,
       count(*) FILTER (flag = 'E') AS estimated_readings, 4 * max(kwh) AS peak_kw,
       first(ts ORDER BY kwh DESC, ts) AS peak_at
FROM readings WHERE ts < DATE '2024-01-01' GROUP BY ALL
"""

LOAD_PROFILE = f"""
WITH {READINGS}
SELECT meter_id, CASE WHEN isodow(ts) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
       (hour(ts) * 4 + minute(ts) // 15)::INT AS slot, count(*) AS readings,
       median(kwh) AS kwh_median, min(kwh) AS kwh_min, max(kwh) AS kwh_max
FROM readings GROUP BY ALL
"""

READINGS_WITH_TEMPERATURE = f"""
WITH {READINGS},
located AS (SELECT meter_id, ts, kwh, station FROM readings LEFT JOIN meters USING (meter_id)),
measured AS (
    SELECT station, date, arg_max(hourlydrybulbtemperature, station_name) AS degrees
    FROM stored_observations WHERE hourlydrybulbtemperature <> 0 GROUP BY ALL)
SELECT located.*, CASE WHEN date >= ts - INTERVAL 3 HOUR THEN date END AS observed_at,
       CASE WHEN date >= ts - INTERVAL 3 HOUR THEN degrees END AS temperature
FROM located ASOF LEFT JOIN measured ON measured.station = located.station AND ts >= date
"""

USAGE_PER_BAND = f"""
WITH {_WEATHER_DAYS}
SELECT meter_id, floor(temperature / 5)::BIGINT * 5 AS band_start, count(*) AS days,
       avg(used) AS usage_mean, max(used) AS usage_max
FROM weather_days GROUP BY ALL
"""

# Fit in two simple regressions: the cooling slope first, with the heating term partialled out,
# then the heating slope on the usage that remains after subtracting cooling.
DEGREE_DAY_FITS = f"""
WITH {_WEATHER_DAYS},
terms AS (
    SELECT meter_id, net, greatest(65 - temperature, 0) AS h, greatest(temperature - 65, 0) AS c
    FROM weather_days
    WINDOW m AS (PARTITION BY meter_id)
    QUALIFY count(*) OVER m >= 7 AND count(DISTINCT temperature) OVER m >= 3),
beyond_heating AS (
    SELECT *, c - h * CASE WHEN max(h) OVER m = 0 THEN 0 ELSE regr_slope(c, h) OVER m END AS own_c
    FROM terms WINDOW m AS (PARTITION BY meter_id)),
cooled AS (
    SELECT *, CASE WHEN max(c) OVER m = 0 THEN 0 ELSE regr_slope(net, own_c) OVER m END
              AS cooling_slope
    FROM beyond_heating WINDOW m AS (PARTITION BY meter_id)),
heated AS (
    SELECT *, CASE WHEN max(h) OVER m = 0 THEN 0
                   ELSE regr_slope(net - cooling_slope * c, h) OVER m END AS heating_slope
    FROM cooled WINDOW m AS (PARTITION BY meter_id))
SELECT meter_id, count(*) AS days, avg(net - heating_slope * h - cooling_slope * c) AS base_kwh,
       heating_slope, cooling_slope, stddev_pop(net - heating_slope * h - cooling_slope * c) AS rmse
FROM heated GROUP BY meter_id, heating_slope, cooling_slope
"""
