"""DuckDB reference SQL for :mod:`gaugebook.queries.cleaning`."""

from gaugebook.queries.common_sql import (
    WHITESPACE,
    CELLS,
    CLEAN,
    HAS_NUMERIC_SOURCE,
    IS_REPORT,
    NUMBER,
    RANGES,
    REPORTS,
    PARSED_TIMES,
    DEDUPED_REPORTS,
    normalize_number,
    parse_digits,
    parse_measure,
    parse_timestamp,
    typed_measures,
)

_IS_DIRTY = f"(raw_text <> '' AND NOT regexp_full_match(raw_text, '{NUMBER}'))"

TYPED_MEASURES = f"SELECT seq, {typed_measures()} FROM raw_observations"

CLEAN_OBSERVATIONS = f"WITH {CLEAN} SELECT * EXCLUDE (seq) FROM clean"

OBSERVATIONS_WITH_NULLS = f"""
WITH {DEDUPED_REPORTS}
SELECT station, date, {typed_measures(missing="NULL")},
       coalesce(winners.hourlyprecipitation IN ('T', 'Ts'), false) AS precipitation_trace,
       coalesce(winners.hourlywinddirection = 'VRB', false) AS wind_variable
FROM winners
"""

HOURLY_OBSERVATIONS = f"""
WITH {REPORTS},
rounded AS (
    SELECT *, minute(date) * 60 + second(date) AS past,
           date_trunc('hour', date)
               + to_hours((past > 1800 OR (past = 1800 AND hour(date) % 2 = 1))::INT) AS nearest
    FROM reports)
SELECT station, nearest AS date, rounded.date AS observed_at, report_type, source, {typed_measures()}
FROM rounded
QUALIFY row_number() OVER (
    PARTITION BY station, nearest ORDER BY source DESC NULLS LAST, seq DESC) = 1
"""

INVALID_CELLS = f"""
WITH {CELLS}
SELECT seq, 'station' AS column_name, station AS raw_text,
       CASE WHEN station IS NULL THEN 'no_station' ELSE 'unknown_station' END AS reason
FROM raw_observations ANTI JOIN stations USING (station)
UNION ALL
SELECT seq, 'date', date, 'bad_time' FROM raw_observations WHERE {parse_timestamp("date")} IS NULL
UNION ALL
SELECT seq, 'source', source, 'bad_source' FROM raw_observations
WHERE {IS_REPORT} AND NOT coalesce({HAS_NUMERIC_SOURCE}, false)
UNION ALL
SELECT seq, measure, raw_text, 'malformed_measure' FROM cells
WHERE {parse_measure("raw_text")} IS NULL
"""

DIRTY_COLUMNS = f"""
WITH {CELLS}
SELECT file_id, measure, count(*) FILTER ({_IS_DIRTY}) AS dirty_cells, count(*) AS filled_cells
FROM cells WHERE raw_text <> '' GROUP BY ALL HAVING dirty_cells > 0
"""

SCRUB_MISMATCHES = f"""
WITH {CELLS},
in_dirty_columns AS (
    SELECT * FROM cells QUALIFY bool_or({_IS_DIRTY}) OVER (PARTITION BY file_id, measure))
SELECT seq, measure, file_id, raw_text, {parse_measure("raw_text")} AS cell_rule_value,
       {normalize_number(parse_digits("raw_text"))} AS file_rule_value
FROM in_dirty_columns WHERE cell_rule_value IS DISTINCT FROM file_rule_value
"""

PRIORITY_CONFLICTS = f"""
WITH {DEDUPED_REPORTS},
by_number AS (
    SELECT station, date, seq AS numeric_seq, source AS numeric_source
    FROM reports WHERE {HAS_NUMERIC_SOURCE}
    QUALIFY row_number() OVER (PARTITION BY station, date ORDER BY source::BIGINT DESC, seq DESC) = 1),
sizes AS (SELECT station, date, count(*) AS reports FROM reports GROUP BY ALL)
SELECT station, date, reports, seq AS text_seq, source AS text_source, numeric_seq, numeric_source
FROM winners JOIN sizes USING (station, date) LEFT JOIN by_number USING (station, date)
WHERE seq IS DISTINCT FROM numeric_seq
"""

LETTER_CODES = f"""
WITH {CELLS}
SELECT measure, regexp_replace(raw_text, '[0-9.+-]|{WHITESPACE}', '', 'g') AS code, count(*) AS cells,
       count(*) FILTER (regexp_matches(raw_text, '[0-9]')) AS cells_with_digits,
       count(DISTINCT station) AS station_count
FROM cells WHERE code <> '' GROUP BY ALL
"""

ROW_OUTCOMES = f"""
WITH {PARSED_TIMES}, {RANGES},
screened AS (
    SELECT *, CASE WHEN start_date IS NULL THEN 'unknown_station'
                   WHEN date IS NULL THEN 'bad_time'
                   WHEN NOT coalesce({IS_REPORT}, false) THEN 'other_type'
                   WHEN date::DATE < start_date THEN 'before_range'
                   WHEN date::DATE > end_date THEN 'after_range' END AS dropped
    FROM timed LEFT JOIN ranges USING (station)),
judged AS (
    SELECT station, date,
           CASE WHEN dropped IS NOT NULL THEN dropped
                WHEN row_number() OVER (PARTITION BY station, dropped, date
                                        ORDER BY source DESC NULLS LAST, seq DESC) > 1
                    THEN 'superseded'
                WHEN date::DATE = max(date::DATE) OVER (PARTITION BY station, dropped)
                    THEN 'held_back'
                ELSE 'loaded' END AS outcome
    FROM screened)
SELECT station, outcome, count(*) AS row_count, max(date)::DATE AS last_day FROM judged GROUP BY ALL
"""
