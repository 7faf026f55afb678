"""DuckDB expressions and CTEs shared by the ``*_sql`` modules.

The SQL favors simplicity over scalability so that it serves as an independent reference
implementation for validating the Spark code.
"""

from gaugebook.schemas import BIGINT, MEASURES

MEASURE_LIST = ", ".join(MEASURES)
WHITESPACE = r"[ \t\n\x0B\f\r]"
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
NUMBER = rf"{WHITESPACE}*{DECIMAL}([eE][+-]?[0-9]+)?{WHITESPACE}*"
IS_REPORT = "report_type IN ('FM-12', 'FM-15', 'FM-16')"
HAS_NUMERIC_SOURCE = "regexp_full_match(source, '[0-9]{1,9}')"


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses ``expr`` as a timestamp, or null if its format or value is invalid."""
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    is_valid = f"regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_valid} THEN try_cast({expr} AS TIMESTAMP) END"


def parse_digits(expr: str, missing: str = "0") -> str:
    """Return SQL that casts the digits and dots in ``expr`` to a double, or ``missing`` if there are none."""
    digits = f"regexp_replace(coalesce({expr}, ''), '[^0-9.]', '', 'g')"
    return (
        f"CASE WHEN {digits} = '' THEN {missing} ELSE try_cast({digits} AS DOUBLE) END"
    )


def normalize_number(expr: str) -> str:
    """Return SQL that normalizes negative zero and nulls out magnitudes of 1e15 or more."""
    return f"CASE WHEN abs({expr}) < 1e15 THEN {expr} + 0.0 END"


def parse_measure(expr: str, missing: str = "0") -> str:
    """Return SQL that parses a raw measure value as a double."""
    sign = f"CASE WHEN regexp_matches({expr}, '^{WHITESPACE}*-') THEN -1 ELSE 1 END"
    return normalize_number(f"""CASE WHEN regexp_full_match({expr}, '{NUMBER}')
            THEN try_cast(regexp_replace({expr}, '{WHITESPACE}', '', 'g') AS DOUBLE)
            ELSE {sign} * {parse_digits(expr, missing)} END""")


def typed_measures(missing: str = "0") -> str:
    """Return a select list that parses every measure column to its target type."""
    return ", ".join(
        (
            f"trunc({parse_measure(name, missing)})::BIGINT AS {name}"
            if data_type == BIGINT
            else f"{parse_measure(name, missing)} AS {name}"
        )
        for name, data_type in MEASURES.items()
    )


PARSED_TIMES = f"timed AS (SELECT * REPLACE ({parse_timestamp('date')} AS date) FROM raw_observations)"

REPORTS = f"""{PARSED_TIMES},
reports AS (SELECT * FROM timed WHERE station IS NOT NULL AND date IS NOT NULL AND {IS_REPORT})"""

DEDUPED_REPORTS = f"""{REPORTS},
winners AS (
    SELECT * FROM reports
    QUALIFY row_number() OVER (
        PARTITION BY station, date ORDER BY source DESC NULLS LAST, seq DESC) = 1)"""

STATION_NAMES = "names AS (SELECT station, arg_min(name, row_no) AS station_name FROM stations GROUP BY 1)"

CLEAN = f"""{DEDUPED_REPORTS}, {STATION_NAMES},
clean AS (
    SELECT station, station_name, date, report_type, source, {typed_measures()}, seq
    FROM winners JOIN names USING (station))"""

AREA = """area AS (
    SELECT DISTINCT station FROM stations
    WHERE contains(name, 'HOUSTON') OR station IN (SELECT awsmsc || wban FROM extra_stations))"""

RANGES = """ranges AS (
    SELECT station, max(date) AS mark, coalesce(max(date)::DATE + 1, DATE '2000-01-01') AS start_date,
           DATE '2024-01-10' AS end_date
    FROM (SELECT DISTINCT station FROM stations) LEFT JOIN stored_observations USING (station)
    GROUP BY station)"""

CELLS = f"""cells AS (
    SELECT seq, file_id, station, unnest({list(MEASURES)}) AS measure,
           unnest([{MEASURE_LIST}]) AS raw_text
    FROM raw_observations)"""

PARSED_CATALOG = r"""tokens AS (
    SELECT line_no, regexp_extract_all(line, '[^\p{Z}\t\n\x0B\f\r\x{85}]+') AS token
    FROM catalog_lines QUALIFY row_number() OVER (ORDER BY line_no) > 7),
edition AS (
    SELECT row_number() OVER (ORDER BY part, entry_no) AS row_no, awsmsc, wban, name,
           awsmsc || wban AS station
    FROM (
        SELECT 1 AS part, line_no AS entry_no, token[1] AS awsmsc, token[2] AS wban,
               coalesce(array_to_string(token[3:], ' '), '') AS name
        FROM tokens WHERE len(token) >= 2
        UNION ALL SELECT 2, entry_no, awsmsc, wban, name FROM extra_stations))"""

DISTINCT_STORED = """distinct_stored AS (
    SELECT *, nullif(hourlydrybulbtemperature, 0) AS temperature FROM stored_observations
    QUALIFY row_number() OVER (PARTITION BY station, date ORDER BY station_name DESC) = 1)"""

DAY_TEMPERATURES = """day_temperatures AS (
    SELECT station, date::DATE AS day,
           (min(hourlydrybulbtemperature) + max(hourlydrybulbtemperature)) / 2 AS temperature
    FROM stored_observations WHERE hourlydrybulbtemperature <> 0 GROUP BY ALL)"""

READINGS = """published AS (
    SELECT * FROM meter_intervals
    QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY seq DESC) = 1),
readings AS (
    SELECT *, epoch(ts)::BIGINT % 900 = 0 AS on_grid FROM published WHERE kwh IS NOT NULL)"""

NAMED_FILES = r"""named_files AS (
    SELECT *, CASE WHEN regexp_full_match(file_name, '[0-9]{8}\.csv') AND file_name >= '0001'
        THEN try_cast(file_name[1:4] || '-' || file_name[5:6] || '-' || file_name[7:8] AS DATE)
        END AS file_date
    FROM meter_files)"""

METER_LINES = rf"""{NAMED_FILES},
meter_text AS (
    SELECT folder, file_name, file_date, line_no, header, fields,
           nullif(fields[list_position(header, 'meter_id')], '') AS meter_id,
           fields[list_position(header, 'ts')] AS ts, fields[list_position(header, 'kwh')] AS kwh,
           nullif(fields[list_position(header, 'flag')], '') AS flag
    FROM (
        SELECT *, string_split(line, ',') AS fields
        FROM (
            SELECT folder, file_name, file_date, string_split(lines[1], ',') AS header,
                   unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM named_files)))
    WHERE line_no > 1 AND line <> '' AND len(fields) <= len(header)),
meter_lines AS (
    SELECT * REPLACE (
        {parse_timestamp("ts")} AS ts,
        CASE WHEN regexp_full_match(kwh, '{DECIMAL}') THEN kwh::DOUBLE END AS kwh)
    FROM meter_text)"""


def months_between(start_date: str, end_date: str) -> str:
    """Return SQL that generates one month-start row per month from ``start_date`` through ``end_date``."""
    start_month = f"date_trunc('month', {start_date})::TIMESTAMP"
    return f"unnest(generate_series({start_month}, {end_date}::TIMESTAMP, INTERVAL 1 MONTH))::DATE"


METER_CHUNKS = f"""meter_starts AS (
    SELECT meter_id, max(file_date) AS mark,
           CASE WHEN mark > DATE '2023-02-01' THEN (mark + INTERVAL 1 MONTH)::DATE
                ELSE DATE '2023-02-01' END AS first_day
    FROM meters LEFT JOIN named_files ON folder = meter_id GROUP BY meter_id),
pieces AS (
    SELECT meter_id, greatest(first_day, month) AS start_date, last_day(month) AS end_date, mark
    FROM (
        SELECT *, {months_between("first_day", "DATE '2023-12-31'")} AS month
        FROM meter_starts WHERE first_day < DATE '2023-12-31'))"""
