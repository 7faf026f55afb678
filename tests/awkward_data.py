"""Generators for a small edge-case dataset.

All data is synthetic, and much of the text is deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gaugebook.schemas import BIGINT, MEASURES, SERVICE_MEASURES
from gaugebook.sources.dataset import TABLE_SCHEMAS

EDGE_CASE_VALUES = [
    *"41s|-3s|2.50V|T|Ts|VRB|*|-|+0.04|090|12.9|-12.9|-0|-0.4|1e3|1E-2|1e999|1.2.3|.|-.|s.".split(
        "|"
    ),
    *"5.|.5|5d|NaN|Infinity|0x1p3|--5|5-|+-5|s-5|999999999999999|1000000000000000".split(
        "|"
    ),
    *[None, "", " ", " 7 ", "\t-7\n", " - 7s", "\x01-5", "٣", "5\u2028", "9" * 24],
    *['say "2", then\\', "two\r\nlines 4", "#1", "\u00a0-8"],
]
SOURCES = ["7", "7", "7", "4", "07", "10", "O", "", None, "1234567890", " 7"]
REPORT_TYPES = ["FM-15"] * 8 + ["FM-12", "FM-16", "SOD  ", "fm-15", "FM-15 ", None]
BAD_TIMES = [
    *"|unknown|2023-02-30T01:00:00|2023-12-01T24:00:00|2023-12-01T10:00:60|2023-12-0".split(
        "|"
    ),
    *[
        None,
        "2023-12-01",
        "2023-12-01T10:00:00Z",
        "2023-12-01T10:00:00\n",
        "0000-01-01T00:00:00",
    ],
]
EDGE_TIMES = [
    datetime.fromisoformat(text)
    for text in (
        "1969-12-31T23:30:00 1979-12-31T23:59:59 1980-01-01T00:00:00 1999-12-31T23:59:59 "
        "2000-01-01T00:00:00 2020-01-01T00:00:00 2023-03-12T02:30:00 2023-03-12T01:45:00 "
        "2023-11-05T01:30:00 2023-12-31T23:59:59 2024-01-10T23:59:59 2024-01-11T00:00:00"
    ).split()
]
CATALOG = [
    ("000001", "00001", "HOUSTON NORTH"),
    ("000002", "00001", "Houston Lake"),
    ("000002", "00003", ""),
    ("000004", "00003", "SUGAR/HOUSTON"),
    ("999999", "00005", "HOUSTON/SOUTH"),
    ("999999", "00006", 'ÎLE "NORD", 🌧'),
    ("000007", "99999", "QUIET FIELD"),
    ("000008", "99999", "NEVER HEARD"),
    ("000007", "99999", "HOUSTON BY ANOTHER NAME"),
    ("000001", "00001", "HOUSTON NORTH"),
]
STATION_IDS = [
    *dict.fromkeys(awsmsc + wban for awsmsc, wban, _ in CATALOG[:7]),
    "100001",
    "a/b:c",
    "",
]
METER_IDS = ["001", "002", "003", "_odd id/ä+%41", "", "005"]


def _generate_raw_observations(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(1_500):
        recent_ts = datetime(2023, 11, 25) + timedelta(
            days=rng.randrange(49), minutes=rng.choice([0, 30, 90, 113, 1_410, 1_433])
        )
        ts = rng.choice(EDGE_TIMES) if rng.random() < 0.1 else recent_ts
        ts_text = (
            rng.choice(BAD_TIMES)
            if rng.random() < 0.06
            else ts.isoformat(rng.choice("TTT "))
        )
        midnight = datetime.combine(ts.date(), datetime.min.time())
        rows.append(
            {
                "file_id": rng.randrange(400),
                "received_at": midnight
                + timedelta(hours=rng.choice([0, 24, 24, 48, 95, 96, 400])),
                "station": rng.choice([STATION_IDS[0]] * 5 + STATION_IDS + [None]),
                "date": ts_text,
                "report_type": rng.choice(REPORT_TYPES),
                "source": rng.choice(SOURCES),
                **{name: _generate_cell(rng) for name in MEASURES},
            }
        )
    return _add_sequence_numbers(rows)


def _generate_cell(rng: random.Random) -> str | None:
    return (
        rng.choice(EDGE_CASE_VALUES)
        if rng.random() < 0.25
        else str(rng.randrange(-3, 4))
    )


def _add_sequence_numbers(rows: list[dict]) -> list[dict]:
    rows.sort(key=lambda row: row["received_at"])
    return [{**row, "seq": 3 * i - 100} for i, row in enumerate(rows)]


def _generate_stored_observations(rng: random.Random) -> list[dict]:
    rows_by_key = {}
    start_dates = [
        "2023-11-10",
        "2023-03-05",
        "2022-12-20",
        "2023-11-20",
        "1969-12-20",
        "2024-01-02",
    ]
    for station, start in zip(
        [
            STATION_IDS[0],
            STATION_IDS[1],
            STATION_IDS[1],
            STATION_IDS[4],
            STATION_IDS[5],
            "100001",
        ],
        start_dates,
    ):
        ts = datetime.fromisoformat(start)
        temperature = rng.choice([2, 64])
        for _ in range(500):
            gap_minutes = rng.choice([0, 7, 30, 60, 60, 60, 60, 180])
            if rng.random() < 0.03:
                gap_minutes = rng.choice([181, 360, 420, 480, 4_000])
            ts += timedelta(minutes=gap_minutes)
            temperature += rng.choice([0] * 12 + [-2, 2])
            for name in rng.sample(
                ["HOUSTON NORTH", "OLD NAME", ""], rng.choice([1, 1, 1, 2])
            ):
                values = {
                    measure: rng.choice([0, 3, -1, 101, 361])
                    * (1 if data_type == BIGINT else 0.5)
                    for measure, data_type in MEASURES.items()
                }
                values["hourlydrybulbtemperature"] = rng.choice(
                    [temperature] * 80 + [0, 0, 136, -81]
                )
                values["hourlyprecipitation"] = rng.choice(
                    [0.0] * 9 + [0.01, 0.25, -0.5]
                )
                key = {"station": station, "station_name": name, "date": ts}
                metadata = {"report_type": "FM-15", "source": rng.choice(["7", None])}
                rows_by_key[tuple(key.values())] = key | metadata | values
    return list(rows_by_key.values())


def _generate_response_body(
    rng: random.Random,
    stations=(*STATION_IDS[:3], *STATION_IDS[-3:]),
    month="2024-01",
    extra_columns=(),
) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(
            [None, "", "<html>\nbusy\n</html>", "STATION,DATE", '"STATION,DATE\n1,2']
        )
    header = ["STATION", "DATE", "REPORT_TYPE", "SOURCE", "NAME", "SOURCE"]
    header += [*rng.sample(list(SERVICE_MEASURES), 5), *extra_columns]
    rng.shuffle(header)
    always_quote = rng.random() < 0.5

    def format_csv_line(fields: list[str | None]) -> str:
        texts = [(field or "").replace("\n", " ") for field in fields]
        return ",".join(
            (
                '"' + text.replace('"', '""') + '"'
                if always_quote or set(text) & set(',"')
                else text
            )
            for text in texts
        )

    lines = [format_csv_line([rng.choice([name, name.lower()]) for name in header])]
    for _ in range(25):
        metadata = {
            "STATION": rng.choice(stations),
            "DATE": f"{month}-{rng.randrange(7, 12):02d}T0{rng.randrange(3)}:00:00",
            "REPORT_TYPE": rng.choice(REPORT_TYPES),
            "SOURCE": rng.choice(SOURCES),
            "NAME": 'FIELD, "NORTH"',
        }
        line = format_csv_line(
            [
                metadata[name] if name in metadata else _generate_cell(rng)
                for name in header
            ]
        )
        malformed_lines = [
            line + ",x",
            line[: rng.randrange(len(line))],
            "",
            " ",
            'x"' + line,
        ]
        lines.append(rng.choice(malformed_lines) if rng.random() < 0.25 else line)
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choice(["", line_ending])


def _generate_service_responses(rng: random.Random) -> list[dict]:
    return [
        {
            "response_id": 7 * i - 30,
            "station": rng.choice(STATION_IDS),
            "start_date": date(2024, 1, rng.randrange(1, 3)),
            "end_date": date(2024, 1, 9),
            "fetched_at": datetime(2024, 1, 10) - timedelta(days=rng.randrange(60)),
            "status": rng.choice([200] * 6 + [None, 429, 500, 599, 404, 301]),
            "body": _generate_response_body(rng),
        }
        for i in range(60)
    ]


def _generate_monthly_responses(rng: random.Random) -> list[dict]:
    months = ["2023-10", "2023-11", "2023-12", "2024-01"]
    requests = [
        (station, month)
        for station in [*STATION_IDS, "00000900009"]
        for month in rng.sample(months, 3)
    ]
    return [
        {
            "response_id": i,
            "station": station,
            "start_date": date.fromisoformat(f"{month}-0{rng.randrange(1, 4)}"),
            "end_date": date.fromisoformat(f"{month}-28"),
            "fetched_at": datetime(2024, 1, 10),
            "status": rng.choice([200] * 9 + [None, 429, 503, 503, 204]),
            "body": _generate_response_body(
                rng, [station] * 9 + [station.lstrip("0")], month, ["HourlyCloudBase"]
            ),
        }
        for i, (station, month) in enumerate(requests + rng.choices(requests, k=50))
    ]


def _generate_catalog_lines() -> list[dict]:
    lines = ["title", "", "1 2 NO ENTRY", " ", "x", "y", " AWSMSC\tWBAN  NAME"]
    lines += [" ".join(entry) for entry in CATALOG[:3]]
    lines += [
        "",
        "lonely",
        "\u00a0000004\u300000003\tSugar/Houston  Two ",
        "000009 00009",
        "000009 00009 B",
    ]
    return [{"line_no": 200_000 * i - 7, "line": line} for i, line in enumerate(lines)]


def _generate_range_requests(rng: random.Random) -> list[dict]:
    requests = [
        (STATION_IDS[2], date(1969, 12, 31), date(2024, 1, 1)),
        (STATION_IDS[0], None, date(2024, 1, 1)),
    ]
    for _ in range(25):
        start = date(2023, 11, 20) + timedelta(rng.randrange(50))
        station = rng.choice([STATION_IDS[0]] * 3 + STATION_IDS[3:] + [None])
        requests.append((station, start, start + timedelta(rng.randrange(-2, 12))))
    return [
        dict(zip(("station", "start_date", "end_date"), row))
        for row in requests + requests[-2:]
    ]


def _generate_meter_intervals(rng: random.Random) -> list[dict]:
    rows = []
    start_dates = [
        "2023-11-22",
        "2023-03-06",
        "2023-12-26",
        "2023-01-28",
        "2023-11-26",
        "2023-06-28",
    ]
    for meter, start in zip(
        ["001", "002", "002", METER_IDS[3], "", "unlisted"], start_dates
    ):
        for slot in range(96 * 13):
            ts = datetime.fromisoformat(start) + timedelta(minutes=15 * slot)
            is_dirty_day = slot // 96 % 4 == 2
            for duplicate_index in range(
                rng.choice([0, 1, 1, 2, 3]) if is_dirty_day else 1
            ):
                edge_values = (
                    [None, 1e-7, 12_345_678.9, -0.25, 0.0] if is_dirty_day else [-0.25]
                )
                rows.append(
                    {
                        "meter_id": meter,
                        "ts": ts
                        + timedelta(
                            seconds=rng.choice([0, 0, 1, 420]) if duplicate_index else 0
                        ),
                        "kwh": rng.choice([round(rng.random(), 3)] * 9 + edge_values),
                        "flag": rng.choice(["A", "A", "E", "e", None]),
                        "received_at": ts.replace(hour=0, minute=0)
                        + timedelta(days=rng.choice([-40, 1, 1, 2, 4, 5, 20])),
                    }
                )
    return _add_sequence_numbers(rows)


def _generate_meter_file(rng: random.Random, folder: str) -> str:
    header = rng.sample(
        ["meter_id", "ts", "kwh", "flag", "KWH", "ts"], rng.randrange(4, 7)
    )
    lines = [",".join(header)]
    for _ in range(30):
        ts = datetime(2023, 11, 24) + timedelta(minutes=15 * rng.randrange(20))
        values_by_column = {
            "meter_id": [folder, "007", ""],
            "ts": [ts.isoformat(), ts.isoformat(" ")] * 4 + ["2023-11-31T00:00:00", ""],
            "kwh": [
                "0.25",
                "-1",
                "+.5",
                "3.",
                "n/a",
                "",
                "1e3",
                " 1",
                "0.1234567890123456",
            ],
        }
        line = ",".join(
            rng.choice(values_by_column.get(name, ["A", "E", " ", ""]))
            for name in header
        )
        lines.append(rng.choice([line] * 6 + ["", line + ",", line[:12]]))
    return rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n"])


def _generate_meter_files(rng: random.Random) -> list[dict]:
    file_names = {
        "001": [
            "20230601.csv",
            "20230801.csv",
            "20231031.csv",
            "export.csv",
            ".csv",
            "x.CSV",
        ],
        "002": ["20230128.csv", "20230201.csv", "20231341.csv", "20231201 (1).csv"],
        "003": ["20231130.csv", "notes.txt", "_20231201.csv"],
        METER_IDS[3]: ["20230201.csv", "20221201.csv"],
        "stray": ["export.csv"],
    }
    files = [
        (folder, name, _generate_meter_file(rng, folder))
        for folder in file_names
        for name in file_names[folder]
    ]
    files += [("001", "20230701.csv", "ts,kwh\r\n\r\n"), ("", "20231101.csv", "")]
    columns = ("folder", "file_name", "content")
    return [{"file_no": i, **dict(zip(columns, file))} for i, file in enumerate(files)]


def write_edge_case_dataset(output_dir: Path, seed: int) -> None:
    """Write all input tables to ``output_dir`` as Parquet, with rows in random order."""
    rng = random.Random(seed)
    station_columns = ("awsmsc", "wban", "name")
    extra_stations = [
        ("999999", "00006", "BY HAND"),
        ("100", "001", "UNLISTED"),
        ("999999", "00006", ""),
    ]
    tables = {
        "raw_observations": _generate_raw_observations(rng),
        "stored_observations": _generate_stored_observations(rng),
        "service_responses": _generate_service_responses(rng),
        "catalog_lines": _generate_catalog_lines(),
        "stations": [
            {
                "row_no": 5 * i,
                "station": entry[0] + entry[1],
                **dict(zip(station_columns, entry)),
            }
            for i, entry in enumerate(CATALOG)
        ],
        "extra_stations": [
            {"entry_no": i, **dict(zip(station_columns, entry))}
            for i, entry in enumerate(extra_stations)
        ],
        "range_requests": _generate_range_requests(rng),
        "meters": [
            {"meter_id": meter, "station": station}
            for meter, station in zip(
                METER_IDS,
                [
                    STATION_IDS[0],
                    STATION_IDS[1],
                    STATION_IDS[0],
                    None,
                    STATION_IDS[4],
                    "nowhere",
                ],
            )
        ],
        "meter_intervals": _generate_meter_intervals(rng),
        "meter_files": _generate_meter_files(rng),
        "monthly_responses": _generate_monthly_responses(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        table = pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))
        pq.write_table(table, output_dir / f"{name}.parquet")
