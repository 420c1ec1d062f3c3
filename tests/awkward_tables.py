"""Small test tables covering ties, nulls and other edge cases.

All data, including the malformed JSON and CSV, is synthetic. Values are sampled from small pools to
force key collisions, and the date range spans a DST transition in the session time zone.
"""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta

from haulcast.sources.bronze import SHIPMENT_LAYOUT, WEATHER_LAYOUT
from tests.building import body, make_csv_lines

FIRST_DAY = date(2024, 2, 24)
NUM_DAYS = 18
CITY_COORDINATES = {
    "Alder": (10.0, 179.96),
    "alder": (10.0, -179.96),
    "Béni": (10.05, 179.99),
    "Be\N{COMBINING ACUTE ACCENT}ni": (10.05, 179.99),
    'Cove, "Upper"': (89.97, 5.0),
    "Ёлка": (89.97, -175.0),
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}": (-0.0007, 0.0),
    "\N{DELIVERY TRUCK}": (0.0001, 0.05),
    "Nowhere": (95.0, math.nan),
}
_CITY_NAMES = [*CITY_COORDINATES, *["Alder"] * 8]
_UNMATCHED_CITY_NAMES = [
    None,
    "",
    " Alder",
    "Aldr",
    "null",
    "#7",
    'gate "5\\b",\r\nline\rtwo\n ',
]
_EDGE_CASE_IDS = [None, "", "1234e005", "00001234", "ABCDEF01", "0000000a\n"]
_MEASURE_VALUES = [
    None,
    math.nan,
    math.inf,
    -1.0,
    -0.0,
    0.0,
    0.0,
    0.0,
    0.1,
    5.0,
    10.0,
    15.0,
    20.0,
    40.5,
]
_CLOCK_HOURS = [0, 1.5, 2.5, 6, 9.5, 10.5, 14, 18.5, 23.9999999]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    shipments = _generate_shipments(rng)
    weather = _generate_weather(rng)
    return {
        "shipments": shipments,
        "weather_daily": weather,
        "weather_responses": _responses(rng),
        "shipment_csv": _build_shipment_files(shipments),
        "weather_csv": _build_weather_files(weather),
        "cities": [
            {"city_id": 50 - index, "city": name, "lat": lat, "lon": lon}
            for index, (name, (lat, lon)) in enumerate(
                (CITY_COORDINATES | {"Lone": (1.0, 1.0)}).items()
            )
        ],
        "routes": [
            {
                "route_id": 3 * index,
                "origin": rng.choice(_CITY_NAMES),
                "destination": rng.choice([*_CITY_NAMES, "Aldr"]),
                "difficulty": rng.randint(0, 6),
            }
            for index in range(22)
        ],
    }


def _random_timestamp(rng: random.Random, day: date) -> datetime:
    return datetime(day.year, day.month, day.day) + timedelta(
        hours=rng.choice(_CLOCK_HOURS)
    )


def _generate_shipments(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(500):
        day = FIRST_DAY + timedelta(days=rng.randint(-1, NUM_DAYS))
        arrival_lag = timedelta(days=rng.choice([-1, 0, 0, 0, 1, 9]))
        row = {
            "shipment_id": rng.choice(_EDGE_CASE_IDS),
            "event_timestamp": rng.choice([None, *[_random_timestamp(rng, day)] * 9]),
            "event_date": rng.choice([None, day - timedelta(days=1), *[day] * 9]),
            "truck_id": rng.choice(
                [None, "", "TRK-٣", *[f"TRK-{n}" for n in range(8)]]
            ),
            "origin": rng.choice(_CITY_NAMES * 3 + _UNMATCHED_CITY_NAMES),
            "destination": rng.choice(_CITY_NAMES * 3 + _UNMATCHED_CITY_NAMES),
            "route_difficulty_index": rng.choice([None, -2, 0, 1, 2, 3, 4, 5, 9]),
            "delay_minutes": rng.choice([None, -4, 0, 15, *range(16, 30), 500]),
            "landed_at": _random_timestamp(rng, day + arrival_lag),
        }
        corrected = row | {"delay_minutes": rng.choice([None, 17])}
        rebooked = row | {"event_date": day + timedelta(days=2), "truck_id": "TRK-9"}
        redelivered = row | {"landed_at": row["landed_at"] + timedelta(days=12)}
        rows += [
            row,
            *rng.choice([[]] * 8 + [[row] * 6, [corrected], [rebooked], [redelivered]]),
        ]
    return rows


def _generate_weather(rng: random.Random) -> list[dict]:
    dates = [None, *[FIRST_DAY + timedelta(days=offset) for offset in range(NUM_DAYS)]]
    rows = [
        {
            "city": rng.choice(
                [name for name in _CITY_NAMES if name != "Ёлка"] + ["", "Aldr"]
            ),
            "weather_date": rng.choice(dates),
            "precipitation_mm": rng.choice(_MEASURE_VALUES),
            "max_wind_kmh": rng.choice(_MEASURE_VALUES),
            "max_temp_c": rng.choice(_MEASURE_VALUES),
        }
        for _ in range(170)
    ]
    return [*rows, *rows[:5], rows[0] | {"city": "Ёлка", "weather_date": None}]


def _responses(rng: random.Random) -> list[dict]:
    rows = []
    for response_id in rng.sample(range(1000), 130):
        run_date = date(2024, 3, rng.choice([9, 10, 12]))
        rain = [rng.choice([None, 0, 0.0, 6, 25.5]) for _ in range(3)]
        valid_body = body(rain, run_date - timedelta(days=2))
        malformed_bodies = [
            None,
            "",
            "{}",
            "[]",
            "<html></html>",
            valid_body[:-9],
            valid_body + " trailing",
            '{"daily": null}',
            body([1, "2", 3], run_date),
            body(rain, wind_speed_10m_max=[1]),
            body([1, 2], time=["2024-02-30", "2024-03-01"]),
            body([1, 2], time=["2024-03-01", "2024-03-01"]),
            body([7], run_date, temperature_2m_max=[None, "surplus"]),
        ]
        rows.append(
            {
                "response_id": response_id,
                "run_date": run_date,
                "city": rng.choice(_CITY_NAMES),
                "fetched_at": _random_timestamp(
                    rng, run_date + timedelta(days=rng.choice([0, 0, 0, 2]))
                ),
                "status_code": rng.choice([None, 429, *[200] * 12]),
                "body": rng.choice(malformed_bodies + [valid_body] * 20),
            }
        )
    outage = rows[0] | {
        "response_id": 1000,
        "run_date": date(2024, 3, 11),
        "status_code": 500,
    }
    return [*rows, *rows[:9], outage]


def _to_csv_records(rows: list[dict], columns: list[str]) -> list[str]:
    def format_row(row: dict) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow([row[column] for column in columns])
        return buffer.getvalue().removesuffix("\r\n")

    return [format_row(row) for row in rows]


def _build_shipment_files(shipments: list[dict]) -> list[dict]:
    header = SHIPMENT_LAYOUT.header_line
    records = _to_csv_records(shipments, SHIPMENT_LAYOUT.schema.names)
    valid_record = "a,2024-03-10 02:30:00,2024-03-10,TRK-1,Alder,Alder,3,20"
    mutations = [
        ("Alder,", 'Al"der,'),
        ("Alder,", '"Alder"x,'),
        ("Alder,", '"Alder,'),
        ("TRK-1", '""'),
        (",20", ",20,"),
        (",3,20", ",3"),
        (",3,", ",+003,"),
        (",3,", ", 3,"),
        (",3,", ",2147483648,"),
        ("02:30:00", "24:00:00"),
        ("2024-03-10,", "2024-3-10,"),
        ("2024-03-10,", "2023-02-29,"),
    ]
    mutated_records = [valid_record.replace(old, new, 1) for old, new in mutations]
    return make_csv_lines(
        {
            "a/first.csv": [
                "\N{BYTE ORDER MARK}" + header,
                *records[:300],
                header,
                "",
                " ",
            ],
            "a/second file=2%.csv": [header, *records[300:], *mutated_records],
            "header_only.csv": [header],
            "headless.csv": [valid_record, valid_record],
            "numbers.csv": [
                header,
                "1234e005,,,1,99999999999,1e999,,",
                "00001234,,,2,3,.5,,",
            ],
        }
    )


def _build_weather_files(weather: list[dict]) -> list[dict]:
    header = WEATHER_LAYOUT.header_line
    records = _to_csv_records(weather, WEATHER_LAYOUT.schema.names)
    rain_values = [
        "1.",
        ".5",
        "+2E1",
        "1e999",
        '"3,5"',
        "4 mm",
        "1d",
        "0x1p3",
        ".",
        "Infinity",
    ]
    format_cases = [f"Béni,2024-03-10,{text},," for text in rain_values]
    return make_csv_lines(
        {"one.csv": [header, *records, header], "two.csv": [header, *format_cases]}
    )
