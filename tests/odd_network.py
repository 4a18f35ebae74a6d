"""Edge-case test data for a small monitoring network. All data, including the malformed text, is synthetic."""

import random
from collections.abc import Iterator
from datetime import date, datetime, time, timedelta
from hazeline.rules import CATEGORIES, PM25_BOUNDS, POLLUTANTS
from tests.support import HEADER

START = datetime(2024, 12, 20)
DAYS = 22
HOT_STATION = "000001"

STATIONS = {
    HOT_STATION: "Harbour",
    "007": 'East, "old"',
    "7": "Caf\u00e9",
    "7 ": "Cafe\u0301",
    "a": " padded ",
    "A": "Harbour",
    "": "",
    "x' OR '1'='1": None,
    None: "\U0001f32b Fog",
}

# Timestamps that are null, far in the past, in the future, or in a New York DST gap or overlap.
EDGE_CASE_TIMES = (
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(1970, 1, 1),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 3, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2031, 1, 1),
)

# Matching, mismatched and malformed JSON payloads for a row whose pollutant values are all 1.
JSON_COPIES = (
    '{"SO2": "1", "NO2": 1, "O3": "1.0", "CO": 1e0, "PM10": "+1", "PM2\\u002e5": "1", "other": [1]}',
    '{"SO2": "1", "NO2": null, "O3": "NA", "CO": true, "PM10": {"value": 1}, "pm2.5": "1"}',
    "{}",
    '{"SO2": "1", "NO2": "1',
    '{"SO2": "1"} trailing',
    '{"SO2": "1"}, {"NO2": "1"}',
    "{'SO2': '1'}",
    '[{"SO2": "1"}]',
    "null",
    "",
)

DIRTY_LINES = (
    "2025-01-11 00:00,007,North,1,2,3,4,5,6",
    "2025/01/11T00:00:00,007,Renamed,1.0,+2,3e0,4.,5, 6 ",
    "2025-01-11 00:00,007,North,1,2,3,4,5,60",
    "2025-01-11 01:00,007,North,NA,2,3,4,5,NaN",
    "2025-01-11 01:00,007,North,,2,3,4,5, #N/A N/A ",
    '2025-01-11 02:00:00,,"East, ""old""",0,2,3,4,.5,-1',
    '2025-01-11 02:00:00,null,"",-0,2,3,4,0.5,-1',
    " 2024-03-10 02:30 , 7 ,None,1,2,3,4,501,250.4",
    "",
    "   ",
    HEADER,
    "2025-01-11 03:00,007,North,abc,2,3,4,5,6",
    "2025-01-11 03:00,007,North,1d,2,3,4,5,6",
    "2025-01-11 03:00,007,North,1,Infinity,3,4,5,6",
    "2025-01-11 03:00,007,North,1,2,1e999,4,5,6",
    "2025-01-11 03:00,007,North,1,2,3,\u0664,5,6",
    "2025-01-11 03:00,007,North,1,2,3,4,5 5,6",
    "2025-01-11 03:00,007,North,1,2,3,4,5,\t6",
    "2025-01-11 03:00,007,North,1,2,3,4,5,-",
    "not a date,007,North,abc,2,3,4,5,6",
    "2025-02-29 00:00,007,North,1,2,3,4,5,6",
    "2025-01-11 24:00,007,North,1,2,3,4,5,6",
    "2025-01/11 04:00,007,North,1,2,3,4,5,6",
    "2025-01-11,007,North,1,2,3,4,5,6",
    ",007,North,1,2,3,4,5,6",
    "2025-01-11 04:00,007,North,1,2,3,4,5,6,surplus",
    "2025-01-11 04:00,007,North,1,2,3,4,5",
    '2025-01-11 04:00,007,North,1,2,3,4,5,"6',
    f"2025-01-11 05:00,{'9' * 51},North,1,2,3,4,5,6",
    f"""2025-01-11 05:00,"{'9' * 50}",{chr(0x1F32B) * 255},1,2,3,4,5,6""",
    f"2025-01-11 06:00,007,{'n' * 256},1,2,3,4,5,6",
)


def _earlier_snapshot(raw_rows: list[dict]) -> list[dict]:
    """Build a snapshot from before the latest load, with one row later updated and one load later deleted."""
    last_loaded_at = max(row["loaded_at"] for row in raw_rows)
    first, *rest = (row for row in raw_rows if row["loaded_at"] < last_loaded_at)
    return [
        {**first, "measurement_info": "checked"},
        *rest,
        {**first, "id": -11, "loaded_at": datetime(2001, 1, 1)},
    ]


def _with_ids(id_column: str, rows: Iterator[dict]) -> list[dict]:
    return [{id_column: 3 * index - 10, **row} for index, row in enumerate(rows)]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 5)


def _or_null(rng: random.Random, value: object, null_rate: float = 0.05) -> object:
    return None if rng.random() < null_rate else value


def _random_time(
    rng: random.Random, step: timedelta = timedelta(minutes=30)
) -> datetime:
    return START + rng.randrange(timedelta(days=DAYS) // step) * step


def _random_pollutant_values(rng: random.Random) -> dict:
    def sample_value(median: float) -> float | None:
        edge_case = rng.choice(
            (None, None, -1.0, 0.0, 12.345, 225.0, 400.5, 500.0, 900.0, *PM25_BOUNDS)
        )
        return (
            edge_case
            if rng.random() < 0.12
            else round(rng.lognormvariate(0, 0.5) * median, rng.choice((0, 1, 3)))
        )

    return dict(
        zip(POLLUTANTS, map(sample_value, (5, 45, 30, 0.5, 45, 28)), strict=True)
    )


def _row(
    code: str | None, timestamp: datetime | None, values: dict, days_late: int = 0
) -> dict:
    load_date = min(
        max(timestamp or START, START).date() + timedelta(days=1 + days_late),
        date(2025, 1, 11),
    )
    station = {"station_code": code, "station_name": STATIONS.get(code, code)}
    return {
        "measurement_date": timestamp,
        **station,
        **values,
        "loaded_at": datetime.combine(load_date, time(2)),
    }


def _readings(rng: random.Random) -> Iterator[dict]:
    ones = dict.fromkeys(POLLUTANTS, 1.0)
    for code in STATIONS:
        gap_start, flatline_start = rng.sample(range(0, DAYS * 24, 23), 2)
        for hour in range(DAYS * 24):
            if rng.random() < 0.04 or gap_start <= hour < gap_start + 30:
                continue
            timestamp, values = START + timedelta(hours=hour), _random_pollutant_values(
                rng
            )
            if flatline_start <= hour < flatline_start + 52:
                values["pm25"] = 60.125
            yield _row(code, timestamp, values, rng.choice((0,) * 30 + (3, 20)))
            if rng.random() < 0.1:
                duplicate = _row(
                    code,
                    timestamp,
                    rng.choice((values, _random_pollutant_values(rng))),
                    rng.choice((0, 1, 6, 20)),
                )
                yield {
                    **duplicate,
                    "station_name": rng.choice((duplicate["station_name"], "Renamed")),
                }
        for timestamp in EDGE_CASE_TIMES:
            yield from (
                _row(code, timestamp, _random_pollutant_values(rng), days_late)
                for days_late in (0, 17, 30)
            )
    for _ in range(300):
        yield _row(
            HOT_STATION,
            _random_time(rng, timedelta(milliseconds=1)),
            _random_pollutant_values(rng),
        )
    # Data skew: variants of one reading, spread over several loads, make up well over a third of the table.
    variants = [
        {**ones, "pm25": value} for value in (*[20.0, 21.5, 23.0] * 10, 300.0, None)
    ]
    for _ in range(5000):
        yield _row(
            HOT_STATION,
            datetime(2025, 1, 5, 10),
            rng.choice(variants),
            rng.choice((0, 1) + (9,) * 20),
        )
    for hour in range(24 * 9):
        yield _row(
            "constant", START + timedelta(hours=hour), dict.fromkeys(POLLUTANTS, 0.1)
        )
    yield _row("constant", START + timedelta(days=9), {"pm25": 80.0})
    yield _row("mute", START, {})
    yield from (
        _row("copied", START, {**ones, "original_row_data": payload})
        for payload in JSON_COPIES
    )


def _csv_lines(rng: random.Random) -> Iterator[dict]:
    def make_line() -> str:
        values = ",".join(
            rng.choice(("1", "1", "1", "1", "1", "40.005", "NA")) for _ in POLLUTANTS
        )
        timestamp = START + timedelta(hours=rng.randrange(0, 72, 8))
        return f"{timestamp:%Y-%m-%d %H:%M},{rng.choice((HOT_STATION, 'copied', 'new'))},{rng.choice('XY')},{values}"

    quoted_header = ",".join(f'"{column}"' for column in HEADER.split(","))
    files = [
        [HEADER, *DIRTY_LINES],
        [HEADER, *(make_line() for _ in range(200))],
        [HEADER, *DIRTY_LINES[:5], *(make_line() for _ in range(5500))],
        [HEADER],
        [
            f"\ufeff{quoted_header}",
            '"2025-01-12 00:00","008","A, B","1","","NA","4","5","6"',
        ],
        [
            "PM2.5,Note,Station code,PM2.5,Note,Measurement date",
            "70,x,008,bad,,2025-01-11 00:00",
        ],
        ["Station code, SO2,pm10,NO2", "009,bad,bad,3", "009,bad,bad,3", "009,,"],
        ["", "lonely"],
    ]
    arrival_times = [
        datetime(2025, 1, 12, 2),
        datetime(2025, 1, 11, 9),
        datetime(2025, 1, 12, 2, 0, 1),
    ]
    for index, lines in enumerate(files):
        metadata = {
            "file_id": 40 - index,
            "file_name": f"_drop/{index // 2} %.csv",
            "arrived_at": arrival_times[index % 3],
        }
        # The file name and arrival time must be taken from the header row only.
        conflicting_metadata = {
            "file_name": "other.csv",
            "arrived_at": datetime(2025, 1, 13),
        }
        for line_no, text in enumerate(lines, start=1):
            yield {
                **metadata,
                **(conflicting_metadata if line_no == 2 else {}),
                "line_no": line_no,
                "line_text": text,
            }


def _requests(rng: random.Random) -> Iterator[dict]:
    yield {"start_date": date(1, 1, 1), "end_date": date(9999, 12, 31)}
    for _ in range(80):
        start = _random_time(rng).date()
        yield {
            "start_date": _or_null(rng, start),
            "end_date": _or_null(
                rng, start + timedelta(days=rng.choice((-1, 0, 7, 400)))
            ),
            "station_code": rng.choice((*STATIONS, None, "elsewhere")),
            "categories": _or_null(
                rng, rng.choices((*CATEGORIES, None, "good"), k=rng.randrange(4))
            ),
        }


def _sites(rng: random.Random) -> Iterator[dict]:
    yield {"x_m": -3_000_000, "y_m": 40, "population": 1}
    codes = [*STATIONS, HOT_STATION, "a", "constant", "unused", *[None] * 80]
    for code in rng.sample(codes, len(codes)):
        yield {
            "station_code": code,
            "site_type": rng.choice(
                ("park", " Park ", "traffic", "INDUSTRIAL", "", " ", None)
            ),
            **{
                axis: _or_null(rng, 1000 * rng.randrange(-8, 8))
                for axis in ("x_m", "y_m")
            },
            "population": rng.choice((None, 0, *range(100, 108))),
        }


def _weather(rng: random.Random) -> Iterator[dict]:
    for _ in range(1500):
        observation = {
            "station_code": rng.choice(
                (HOT_STATION, HOT_STATION, "007", "a", "", "unused")
            ),
            "observed_at": _random_time(rng),
            "temperature_c": float(rng.randrange(-3, 3)),
            "upper_temperature_c": float(rng.randrange(-3, 3)),
            "wind_speed_ms": rng.uniform(0, 9),
            "humidity_pct": rng.uniform(20, 100),
        }
        yield {name: _or_null(rng, value) for name, value in observation.items()}
    yield from (
        {"station_code": "007", "observed_at": timestamp}
        for timestamp in EDGE_CASE_TIMES[1::2]
    )


def _admissions(rng: random.Random) -> Iterator[dict]:
    for _ in range(900):
        yield {
            "station_code": rng.choice((*STATIONS, HOT_STATION, "elsewhere")),
            "admitted_at": _or_null(rng, _random_time(rng)),
            "diagnosis_group": rng.choice(
                ("respiratory", " RESPIRATORY ", "cardiac", None)
            ),
            "age_band": rng.choice(("child", "adult", "Senior", None)),
        }
