"""Test the named queries against hand-calculated results for a minimal dataset.

Station A has PM2.5 of 10 and 60 on Monday, 1 January 2024, 40 on Tuesday and null on Saturday. Station B
has 200 on that Monday, corrected to 30 a day later, and 20 on Thursday, 1 February.
"""

from datetime import date

import pytest

from hazeline.catalog import get_named_queries
from tests.support import (
    assert_same_rows,
    at,
    make_reading,
    collect_rows,
    write_dataset,
)

QUERIES = get_named_queries()
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)

READINGS = [
    make_reading(
        0,
        pm25=10.0,
        no2=50.0,
        original_row_data='{"SO2":1,"NO2":"50","O3":1,"CO":1,"PM10":1,"PM2.5":"1e1"}',
    ),
    make_reading(
        1.5,
        pm25=60.0,
        no2=50.0,
        original_row_data='{"SO2":1,"NO2":"NA","O3":1,"PM10":1,"PM2.5":60}',
    ),
    make_reading(24, pm25=40.0, no2=50.0, original_row_data='{"SO2":1'),
    make_reading(121, pm25=None, no2=50.0),
    make_reading(0, station_code="B", pm25=200.0, pm10=100.0),
    make_reading(0, station_code="B", pm25=30.0, pm10=100.0, loaded_at=at(50)),
    make_reading(744, station_code="B", pm25=20.0, pm10=None),
]
REQUESTS = [
    {"start_date": JANUARY, "end_date": FEBRUARY},
    {
        "start_date": JANUARY,
        "end_date": date(2024, 1, 2),
        "station_code": "A",
        "categories": ["Good", "Unhealthy"] * 2,
    },
    {"start_date": FEBRUARY, "end_date": JANUARY},
    {
        "start_date": JANUARY,
        "end_date": FEBRUARY,
        "station_code": "",
        "categories": ["good", None],
    },
]
WEATHER = [
    {
        "station_code": "A",
        "observed_at": at(hours),
        "temperature_c": 0.0,
        "upper_temperature_c": upper_temp,
    }
    for hours, upper_temp in ((1, 1.0), (2, -1.0), (3, None), (25, 1.0))
]
ADMISSIONS = [
    {"station_code": code, "admitted_at": at(hours), "diagnosis_group": group}
    for code, hours, group in (
        ("A", 30, " Respiratory"),
        ("A", 31, "cardiac"),
        ("B", 5, "respiratory"),
    )
]


def attempt(run_id, task_name, status, hours, seconds):
    timing = {
        "started_at": at(hours),
        "finished_at": at(hours + 1),
        "execution_time_seconds": seconds,
    }
    return {
        "dag_run_id": run_id,
        "task_name": task_name,
        "task_status": status,
        "records_processed": 5,
        **timing,
    }


EXPECTED = {
    "request_key_metrics": [
        (1, 7, 2.57, 5, 51.43),
        (2, 2, 2.5, 4, 35),
        (3, 0, *[None] * 3),
        (4, 0, *[None] * 3),
    ],
    "request_category_counts": [
        (1, "Good", 2),
        (1, "Moderate", 2),
        (1, "Unhealthy for Sensitive Groups", 1),
        (1, "Unhealthy", 1),
        (1, "Very Unhealthy", 1),
        (2, "Good", 1),
        (2, "Unhealthy", 1),
    ],
    "station_compliance": [
        ("A", JANUARY, "any", 3, 2, 200 / 3, "yellow"),
        ("A", JANUARY, "all", 3, 1, 100 / 3, "red"),
        ("B", JANUARY, "any", 1, 1, 100, "green"),
        ("B", JANUARY, "all", 1, 0, 0, "red"),
        *(("B", FEBRUARY, rule, 1, 1, 100, "green") for rule in ("any", "all")),
    ],
    "exceedance_days": [
        ("network", None, 2024, 4, 2, 1, 25),
        ("station", "A", 2024, 3, 2, 1, 33.33),
        ("station", "B", 2024, 2, 1, 1, 50),
    ],
    "weekday_weekend_profile": [("weekday", 6, 60), ("weekend", 1, 0)],
    "hour_of_day_profile": [(0, 5, 60), (1, 2, 30)],
    "month_profile": [(1, 3, 6, 56.67), (2, 1, 1, 20)],
    "station_hotspots": [
        ("A", "no2", 50, 29, 72.41),
        ("B", "no2", 1, 29, -96.55),
        ("A", "pm10", 1, 29.14, -96.57),
        ("B", "pm10", 66.67, 29.14, 128.76),
    ],
    "stations_over_limit": [("B", 1, 66.67, False, True)],
    "monthly_from_daily": [
        *(("A", month, 4, 27.5, 2.25, 4) for month in (JANUARY, None)),
        ("B", JANUARY, 2, 115, 3.5, 5),
        *((code, FEBRUARY, 1, 20, 2, 2) for code in ("B", None)),
        ("B", None, 3, 83.33, 3, 5),
        (None, JANUARY, 6, 56.67, 2.67, 5),
        (None, None, 7, 51.43, 2.57, 5),
    ],
    "ignored_corrections": [(6, "B", at(0), at(50), 30, 5, 200, -3)],
    "raw_backup_audit": [
        (1, "match", ""),
        (2, "mismatch", "no2,co"),
        (3, "unreadable", None),
    ],
    "pollution_episodes": [
        ("A", at(1), at(1), 1, 1, 60, at(1.5)),
        ("B", at(0), at(0), 1, 1, 200, at(0)),
    ],
    "monthly_station_ranking": [
        ("A", JANUARY, 36.67, 2, None, None, None),
        ("B", JANUARY, 115, 1, None, None, None),
        ("B", FEBRUARY, 20, 1, 115, 1, -95),
    ],
    "standard_change_impact": [
        (1, 2, 1, 1, 1),
        (2, 2, 2, 1, 2),
        *((n, n, 1, 1, 1) for n in (1, 3, 4, 5)),
    ],
    "inversion_effect": [("A", False, 1, 35, 1), ("A", True, 1, 40, 0)],
    "admissions_by_aqi_level": [(2, 2, 0, 0), (3, 1, 1, 1), (4, 1, 1, 1)],
    "site_type_comparison": [
        ("park", 1, 4, 1, 50, 1, 27.5),
        ("unknown", 1, 3, 1, 1, 66.67, 83.33),
    ],
}


def with_ids(id_column, rows):
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, start=1)]


def assert_result(result_df, expected):
    def coerce_value(value, field):
        return float(value) if field[1] == "double" and value is not None else value

    assert all(len(row) == len(result_df.columns) for row in expected)
    assert_same_rows(
        collect_rows(result_df),
        (tuple(map(coerce_value, row, result_df.dtypes)) for row in expected),
    )


@pytest.fixture(scope="module")
def rising_station(tmp_path_factory):
    """Write eight complete days of readings for one station, plus admissions.

    NO2 rises by 2 per day, O3 falls by 1 per day, and daily PM2.5 is 9, 11, 9, 11, 9, 11, 10 and 13.
    """
    null_pollutants = dict.fromkeys(("so2", "co", "pm10"))
    readings = [
        make_reading(
            24 * day + hour, no2=2.0 * day, o3=10.0 - day, pm25=pm25, **null_pollutants
        )
        for day, pm25 in enumerate((9.0, 11.0, 9.0, 11.0, 9.0, 11.0, 10.0, 13.0))
        for hour in range(18)
    ]
    lagged_admissions = [
        {**ADMISSIONS[0], "admitted_at": at(24 * day)} for day in (3, 5, 7)
    ]
    tables = {
        "raw_readings": with_ids("id", readings),
        "admissions": with_ids("admission_id", lagged_admissions),
    }
    return write_dataset(tmp_path_factory.mktemp("rising"), tables)


@pytest.mark.parametrize(
    ("name", "rows", "expected"),
    [
        ("abnormal_peak_days", "true", [("A", date(2024, 1, 8), 13, 7, 10, 1)]),
        (
            "station_trend_slopes",
            "pollutant != 'pm25'",
            [("A", "no2", 8, 7, 2), ("A", "o3", 8, 6.5, -1)],
        ),
        (
            "pollutant_correlations",
            "pollutant_b = 'o3'",
            [("A", "so2", "o3", 0, None), ("A", "no2", "o3", 144, -1)],
        ),
        (
            "admissions_lag_correlation",
            "lag_days IN (2, 3, 7)",
            [(2, 6, 1), (3, 5, -1), (7, 1, None)],
        ),
    ],
)
def test_query_results_on_eight_day_dataset(
    spark, rising_station, name, rows, expected
):
    assert_result(QUERIES[name](spark, rising_station).filter(rows), expected)
