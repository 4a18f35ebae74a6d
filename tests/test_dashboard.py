"""Test dashboard panel filters, row ordering, CSV export and ad hoc SQL queries."""

import csv
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from hazeline.operators.cleaning import clean_readings
from hazeline.plans.maintenance import build_sums, rebuild
from hazeline.reports import compliance, panels, queries
from hazeline.reports.dashboard import Dashboard
from hazeline.reports.filters import Filters
from hazeline.sources.csv_export import read_export
from hazeline.sources.dataset import read_raw
from hazeline.sources.sql import run_query
from tests.support import at, effort_of, make_raw_df, make_reading, collect_rows

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)
SPECIAL_CHARS_NAME = ' "Birch", north\\\nbank '


@pytest.fixture(scope="module")
def analytics(spark):
    readings = [
        make_reading(24, pm25=60.0),
        make_reading(1, pm25=10.0),
        make_reading(2, pm25=70.0, so2=None),
        make_reading(2, pm25=80.0, station_code="007", station_name=SPECIAL_CHARS_NAME),
        make_reading(2, pm25=90.0, station_code=None, station_name=""),
        make_reading(None, station_code="Z", station_name=None),
    ]
    return clean_readings(make_raw_df(spark, readings))


def test_each_panel_uses_only_applicable_filters(analytics):
    dashboard = Dashboard(analytics, Filters(FIRST, FIRST, "A", ["Unhealthy"]))
    results = {name: collect_rows(df) for name, df in dashboard.result_sets().items()}
    assert results["kpis"] == [(1, 4.0, 4.0, 70.0)]
    assert results["distribution"] == [("Unhealthy", 1, 100.0)]
    assert results["detail"] == [
        (
            FIRST,
            "Alder",
            "A",
            0.0,
            1.0,
            1.0,
            1.0,
            70.0,
            4.0,
            "Unhealthy",
            "incomplete_data",
        )
    ]
    assert results["trend"] == [(FIRST, "A", 40.0, 70.0, 10.0)]
    assert results["comparison"] == [("Alder", 0.5, 1.0, 1.0, 1.0, 40.0)]
    assert [(code, position) for code, *_, position in results["stations"]] == [
        (None, 1),
        ("007", 2),
        ("A", 3),
        ("Z", 4),
    ]


def test_dashboard_report_scans_input_twice(spark, medium_data):
    with effort_of(spark) as metrics:
        queries.dashboard_report(spark, medium_data).collect()
    assert 1 < metrics.records / read_raw(spark, medium_data).count() < 2.2


def test_filters_ignore_empty_values_and_apply_quality_flags(analytics):
    assert Filters(FIRST, SECOND, "", []).matching(analytics).count() == 5
    assert (
        Filters(FIRST, SECOND, quality_flags=["clean"]).matching(analytics).count() == 4
    )


def test_date_range_defaults_to_today_and_previous_seven_days(spark):
    noon = datetime.combine(date.today(), time(12))
    raw_df = make_raw_df(
        spark,
        (
            make_reading(0, measurement_date=noon + timedelta(days=days))
            for days in (-8, -7, 0, 1)
        ),
    )
    assert collect_rows(Filters().matching(clean_readings(raw_df)).select("id")) == [
        (2,),
        (3,),
    ]


def test_trends_are_sorted_by_date_and_station(analytics):
    by_station = [row[:2] for row in collect_rows(panels.pm25_trend(analytics))]
    assert by_station == [(FIRST, "007"), (FIRST, "A"), (FIRST, None), (SECOND, "A")]
    assert [row[0] for row in collect_rows(panels.pm25_trend_overall(analytics))] == [
        FIRST,
        SECOND,
    ]


def test_good_air_days_supports_only_any_and_all_rules(analytics):
    assert collect_rows(compliance.good_air_days(analytics)) == [(1, 2, 50.0, "red")]
    assert collect_rows(compliance.good_air_days(analytics, rule="all")) == [
        (0, 2, 0.0, "red")
    ]
    with pytest.raises(ValueError, match="day rule"):
        compliance.good_air_days(analytics, rule="most")


def test_export_writes_single_csv_file_sorted_newest_first(spark, analytics, tmp_path):
    dashboard = Dashboard(analytics, Filters(FIRST, SECOND))
    path = Path(dashboard.export_detail(str(tmp_path), datetime(2024, 1, 2, 15, 4, 5)))
    assert (
        list(tmp_path.glob("[!.]*"))
        == [path]
        == [tmp_path / "pollution_data_20240102_150405.csv"]
    )
    with path.open(newline="", encoding="utf-8") as csv_file:
        header, *rows = csv.reader(csv_file)
    assert header == dashboard.detail().columns
    assert [row[7] for row in rows] == ["60.0", "80.0", "70.0", "90.0", "10.0"]
    assert rows[1][1:3] == [SPECIAL_CHARS_NAME, "007"]
    assert collect_rows(
        read_export(spark, str(path), dashboard.detail().schema)
    ) == collect_rows(dashboard.detail())
    with pytest.raises(FileExistsError):
        dashboard.export_detail(str(tmp_path), datetime(2024, 1, 2, 15, 4, 5))


def test_sql_parameters_are_bound_positionally_as_literals(spark, analytics):
    # The SQL injection string is synthetic test data.
    values = [*range(11), "x' OR '1'='1", "?", FIRST]
    placeholders = ", ".join(f"? AS value_{i}" for i in range(len(values)))
    assert collect_rows(run_query(spark, f"SELECT {placeholders}", values)) == [
        tuple(values)
    ]
    result_df = run_query(
        spark,
        "SELECT id FROM chosen WHERE hourly_timestamp = ?",
        [at(1)],
        {"chosen": analytics},
    )
    assert collect_rows(result_df) == [(2,)]


def test_invalid_query_raises(spark):
    with pytest.raises(AnalysisException):
        run_query(spark, "SELECT * FROM nowhere WHERE id = ?", [1])
