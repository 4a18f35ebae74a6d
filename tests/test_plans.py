"""Tests for physical plan properties that affect scalability."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from hazeline.catalog import get_named_queries
from hazeline.plans.maintenance import rebuild
from hazeline.reports.dashboard import Dashboard
from hazeline.reports.filters import Filters
from hazeline.session import default_settings
from tests.support import at, make_raw_df, make_reading

QUERIES = get_named_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_readings", 0),
        ("latest_readings", 0),
        ("raw_backup_audit", 0),
        ("daily_rollup", 1),
        ("key_metrics", 1),
        ("station_means_long", 1),
        ("approx_pollutant_percentiles", 1),
        ("sensor_outages", 2),
        ("pollution_episodes", 2),
        ("rolling_24h_aqi", 2),
        ("pollutant_correlations", 2),
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(
    spark, small_data, plan_of, name, shuffles
):
    plan_operators = operators(plan_of(QUERIES[name](spark, small_data)))
    assert (plan_operators.count("Scan"), plan_operators.count("Exchange")) == (
        1,
        shuffles,
    )
    if shuffles:
        assert plan_operators[plan_operators.index("Exchange") - 1].endswith(
            "Aggregate"
        )


@pytest.mark.parametrize(
    "name",
    [
        "parse_csv_readings",
        "request_key_metrics",
        "readings_with_weather",
        "station_hotspots",
    ],
)
def test_plan_avoids_cartesian_products_nested_loop_joins_and_python_udfs(
    spark, small_data, plan_of, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", plan_of(QUERIES[name](spark, small_data))
    )


@pytest.mark.parametrize(
    "name", ["parse_csv_readings", "daily_rollup", "pollutant_correlations"]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, small_data, plan_of, name):
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = plan_of(QUERIES[name](spark, small_data), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data, plan_of):
    assert "GreaterThan(pm25,55.4)" in plan_of(QUERIES["aqi_alerts"](spark, small_data))
    assert "ReadSchema: struct<pm25:double>" in plan_of(
        QUERIES["key_metrics"](spark, small_data)
    )


def test_sample_applies_window_group_limit_before_shuffle(spark, small_data, plan_of):
    plan_operators = operators(
        plan_of(QUERIES["outlier_review_sample"](spark, small_data))
    )
    assert plan_operators.index("WindowGroupLimit") < plan_operators.index("Exchange")


def test_table_reads_prune_date_partitions(spark, store, plan_of):
    rebuild(
        store,
        at(50),
        raw=make_raw_df(spark, [make_reading(0), make_reading(24), make_reading(None)]),
    )
    plan = plan_of(
        Dashboard(
            store.analytics.read(), Filters(date(2024, 1, 2), date(2024, 1, 2), "A")
        ).panel("kpis")
    )
    assert re.search(r"PartitionFilters: .*measurement_date#\d+ >= 2024-01-02", plan)
    assert "EqualTo(station_code,A)" in plan
    assert (
        len(store.analytics.read(["2024-01-02", "2030-01-01", None]).inputFiles()) == 2
    )


def test_parsing_archived_lines_does_not_repartition(spark, small_data, plan_of):
    assert "REPARTITION" not in plan_of(
        QUERIES["parse_csv_readings"](spark, small_data)
    )
