"""Test column expressions on boundary values and edge cases."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hazeline.functions import air_quality, arrays, cells, display, rounding, times
from hazeline.rules import CATEGORIES, STRICT_PM25_BOUNDS, Rules
from hazeline.schemas import DOUBLE, LONG, TEXT, TIME, schema
from tests.support import frame, make_raw_df, make_reading, collect_rows


def evaluate(spark, column_fn, inputs, data_type) -> dict:
    """Apply a column function and return a mapping from each input to its result."""
    df = frame(spark, ({"value": value} for value in inputs), schema(value=data_type))
    return dict(
        zip(
            inputs,
            (row[0] for row in collect_rows(df.select(column_fn(F.col("value"))))),
            strict=True,
        )
    )


def test_aqi_upper_bounds_are_inclusive(spark):
    levels = {
        -1: 1,
        12: 1,
        12.01: 2,
        35.4: 2,
        35.41: 3,
        55.4: 3,
        55.41: 4,
        150.4: 4,
        150.41: 5,
        250.4: 5,
        250.41: 6,
    }
    labels = {value: CATEGORIES[level - 1] for value, level in levels.items()}
    assert evaluate(spark, air_quality.aqi_level, levels, DOUBLE) == levels
    assert evaluate(spark, air_quality.aqi_category, labels, DOUBLE) == labels

    def count_levels_reached(pm25):
        return sum(
            air_quality.reaches_level(pm25, level).cast("int") for level in range(1, 7)
        )

    assert evaluate(spark, count_levels_reached, levels, DOUBLE) == levels


def test_null_value_has_no_aqi_level(spark):
    assert evaluate(spark, air_quality.aqi_level, [None], DOUBLE) == {None: None}
    assert evaluate(spark, air_quality.aqi_category, [None], DOUBLE) == {
        None: "Unknown"
    }


def test_aqi_level_uses_custom_bounds(spark):
    levels = {9: 1, 10: 2, 130: 5, 230: 6}
    assert (
        evaluate(
            spark,
            lambda pm25: air_quality.aqi_level(pm25, STRICT_PM25_BOUNDS),
            levels,
            DOUBLE,
        )
        == levels
    )


@pytest.mark.parametrize("bounds", [(1, 2, 3, 4), (1, 2, 2, 4, 5), (5, 4, 3, 2, 1)])
def test_rules_require_five_strictly_increasing_bounds(bounds):
    with pytest.raises(ValueError, match="rising"):
        Rules(bounds=bounds)


def test_level_category_maps_levels_to_labels(spark):
    labels = {
        1: "Good",
        2.9: "Moderate",
        6.9: "Hazardous",
        **dict.fromkeys((0.9, 7, -1, 1e30, None), "Unknown"),
    }
    assert evaluate(spark, air_quality.level_category, labels, DOUBLE) == labels


def test_quality_flag(spark):
    cases = [
        ({"pm10": 500.0, "pm25": 250.0}, "clean"),
        ({"o3": None, "co": None, "pm10": None, "pm25": None}, "clean"),
        ({"pm25": -1.0}, "clean"),
        ({"pm25": 250.4}, "outlier_detected"),
        ({"pm10": 500.01, "pm25": None}, "outlier_detected"),
        ({"so2": None, "pm10": 900.0}, "incomplete_data"),
        ({"no2": None}, "incomplete_data"),
    ]
    raw_df = make_raw_df(spark, (make_reading(0, **values) for values, _ in cases))
    assert collect_rows(raw_df.select(air_quality.quality_flag())) == [
        (flag,) for _, flag in cases
    ]


def test_compliance_band(spark):
    bands = {80: "green", 79.99: "yellow", 60: "yellow", 59.99: "red", None: None}
    assert evaluate(spark, air_quality.compliance_band, bands, DOUBLE) == bands


def test_rounds_half_away_from_zero(spark):
    expected = {
        1.005: 1.01,
        1.0049999999999997: 1.01,
        1.004999: 1.0,
        -0.125: -0.13,
        2000000.125: 2000000.13,
    }
    expected |= {1e12: 1e12, None: None}
    assert evaluate(spark, rounding.round2, expected, DOUBLE) == expected


@settings(max_examples=8, deadline=None, database=None)
@given(
    groups=st.lists(
        st.lists(st.decimals(-2, 999, places=3), min_size=1, max_size=4),
        min_size=50,
        max_size=50,
    )
)
def test_rounded_mean_matches_decimal_arithmetic(spark, groups):
    rows = (
        {"key": key, "value": float(value)}
        for key, values in enumerate(groups)
        for value in values
    )
    means_df = (
        frame(spark, rows, schema(key=LONG, value=DOUBLE))
        .groupBy("key")
        .agg(rounding.rounded_mean("value"))
    )
    expected = (
        (sum(values) / len(values)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for values in groups
    )
    assert dict(collect_rows(means_df)) == dict(enumerate(map(float, expected)))


@pytest.mark.parametrize("partitions", [1, 7])
def test_mean_does_not_accumulate_floating_point_error(spark, partitions):
    df = spark.range(3_000_000, numPartitions=partitions).select(
        lit(112.345).alias("value")
    )
    assert collect_rows(
        df.agg(rounding.exact_mean("value"), rounding.rounded_mean("value"))
    ) == [(112.345, 112.35)]


def test_formats_counts_and_measures(spark):
    counts = {0: "0", 1234567: "1,234,567", None: "N/A"}
    measures = {1234.5: "1234.50", -0.001: "0.00", None: "N/A"}
    assert evaluate(spark, display.format_count, counts, LONG) == counts
    assert (
        evaluate(
            spark,
            lambda value: display.format_measure(rounding.round2(value)),
            measures,
            DOUBLE,
        )
        == measures
    )


def test_header_names(spark):
    expected = {
        '\ufeff"a,b",c': ["a,b", "c"],
        '"say ""hi""","", x ,': ['say "hi"', "", " x ", ""],
        ",": ["", ""],
    }
    assert evaluate(spark, cells.header_names, expected, TEXT) == expected


def test_parse_measure_accepts_only_finite_decimals(spark):
    expected = {" 1.5 ": 1.5, "+.5": 0.5, "5.": 5.0, "-1E3": -1000.0, "1e-999": 0.0}
    expected |= dict.fromkeys(
        (
            "",
            " ",
            ".",
            "1e",
            "1d",
            "0x1p3",
            "1,5",
            "1 5",
            "NaN",
            "inf",
            "1e999",
            "\t1",
            None,
        )
    )
    assert evaluate(spark, cells.parse_measure, expected, TEXT) == expected


def test_parse_timestamp_accepts_only_valid_timestamps(spark):
    new_york_dst_gap = datetime(2024, 3, 10, 2, 30)
    expected = dict.fromkeys(
        (" 2024-03-10 02:30 ", "2024/03/10T02:30:00", "10.03.2024 02h30"),
        new_york_dst_gap,
    )
    expected |= dict.fromkeys(
        (
            "2023-02-29 00:00",
            "2024-01-01 24:00",
            "2024-01-01",
            "2024-1-1 0:00",
            "",
            None,
        )
    )
    assert (
        evaluate(
            spark,
            lambda col: cells.parse_timestamp(col, ["dd.MM.yyyy HH'h'mm"]),
            expected,
            TEXT,
        )
        == expected
    )


def test_time_arithmetic_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    hours = evaluate(
        spark, lambda col: times.hour_start(times.epoch_hour(col)), timestamps, TIME
    )
    round_tripped = evaluate(
        spark, lambda col: times.as_wall_clock(times.as_instant(col)), timestamps, TIME
    )
    micros = evaluate(spark, times.epoch_micros, timestamps, TIME)
    for timestamp in timestamps:
        assert hours[timestamp] == timestamp.replace(minute=0, second=0, microsecond=0)
        assert round_tripped[timestamp] == timestamp
        assert micros[timestamp] == times.to_micros(timestamp - times.EPOCH)


def test_mean_of_large_values_does_not_overflow(spark):
    groups = {1: [1e306], 2: [1.7e308, 1.7e308], 3: [1e306, -1e306], 4: [-1e20, 1.0]}
    rows = (
        {"group": group, "value": value}
        for group, values in groups.items()
        for value in values
    )
    means_df = (
        frame(spark, rows, schema(group=LONG, value=DOUBLE))
        .groupBy("group")
        .agg(rounding.rounded_mean("value"))
    )
    assert dict(collect_rows(means_df)) == pytest.approx(
        {1: 1e306, 2: 1.7e308, 3: 0, 4: -5e19}, rel=1e-15
    )


@pytest.mark.parametrize("ascending", [[], [4], [1, 4, 4], [1, 2, 4, 4, 4, 7, 8, 9]])
def test_binary_search_counts_smaller_elements(spark, ascending):
    counts = evaluate(
        spark,
        lambda n: arrays.count_below(lit(ascending).cast("array<long>"), n),
        range(11),
        LONG,
    )
    assert counts == {n: sum(element < n for element in ascending) for n in range(11)}
