"""Test the models on holdout readings and on synthetic data with injected effects and faults."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql.functions import col, lit, when

from hazeline.functions.times import time_literal
from hazeline.models import queries
from hazeline.models.admissions import admissions_risk_model
from hazeline.models.clustering import cluster_station_profiles
from hazeline.models.faults import sensor_fault_scores
from hazeline.models.forecast import forecast_pm25_24h, predict_next_day_peak
from hazeline.models.imputation import learned_pm25_imputation
from hazeline.models.linear import Moments
from hazeline.models.policy import policy_effects
from hazeline.schemas import DOUBLE, schema
from hazeline.session import default_settings
from hazeline.sources.dataset import SCHEMAS, read_raw, read_table
from tests.support import (
    assert_same_rows,
    at,
    duckdb_rows,
    effort_of,
    frame,
    make_raw_df,
    make_reading,
    collect_rows,
)


def with_perturbed_future(raw_df, cutoff: datetime):
    """Return the readings with PM2.5 tripled at and after `cutoff`."""
    is_future = col("measurement_date") >= time_literal(cutoff)
    return raw_df.withColumn("pm25", col("pm25") * when(is_future, 3).otherwise(1))


def test_least_squares_matches_numpy_with_collinear_and_constant_features(spark):
    x, z, noise = np.random.default_rng(0).normal(size=(3, 500))
    y = 2 + 3 * x - z + noise
    rows = [
        {"x": a, "twin": a, "z": b, "constant": 0.1, "y": c}
        for a, b, c in zip(x, z, y, strict=True)
    ]
    df = frame(spark, [*rows, {"x": 1e6}], schema(**dict.fromkeys(rows[0], DOUBLE)))
    moments = Moments.of(df, df.columns)
    model = moments.fit("y", ["x", "twin", "z", "constant"], ridge=1e-8)

    expected, (residual_sum_squares,), *_ = np.linalg.lstsq(
        np.column_stack([np.ones(500), x, z]), y
    )
    assert [
        model.intercept,
        model.weights["x"] + model.weights["twin"],
        model.weights["z"],
    ] == pytest.approx(expected)
    assert model.weights["constant"] == 0
    assert moments.error_covariances({"y": model}).item() == pytest.approx(
        residual_sum_squares / 500
    )


def test_forecast_outperforms_persistence_and_median_baselines(spark, medium_data):
    sql = """
        SELECT median(pm25)
        FROM (SELECT avg(pm25) AS pm25 FROM measured WHERE day < '2025-01-01' GROUP BY station_code, hour_start)
    """
    ((median,),) = duckdb_rows(medium_data, sql)
    labeled_df = queries.forecast_pm25_24h(spark, medium_data).dropna()
    current, actual, predicted = np.array(
        [row[2:] for row in collect_rows(labeled_df)]
    ).T
    assert abs(predicted - actual).mean() < 0.95 * min(
        abs(current - actual).mean(), abs(median - actual).mean()
    )


def test_days_before_a_peak_get_higher_probabilities(spark, medium_data):
    predictions = queries.predict_next_day_peak(spark, medium_data).collect()
    positives, negatives = (
        np.array([row.probability for row in predictions if row.peak_next_day is label])
        for label in (True, False)
    )
    roc_auc = np.greater.outer(positives, negatives).mean()
    assert roc_auc > 0.65


def test_no_peak_warning_when_training_data_has_no_peaks(spark):
    raw_df = make_raw_df(
        spark, (make_reading(24 * day, pm25=5.0 + day) for day in range(6))
    )
    warnings_df = predict_next_day_peak(raw_df, date(2024, 1, 5)).select(
        col("probability").between(0, 0.5), "warning"
    )
    assert collect_rows(warnings_df) == [(True, False)] * 2


def test_imputation_outperforms_median_baseline(spark, medium_data):
    sql = "SELECT median(pm25) FROM raw_readings WHERE measurement_date < '2025-01-01' AND pm25 >= 0"
    ((median,),) = duckdb_rows(medium_data, sql)
    holdout_df = queries.learned_pm25_imputation(spark, medium_data).filter(
        col("role") == "holdout"
    )
    actual, estimated = np.array(
        collect_rows(holdout_df.select("pm25", "estimated_pm25"))
    ).T
    assert abs(estimated - actual).mean() < 0.75 * abs(median - actual).mean()


def test_clustering_separates_rare_profiles_in_imbalanced_data(spark):
    peak_hours = [8] * 40 + [13] * 30 + [18, 3]
    readings = (
        make_reading(
            hour, station_code=str(i), no2=(i + 1.0) * (3 if hour == peak_hour else 1)
        )
        for i, peak_hour in enumerate(peak_hours)
        for hour in range(24)
    )
    assignments = cluster_station_profiles(make_raw_df(spark, readings)).collect()
    assert (
        len({(peak_hours[int(row.station_code)], row.cluster) for row in assignments})
        == 4
    )
    assert {row.cluster for row in assignments} == {0, 1, 2, 3}


def test_clustering_recovers_from_bad_initialization_and_warns_on_poor_fit(
    spark, monkeypatch
):
    monkeypatch.setattr(
        KMeansModel, "clusterCenters", lambda _: [np.ones(24), np.full(24, 99.0)]
    )
    readings = (
        make_reading(
            hour,
            station_code=str(peak_hour),
            no2=1.0 + (hour == peak_hour) * (2 + peak_hour / 100),
        )
        for peak_hour in range(24)
        for hour in range(24)
    )
    with pytest.warns(UserWarning, match="unexplained"):
        assignments = cluster_station_profiles(
            make_raw_df(spark, readings), starts=1
        ).collect()
    assert {row.cluster for row in assignments} == {0, 1, 2, 3}


def test_risk_is_null_when_admissions_occur_only_on_highest_pm25_day(spark):
    raw_df = make_raw_df(
        spark, (make_reading(24 * day, pm25=10.0 * day) for day in range(3))
    )
    admission = {
        "station_code": "A",
        "admitted_at": at(50),
        "diagnosis_group": "respiratory",
        "age_band": "child",
    }
    admissions_df = frame(
        spark, [{"admission_id": 1, **admission}], SCHEMAS["admissions"]
    )
    assert collect_rows(admissions_risk_model(raw_df, admissions_df, ["child"])) == [
        ("child", 3, 1, None, None)
    ]


def test_policy_effect_adjusts_for_wind_confounding(spark):
    rng = random.Random(4)
    readings = []
    weather = []
    car_free_dates = []
    for day in range(90):
        # Wind is a confounder: car-free days are windier, which inflates the unadjusted effect.
        is_car_free = day % 5 == 0
        wind = rng.uniform(1, 5) + 2 * is_car_free
        car_free_dates += [at(24 * day).date()] * is_car_free
        weather.append(
            {
                "observation_id": day,
                "station_code": "A",
                "observed_at": at(24 * day),
                "wind_speed_ms": wind,
            }
        )
        for code, baseline in (("A", 40), ("B", 90)):
            no2 = (
                baseline
                * math.exp(rng.gauss(-0.2 * wind, 0.03))
                * (0.8 if is_car_free else 1)
            )
            readings.append(make_reading(24 * day, station_code=code, no2=no2))
    policies = {"car-free": col("date").isin(car_free_dates), "never": lit(False)}
    weather_df = frame(spark, weather, SCHEMAS["weather_observations"])

    car_free, never_applied = policy_effects(
        make_raw_df(spark, readings), weather_df, policies, ["no2"], min_hours=1
    ).collect()
    assert (car_free.days, car_free.measure_days) == (90, 18)
    assert car_free.unadjusted_percentage < -35
    assert -23 < car_free.low_percentage < -20 < car_free.high_percentage < -17
    assert (never_applied.measure_days, never_applied.effect_percentage) == (0, None)


def test_placebo_policies_have_low_false_positive_rate(spark, medium_data):
    rng = random.Random(9)
    dates = [date(2025, 1, 10) - timedelta(days=offset) for offset in range(50)]
    raw_df = read_raw(spark, medium_data)
    weather_df = read_table(spark, medium_data, "weather_observations")
    intervals = []
    for _ in range(10):
        week_start = rng.randrange(len(dates) - 7)
        placebos = [
            *(rng.sample(dates, count) for count in (1, 2, 2, 8)),
            dates[week_start : week_start + 7],
        ]
        policies = {
            f"placebo {i}": col("date").isin(placebo_dates)
            for i, placebo_dates in enumerate(placebos)
        }
        intervals += collect_rows(
            policy_effects(raw_df, weather_df, policies).select(
                "low_percentage", "high_percentage"
            )
        )
    assert len(intervals) == 200
    assert sum(not low <= 0 <= high for low, high in intervals) <= 20


def test_policy_effect_has_no_confidence_interval_with_too_few_dates(spark):
    readings = [make_reading(24 * day, no2=10.0 + day % 3) for day in range(6)]
    policies = {"once": col("date") == date(2024, 1, 3)}
    empty_weather_df = frame(spark, [], SCHEMAS["weather_observations"])
    result = policy_effects(
        make_raw_df(spark, readings), empty_weather_df, policies, ["no2"], min_hours=1
    ).first()
    assert (
        result.effect_percentage > 0
        and result.low_percentage is result.high_percentage is None
    )


@pytest.mark.parametrize("faults", [0, 12, 900])
def test_injected_spikes_rank_above_real_pollution_episode(spark, faults):
    rng, readings = random.Random(5), []
    for hour in range(400):
        smog_factor = 14 if 300 <= hour < 304 else rng.lognormvariate(0, 0.5)
        for code in "ABCDE":
            baselines = {"so2": 5, "no2": 30, "co": 1, "pm10": 45, "pm25": 25}
            values = {
                name: level * smog_factor * rng.lognormvariate(0, 0.1)
                for name, level in baselines.items()
            }
            readings.append(make_reading(hour, station_code=code, **values))
    spike_ids = rng.sample(range(1500), faults)
    for i in spike_ids:
        readings[i][rng.choice(("pm10", "pm25"))] = rng.uniform(501, 600)
    sites = [
        {"site_id": i, "station_code": code, "x_m": i, "y_m": 0}
        for i, code in enumerate("ABCD")
    ]
    empty_weather_df = frame(spark, [], SCHEMAS["weather_observations"])

    scores_df = sensor_fault_scores(
        make_raw_df(spark, readings, 0),
        frame(spark, sites, SCHEMAS["sites"]),
        empty_weather_df,
    )
    ranked = scores_df.orderBy("check_order").collect()
    assert len(ranked) == faults + 20
    assert {row.id for row in ranked[:faults]} == set(spike_ids)
    assert all(row.fault_probability > 0.9 for row in ranked[:faults])
    assert all(row.fault_probability < 0.5 for row in ranked[faults:])


def test_fault_scoring_deduplicates_readings_before_single_shuffle(spark):
    rng, codes = random.Random(8), "ABCDE"
    readings = [make_reading(7, pm25=400.0)]
    readings += [
        make_reading(hour, station_code=code, pm25=rng.uniform(5, 50))
        for hour in range(800)
        for code in codes
    ]
    sites = [
        {"site_id": i, "station_code": code, "x_m": i, "y_m": 0}
        for i, code in enumerate(codes)
    ]
    sites_df = frame(spark, sites, SCHEMAS["sites"])
    observations = [
        {
            "observation_id": 1,
            "station_code": "A",
            "observed_at": at(1),
            "wind_speed_ms": 2.0,
        }
    ]
    weather_df = frame(spark, observations, SCHEMAS["weather_observations"])
    scores = []
    for num_duplicates in (0, 10_000):
        raw_df = make_raw_df(spark, readings + readings[-1:] * num_duplicates)
        with default_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
        ), effort_of(spark) as metrics:
            scores.append(
                collect_rows(
                    sensor_fault_scores(raw_df, sites_df, weather_df).select(
                        "id", "expected_pm25"
                    )
                )
            )
        assert metrics.shuffled < 1.5 * len(readings)
    assert len(scores[0]) == 1
    assert_same_rows(*scores)
