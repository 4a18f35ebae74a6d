"""Named queries that run each model on a dataset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.times import is_weekend
from hazeline.models import admissions, clustering, faults, forecast, imputation, policy
from hazeline.sources.dataset import read_raw, read_table

# Predictive models are trained on data before this date and evaluated on data from this date onwards.
TRAIN_CUTOFF_DATE = date(2025, 1, 1)


def forecast_pm25_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's hourly PM2.5 24 hours ahead."""
    return forecast.forecast_pm25_24h(read_raw(spark, data_dir), TRAIN_CUTOFF_DATE)


def predict_next_day_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each station will reach level 4 or worse the next day."""
    return forecast.predict_next_day_peak(read_raw(spark, data_dir), TRAIN_CUTOFF_DATE)


def learned_pm25_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing PM2.5 from the other pollutants in the same reading."""
    return imputation.learned_pm25_imputation(
        read_raw(spark, data_dir), TRAIN_CUTOFF_DATE
    )


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their daily NO2 profile."""
    return clustering.cluster_station_profiles(read_raw(spark, data_dir))


def admissions_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the relative risk of respiratory admissions from daily PM2.5 for each age band."""
    admissions_df = read_table(spark, data_dir, "admissions")
    return admissions.admissions_risk_model(read_raw(spark, data_dir), admissions_df)


def policy_effect_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of reduced traffic on pollution, controlling for weather and season.

    The dataset has no calendar of policy measures, so weekends serve as a proxy for low-traffic days.
    """
    measures = {"weekend_traffic": is_weekend("date")}
    weather_df = read_table(spark, data_dir, "weather_observations")
    return policy.policy_effects(read_raw(spark, data_dir), weather_df, measures)


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every outlier with its sensor fault probability and its rank for manual review."""
    sites_df, weather_df = (
        read_table(spark, data_dir, name) for name in ("sites", "weather_observations")
    )
    return faults.sensor_fault_scores(read_raw(spark, data_dir), sites_df, weather_df)
