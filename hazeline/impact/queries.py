"""Named queries for the weather, health and geospatial analyses."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.impact import health, sites, weather, zones
from hazeline.operators.cleaning import clean_readings
from hazeline.sources.dataset import read_raw, read_table


def readings_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to the latest weather observation at its station."""
    readings = read_raw(spark, data_dir).select(
        "id", "station_code", "measurement_date", "pm25"
    )
    return weather.with_latest_weather(
        readings, read_table(spark, data_dir, "weather_observations")
    )


def inversion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's pollution on days with and without a thermal inversion."""
    observations = read_table(spark, data_dir, "weather_observations")
    return weather.inversion_effect(read_raw(spark, data_dir), observations)


def admissions_by_aqi_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate respiratory admissions by the AQI level at patients' home stations."""
    admissions = read_table(spark, data_dir, "admissions")
    return health.admissions_by_aqi_level(read_raw(spark, data_dir), admissions)


def admissions_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lagged correlation between daily PM2.5 and respiratory admissions."""
    admissions = read_table(spark, data_dir, "admissions")
    return health.admissions_lag_correlation(read_raw(spark, data_dir), admissions)


def site_type_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pollution across industrial, traffic, residential and park stations."""
    analytics = clean_readings(read_raw(spark, data_dir))
    return sites.site_type_comparison(analytics, read_table(spark, data_dir, "sites"))


def population_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the residents exposed each day to AQI level 3 or worse at their nearest station."""
    return sites.population_exposure(
        read_raw(spark, data_dir), read_table(spark, data_dir, "sites")
    )


def tree_planting_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate neighbourhoods for tree planting based on PM10 at their nearest station."""
    analytics = clean_readings(read_raw(spark, data_dir))
    return sites.tree_planting_sites(analytics, read_table(spark, data_dir, "sites"))


def new_station_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 populated sites for new stations, each filling the largest remaining coverage gap."""
    return sites.new_station_placement(read_table(spark, data_dir, "sites"))


def low_emission_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring stations with excessive NO2 into connected zones."""
    analytics = clean_readings(read_raw(spark, data_dir))
    return zones.low_emission_zones(analytics, read_table(spark, data_dir, "sites"))
