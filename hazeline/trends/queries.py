"""Named queries that run the trend analyses on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators.cleaning import clean_readings
from hazeline.rules import STRICT_PM25_BOUNDS
from hazeline.sources.dataset import read_raw
from hazeline.trends import episodes, standards, stations


def rolling_24h_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each station-hour by its trailing 24-hour mean PM2.5."""
    return episodes.rolling_24h_aqi(read_raw(spark, data_dir))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's episodes of consecutive unhealthy hours, with their duration and peak."""
    return episodes.pollution_episodes(read_raw(spark, data_dir))


def abnormal_peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a station's PM2.5 is abnormally high relative to its trailing 30-day baseline."""
    return episodes.abnormal_peak_days(read_raw(spark, data_dir))


def monthly_station_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by monthly mean PM2.5 and include the month-over-month change."""
    return stations.monthly_station_ranking(read_raw(spark, data_dir))


def station_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear trend of each pollutant at each station."""
    return stations.station_trend_slopes(read_raw(spark, data_dir))


def pollutant_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise pollutant correlations for each station."""
    return stations.pollutant_correlations(read_raw(spark, data_dir))


def approx_pollutant_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 98th percentiles of each pollutant at each station."""
    return stations.pollutant_percentiles(read_raw(spark, data_dir))


def standard_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how historical readings would be reclassified under the stricter PM2.5 standard."""
    return standards.standard_change_impact(
        clean_readings(read_raw(spark, data_dir)), STRICT_PM25_BOUNDS
    )
