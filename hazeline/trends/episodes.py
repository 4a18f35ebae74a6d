"""Hourly and daily detection of high-pollution periods per station."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    stddev_samp,
    struct,
    when,
)

from hazeline.functions.air_quality import aqi_level, reaches_level
from hazeline.functions.rounding import round2
from hazeline.functions.times import epoch_hour, hour_start
from hazeline.operators.rollup import (
    filter_identified_readings,
    station_days,
    station_hours,
)
from hazeline.operators.spans import with_session_number
from hazeline.rules import PM25_BOUNDS, UNHEALTHY_LEVEL


def rolling_24h_aqi(
    raw: DataFrame, min_hours: int = 18, bounds: Sequence[float] = PM25_BOUNDS
) -> DataFrame:
    """Compute the rolling 24-hour mean PM2.5 per station, including the current hour and weighting hours equally.

    The AQI level is null unless at least `min_hours` hours in the window have a value.
    """
    window_24h = (
        Window.partitionBy("station_code")
        .orderBy("hour")
        .rangeBetween(-23, Window.currentRow)
    )
    rolling_means = station_hours(raw).select(
        "station_code",
        hour_start("hour").alias("hour_start"),
        count("*").over(window_24h).alias("hours_in_window"),
        round2(avg("pm25").over(window_24h)).alias("pm25_24h"),
    )
    level = when(
        col("hours_in_window") >= min_hours, aqi_level(col("pm25_24h"), bounds)
    )
    return rolling_means.withColumn("aqi_level", level)


def pollution_episodes(raw: DataFrame, min_level: int = UNHEALTHY_LEVEL) -> DataFrame:
    """Sessionize each station's consecutive clock hours with a reading at or above `min_level` into episodes."""
    timestamp = col("measurement_date")
    hour = col("hour")
    # Taking the minimum of this struct selects the highest PM2.5, breaking ties by earliest timestamp.
    peak_sort_key = struct((-col("pm25")).alias("negated"), timestamp.alias("at"))
    hourly_peaks = (
        filter_identified_readings(raw)
        .filter(reaches_level(col("pm25"), min_level))
        .groupBy("station_code", epoch_hour(timestamp).alias("hour"))
        .agg(count("*").alias("readings"), F.min(peak_sort_key).alias("peak"))
    )
    return (
        with_session_number(hourly_peaks, "station_code", hour, hour, max_gap=1)
        .groupBy("station_code", "chain")
        .agg(
            hour_start(F.min(hour)).alias("first_hour"),
            hour_start(F.max(hour)).alias("last_hour"),
            count("*").alias("hours"),
            F.sum("readings").alias("readings"),
            (-F.min("peak")["negated"]).alias("peak_pm25"),
            F.min("peak")["at"].alias("peak_at"),
        )
        .drop("chain")
    )


def abnormal_peak_days(
    raw: DataFrame, window_days: int = 30, min_days: int = 7, sigmas: float = 2.0
) -> DataFrame:
    """Return days when a station's mean PM2.5 is more than `sigmas` standard deviations above its baseline.

    The baseline covers the preceding `window_days` days and requires at least `min_days` values with nonzero variance.
    """
    baseline_window = (
        Window.partitionBy("station_code").orderBy("day").rangeBetween(-window_days, -1)
    )
    daily_stats = station_days(raw).select(
        "station_code",
        date_from_unix_date("day").alias("measurement_date"),
        col("pm25").alias("avg_pm25"),
        count("*").over(baseline_window).alias("baseline_days"),
        avg("pm25").over(baseline_window).alias("baseline_mean"),
        stddev_samp("pm25").over(baseline_window).alias("baseline_sd"),
    )
    has_baseline = (col("baseline_days") >= min_days) & (col("baseline_sd") > 0)
    return daily_stats.filter(
        has_baseline
        & (col("avg_pm25") > col("baseline_mean") + sigmas * col("baseline_sd"))
    )
