"""Enrich readings with weather observations from the same station."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    max_by,
    struct,
)

from hazeline.functions.air_quality import reaches_level
from hazeline.functions.times import epoch_day
from hazeline.operators.asof import asof_join
from hazeline.operators.rollup import STATION_DAY, station_days
from hazeline.rules import UNHEALTHY_LEVEL

GROUND_WEATHER_MEASURES = ("temperature_c", "wind_speed_ms", "humidity_pct")
WEATHER_MEASURES = (*GROUND_WEATHER_MEASURES, "inversion_share")


def with_latest_weather(
    readings: DataFrame, weather: DataFrame, max_age: timedelta = timedelta(hours=3)
) -> DataFrame:
    """As-of join each reading to its station's latest observation, with nulls if none is within `max_age`.

    Timestamp ties are broken by the highest `observation_id`. All added values come from that observation.
    """
    deduplicated = weather.groupBy(
        "station_code", col("observed_at").alias("measurement_date")
    ).agg(
        F.max("observation_id").alias("observation_id"),
        *(
            max_by(name, "observation_id").alias(name)
            for name in ("observed_at", *GROUND_WEATHER_MEASURES)
        ),
    )
    joined = asof_join(
        readings, deduplicated, "station_code", "measurement_date", max_age
    )
    weather_columns = ("observation_id", "observed_at", *GROUND_WEATHER_MEASURES)
    return joined.select(
        *readings.columns, *(f"before.{name}" for name in weather_columns)
    )


def aggregate_daily_weather(weather: DataFrame) -> DataFrame:
    """Compute mean ground-level weather and `inversion_share` per station and day.

    An inversion occurs when the upper air is warmer than the air at ground level, trapping pollution.
    `inversion_share` is null if no observation has both temperatures. Duplicate observations are counted once.
    """
    is_inversion = col("upper_temperature_c") > col("temperature_c")
    observations = (
        weather.filter(col("station_code").isNotNull() & col("observed_at").isNotNull())
        .withColumns({"day": epoch_day("observed_at"), "inverted": is_inversion})
        .select("observation_id", *STATION_DAY, *GROUND_WEATHER_MEASURES, "inverted")
        .distinct()
    )
    return observations.groupBy(*STATION_DAY).agg(
        *(avg(name).alias(name) for name in GROUND_WEATHER_MEASURES),
        avg(col("inverted").cast("int")).alias("inversion_share"),
    )


def with_daily_weather(daily_readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Join station-days to `aggregate_daily_weather`, imputing missing values with the day's mean across stations."""
    daily_weather = aggregate_daily_weather(weather)
    network_means = daily_weather.groupBy("day").agg(
        struct(*(avg(name).alias(name) for name in WEATHER_MEASURES)).alias("_all")
    )
    imputed_columns = {
        name: coalesce(name, f"_all.{name}") for name in WEATHER_MEASURES
    }
    # Safe to broadcast: the network means have only one row per date.
    joined = daily_readings.join(daily_weather, STATION_DAY, "left").join(
        broadcast(network_means), "day", "left"
    )
    return joined.withColumns(imputed_columns).drop("_all")


def inversion_effect(raw: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare each station's PM2.5 on inversion days (most observations show an inversion) and other days."""
    inversion_flags = aggregate_daily_weather(weather).select(
        *STATION_DAY, (col("inversion_share") > 0.5).alias("inversion")
    )
    daily_readings = station_days(raw).join(
        inversion_flags.filter(col("inversion").isNotNull()), STATION_DAY
    )
    return daily_readings.groupBy("station_code", "inversion").agg(
        count("*").alias("days"),
        avg("pm25").alias("avg_pm25"),
        count_if(reaches_level(col("peak_pm25"), UNHEALTHY_LEVEL)).alias(
            "exceedance_days"
        ),
    )
