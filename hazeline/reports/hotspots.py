"""Pollution hotspots, limit exceedances and health alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, try_divide

from hazeline.functions.air_quality import aqi_category, aqi_level, reaches_level
from hazeline.functions.rounding import (
    exact_sum,
    round2,
    rounded_mean,
    rounded_mean_of_sum,
)
from hazeline.rules import NO2_LIMIT, PM10_LIMIT, PM25_BOUNDS, UNHEALTHY_LEVEL


def station_hotspots(
    analytics: DataFrame, pollutants: Sequence[str] = ("no2", "pm10")
) -> DataFrame:
    """Compute the percentage difference of each station's mean from the mean of all readings, per pollutant."""
    sums = analytics.groupBy("station_code").agg(
        *(exact_sum(f"{name}_clean").alias(f"{name}_sum") for name in pollutants),
        *(count(f"{name}_clean").alias(f"{name}_count") for name in pollutants),
    )
    network_totals = sums.agg(
        struct(*(F.sum(name).alias(name) for name in sums.columns[1:]))
    ).scalar()
    pollutant_structs = []
    for name in pollutants:
        station_sum_count = col(f"{name}_sum"), col(f"{name}_count")
        network_sum_count = col(f"network.{name}_sum"), col(f"network.{name}_count")
        ratio = try_divide(
            try_divide(*station_sum_count), try_divide(*network_sum_count)
        )
        pollutant_structs.append(
            struct(
                lit(name).alias("pollutant"),
                rounded_mean_of_sum(*station_sum_count).alias("station_mean"),
                rounded_mean_of_sum(*network_sum_count).alias("overall_mean"),
                round2((ratio - 1) * 100).alias("difference_percentage"),
            )
        )
    return sums.withColumn("network", network_totals).select(
        "station_code", inline(array(*pollutant_structs))
    )


def stations_over_limit(
    analytics: DataFrame, no2_limit: float = NO2_LIMIT, pm10_limit: float = PM10_LIMIT
) -> DataFrame:
    """Return stations whose rounded mean NO2 or PM10 exceeds its limit.

    High NO2 calls for traffic restrictions, and high PM10 for tree planting.
    """
    means = analytics.groupBy("station_code").agg(
        rounded_mean("no2_clean").alias("avg_no2"),
        rounded_mean("pm10_clean").alias("avg_pm10"),
    )
    flagged = means.withColumns(
        {
            "no2_over": col("avg_no2") > no2_limit,
            "pm10_over": col("avg_pm10") > pm10_limit,
        }
    )
    return flagged.filter(col("no2_over") | col("pm10_over"))


def aqi_alerts(
    raw: DataFrame,
    min_level: int = UNHEALTHY_LEVEL,
    bounds: Sequence[float] = PM25_BOUNDS,
) -> DataFrame:
    """Return raw readings at or above `min_level` as health alerts.

    Accepts batch or streaming input and does not depend on the transform step.
    """
    pm25 = col("pm25")
    return raw.filter(reaches_level(pm25, min_level, bounds)).select(
        "id",
        "station_code",
        "station_name",
        col("measurement_date").alias("hourly_timestamp"),
        pm25,
        aqi_level(pm25, bounds).cast("double").alias("air_quality_index"),
        aqi_category(pm25, bounds).alias("pollution_category"),
    )
