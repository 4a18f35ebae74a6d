"""Hourly and daily aggregates per station.

Most analyses start from one of these. They partially aggregate readings before the shuffle and bound
each station's row count by the number of hours or days, so windows partitioned by station are safe.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from hazeline.functions.rounding import exact_mean, exact_sum, rounded_mean
from hazeline.functions.times import epoch_day, epoch_hour
from hazeline.rules import CHARTED_POLLUTANTS, POLLUTANTS
from hazeline.schemas import READING_KEY

STATION_DAY = ["station_code", "day"]
STATION_HOUR = ["station_code", "hour"]


def daily_aggregates() -> list[Column]:
    """Return the aggregate expressions that build the daily table from analytics rows."""
    return [
        *(rounded_mean(f"{name}_clean").alias(f"avg_{name}") for name in POLLUTANTS),
        F.max("air_quality_index").alias("max_aqi"),
        F.min("air_quality_index").alias("min_aqi"),
        rounded_mean("air_quality_index").alias("avg_aqi"),
        count("*").alias("records_count"),
    ]


def daily_rollup(analytics: DataFrame) -> DataFrame:
    """Compute six pollutant means, AQI statistics and the reading count per date, station code and name.

    Rows with quality flags are included.
    """
    date = col("measurement_date").alias("aggregation_date")
    return analytics.groupBy(date, "station_code", "station_name").agg(
        *daily_aggregates()
    )


def daily_sums(analytics: DataFrame) -> DataFrame:
    """Compute unrounded totals by every dashboard filter dimension, so panels can be derived exactly."""
    keys = (
        "measurement_date",
        "station_code",
        "station_name",
        "air_quality_index",
        "pollution_category",
    )
    return analytics.groupBy(*keys, "data_quality_flag").agg(
        count("*").alias("readings"),
        F.min("pm25_clean").alias("min_pm25"),
        F.max("pm25_clean").alias("max_pm25"),
        *(
            exact_sum(f"{name}_clean").alias(f"{name}_sum")
            for name in CHARTED_POLLUTANTS
        ),
        *(count(f"{name}_clean").alias(f"{name}_count") for name in CHARTED_POLLUTANTS),
    )


def filter_identified_readings(raw: DataFrame) -> DataFrame:
    """Return raw rows with a non-null timestamp and station code."""
    timestamp, code = (col(name) for name in READING_KEY)
    return raw.filter(timestamp.isNotNull() & code.isNotNull())


def valid_value(pollutant: str) -> Column:
    """Return the raw pollutant value, or null if it is negative, which indicates an instrument fault."""
    return when(col(pollutant) >= 0, col(pollutant))


def measured(raw: DataFrame, pollutant: str = "pm25") -> DataFrame:
    """Return raw rows with a timestamp, a station code and a non-negative value for `pollutant`."""
    return filter_identified_readings(raw).filter(col(pollutant) >= 0)


def station_hours(raw: DataFrame) -> DataFrame:
    """Compute the mean of valid `pm25` values per station and `hour` (an `epoch_hour`)."""
    hour = epoch_hour("measurement_date").alias("hour")
    return (
        measured(raw)
        .groupBy("station_code", hour)
        .agg(exact_mean("pm25").alias("pm25"))
    )


def station_days(raw: DataFrame) -> DataFrame:
    """Compute mean `pm25` and `peak_pm25` from valid values per station and `day` (an `epoch_day`)."""
    day = epoch_day("measurement_date").alias("day")
    return (
        measured(raw)
        .groupBy("station_code", day)
        .agg(exact_mean("pm25").alias("pm25"), F.max("pm25").alias("peak_pm25"))
    )
