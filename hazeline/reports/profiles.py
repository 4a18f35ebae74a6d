"""Time profiles of mean PM2.5 by day type, hour of day and month of the year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct, month, when

from hazeline.functions.rounding import rounded_mean
from hazeline.functions.times import is_weekend, reading_hour
from hazeline.reports.filters import drop_undated


def _build_profile(
    analytics: DataFrame, group_key: Column, *extra_aggs: Column
) -> DataFrame:
    base_aggs = (
        count("*").alias("readings"),
        rounded_mean("pm25_clean").alias("avg_pm25"),
    )
    return drop_undated(analytics).groupBy(group_key).agg(*extra_aggs, *base_aggs)


def weekday_profile(analytics: DataFrame) -> DataFrame:
    """Compare mean PM2.5 on weekdays and weekends to show the contribution of traffic and industry."""
    day_type = when(is_weekend("measurement_date"), "weekend").otherwise("weekday")
    return _build_profile(analytics, day_type.alias("day_type"))


def hour_profile(analytics: DataFrame) -> DataFrame:
    """Compute mean PM2.5 by hour of day to compare rush-hour and overnight levels."""
    return _build_profile(
        analytics, reading_hour("hourly_timestamp").alias("hour_of_day")
    )


def month_profile(analytics: DataFrame) -> DataFrame:
    """Compute mean PM2.5 and the number of distinct dates per calendar month, across all years."""
    day_count = count_distinct("measurement_date").alias("days")
    return _build_profile(
        analytics, month("measurement_date").alias("month_of_year"), day_count
    )
