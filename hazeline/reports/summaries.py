"""Daily and monthly means for downstream analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from hazeline.functions.rounding import exact_sum, rounded_mean, rounded_mean_of_sum
from hazeline.functions.times import month_start
from hazeline.rules import CLEAN


def high_confidence_daily_means(analytics: DataFrame) -> DataFrame:
    """Compute daily particulate means from clean readings, plus the PM2.5 mean of all readings.

    Station-days with no clean readings are excluded.
    """
    is_clean = col("data_quality_flag") == CLEAN
    daily = analytics.groupBy("measurement_date", "station_code").agg(
        count("*").alias("readings"),
        count_if(is_clean).alias("clean_readings"),
        rounded_mean(when(is_clean, col("pm10_clean"))).alias("avg_pm10"),
        rounded_mean(when(is_clean, col("pm25_clean"))).alias("avg_pm25"),
        rounded_mean("pm25_clean").alias("avg_pm25_all"),
    )
    return daily.filter(col("clean_readings") > 0)


def monthly_from_daily(daily: DataFrame) -> DataFrame:
    """Aggregate the daily table by station and month. A null in either key marks a total row.

    Means are computed from the stored, already rounded daily means, weighted by reading count.
    """
    record_count = F.sum("records_count")

    def weighted_mean(name: str) -> Column:
        total = exact_sum(name, col("records_count"))
        return rounded_mean_of_sum(
            total, F.sum(when(col(name).isNotNull(), col("records_count")))
        )

    return (
        daily.filter(
            col("aggregation_date").isNotNull() & col("station_code").isNotNull()
        )
        .withColumn("month_start", month_start("aggregation_date"))
        .cube("station_code", "month_start")
        .agg(
            record_count.alias("records_count"),
            weighted_mean("avg_pm25").alias("avg_pm25"),
            weighted_mean("avg_aqi").alias("avg_aqi"),
            F.max("max_aqi").alias("max_aqi"),
        )
    )
