"""Impact analysis of a PM2.5 standard change on historical readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from hazeline.functions.air_quality import aqi_level


def standard_change_impact(
    analytics: DataFrame, new_bounds: Sequence[float]
) -> DataFrame:
    """Count readings, stations and station-days for each pair of old and new AQI levels.

    This is a dry run: no data is rewritten until `reprocess` is run.
    """
    level_cols = ["old_level", "new_level"]
    reclassified = analytics.withColumns(
        {
            "old_level": col("air_quality_index").cast("int"),
            "new_level": aqi_level(col("pm25_clean"), new_bounds),
        }
    )
    station_counts = reclassified.groupBy(*level_cols, "station_code").agg(
        count("*").alias("readings"), count_distinct("measurement_date").alias("days")
    )
    return station_counts.groupBy(*level_cols).agg(
        F.sum("readings").alias("readings"),
        count("station_code").alias("stations"),
        F.sum(when(col("station_code").isNull(), 0).otherwise(col("days"))).alias(
            "station_days"
        ),
    )
