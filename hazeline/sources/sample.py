"""Sample readings for trying out the jobs before real files arrive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_add, when

from hazeline.functions.times import time_literal
from hazeline.schemas import CSV_COLUMNS

_START = datetime(2024, 1, 1)

# The two sample stations: code, name, and constant SO2, NO2, O3, CO, PM10 and PM2.5 values.
_STATIONS = (
    ("11001", "Jongno-gu", 10.5, 45.2, 23.1, 0.5, 35.2, 15.3),
    ("11002", "Jung-gu", 12.3, 48.9, 25.6, 0.6, 40.1, 18.9),
)


def sample_readings(spark: SparkSession, count: int = 100) -> DataFrame:
    """Generate hourly readings from 2024-01-01 for two alternating stations, using the CSV column names."""
    time_header, *headers = CSV_COLUMNS.values()
    is_even = col("id") % 2 == 0
    return spark.range(count).select(
        timestamp_add("HOUR", "id", time_literal(_START)).alias(time_header),
        *(
            when(is_even, even_value).otherwise(odd_value).alias(header)
            for header, even_value, odd_value in zip(headers, *_STATIONS, strict=True)
        ),
    )


def write_sample(spark: SparkSession, folder: str, count: int = 100) -> None:
    """Write `sample_readings` as CSV files to `folder`, which must not exist."""
    sample_readings(spark, count).write.options(
        header=True, timestampNTZFormat="yyyy-MM-dd HH:mm"
    ).csv(folder)
