"""Station coverage, completeness and outage metrics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    last_day,
    least,
    length,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from hazeline.functions.rounding import rounded_percentage
from hazeline.functions.times import (
    epoch_day,
    hour_bit,
    epoch_hour,
    hour_start,
    month_start,
    reading_date,
)
from hazeline.operators.rollup import filter_identified_readings
from hazeline.rules import POLLUTANTS
from hazeline.schemas import DATE, LONG, schema
from hazeline.sources.table import Partition, Table

# 2^14 registers: a sketch takes at most 16 KB, and its standard error is 0.8 percent.
_SKETCH_BITS = 14
_SKETCH_COLUMNS = ("stations", "station_hours")
_SUMMARY_SCHEMA = schema(
    measurement_date=DATE, readings=LONG, **dict.fromkeys(_SKETCH_COLUMNS, BinaryType())
)


def station_completeness(raw: DataFrame) -> DataFrame:
    """Count clock hours covered, nulls per pollutant and rows with a negative value, by station and month."""
    timestamp = col("measurement_date")
    quality_checks = {
        **{f"null_{name}": col(name).isNull() for name in POLLUTANTS},
        "negative_readings": least(*POLLUTANTS) < 0,
    }
    readings_df = raw.filter(timestamp.isNotNull()).withColumn(
        "date", reading_date(timestamp)
    )
    daily_df = readings_df.groupBy("station_code", "date").agg(
        count("*").alias("readings"),
        bit_count(bit_or(hour_bit(timestamp))).alias("hours"),
        *(
            count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ),
    )
    daily_df = daily_df.withColumn("month_start", month_start("date"))
    hours_in_month = dayofmonth(last_day("month_start")) * 24
    return daily_df.groupBy("station_code", "month_start").agg(
        F.sum("readings").alias("readings"),
        F.sum("hours").alias("hours_covered"),
        rounded_percentage(F.sum("hours"), hours_in_month).alias("coverage_percentage"),
        *(F.sum(name).alias(name) for name in quality_checks),
    )


def sensor_outages(raw: DataFrame) -> DataFrame:
    """Find gaps of consecutive clock hours with no data between each station's first and last reading.

    Each station-day is shuffled as a bitmask with one bit per covered hour. Only days on which an outage
    could end are exploded back into hours.
    """
    timestamp = col("measurement_date")
    hours_mask = col("covered")
    day_start_hour = col("day").cast("long") * 24

    def last_covered_hour(mask: Column) -> Column:
        return when(mask > 0, day_start_hour + length(F.bin(mask)) - 1)

    earlier_hours_mask = hours_mask % call_function("shiftleft", lit(1), col("hour"))
    gap_start, gap_end = col("first"), col("last")
    return (
        filter_identified_readings(raw)
        .groupBy("station_code", epoch_day(timestamp).alias("day"))
        .agg(bit_or(hour_bit(timestamp)).alias("covered"))
        .withColumn(
            "reached",
            lag(last_covered_hour(hours_mask)).over(
                Window.partitionBy("station_code").orderBy("day")
            ),
        )
        .filter((bit_count(hours_mask) < 24) | (col("reached") < day_start_hour - 1))
        .withColumn("hour", explode(lit(list(range(24)))))
        .filter(bit_get(hours_mask, col("hour")) == 1)
        .withColumn(
            "first", coalesce(last_covered_hour(earlier_hours_mask), "reached") + 1
        )
        .withColumn("last", day_start_hour + col("hour") - 1)
        .filter(gap_start <= gap_end)
        .select(
            "station_code",
            hour_start(gap_start).alias("first_missing_hour"),
            hour_start(gap_end).alias("last_missing_hour"),
            (gap_end - gap_start + 1).alias("missing_hours"),
        )
    )


def coverage_table(spark: SparkSession, path: str) -> Table:
    """Return the table for `daily_coverage` results. After each load, overwrite the affected date partitions."""
    return Table(spark, path, _SUMMARY_SCHEMA, Partition("measurement_date"))


def daily_coverage(raw: DataFrame) -> DataFrame:
    """Return one row per date with its reading count and HyperLogLog sketches of stations and station-hours."""
    hashed_keys = (
        xxhash64("station_code"),
        xxhash64("station_code", epoch_hour("measurement_date")),
    )
    sketches = (
        hll_sketch_agg(key, _SKETCH_BITS).alias(name)
        for name, key in zip(_SKETCH_COLUMNS, hashed_keys, strict=True)
    )
    date = reading_date("measurement_date").alias("measurement_date")
    return (
        filter_identified_readings(raw)
        .groupBy(date)
        .agg(count("*").alias("readings"), *sketches)
    )


def network_coverage(summaries: DataFrame) -> DataFrame:
    """Estimate distinct stations and station-hours from `daily_coverage`, per month and overall (null month)."""

    def zero_if_null(measure: Column, name: str) -> Column:
        return coalesce(measure, lit(0)).alias(name)

    aggregates = [
        zero_if_null(F.sum("readings"), "readings"),
        *(
            zero_if_null(hll_sketch_estimate(hll_union_agg(name)), name)
            for name in _SKETCH_COLUMNS
        ),
    ]
    monthly_df = summaries.groupBy(
        month_start("measurement_date").alias("month_start")
    ).agg(*aggregates)
    return monthly_df.unionByName(summaries.agg(*aggregates), allowMissingColumns=True)
