"""Stateful jobs over a stream of raw readings.

By default readings are processed however late they arrive. Setting `lateness` adds a watermark with that
delay: readings behind it may be dropped, but old state is evicted and old dates are never read again.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, window
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.air_quality import aqi_category, aqi_level, reaches_level
from hazeline.functions.times import (
    as_instant,
    as_wall_clock,
    epoch_hour,
    hour_start,
    reading_date,
)
from hazeline.operators.cleaning import clean_readings
from hazeline.operators.rollup import (
    daily_aggregates,
    daily_rollup,
    filter_identified_readings,
    measured,
)
from hazeline.rules import DEFAULT_RULES, UNHEALTHY_LEVEL, Rules
from hazeline.schemas import (
    DAILY_SUMMARY,
    DOUBLE,
    INT,
    LONG,
    READING_KEY,
    READINGS,
    TEXT,
    TIME,
    schema,
)
from hazeline.sources.store import (
    BY_AGGREGATION_DATE,
    BY_MEASUREMENT_DAY,
    STATION_TIME_ORDER,
)
from hazeline.sources.table import Partition, Table
from hazeline.sources.versioned import VersionedTable
from hazeline.streaming.sinks import Progress, insert_new, upsert_into

_ALERTS_SCHEMA = schema(
    station_code=TEXT,
    hour_start=TIME,
    aqi_level=INT,
    pollution_category=TEXT,
    id=LONG,
    pm25=DOUBLE,
)
_STATUS_SCHEMA = schema(
    station_code=TEXT,
    station_name=TEXT,
    measurement_date=TIME,
    pm25=DOUBLE,
    aqi_level=INT,
    pollution_category=TEXT,
    readings=LONG,
)


def _with_event_time(
    stream: DataFrame, time_col: Column, lateness: timedelta
) -> DataFrame:
    events = stream.withColumn("event_time", as_instant(time_col))
    return events.withWatermark("event_time", f"{lateness.total_seconds()} seconds")


def _drop_late_rows(stream: DataFrame, lateness: timedelta | None) -> DataFrame:
    """Drop rows behind the watermark if `lateness` is set.

    Only stateful operators enforce a watermark, hence `dropDuplicates`. Keying it by id avoids skew,
    even when a reading has many duplicates.
    """
    if lateness is None:
        return stream
    return _with_event_time(stream, col("measurement_date"), lateness).dropDuplicates(
        ["id", "event_time"]
    )


def unique_readings_table(spark: SparkSession, path: str) -> Table:
    """Return the sink table for `dedupe_stream`."""
    return Table(spark, path, READINGS, BY_MEASUREMENT_DAY, STATION_TIME_ORDER)


def dedupe_stream(
    stream: DataFrame,
    table: Table,
    progress: Progress,
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Deduplicate readings by station and timestamp, keeping one from the first batch that contains the key."""
    station_hour = ["station_code", epoch_hour("measurement_date")]
    return insert_new(
        _drop_late_rows(filter_identified_readings(stream), lateness),
        table,
        READING_KEY,
        station_hour,
        progress,
    )


def alerts_table(spark: SparkSession, path: str) -> Table:
    """Return the sink table for `alert_stream`."""
    return Table(
        spark,
        path,
        _ALERTS_SCHEMA,
        Partition("alert_date", derived_as="to_date(hour_start)"),
    )


def alert_stream(
    stream: DataFrame,
    table: Table,
    progress: Progress,
    lateness: timedelta | None = None,
    min_level: int = UNHEALTHY_LEVEL,
) -> StreamingQuery:
    """Emit one alert per station, hour and AQI level of at least `min_level`, in the batch where it first occurs."""
    pm25 = col("pm25")
    unhealthy = filter_identified_readings(stream).filter(
        reaches_level(pm25, min_level)
    )
    alerts = _drop_late_rows(unhealthy, lateness).withColumns(
        {
            "hour_start": hour_start(epoch_hour("measurement_date")),
            "aqi_level": aqi_level(pm25),
            "pollution_category": aqi_category(pm25),
        }
    )
    station_hour = ["station_code", "hour_start"]
    return insert_new(
        alerts, table, [*station_hour, "aqi_level"], station_hour, progress
    )


def daily_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the sink table for `daily_rollup_stream`."""
    keys = ("station_code", "station_name", "aggregation_date")
    return VersionedTable(spark, path, DAILY_SUMMARY, BY_AGGREGATION_DATE, keys)


def daily_rollup_stream(
    stream: DataFrame,
    table: VersionedTable,
    progress: Progress,
    lateness: timedelta | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Upsert the summaries per station and day, including days still in progress."""
    analytics = clean_readings(
        stream.filter(col("measurement_date").isNotNull()), rules
    )
    station_cols = ["station_code", "station_name"]
    if lateness is None:
        summaries = daily_rollup(analytics)
    else:
        watermarked = _with_event_time(analytics, col("hourly_timestamp"), lateness)
        windowed = watermarked.groupBy(
            window("event_time", "1 day"), *station_cols
        ).agg(*daily_aggregates())
        summaries = windowed.withColumn(
            "aggregation_date", reading_date(as_wall_clock(col("window.start")))
        )
    return upsert_into(summaries, table, progress)


def status_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the sink table for `station_status_stream`. Its key has no time column, so it uses one partition."""
    return VersionedTable(
        spark, path, _STATUS_SCHEMA, Partition("board", INT, "0"), ("station_code",)
    )


def station_status_stream(
    stream: DataFrame, table: VersionedTable, progress: Progress
) -> StreamingQuery:
    """Upsert each station's latest measured PM2.5 and AQI level. An older reading never replaces a newer one."""
    latest = F.max(
        struct("measurement_date", "loaded_at", "id", "station_name", "pm25")
    )
    stations = (
        measured(stream)
        .groupBy("station_code")
        .agg(latest.alias("latest"), count("*").alias("readings"))
    )
    pm25 = col("latest.pm25")
    station_status = stations.select(
        "station_code",
        "latest.*",
        aqi_level(pm25).alias("aqi_level"),
        aqi_category(pm25).alias("pollution_category"),
        "readings",
    )
    return upsert_into(station_status, table, progress)
