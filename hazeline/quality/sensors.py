"""Detection of PM2.5 sensor faults that fixed thresholds miss, and interpolation of short gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    lit,
    try_divide,
    when,
)

from hazeline.functions.times import epoch_day, epoch_micros
from hazeline.operators.asof import asof_join, prefilter_points
from hazeline.operators.ordering import CHUNK_COLUMN, split_large_groups
from hazeline.operators.rollup import STATION_DAY, measured

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def stuck_sensor_runs(raw: DataFrame, min_timestamps: int = 6) -> DataFrame:
    """Find each station's runs of identical PM2.5 values spanning at least `min_timestamps` distinct timestamps.

    Runs are detected within each day or chunk. Only the first and last run can cross its boundary,
    so only those are merged per station.
    """
    if min_timestamps < 2:
        raise ValueError("A sensor can only be stuck over two or more times.")
    segments = _runs_within_days(raw)
    is_boundary = col("opens") | col("closes")
    # A long run that touches no boundary is already complete, so it gets its own window partition.
    partition_key = when(~is_boundary, col("first_id"))
    segments = segments.filter(
        is_boundary | (col("times") >= min_timestamps)
    ).withColumn("lane", partition_key)
    window = Window.partitionBy("station_code", "lane").orderBy(
        "started_at", "first_id"
    )
    continues_run = col("opens") & lag("pm25").over(window).eqNullSafe(col("pm25"))
    linked_segments = segments.withColumns(
        {
            "starter": when(~continues_run, col("first_id")),
            "shares_time": continues_run
            & (lag("ended_at").over(window) == col("started_at")),
        }
    ).withColumn(
        "run",
        last("starter", ignorenulls=True).over(window.rowsBetween(*_CUMULATIVE_FRAME)),
    )
    runs = linked_segments.groupBy("station_code", "lane", "run", "pm25").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("readings").alias("readings"),
        (F.sum("times") - count_if("shares_time")).alias("times"),
    )
    return runs.filter(col("times") >= min_timestamps).select(
        col("run").alias("first_id"),
        "station_code",
        "started_at",
        "ended_at",
        "pm25",
        "readings",
    )


def _runs_within_days(raw: DataFrame) -> DataFrame:
    """Find runs within each station-day, or each chunk of a large one, and flag the first and last run."""
    time = col("measurement_date")
    readings = measured(raw).select(
        "id", "station_code", time, "pm25", epoch_day(time).alias("day")
    )
    small_groups, large_groups = split_large_groups(readings, STATION_DAY, [time, "id"])
    window = Window.partitionBy(*STATION_DAY, CHUNK_COLUMN).orderBy(time, "id")
    prev_pm25 = lag("pm25").over(window)
    next_pm25 = lead("pm25").over(window)
    starts_run = ~prev_pm25.eqNullSafe(col("pm25"))
    run_markers = {
        "starter": when(starts_run, col("id")),
        "new_time": starts_run | (lag(time).over(window) != time),
        "opens": prev_pm25.isNull(),
        "closes": next_pm25.isNull(),
        "lone": coalesce(
            (prev_pm25 != col("pm25")) & (next_pm25 != col("pm25")), lit(False)
        ),
    }
    # Most readings differ from both neighbours and can't be part of a run, so drop them early.
    candidates = (
        small_groups.unionByName(large_groups)
        .withColumns(run_markers)
        .filter(~col("lone"))
    )
    with_run_id = candidates.withColumn(
        "first_id",
        last("starter", ignorenulls=True).over(window.rowsBetween(*_CUMULATIVE_FRAME)),
    )
    return with_run_id.groupBy(*STATION_DAY, CHUNK_COLUMN, "first_id", "pm25").agg(
        F.min(time).alias("started_at"),
        F.max(time).alias("ended_at"),
        count("*").alias("readings"),
        count_if("new_time").alias("times"),
        bool_or("opens").alias("opens"),
        bool_or("closes").alias("closes"),
    )


def interpolate_missing_pm25(
    raw: DataFrame, tolerance: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Impute a value for each row with missing or negative PM2.5 from the same station's other readings.

    `method` is same_time if other readings share the row's timestamp, linear if there are measurements
    within `tolerance` on both sides, and none otherwise.
    """
    pm25 = col("pm25")
    time_column = "measurement_date"
    gaps = raw.filter(pm25.isNull() | (pm25 < 0)).select(
        "id", "station_code", time_column
    )
    nearby_readings = prefilter_points(
        gaps, measured(raw), "station_code", time_column, tolerance
    )
    known_points = nearby_readings.groupBy("station_code", time_column).agg(
        avg(pm25).alias("value")
    )
    before, after = col("before"), col("after")
    elapsed = epoch_micros(col(time_column)) - before["at"]
    interpolated = before["value"] + (after["value"] - before["value"]) * try_divide(
        elapsed, after["at"] - before["at"]
    )
    return asof_join(
        gaps, known_points, "station_code", time_column, tolerance, look_ahead=True
    ).select(
        *gaps.columns,
        when(elapsed == 0, before["value"])
        .otherwise(interpolated)
        .alias("pm25_filled"),
        when(elapsed == 0, "same_time")
        .when(interpolated.isNotNull(), "linear")
        .otherwise("none")
        .alias("method"),
    )
