"""Analysis of respiratory hospital admissions against air quality at patients' home stations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    lower,
    posexplode,
    stddev_pop,
    trim,
    try_divide,
    when,
)

from hazeline.functions.air_quality import aqi_level
from hazeline.functions.rounding import round2
from hazeline.functions.times import epoch_day
from hazeline.operators.rollup import STATION_DAY, station_days


def admission_days(
    raw: DataFrame,
    admissions: DataFrame,
    conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return `station_days` with a count of respiratory `admissions`, or 0 for days with none.

    If given, `conditions` replaces that count with one count column per condition. Duplicate admissions
    are counted once.
    """
    conditions = conditions or {"admissions": lit(True)}
    respiratory = admissions.filter(lower(trim("diagnosis_group")) == "respiratory")
    day = epoch_day("admitted_at").alias("day")
    cases = respiratory.select(
        "admission_id", "station_code", day, "age_band"
    ).distinct()
    daily_counts = cases.groupBy(*STATION_DAY).agg(
        *(count_if(cond).alias(name) for name, cond in conditions.items())
    )
    return (
        station_days(raw)
        .join(daily_counts, STATION_DAY, "left")
        .fillna(0, subset=list(conditions))
    )


def admissions_by_aqi_level(raw: DataFrame, admissions: DataFrame) -> DataFrame:
    """Aggregate respiratory admissions per station-day by the AQI level of the rounded daily mean PM2.5."""
    level = aqi_level(col("rounded")).alias("aqi_level")
    daily_admissions = admission_days(raw, admissions).withColumn(
        "rounded", round2("pm25")
    )
    return daily_admissions.groupBy(level).agg(
        count("*").alias("station_days"),
        F.sum("admissions").alias("admissions"),
        avg("admissions").alias("admissions_per_day"),
    )


def admissions_lag_correlation(
    raw: DataFrame, admissions: DataFrame, max_lag: int = 7
) -> DataFrame:
    """Compute the Pearson correlation between daily PM2.5 and admissions 0 to `max_lag` days later.

    A pair requires measurements at the station on both days. Every lag gets a row, even if it has no pairs.
    """
    lags = range(max_lag + 1)
    station_window = Window.partitionBy("station_code").orderBy("day")
    admissions_by_lag = array(
        *(
            F.max("admissions").over(station_window.rangeBetween(lag, lag))
            for lag in lags
        )
    )
    pairs = (
        admission_days(raw, admissions)
        .withColumn("later", admissions_by_lag)
        .select("pm25", posexplode("later").alias("lag_days", "cases"))
        .filter(col("cases").isNotNull())
    )
    all_lags = raw.sparkSession.range(len(lags), numPartitions=1).select(
        col("id").cast("int").alias("lag_days")
    )
    # Spark's corr raises if either column has zero variance.
    has_variance = (F.min("pm25") < F.max("pm25")) & (F.min("cases") < F.max("cases"))
    pearson = try_divide(
        covar_pop("pm25", "cases"), stddev_pop("pm25") * stddev_pop("cases")
    )
    return (
        pairs.unionByName(all_lags, allowMissingColumns=True)
        .groupBy("lag_days")
        .agg(
            count("cases").alias("pairs"),
            when(has_variance, pearson).alias("correlation"),
        )
    )
