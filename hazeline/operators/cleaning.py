"""Transform raw readings into analytics rows: imputation, quality flags and AQI classification."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from hazeline.functions.air_quality import aqi_category, aqi_level, quality_flag
from hazeline.functions.times import (
    lookback_start,
    reading_date,
    reading_hour,
    time_literal,
)
from hazeline.rules import DEFAULT_RULES, PM25_BOUNDS, POLLUTANTS, Rules

ONE_DAY = timedelta(days=1)


def with_processing_time(df: DataFrame, column: str, as_of: datetime) -> DataFrame:
    """Set `column` to the processing timestamp `as_of`."""
    return df.withColumn(column, time_literal(as_of))


def impute_missing(raw: DataFrame, fill_value: float | None = 0.0) -> DataFrame:
    """Add `<pollutant>_clean` for all six pollutants, replacing nulls with `fill_value`."""
    return raw.withColumns(
        {f"{name}_clean": coalesce(name, lit(fill_value)) for name in POLLUTANTS}
    )


def _classification_columns(bounds: Sequence[float]) -> dict[str, Column]:
    pm25 = col("pm25_clean")
    return {
        "air_quality_index": aqi_level(pm25, bounds).cast("double"),
        "pollution_category": aqi_category(pm25, bounds),
    }


def clean_readings(
    raw: DataFrame, rules: Rules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Map each raw row to an analytics row in a single projection. `keep` lists raw columns to pass through.

    The quality flag uses the raw values and the AQI level uses the imputed ones, so by default a reading
    without PM2.5 is classified as Good.
    """
    timestamp = col("measurement_date")
    return impute_missing(raw, rules.fill_value).select(
        "id",
        reading_date(timestamp).alias("measurement_date"),
        reading_hour(timestamp).alias("hour_of_day"),
        timestamp.alias("hourly_timestamp"),
        "station_code",
        "station_name",
        *(f"{name}_clean" for name in POLLUTANTS),
        *(
            column.alias(name)
            for name, column in _classification_columns(rules.bounds).items()
        ),
        quality_flag(rules).alias("data_quality_flag"),
        *keep,
    )


def classify_null_aware(
    raw: DataFrame, bounds: Sequence[float] = PM25_BOUNDS
) -> DataFrame:
    """Classify raw rows without imputing PM2.5 first, so a missing value is Unknown instead of Good."""
    pm25 = col("pm25")
    return raw.select(
        "id",
        pm25,
        aqi_level(pm25, bounds).alias("aqi_level"),
        aqi_category(pm25, bounds).alias("pollution_category"),
    )


def is_recent(column: str, as_of: datetime, lookback: timedelta = ONE_DAY) -> Column:
    """Return whether a processing time is strictly after `as_of - lookback`. There is no upper bound."""
    return col(column) > lookback_start(as_of, lookback)


def filter_recent(
    df: DataFrame, column: str, as_of: datetime, lookback: timedelta | None = ONE_DAY
) -> DataFrame:
    """Filter rows by `is_recent`. If `lookback` is None, backfill all rows up to and including `as_of`."""
    if lookback is None:
        return df.filter(col(column) <= time_literal(as_of))
    return df.filter(is_recent(column, as_of, lookback))


def update_aqi(
    analytics: DataFrame,
    as_of: datetime,
    bounds: Sequence[float] = PM25_BOUNDS,
    lookback: timedelta = ONE_DAY,
) -> DataFrame:
    """Reclassify recently transformed rows using `bounds`, leaving all other rows unchanged."""
    in_lookback = is_recent("transformed_at", as_of, lookback)
    return analytics.withColumns(
        {
            name: when(in_lookback, new_value).otherwise(col(name))
            for name, new_value in _classification_columns(bounds).items()
        }
    )
