"""Day-ahead PM2.5 forecasts.

Concentrations are skewed, so the models use a log scale; fitting the mean log value targets the median,
which minimises absolute error. To avoid data leakage, feature windows end at the current row and
training only uses labels observed before `train_before`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    date_add,
    date_from_unix_date,
    hour,
    lit,
    log1p,
    pmod,
    to_date,
)

from hazeline.functions.air_quality import reaches_level
from hazeline.functions.times import epoch_day, hour_start, is_weekend
from hazeline.models.linear import Moments, fit_logistic
from hazeline.operators.rollup import STATION_DAY, measured, station_hours
from hazeline.rules import UNHEALTHY_LEVEL
from hazeline.session import checkpoint

_HORIZON_HOURS = 24


def _weekend_flags(date_col: Column) -> dict[str, Column]:
    return {
        "weekend_today": is_weekend(date_col).cast("double"),
        "weekend_tomorrow": is_weekend(date_add(date_col, 1)).cast("double"),
    }


def forecast_pm25_24h(raw_df: DataFrame, train_before: date) -> DataFrame:
    """Return predicted and actual PM2.5 24 hours ahead for each station-hour from `train_before` onwards.

    Features are the current value, rolling averages, historical averages by station and by station and
    hour of day, and weekend flags.
    """
    station_window = Window.partitionBy("station_code").orderBy("hour")
    hour_of_day_window = Window.partitionBy(
        "station_code", pmod("hour", lit(24))
    ).orderBy("hour")
    log_pm25 = col("log_pm25")
    features = {
        "now": log_pm25,
        "last_3_hours": avg(log_pm25).over(station_window.rangeBetween(-2, 0)),
        "last_day": avg(log_pm25).over(station_window.rangeBetween(-23, 0)),
        "usual": avg(log_pm25).over(station_window),
        "usual_at_this_hour": avg(log_pm25).over(hour_of_day_window),
        **_weekend_flags(to_date("hour_start")),
    }
    actual = F.max("pm25").over(
        station_window.rangeBetween(_HORIZON_HOURS, _HORIZON_HOURS)
    )
    hourly_df = checkpoint(
        station_hours(raw_df)
        .withColumns({"log_pm25": log1p("pm25"), "hour_start": hour_start("hour")})
        .withColumns({**features, "actual_pm25": actual})
    )
    cutoff_hour = epoch_day(lit(train_before)).cast("long") * 24
    train_df = hourly_df.filter(col("hour") + _HORIZON_HOURS < cutoff_hour).withColumn(
        "outcome", log1p("actual_pm25")
    )
    model = Moments.of(train_df, [*features, "outcome"]).fit("outcome", list(features))
    return hourly_df.filter(col("hour") >= cutoff_hour).select(
        "station_code",
        "hour_start",
        col("pm25").alias("current_pm25"),
        "actual_pm25",
        (model.concentration if model.weights else col("pm25")).alias("predicted_pm25"),
    )


def predict_next_day_peak(
    raw_df: DataFrame, train_before: date, min_level: int = UNHEALTHY_LEVEL
) -> DataFrame:
    """Predict the probability of reaching `min_level` the next day, per station-day from `train_before` onwards.

    The evening average is a separate feature from the daily one, as it is the latest signal of rising pollution.
    """
    timestamp = col("measurement_date")
    log_pm25 = log1p("pm25")
    # Weights grow by a factor of 1.4 per hour, so the day's latest available hours dominate the mean.
    recency_weight = F.pow(lit(1.4), hour(timestamp))
    readings_df = measured(raw_df).withColumn("day", epoch_day(timestamp))
    daily_df = readings_df.groupBy(*STATION_DAY).agg(
        avg(log_pm25).alias("today"),
        (F.sum(log_pm25 * recency_weight) / F.sum(recency_weight)).alias("evening"),
        bool_or(reaches_level(col("pm25"), min_level)).alias("peaked"),
    )
    station_window = Window.partitionBy("station_code").orderBy("day")
    date_col = date_from_unix_date("day")
    context_features = {
        "usual": avg("today").over(station_window),
        **_weekend_flags(date_col),
    }
    label = F.max("peaked").over(station_window.rangeBetween(1, 1))
    daily_df = checkpoint(
        daily_df.withColumns({**context_features, "peak_next_day": label})
    )
    cutoff_day = epoch_day(lit(train_before))
    train_df = daily_df.filter(col("day") + 1 < cutoff_day)
    model = fit_logistic(
        train_df, "peak_next_day", ["today", "evening", *context_features]
    )
    return (
        daily_df.filter(col("day") >= cutoff_day)
        .withColumn("probability", model.probability)
        .select(
            "station_code",
            date_col.alias("measurement_date"),
            "peak_next_day",
            "probability",
        )
        .withColumn("warning", col("probability") >= 0.5)
    )
