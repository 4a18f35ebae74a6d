"""Individual dashboard panels, computed from the analytics rows supplied by the caller."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, count, desc, row_number

from hazeline.functions.display import format_count, format_measure, station_label
from hazeline.functions.rounding import round2, rounded_mean, rounded_percentage
from hazeline.operators.ordering import with_rank
from hazeline.reports.filters import drop_undated
from hazeline.rules import CHARTED_POLLUTANTS

DETAIL_ROWS = 500


def kpis(analytics: DataFrame) -> DataFrame:
    """Return one row with the reading count, mean and maximum AQI level, and mean PM2.5."""
    return analytics.agg(
        count("*").alias("total_records"),
        rounded_mean("air_quality_index").alias("avg_aqi"),
        F.max("air_quality_index").alias("max_aqi"),
        rounded_mean("pm25_clean").alias("avg_pm25"),
    )


def with_display_text(metrics: DataFrame) -> DataFrame:
    """Add a formatted `_text` column for each metric from `kpis`, showing N/A for missing values."""
    formatters = {
        name: format_count if name == "total_records" else format_measure
        for name in metrics.columns
    }
    return metrics.withColumns(
        {f"{name}_text": formatter(col(name)) for name, formatter in formatters.items()}
    )


def _pm25_series(analytics: DataFrame, *keys: str) -> DataFrame:
    series = (
        drop_undated(analytics)
        .groupBy(*keys)
        .agg(
            rounded_mean("pm25_clean").alias("avg_pm25"),
            round2(F.max("pm25_clean")).alias("max_pm25"),
            round2(F.min("pm25_clean")).alias("min_pm25"),
        )
    )
    return series.orderBy(*(asc_nulls_last(key) for key in keys))


def pm25_trend(analytics: DataFrame) -> DataFrame:
    """Compute mean, maximum and minimum PM2.5, grouped and sorted by date and station code."""
    return _pm25_series(analytics, "measurement_date", "station_code")


def pm25_trend_overall(analytics: DataFrame) -> DataFrame:
    """Compute daily mean, maximum and minimum PM2.5 across all stations, sorted by date."""
    return _pm25_series(analytics, "measurement_date")


def station_means(analytics: DataFrame) -> DataFrame:
    """Compute the mean of each charted pollutant per station name, combining codes that share a name."""
    means = (rounded_mean(f"{name}_clean").alias(name) for name in CHARTED_POLLUTANTS)
    return analytics.groupBy("station_name").agg(*means)


def station_means_long(analytics: DataFrame) -> DataFrame:
    """Unpivot `station_means` to one row per station name and pollutant for a grouped bar chart."""
    return station_means(analytics).unpivot(
        "station_name", None, "pollutant", "concentration"
    )


def compute_shares(df: DataFrame, group_column: str, count_expr: Column) -> DataFrame:
    """Aggregate `count_expr` by `group_column` and add each group's percentage of the total."""
    counts = df.groupBy(group_column).agg(count_expr.alias("readings"))
    total = counts.agg(F.sum("readings")).scalar()
    return counts.withColumn("percentage", rounded_percentage(col("readings"), total))


def category_shares(analytics: DataFrame) -> DataFrame:
    """Compute the count and percentage of readings for each category present in the data."""
    return compute_shares(analytics, "pollution_category", count("*"))


def quality_shares(analytics: DataFrame) -> DataFrame:
    """Compute the count and percentage of readings for each quality flag present in the data."""
    return compute_shares(analytics, "data_quality_flag", count("*"))


def stations(analytics: DataFrame) -> DataFrame:
    """Return distinct station code and name pairs. A renamed station appears once per name."""
    return analytics.select("station_code", "station_name").distinct()


def station_options(analytics: DataFrame) -> DataFrame:
    """Return the station selector options with a `label` and a `position` ranked by name, then code."""
    labelled = stations(analytics).withColumn(
        "label", station_label(col("station_name"), col("station_code"))
    )
    sort_order = [asc_nulls_last("station_name"), asc_nulls_last("station_code")]
    return with_rank(labelled, [], sort_order, "position")


def _newest_first() -> list[Column]:
    return [desc("hourly_timestamp"), asc_nulls_last("station_code"), asc("id")]


def latest_details(analytics: DataFrame, limit: int = DETAIL_ROWS) -> DataFrame:
    """Return the latest readings with rounded values, newest first, for the detail table and its export."""
    return (
        drop_undated(analytics)
        .orderBy(*_newest_first())
        .limit(limit)
        .select(
            "measurement_date",
            "station_name",
            "station_code",
            *(round2(f"{name}_clean").alias(name) for name in CHARTED_POLLUTANTS),
            col("air_quality_index").alias("aqi"),
            "pollution_category",
            "data_quality_flag",
        )
    )


def latest_readings(analytics: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest readings with row numbers and unrounded values, for spot checks after a load."""
    return (
        drop_undated(analytics)
        .orderBy(*_newest_first())
        .limit(limit)
        .select(
            row_number().over(Window.orderBy(*_newest_first())).alias("position"),
            "measurement_date",
            "station_name",
            "pm25_clean",
            "air_quality_index",
            "pollution_category",
        )
    )
