"""Named queries that run the reports on a dataset, cleaning its raw readings on read."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazeline.functions.times import utc_now
from hazeline.operators.cleaning import clean_readings, with_processing_time
from hazeline.operators.rollup import daily_rollup
from hazeline.reports import compliance, hotspots, panels, profiles, requests, summaries
from hazeline.reports.dashboard import Dashboard
from hazeline.reports.filters import Filters, filter_quality
from hazeline.rules import CATEGORIES, UNHEALTHY_LEVEL
from hazeline.session import create_scratch_folder
from hazeline.sources.csv_export import read_export
from hazeline.sources.dataset import read_raw, read_table
from hazeline.sources.sql import run_query
from hazeline.sources.store import Store

# The last full day of the dataset, used in place of the current date.
LAST_DAY = date(2025, 1, 10)

FILTERED_READINGS_SQL = """
    SELECT id, hourly_timestamp, station_code, pm25_clean, pollution_category
    FROM analytics_pollution
    WHERE measurement_date BETWEEN ? AND ? AND station_code = ? AND pollution_category IN (?, ?)
"""


def _build_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_readings(read_raw(spark, data_dir))


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dashboard panels in one table, filtered to unhealthy readings from the last eight days."""
    filters = Filters(end=LAST_DAY, categories=CATEGORIES[UNHEALTHY_LEVEL - 1 :])
    return Dashboard(_build_analytics(spark, data_dir), filters).as_metrics()


def export_detail_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest 500 readings from the last eight days to CSV and read them back."""
    dashboard = Dashboard(_build_analytics(spark, data_dir), Filters(end=LAST_DAY))
    path = dashboard.export_detail(create_scratch_folder(spark, "export"), utc_now())
    return read_export(spark, path, dashboard.detail().schema)


def parameterized_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one query with two parameter sets; the second binds a SQL injection string as a literal station code."""
    tables = {"analytics_pollution": _build_analytics(spark, data_dir)}
    results = []
    for call_no, station_code in enumerate(("000001", "x' OR '1'='1"), start=1):
        params = (
            date(2024, 1, 1),
            date(2025, 1, 7),
            station_code,
            "Moderate",
            "Unhealthy",
        )
        result = run_query(spark, FILTERED_READINGS_SQL, params, tables)
        results.append(result.select(lit(call_no).alias("call_no"), "*"))
    return reduce(DataFrame.union, results)


def key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four KPIs over all readings, as numbers and as display text."""
    return panels.with_display_text(panels.kpis(_build_analytics(spark, data_dir)))


def high_confidence_key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four KPIs, excluding incomplete readings and outliers."""
    return panels.kpis(filter_quality(_build_analytics(spark, data_dir)))


def pm25_trend_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean, maximum and minimum PM2.5 per station."""
    return panels.pm25_trend(_build_analytics(spark, data_dir))


def pm25_trend_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean, maximum and minimum PM2.5 across all stations."""
    return panels.pm25_trend_overall(_build_analytics(spark, data_dir))


def station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means of the five charted pollutants per station name."""
    return panels.station_means(_build_analytics(spark, data_dir))


def station_means_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pollutant means in long format, with one row per station name and pollutant."""
    return panels.station_means_long(_build_analytics(spark, data_dir))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of readings per air quality category."""
    return panels.category_shares(_build_analytics(spark, data_dir))


def quality_flag_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of clean, incomplete and outlier readings."""
    return panels.quality_shares(_build_analytics(spark, data_dir))


def station_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's station selector options with their display positions."""
    return panels.station_options(_build_analytics(spark, data_dir))


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ten readings."""
    return panels.latest_readings(_build_analytics(spark, data_dir))


def request_key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each dashboard request's filters."""
    dashboard_requests = read_table(spark, data_dir, "dashboard_requests")
    return requests.request_key_metrics(
        dashboard_requests, _build_analytics(spark, data_dir)
    )


def request_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category distribution for each dashboard request's filters."""
    dashboard_requests = read_table(spark, data_dir, "dashboard_requests")
    return requests.request_category_counts(
        dashboard_requests, _build_analytics(spark, data_dir)
    )


def good_air_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of good-air days and its compliance band."""
    return compliance.good_air_days(_build_analytics(spark, data_dir))


def station_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's monthly percentage of good-air days under the `any` and `all` rules."""
    return compliance.station_compliance(_build_analytics(spark, data_dir))


def exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days with unhealthy air per year, network-wide and per station."""
    return compliance.exceedance_days(_build_analytics(spark, data_dir))


def weekday_weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean PM2.5 for weekdays and weekends."""
    return profiles.weekday_profile(_build_analytics(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean PM2.5 by hour of day."""
    return profiles.hour_profile(_build_analytics(spark, data_dir))


def month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean PM2.5 by month of the year."""
    return profiles.month_profile(_build_analytics(spark, data_dir))


def station_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's mean NO2 and PM10 with the network means."""
    return hotspots.station_hotspots(_build_analytics(spark, data_dir))


def stations_over_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations whose mean NO2 or PM10 exceeds its limit."""
    return hotspots.stations_over_limit(_build_analytics(spark, data_dir))


def aqi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings at AQI level 4 or above."""
    return hotspots.aqi_alerts(read_raw(spark, data_dir))


def high_confidence_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily particulate means from clean readings, alongside the mean of all readings."""
    return summaries.high_confidence_daily_means(_build_analytics(spark, data_dir))


def monthly_from_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up a stored daily table into monthly metrics with station and network totals."""
    daily_table = Store.at(spark, create_scratch_folder(spark, "store")).daily
    daily_table.append(
        with_processing_time(
            daily_rollup(_build_analytics(spark, data_dir)), "aggregated_at", utc_now()
        )
    )
    return summaries.monthly_from_daily(daily_table.read())
