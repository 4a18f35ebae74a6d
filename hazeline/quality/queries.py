"""Named queries that run the data quality checks on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.quality import baselines, coverage, loads, outliers, runs, sensors
from hazeline.session import create_scratch_folder
from hazeline.sources.dataset import read_raw, read_table


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays and the number of affected dates per load."""
    return loads.late_arrival_profile(read_raw(spark, data_dir))


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrections that reports ignore because the reading was already loaded."""
    return loads.ignored_corrections(read_raw(spark, data_dir))


def raw_backup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw values against the JSON backup of their source record."""
    return loads.raw_backup_audit(read_raw(spark, data_dir))


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly data completeness metrics per station."""
    return coverage.station_completeness(read_raw(spark, data_dir))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive hours in which a station reported no readings."""
    return coverage.sensor_outages(read_raw(spark, data_dir))


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting stations and station-hours per month and overall from stored daily sketches."""
    sketch_table = coverage.coverage_table(
        spark, create_scratch_folder(spark, "coverage")
    )
    sketch_table.append(coverage.daily_coverage(read_raw(spark, data_dir)))
    return coverage.network_coverage(sketch_table.read())


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a PM2.5 sensor kept reporting the same value."""
    return sensors.stuck_sensor_runs(read_raw(spark, data_dir))


def interpolate_missing_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing PM2.5 values from neighbouring readings where the gap is short."""
    return sensors.interpolate_missing_pm25(read_raw(spark, data_dir))


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PM2.5 outliers per station and month."""
    return outliers.robust_outliers(read_raw(spark, data_dir))


def outlier_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to five outliers per station for manual review."""
    return outliers.outlier_review_sample(read_raw(spark, data_dir))


def sigma_clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's baseline PM2.5 range using iterative sigma clipping."""
    return baselines.sigma_clipped_baselines(read_raw(spark, data_dir))


def audit_task_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly reliability, volume and duration metrics per task."""
    return runs.task_health(read_table(spark, data_dir, "audit_log"))


def audit_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's completion status and, if incomplete, the task to resume from."""
    return runs.run_outcomes(read_table(spark, data_dir, "audit_log"))
