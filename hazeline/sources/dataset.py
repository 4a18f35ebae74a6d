"""Readers for the monitoring network dataset: a folder with one `<table>.parquet` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from hazeline.schemas import AUDIT, DATE, DOUBLE, LONG, RAW, TEXT, TIME, schema

SCHEMAS = {
    "raw_readings": RAW,
    "raw_snapshot": RAW,
    "csv_lines": schema(
        file_id=LONG, line_no=LONG, file_name=TEXT, arrived_at=TIME, line_text=TEXT
    ),
    "audit_log": StructType([field for field in AUDIT if field.name != "attempt"]),
    "dashboard_requests": schema(
        request_id=LONG,
        requested_at=TIME,
        start_date=DATE,
        end_date=DATE,
        station_code=TEXT,
        categories=ArrayType(TEXT),
    ),
    "sites": schema(
        site_id=LONG,
        station_code=TEXT,
        site_type=TEXT,
        x_m=LONG,
        y_m=LONG,
        population=LONG,
    ),
    "weather_observations": schema(
        observation_id=LONG,
        station_code=TEXT,
        observed_at=TIME,
        temperature_c=DOUBLE,
        upper_temperature_c=DOUBLE,
        wind_speed_ms=DOUBLE,
        humidity_pct=DOUBLE,
    ),
    "admissions": schema(
        admission_id=LONG,
        station_code=TEXT,
        admitted_at=TIME,
        diagnosis_group=TEXT,
        age_band=TEXT,
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the dataset using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw readings, the source table for most queries."""
    return read_table(spark, data_dir, "raw_readings")
