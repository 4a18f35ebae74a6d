"""Schemas for the input CSV files and stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from hazeline.rules import CHARTED_POLLUTANTS, POLLUTANTS

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
BOOLEAN, TIME = BooleanType(), TimestampNTZType()

# Maps raw column names to CSV header names, in the order stations usually send them.
CSV_COLUMNS = {
    "measurement_date": "Measurement date",
    "station_code": "Station code",
    "station_name": "Station name",
    "so2": "SO2",
    "no2": "NO2",
    "o3": "O3",
    "co": "CO",
    "pm10": "PM10",
    "pm25": "PM2.5",
}

# Maximum string lengths accepted by the raw table.
MAX_TEXT_LENGTHS = {"station_code": 50, "station_name": 255}

# A reading is keyed by timestamp and station. Raw rows are duplicates if their pollutant values also match.
READING_KEY = ("measurement_date", "station_code")
VALUE_KEY = (*READING_KEY, *POLLUTANTS)
READING_COLUMNS = ("id", *CSV_COLUMNS, "loaded_at")


def schema(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _pollutant_fields(name_template: str, data_type: DataType) -> dict[str, DataType]:
    return {name_template.format(pollutant): data_type for pollutant in POLLUTANTS}


RAW = schema(
    id=LONG,
    measurement_date=TIME,
    station_code=TEXT,
    station_name=TEXT,
    **_pollutant_fields("{}", DOUBLE),
    **_pollutant_fields("{}_flag", TEXT),
    measurement_info=TEXT,
    original_row_data=TEXT,
    loaded_at=TIME,
)

READINGS = StructType([RAW[name] for name in READING_COLUMNS])

ANALYTICS = schema(
    id=LONG,
    measurement_date=DATE,
    station_code=TEXT,
    station_name=TEXT,
    **_pollutant_fields("{}_clean", DOUBLE),
    air_quality_index=DOUBLE,
    pollution_category=TEXT,
    hourly_timestamp=TIME,
    data_quality_flag=TEXT,
    transformed_at=TIME,
)

DAILY_SUMMARY = schema(
    aggregation_date=DATE,
    station_code=TEXT,
    station_name=TEXT,
    **_pollutant_fields("avg_{}", DOUBLE),
    max_aqi=DOUBLE,
    min_aqi=DOUBLE,
    avg_aqi=DOUBLE,
    records_count=LONG,
)

DAILY = StructType([*DAILY_SUMMARY, *schema(aggregated_at=TIME)])

# Sums are stored in the scaled units of `exact_sum`; use `mean_of_sum` to convert them to means.
DAILY_SUMS = schema(
    measurement_date=DATE,
    station_code=TEXT,
    station_name=TEXT,
    air_quality_index=DOUBLE,
    pollution_category=TEXT,
    data_quality_flag=TEXT,
    readings=LONG,
    min_pm25=DOUBLE,
    max_pm25=DOUBLE,
    **{f"{name}_sum": DOUBLE for name in CHARTED_POLLUTANTS},
    **{f"{name}_count": LONG for name in CHARTED_POLLUTANTS},
)

AUDIT = schema(
    id=LONG,
    dag_run_id=TEXT,
    task_name=TEXT,
    attempt=INT,
    task_status=TEXT,
    records_processed=LONG,
    records_failed=LONG,
    execution_time_seconds=DOUBLE,
    error_message=TEXT,
    started_at=TIME,
    finished_at=TIME,
    created_at=TIME,
)

QUARANTINE = schema(
    file_id=LONG, file_name=TEXT, line_no=LONG, reason=TEXT, line_text=TEXT, run_id=TEXT
)

LOADS = schema(
    run_id=TEXT,
    loaded_at=TIME,
    first_id=LONG,
    last_id=LONG,
    dates=ArrayType(TEXT),
    fingerprint=LONG,
)

# `changed_dates` is null in the entry logged at job start.
CHANGES = schema(
    run_time=TIME,
    dates=ArrayType(TEXT),
    first_id=LONG,
    last_id=LONG,
    changed_dates=ArrayType(TEXT),
    logged_at=TIME,
)

LOAD_CHECKSUMS = schema(loaded_at=TIME, readings=LONG, checksum=DecimalType(38, 0))
