"""Pipeline jobs exposed as named queries over a dataset.

Queries that write create a scratch store on shared storage, run the jobs for the nights the dataset
covers, and read back the result. The input dataset is never modified.
"""

import logging
from contextlib import suppress
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hazeline.functions.times import time_literal
from hazeline.operators import cleaning, duplicates, records, rollup
from hazeline.plans import maintenance, seals
from hazeline.plans.drill import run_restart_drill
from hazeline.plans.load import Load, load_raw, get_run_loads
from hazeline.plans.nightly import RunOptions, nightly_run_id, run_nightly
from hazeline.reports.dashboard import SummaryDashboard
from hazeline.reports.filters import Filters
from hazeline.rules import CATEGORIES, STRICT_PM25_BOUNDS, STRICT_RULES, UNHEALTHY_LEVEL
from hazeline.schemas import (
    CSV_COLUMNS,
    DAILY_SUMMARY,
    INT,
    LONG,
    READING_COLUMNS,
    VALUE_KEY,
    schema,
)
from hazeline.session import checkpoint, literal_rows, create_scratch_folder
from hazeline.sources.csv_folder import open_folder
from hazeline.sources.dataset import read_raw, read_table
from hazeline.sources.jdbc import Database, read_jdbc_table, write_jdbc_table
from hazeline.sources.line_archive import archived_records, restore_files
from hazeline.sources.store import Store

logger = logging.getLogger(__name__)

# Runs start at 02:00. The dataset's raw table ends at LAST_LOAD_TIME; its files are input for the next two runs.
CATCH_UP_TIME = datetime(2025, 1, 10, 2)
LAST_LOAD_TIME = datetime(2025, 1, 11, 2)
FIRST_RUN_TIME = datetime(2025, 1, 12, 2)
SECOND_RUN_TIME = datetime(2025, 1, 13, 2)

# Queries are interactive, so retry failed tasks immediately.
NO_RETRY_DELAY_OPTIONS = RunOptions(retry_delay=timedelta(0))


def _create_scratch_store(spark: SparkSession) -> Store:
    return Store.at(spark, create_scratch_folder(spark, "store"))


def _prepare_input_folder(
    spark: SparkSession, data_dir: str, **time_range: datetime
) -> str:
    folder = create_scratch_folder(spark, "inbox")
    restore_files(read_table(spark, data_dir, "csv_lines"), folder, **time_range)
    return folder


def _read_archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return archived_records(read_table(spark, data_dir, "csv_lines"))


def _load_all_files(store: Store, data_dir: str) -> Load:
    run_id = nightly_run_id(SECOND_RUN_TIME)
    with open_folder(
        store.spark, _prepare_input_folder(store.spark, data_dir)
    ) as delivery:
        logger.info(
            "%s: %s", run_id, load_raw(store, delivery.records, SECOND_RUN_TIME, run_id)
        )
    (load,) = get_run_loads(store, run_id)
    return load


def elt_restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between the analytics and daily writes, restart the run and return its audit log."""
    return run_restart_drill(
        _create_scratch_store(spark),
        _prepare_input_folder(spark, data_dir),
        SECOND_RUN_TIME,
        nightly_run_id(SECOND_RUN_TIME),
    )


def extract_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input file's record count and any differences from the expected header."""
    with open_folder(spark, _prepare_input_folder(spark, data_dir)) as delivery:
        return checkpoint(
            records.build_header_report(delivery.files).drop("arrived_at")
        )


def load_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all input files on top of the raw history and return the inserted rows."""
    store = _create_scratch_store(spark)
    store.raw.append(read_raw(spark, data_dir))
    load = _load_all_files(store, data_dir)
    return store.raw.read(load.dates).filter(load.owns_row).select(*READING_COLUMNS)


def raw_immutability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record checksums for the raw history, load all input files, then check each load against those checksums."""
    store = _create_scratch_store(spark)
    store.raw.append(read_raw(spark, data_dir))
    seals.verify_and_record_checksums(store)
    _load_all_files(store, data_dir)
    return seals.compare_load_checksums(store.raw.read(), store.seals.read()).drop(
        "checksum"
    )


def raw_snapshot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the raw table with an earlier snapshot and report each load as intact, altered, missing or new."""
    snapshot_checksums_df = seals.compute_load_checksums(
        read_table(spark, data_dir, "raw_snapshot")
    )
    return seals.compare_load_checksums(
        read_raw(spark, data_dir), snapshot_checksums_df
    ).drop("checksum")


def reprocess_load_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dates affected by three nightly loads under stricter rules and return the analytics rows."""
    store = _create_scratch_store(spark)
    raw_df = read_raw(spark, data_dir)
    maintenance.rebuild(store, LAST_LOAD_TIME, raw=raw_df)
    load_window = (date(2025, 1, 5), date(2025, 1, 7))
    logger.info(
        "%s",
        maintenance.reprocess(
            store, *load_window, FIRST_RUN_TIME, STRICT_RULES, raw_df
        ),
    )
    return store.analytics.read().select(
        "id",
        "measurement_date",
        "station_code",
        "air_quality_index",
        "pollution_category",
        "data_quality_flag",
        (col("transformed_at") == time_literal(FIRST_RUN_TIME)).alias("rebuilt"),
    )


def update_recent_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify the last day's rows using stricter bounds and return the analytics rows."""
    store = _create_scratch_store(spark)
    history_df = cleaning.clean_readings(read_raw(spark, data_dir), keep=["loaded_at"])
    store.analytics.append(history_df.withColumnRenamed("loaded_at", "transformed_at"))
    logger.info(
        "%d rows updated",
        maintenance.reclassify_recent(store, LAST_LOAD_TIME, STRICT_PM25_BOUNDS),
    )
    columns = (
        "id",
        "pm25_clean",
        "air_quality_index",
        "pollution_category",
        "transformed_at",
    )
    return store.analytics.read().select(*columns)


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert this year's loads into last year's and return the current reading per station and timestamp."""
    raw_df = read_raw(spark, data_dir)
    target = maintenance.current_readings_table(
        spark, create_scratch_folder(spark, "current")
    )
    is_prior_year = col("loaded_at") < time_literal(datetime(2025, 1, 1))
    for batch_df in (raw_df.filter(is_prior_year), raw_df.filter(~is_prior_year)):
        logger.info("%s", maintenance.merge_corrections(target, batch_df))
    key_cols = ("station_code", "measurement_date")
    return target.read().select(
        *key_cols, *(name for name in READING_COLUMNS if name not in key_cols)
    )


def compact_repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return raw deduplicated by timestamp, station code and six pollutant values, with copy counts."""
    table = maintenance.write_compacted(
        read_raw(spark, data_dir), create_scratch_folder(spark, "compacted")
    )
    return table.read().select(*table.schema.names)


def parse_csv_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the input records and return the valid ones as typed readings."""
    accepted_df, _ = records.split_rejects(
        records.parse_records(_read_archived_records(spark, data_dir))
    )
    return accepted_df.select("file_id", "line_no", *CSV_COLUMNS)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid input records and return them with their rejection reasons."""
    _, rejected_df = records.split_rejects(
        records.parse_records(_read_archived_records(spark, data_dir))
    )
    quarantine = _create_scratch_store(spark).quarantine
    quarantine.append(
        rejected_df.withColumn("run_id", lit(nightly_run_id(SECOND_RUN_TIME)))
    )
    return quarantine.read().select("file_id", "line_no", "reason", "line_text")


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and count the records that would be inserted, skipped or rejected per file."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    parsed_df = records.parse_records(archived_records(lines_df))
    projected_df = checkpoint(
        parsed_df.select("arrived_at", "file_id", "line_no", "reason", *VALUE_KEY)
    )
    return duplicates.compute_load_metrics(
        lines_df.select("file_id"), projected_df, read_raw(spark, data_dir)
    )


def original_row_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a JSON copy of each well-formed input record for auditing and reprocessing."""
    return records.records_to_json(_read_archived_records(spark, data_dir))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values, add quality flags and classify the full raw history."""
    return cleaning.clean_readings(read_raw(spark, data_dir))


def classify_null_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw reading's AQI level and category, using Unknown where PM2.5 is missing."""
    return cleaning.classify_null_aware(read_raw(spark, data_dir))


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate air quality by station and day using one scan and one shuffle."""
    return rollup.daily_rollup(clean_readings(spark, data_dir))


def database_round_trip(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    table: str = "raw_data_pollution",
) -> DataFrame:
    """Write the raw readings to a new database table over JDBC and read them back.

    If no database is passed or set in the session config, fall back to an embedded database, which
    only works on a single machine.
    """
    database = database or Database.configured(spark) or Database.embedded(spark)
    write_jdbc_table(
        read_raw(spark, data_dir).select(*READING_COLUMNS), database, table
    )
    return read_jdbc_table(spark, database, table)
