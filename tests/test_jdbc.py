"""Test JDBC exports against an embedded database."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from hazeline.schemas import READING_COLUMNS
from hazeline.session import default_settings
from hazeline.sources.jdbc import (
    SETTING_PREFIX,
    Database,
    read_jdbc_table,
    write_jdbc_table,
)
from tests.support import at, make_raw_df, make_reading, collect_rows


@pytest.fixture(scope="module")
def database(spark):
    return Database.embedded(spark)


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        make_reading(0.001, pm25=0.1 + 0.2, station_code="007 "),
        make_reading(None, station_name=None, so2=None),
    ]
    return make_raw_df(spark, rows).select(*READING_COLUMNS)


def test_existing_table_is_not_overwritten(spark, database, readings):
    write_jdbc_table(readings, database, "kept")
    with pytest.raises(AnalysisException, match="already exists"):
        write_jdbc_table(readings.limit(1), database, "kept")
    assert sorted(
        collect_rows(read_jdbc_table(spark, database, "kept"))
    ) == collect_rows(readings)


def test_removes_duplicates_from_task_retries(spark, database, readings, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_initial_write(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if mode == "errorifexists":
            original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_initial_write)
    write_jdbc_table(readings, database, "repaired")
    assert sorted(
        collect_rows(read_jdbc_table(spark, database, "repaired"))
    ) == collect_rows(readings)


def test_reads_connection_settings_from_session_config(spark):
    # The URL and credentials are dummy test values.
    settings = {
        "url": "jdbc:postgresql://db.example/air",
        "user": "reports",
        "password": "not-a-real-password",
    }
    assert Database.configured(spark) is None
    with default_settings(
        spark, {SETTING_PREFIX + name: value for name, value in settings.items()}
    ):
        database = Database.configured(spark)
    assert {"url": database.url, **database.properties} == settings
    assert settings["password"] not in repr(database)
