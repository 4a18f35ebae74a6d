"""The streaming jobs as named queries. Each replays a dataset in batches, restarting between them."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazeline.plans.queries import NO_RETRY_DELAY_OPTIONS, FIRST_RUN_TIME
from hazeline.rules import POLLUTANTS
from hazeline.schemas import READING_COLUMNS
from hazeline.session import create_scratch_folder
from hazeline.sources.dataset import read_raw, read_table
from hazeline.sources.line_archive import restore_files
from hazeline.sources.store import Store
from hazeline.sources.table import Table
from hazeline.sources.versioned import VersionedTable
from hazeline.streaming import readings, sessions
from hazeline.streaming.ingest import ingest_stream
from hazeline.streaming.replay import replay
from hazeline.streaming.sinks import Progress

_Sink = TypeVar("_Sink", Table, VersionedTable)

_PM25_COLUMNS = (
    "id",
    "measurement_date",
    "station_code",
    "station_name",
    "pm25",
    "loaded_at",
)


def _replay_into_sink(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, _Sink, Progress], StreamingQuery],
    table_factory: Callable[[SparkSession, str], _Sink],
    columns: Sequence[str] = READING_COLUMNS,
) -> _Sink:
    folder = create_scratch_folder(spark, "stream")
    table = table_factory(spark, f"{folder}/table")
    config = Progress(f"{folder}/progress")
    raw = read_raw(spark, data_dir).select(*columns)
    replay(raw, f"{folder}/feed", lambda stream: job(stream, table, config))
    return table


def stream_dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one reading per station and timestamp from a stream containing duplicates and corrections."""
    table = _replay_into_sink(
        spark, data_dir, readings.dedupe_stream, readings.unique_readings_table
    )
    return table.read().select("station_code", "measurement_date", "id", *POLLUTANTS)


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summaries aggregated from a stream of readings."""
    return _replay_into_sink(
        spark, data_dir, readings.daily_rollup_stream, readings.daily_table
    ).read()


def stream_aqi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health alerts emitted by the stream, at most one per station, hour and AQI level."""
    table = _replay_into_sink(
        spark, data_dir, readings.alert_stream, readings.alerts_table, _PM25_COLUMNS
    )
    return table.read().select(*table.schema.names)


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest air quality status at the end of the stream."""
    table = _replay_into_sink(
        spark,
        data_dir,
        readings.station_status_stream,
        readings.status_table,
        _PM25_COLUMNS,
    )
    return table.read().select(*table.schema.names)


def stream_alert_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's alert sessions at the end of the stream."""
    table = _replay_into_sink(
        spark,
        data_dir,
        sessions.alert_session_stream,
        sessions.sessions_table,
        _PM25_COLUMNS,
    )
    return sessions.current_sessions(table)
