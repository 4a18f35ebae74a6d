"""Tests for streaming restarts, micro-batch replays and late-arriving readings."""

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from hazeline.schemas import RAW
from hazeline.sources.dataset import SCHEMAS
from hazeline.sources.line_archive import restore_files
from hazeline.streaming import readings, sessions
from hazeline.streaming.ingest import ingest_stream
from hazeline.streaming.sinks import Progress, for_each_batch
from tests.outages import stopped_in_swap
from tests.support import (
    at,
    read_data_files,
    frame,
    make_raw_df,
    make_reading,
    collect_rows,
    write_csv,
)


def delete_last_commit(config: Progress) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_folder = Path(config.checkpoint) / "commits"
    last_batch_id = max(int(path.name) for path in commits_folder.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_folder / name).unlink(missing_ok=True)


class StreamingJobRunner:
    """Test harness that restarts a streaming job for each batch of readings."""

    def __init__(
        self, spark: SparkSession, folder: Path, job, table_factory, **options
    ) -> None:
        self.table = table_factory(spark, str(folder / "table"))
        self.progress = Progress(str(folder / "progress"))
        self._spark = spark
        self._path = str(folder / "feed")
        self._job = job
        self._options = options
        self._sent = 0

    def send(self, *rows: dict) -> None:
        make_raw_df(self._spark, rows, self._sent + 1).coalesce(1).write.mode(
            "append"
        ).parquet(self._path)
        self._sent += len(rows)
        self.run()

    def run(self) -> None:
        stream_df = self._spark.readStream.schema(RAW).parquet(self._path)
        self._job(
            stream_df, self.table, self.progress, **self._options
        ).awaitTermination()

    def stored(self, *columns: str) -> list[tuple]:
        return sorted(collect_rows(self.table.read().select(*columns)))


def test_file_ingestion_is_idempotent_on_batch_replay(store, tmp_path):
    inbox = tmp_path / "inbox"
    config = Progress(str(tmp_path / "progress"))
    for hour in (1, 2):
        write_csv(
            inbox / f"{hour}.csv", f"2024-01-01 0{hour}:00,007,North,NA,2,3,4,5,6"
        )
    ingest_stream(store, str(inbox), config, max_files=1).awaitTermination()
    delete_last_commit(config)
    ingest_stream(store, str(inbox), config, max_files=1).awaitTermination()

    assert store.raw.read().count() == 2
    assert collect_rows(store.daily.read().select("records_count")) == [(2,)]
    assert [
        row_count
        for _, row_count in collect_rows(
            store.audit.read().groupBy("dag_run_id").count()
        )
    ] == [3, 3]


def test_deduplication_handles_replay_and_drops_late_readings(spark, tmp_path):
    runner = StreamingJobRunner(
        spark,
        tmp_path,
        readings.dedupe_stream,
        readings.unique_readings_table,
        lateness=timedelta(days=1),
    )
    runner.send(make_reading(100))
    runner.send(make_reading(100, pm25=2.0), make_reading(90), make_reading(10))
    delete_last_commit(runner.progress)
    runner.run()
    assert runner.stored("id", "measurement_date") == [(1, at(100)), (3, at(90))]


def test_daily_rollup_handles_replay_and_finalizes_days_behind_watermark(
    spark, tmp_path
):
    runner = StreamingJobRunner(
        spark,
        tmp_path,
        readings.daily_rollup_stream,
        readings.daily_table,
        lateness=timedelta(days=1),
    )
    runner.send(
        make_reading(1, pm25=10.0),
        make_reading(97, pm25=10.0),
        make_reading(98, station_code="B"),
    )
    runner.send(make_reading(2, pm25=50.0), make_reading(96, pm25=20.0))
    delete_last_commit(runner.progress)
    runner.run()
    assert runner.stored(
        "aggregation_date", "station_code", "records_count", "avg_pm25"
    ) == [
        (date(2024, 1, 1), "A", 1, 10.0),
        (date(2024, 1, 5), "A", 2, 15.0),
        (date(2024, 1, 5), "B", 1, 1.0),
    ]


def test_station_status_uses_latest_reading_by_event_time(spark, tmp_path):
    source_folder = tmp_path / "feed"
    table = readings.status_table(spark, str(tmp_path / "table"))
    source_folder.mkdir()
    config = Progress(str(tmp_path / "progress"), every=timedelta(milliseconds=200))
    query = readings.station_status_stream(
        spark.readStream.schema(RAW).parquet(str(source_folder)), table, config
    )
    statuses = []
    try:
        for row_id, (hour, pm25) in enumerate(((5, 10.0), (4, 300.0), (6, 60.0))):
            make_raw_df(spark, [make_reading(hour, pm25=pm25)], row_id).coalesce(
                1
            ).write.mode("append").parquet(str(source_folder))
            query.processAllAvailable()
            statuses += collect_rows(
                table.read().select("pollution_category", "readings")
            )
    finally:
        query.stop()
    assert statuses == [("Good", 1), ("Good", 2), ("Unhealthy", 3)]


def test_late_reading_merges_sessions_across_year_boundary_exactly_once(
    spark, tmp_path
):
    runner = StreamingJobRunner(
        spark, tmp_path, sessions.alert_session_stream, sessions.sessions_table
    )
    runner.send(
        make_reading(-3, pm25=60.0),
        make_reading(3, pm25=90.0),
        make_reading(6.01, pm25=70.0),
    )
    assert sessions.current_sessions(runner.table).count() == 3
    runner.send(make_reading(0, pm25=56.0), make_reading(5, pm25=55.4))
    delete_last_commit(runner.progress)
    runner.run()
    runner.send(make_reading(1, pm25=57.0))
    assert sorted(collect_rows(sessions.current_sessions(runner.table))) == [
        ("A", at(-3), at(3), 4, 90.0),
        ("A", at(6.01), at(6.01), 1, 70.0),
    ]


def test_file_chunks_are_loaded_in_single_batch(spark, store, tmp_path):
    csv_lines = [
        "Measurement date,Station code,PM2.5",
        *(f"2024-01-01 00:00,007,{pm25}" for pm25 in (10, 20, 60)),
    ]
    archive_rows = [
        {"file_id": 1, "line_no": line_no, "arrived_at": at(0), "line_text": text}
        for line_no, text in enumerate(csv_lines, 1)
    ]
    restore_files(
        frame(spark, archive_rows, SCHEMAS["csv_lines"]),
        str(tmp_path / "inbox"),
        piece_lines=1,
    )
    ingest_stream(
        store,
        str(tmp_path / "inbox"),
        Progress(str(tmp_path / "progress")),
        max_files=2,
    ).awaitTermination()
    assert store.raw.read().count() == 3
    assert collect_rows(store.daily.read().select("records_count", "avg_pm25")) == [
        (3, 30.0)
    ]


@pytest.mark.parametrize(
    ("job", "table_at", "count"),
    [
        (readings.daily_rollup_stream, readings.daily_table, "records_count"),
        (readings.station_status_stream, readings.status_table, "readings"),
        (sessions.alert_session_stream, sessions.sessions_table, "readings"),
    ],
)
def test_batches_write_incrementally_and_interrupted_compaction_loses_no_data(
    spark, tmp_path, job, table_at, count
):
    runner = StreamingJobRunner(
        spark, tmp_path, job, lambda *args: replace(table_at(*args), compact_every=2)
    )
    runner.send(*(make_reading(1, station_code=code, pm25=60.0) for code in "ABC"))
    files_before = read_data_files(runner.table.versions)
    runner.send(make_reading(2, pm25=70.0))
    assert (
        files_before.items() < read_data_files(runner.table.versions).items()
        and runner.table.versions.read().count() == 4
    )

    with stopped_in_swap(runner.table.path, OSError), pytest.raises(
        StreamingQueryException
    ):
        runner.send(make_reading(3, station_code="B", pm25=80.0))
    runner.run()
    assert runner.stored("station_code", count) == [("A", 2), ("B", 2), ("C", 1)]
    assert runner.table.versions.read().filter("station_code = 'A'").count() == 1
    with pytest.raises(ValueError, match="another checkpoint"):
        runner.table.put(runner.table.read(), 0)


@pytest.mark.parametrize("lateness", [None, timedelta(days=9)])
def test_batch_writes_one_file_per_date_regardless_of_state_partitioning(
    spark, tmp_path, lateness
):
    runner = StreamingJobRunner(
        spark,
        tmp_path,
        readings.daily_rollup_stream,
        readings.daily_table,
        lateness=lateness,
    )
    for batch_count in (1, 2):
        runner.send(
            *(
                make_reading(24 * day, station_code=str(code))
                for day in range(3)
                for code in range(40)
            )
        )
        assert len(read_data_files(runner.table.versions)) == 3 * batch_count
        assert runner.stored("records_count") == [(batch_count,)] * 120


def test_state_store_disables_disk_preallocation(spark, tmp_path):
    config_key = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
    observed_values = []

    def start_query(stream_df, _, config):
        return for_each_batch(
            stream_df,
            lambda batch_df, _: observed_values.append(
                batch_df.sparkSession.conf.get(config_key)
            ),
            config,
        )

    StreamingJobRunner(spark, tmp_path, start_query, readings.daily_table).send(
        make_reading(0)
    )
    assert observed_values == ["false"]
