"""Shared test helpers for writing datasets, querying them with DuckDB and comparing results."""

import math
import os
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.catalog import with_shared_ctes
from hazeline.rules import POLLUTANTS
from hazeline.schemas import CSV_COLUMNS, RAW
from hazeline.sources.dataset import SCHEMAS
from hazeline.sources.table import Table

HEADER = ",".join(CSV_COLUMNS.values())
MIDNIGHT = datetime(2024, 1, 1)


def dataset_path(name: str) -> str:
    """Return the directory of a shared test dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after midnight on 2024-01-01."""
    return MIDNIGHT + timedelta(hours=hours)


def frame(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing fields with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_reading(hours: float | None, **values: object) -> dict:
    """Build a raw reading. Defaults to station A, loaded at 02:00 on 2024-01-02, with all pollutants set to 1."""
    timestamp = None if hours is None else at(hours)
    defaults = {
        "measurement_date": timestamp,
        "station_code": "A",
        "station_name": "Alder",
        "loaded_at": at(26),
    }
    return {**defaults, **dict.fromkeys(POLLUTANTS, 1.0), **values}


def make_raw_df(
    spark: SparkSession, readings: Iterable[Mapping], first_id: int = 1
) -> DataFrame:
    """Create a DataFrame of raw readings with sequential IDs starting at `first_id`."""
    return frame(
        spark,
        ({"id": row_id, **row} for row_id, row in enumerate(readings, first_id)),
        RAW,
    )


def write_dataset(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write a dataset as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_csv(path: Path, *lines: str, header: str = HEADER) -> None:
    """Write a CSV file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (header, *lines)), encoding="utf-8")


def read_data_files(table: Table, partition_glob: str = "*") -> dict[Path, bytes]:
    """Return the contents of a table's Parquet files in the matching partitions, keyed by path."""
    return {
        path: path.read_bytes()
        for path in Path(table.path).glob(f"{partition_glob}/*.parquet")
    }


def drop_cached_blocks(spark: SparkSession) -> None:
    """Evict all cached blocks to simulate losing every executor and force recomputation."""
    jsc = spark.sparkContext._jsc
    cached_rdd_ids = list(jsc.getPersistentRDDs())
    assert cached_rdd_ids
    for rdd_id in cached_rdd_ids:
        jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)


@dataclass
class JobMetrics:
    """Counts of Spark jobs, input records (from tables, checkpoints and caches) and shuffle records written."""

    jobs: int = 0
    records: int = 0
    shuffled: int = 0


@contextmanager
def effort_of(spark: SparkSession) -> Iterator[JobMetrics]:
    """Collect Spark job metrics for a `with` block. The metrics are populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = JobMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = list(tracker.getJobIdsForGroup(job_group))
    stages = {
        stage
        for job in jobs
        for stage in tracker.getJobInfo(job).stageIds
        if tracker.getStageInfo(stage)
    }
    metrics.jobs, metrics.records = len(jobs), sum(
        status_store.lastStageAttempt(stage).inputRecords() for stage in stages
    )
    metrics.shuffled = sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )


def run_duckdb(data_dir: str, query: str) -> pa.Table:
    """Run a SQL query against a dataset in DuckDB."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def duckdb_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query with the library's shared CTEs available and return its rows."""
    return collect_rows(run_duckdb(data_dir, with_shared_ctes(query)))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, preserving row order."""
    if isinstance(result, DataFrame):
        return [tuple(row) for row in result.collect()]
    return list(zip(*(column.to_pylist() for column in result.columns), strict=True))


def group_by_key(pairs: Iterable[tuple]) -> dict[object, list]:
    """Group (key, value) pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match, ignoring order. Floats use a tolerance far below any rounding precision."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return (
            non_floats,
            [round(value, 7) for value in row if isinstance(value, float)],
            [value is None for value in row],
        )

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)
