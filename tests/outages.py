"""Fault injection helpers that simulate crashes at critical points in a write."""

import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


class SimulatedCrash(BaseException):
    """A simulated process crash. It bypasses `except Exception` handlers, so nothing is logged or retried."""


@contextmanager
def stopped_before_writing(path: str) -> Iterator[None]:
    """Simulate a crash just before the job writes to the table at `path`."""
    original_parquet = DataFrameWriter.parquet

    def mock_parquet(
        writer: DataFrameWriter, target_path: str, **options: object
    ) -> None:
        if target_path.startswith(path):
            raise SimulatedCrash
        original_parquet(writer, target_path, **options)

    with patch.object(DataFrameWriter, "parquet", mock_parquet):
        yield


@contextmanager
def stopped_in_swap(
    path: str, error: type[BaseException] = SimulatedCrash
) -> Iterator[None]:
    """Fail a partition overwrite after the old partitions are deleted but before the new ones are committed."""
    original_parquet = DataFrameWriter.parquet
    original_mode = DataFrameWriter.mode
    overwrite_writers = []

    def mock_mode(writer: DataFrameWriter, save_mode: str | None) -> DataFrameWriter:
        overwrite_writers.extend([writer] * (save_mode == "overwrite"))
        return original_mode(writer, save_mode)

    def mock_parquet(
        writer: DataFrameWriter, target_path: str, **options: object
    ) -> None:
        if target_path == path and writer in overwrite_writers:
            (partition_column,) = options["partitionBy"]
            for (value,) in writer._df.select(partition_column).distinct().collect():
                shutil.rmtree(f"{path}/{partition_column}={value}", ignore_errors=True)
            raise error
        original_parquet(writer, target_path, **options)

    with patch.multiple(DataFrameWriter, parquet=mock_parquet, mode=mock_mode):
        yield
