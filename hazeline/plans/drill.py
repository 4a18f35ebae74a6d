"""Restart drill: inject a failure between two writes of a nightly run to test recovery on your own storage."""

from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hazeline.plans.nightly import RunOptions, run_nightly
from hazeline.sources.store import Store
from hazeline.sources.table import PartitionValues, Table, WriteResult

# Disable retries on the first run so that recovery requires a restart.
_FIRST_ATTEMPT_OPTIONS = RunOptions(retries=0)
_RESTART_OPTIONS = RunOptions(retry_delay=timedelta(0))


class _SimulatedFailure(OSError):
    """The failure injected by the restart drill."""


class _UnwritableTable(Table):
    def replace_partitions(
        self, df: DataFrame, within: PartitionValues | None = None, **metrics: Column
    ) -> WriteResult:
        raise _SimulatedFailure(f"{self.path} is closed for a restart drill.")


def run_restart_drill(
    store: Store, input_dir: str, run_time: datetime, run_id: str
) -> DataFrame:
    """Fail a run between the analytics write and the daily write, then restart it.

    The restart relies only on state persisted in the store. Returns the run's attempts from the audit log,
    each with `daily_readings`, the final number of readings aggregated in the daily table.
    """
    with suppress(_SimulatedFailure):
        failing_store = replace(store, daily=_UnwritableTable(**vars(store.daily)))
        run_nightly(failing_store, input_dir, run_time, run_id, _FIRST_ATTEMPT_OPTIONS)
    run_nightly(store, input_dir, run_time, run_id, _RESTART_OPTIONS)
    attempts = store.audit.read().filter(col("dag_run_id") == run_id)
    return attempts.select(
        "dag_run_id",
        "task_name",
        "attempt",
        "task_status",
        "records_processed",
        "records_failed",
        "error_message",
        "execution_time_seconds",
        store.daily.read().agg(F.sum("records_count")).scalar().alias("daily_readings"),
    )
