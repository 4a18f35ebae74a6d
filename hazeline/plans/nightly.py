"""The nightly job: extract, load, transform and verify, with retries and an audit row per attempt."""

import logging
import time
from collections.abc import Callable
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cache, partial

from hazeline.plans.audit import EXTRACT, LOAD, TRANSFORM, VERIFY, Counts, RunLog
from hazeline.plans.history import unfinished_changes
from hazeline.plans.load import DEFAULT_LOAD_OPTIONS, LoadOptions, has_loaded, load_raw
from hazeline.plans.transform import DailyMode, finish_changes
from hazeline.plans.verify import IntegrityError, check_integrity
from hazeline.rules import DEFAULT_RULES, Rules
from hazeline.sources.csv_folder import Delivery, open_folder
from hazeline.sources.store import Store

logger = logging.getLogger(__name__)

# Metrics for each executed task, keyed by task name.
RunReport = dict[str, dict[str, object]]


@dataclass(frozen=True)
class RunOptions:
    """Configuration for a pipeline run.

    Attributes:
        rules: Cleaning and classification rules.
        load: Parsing and deduplication options.
        daily: Write mode for the daily table.
        verify: Whether to end the run with an integrity check of full-table row counts.
        strict: Whether that check also fails if analytics is empty or inconsistent with the daily table.
        retries: Maximum retries per task, counted across all restarts of the run.
        retry_delay: Delay before each retry.
    """

    rules: Rules = DEFAULT_RULES
    load: LoadOptions = DEFAULT_LOAD_OPTIONS
    daily: DailyMode = DailyMode.REFRESH
    verify: bool = True
    strict: bool = False
    retries: int = 2
    retry_delay: timedelta = timedelta(minutes=5)


DEFAULT_RUN_OPTIONS = RunOptions()


def nightly_run_id(run_time: datetime) -> str:
    """Return the default run id for the date of `run_time`."""
    return f"nightly_{run_time:%Y-%m-%d}"


def run_nightly(
    store: Store,
    folder: str,
    run_time: datetime,
    run_id: str,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> RunReport:
    """Process the CSV files in `folder` into the raw, analytics and daily tables.

    Rerunning with the same `run_id` resumes at the first task that hasn't succeeded and produces the same
    tables as an uninterrupted run. If the files have changed since they were loaded, all tasks run again.
    Under a new id, previously loaded files add nothing to any report. Every run also completes any work
    left unfinished by earlier runs.
    """
    return run_delivery(
        store, partial(open_folder, store.spark, folder), run_time, run_id, options
    )


def run_delivery(
    store: Store,
    open_delivery: Callable[[], AbstractContextManager[Delivery]],
    run_time: datetime,
    run_id: str,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> RunReport:
    """Run the `run_nightly` pipeline on any file source. The source is opened lazily and only once."""
    store.create_tables()
    run_log = RunLog(store.audit, run_id)
    with ExitStack() as stack:
        run = _RunTasks(
            store,
            cache(lambda: stack.enter_context(open_delivery())),
            run_time,
            run_id,
            options,
        )
        tasks = {EXTRACT: run.extract, LOAD: run.load, TRANSFORM: run.transform}
        if options.verify:
            tasks[VERIFY] = run.verify
        pending = run_log.remaining(list(tasks))
        if LOAD not in pending and run.has_new_files():
            pending = list(tasks)
        return {
            name: _with_retries(run_log, name, tasks[name], options) for name in pending
        }


def _with_retries(
    run_log: RunLog, name: str, task: Callable[[Counts], dict], options: RunOptions
) -> dict:
    if run_log.failures(name) > options.retries:
        raise RuntimeError(
            f"{name} has used up its retries. Allow more, or start a run with a new id."
        )
    while True:
        failures = run_log.failures(name)
        try:
            with run_log.attempt(name) as counts:
                return task(counts)
        except Exception as error:
            # Integrity errors aren't transient, and unlogged attempts can't be counted against the retry limit.
            if (
                failures >= options.retries
                or isinstance(error, IntegrityError)
                or run_log.failures(name) == failures
            ):
                raise
            logger.warning(
                "%s failed and is tried again in %s: %s",
                name,
                options.retry_delay,
                error,
            )
        time.sleep(options.retry_delay.total_seconds())


@dataclass(frozen=True)
class _RunTasks:
    """The four pipeline tasks. No results are passed between them in memory, so a run can resume at any task."""

    store: Store
    delivery: Callable[[], Delivery]
    run_time: datetime
    run_id: str
    options: RunOptions

    def has_new_files(self) -> bool:
        try:
            delivery = self.delivery()
        except FileNotFoundError:
            return False
        return delivery.record_count > 0 and not has_loaded(
            self.store, delivery.records, self.run_id
        )

    def extract(self, counts: Counts) -> dict:
        delivery = self.delivery()
        counts.processed = delivery.record_count
        report = {"files": delivery.file_count, "rows_extracted": delivery.record_count}
        if delivery.unread:
            logger.warning(
                "Run %s can't read the records of these files: %s",
                self.run_id,
                delivery.unread,
            )
            counts.failed, report["unread_files"] = (
                len(delivery.unread),
                delivery.unread,
            )
        return report

    def load(self, counts: Counts) -> dict:
        report = load_raw(
            self.store,
            self.delivery().records,
            self.run_time,
            self.run_id,
            self.options.load,
        )
        counts.processed, counts.failed = report.rows_inserted, report.rows_failed
        return vars(report)

    def transform(self, counts: Counts) -> dict:
        changes = unfinished_changes(self.store, self.run_id)
        report = finish_changes(
            self.store, changes, self.options.rules, self.options.daily
        )
        counts.processed = report.analytics_records
        return vars(report)

    def verify(self, counts: Counts) -> dict:
        strict = self.options.strict
        daily_df = (
            self.store.daily.read()
            if strict and self.options.daily != DailyMode.SKIP
            else None
        )
        metrics = check_integrity(
            self.store.raw.read(), self.store.analytics.read(), strict, daily_df
        )
        counts.processed = metrics["raw_records"]
        return metrics
