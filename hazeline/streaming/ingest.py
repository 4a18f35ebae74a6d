"""Streaming ingestion that runs the nightly pipeline on files as they arrive."""

import logging
from contextlib import AbstractContextManager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.times import utc_now
from hazeline.plans.nightly import DEFAULT_RUN_OPTIONS, RunOptions, run_delivery
from hazeline.session import quick_listing
from hazeline.sources import csv_folder
from hazeline.sources.store import Store
from hazeline.streaming.sinks import Progress, for_each_batch

logger = logging.getLogger(__name__)

# Verification runs full table counts, which is too expensive for every batch; schedule it separately.
STREAM_OPTIONS = replace(DEFAULT_RUN_OPTIONS, verify=False)


def ingest_stream(
    store: Store,
    folder: str,
    config: Progress,
    options: RunOptions = STREAM_OPTIONS,
    max_files: int | None = None,
) -> StreamingQuery:
    """Watch `folder`, and load, transform and summarize each batch of up to `max_files` new files.

    Readings are accepted however late they arrive. Each batch's run id is built from the query id and
    batch id, so a batch replayed after a failure resumes at the failed task. A file whose name starts
    with _ or a dot is treated as still being written, and is ingested once it is renamed.
    """
    csv_folder.require_folder(store.spark, folder)
    if hidden := csv_folder.list_hidden_entries(store.spark, folder):
        logger.warning(
            "Not loaded from %s until they are renamed: %s", folder, ", ".join(hidden)
        )

    def open_batch(lines: DataFrame) -> AbstractContextManager[csv_folder.Delivery]:
        return csv_folder.open_lines(
            csv_folder.reassemble_chunked_files(lines, folder) if max_files else lines,
            folder,
        )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        query_id = lines.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        run_delivery(
            store,
            partial(open_batch, lines),
            utc_now(),
            f"stream_{query_id}_{batch_id}",
            options,
        )

    reader = store.spark.readStream.options(
        **({"maxFilesPerTrigger": max_files} if max_files else {})
    )
    # By default Spark ignores files more than a week older than the newest, which could skip moved-in files.
    reader = reader.option("maxFileAge", "36500d")
    with quick_listing(store.spark, folder):
        return for_each_batch(
            csv_folder.scan_lines(reader, folder), process_batch, config
        )
