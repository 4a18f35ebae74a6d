"""Streaming table sinks. Each is idempotent, because Spark replays a batch after a failure."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazeline.operators.duplicates import deduplicate_keep_first
from hazeline.operators.sieve import bloom_prefilter
from hazeline.session import cached, default_settings, is_local_mode
from hazeline.sources.table import Table
from hazeline.sources.versioned import VersionedTable

# Without a watermark, state is never evicted, so keep it on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each partition preallocates megabytes of disk on every start, however small its state.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_AQE_SETTING = "spark.sql.adaptive.enabled"

_BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Progress:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint: The checkpoint location on shared storage, used only by this query.
        every: The trigger interval. If None, the query processes all available data, then stops.
    """

    checkpoint: str
    every: timedelta | None = None


def insert_new(
    stream: DataFrame,
    table: Table,
    keys: Sequence[str],
    bloom_keys: Sequence[Column | str],
    config: Progress,
) -> StreamingQuery:
    """Append each batch's lowest-id row for every key that isn't in the table yet.

    The keys must be non-null and must determine a row's partition. `dropDuplicates` would keep every
    key in state indefinitely and send all duplicates of a key to a single task. Here duplicates are combined
    before the shuffle, and the table serves as the state, with only the batch's partitions read. Existing rows
    are prefiltered against the batch on `bloom_keys` before the shuffle; these must be derivable from `keys`.
    """

    def write_batch(batch: DataFrame, _: int) -> None:
        with cached(batch.selectExpr(*table.schema.names)) as incoming:
            if partitions := table.rows_by_partition(incoming):
                existing = bloom_prefilter(
                    table.read(partitions), incoming, *bloom_keys
                )
                table.append(
                    deduplicate_keep_first(incoming, keys, ["id"]).join(
                        existing, list(keys), "left_anti"
                    )
                )

    return for_each_batch(stream, write_batch, config)


def upsert_into(
    aggregated: DataFrame, table: VersionedTable, config: Progress
) -> StreamingQuery:
    """Upsert the groups updated by each batch. They hold running totals, so a replay writes the same values."""
    return for_each_batch(aggregated, table.put, config)


def for_each_batch(
    stream: DataFrame, handler: _BatchHandler, config: Progress
) -> StreamingQuery:
    """Start a query that calls `handler` with each batch's new or updated rows and its batch id."""
    spark = stream.sparkSession
    settings = dict(_ROCKSDB_STATE_SETTINGS)
    writer = stream.writeStream.outputMode("update").foreachBatch(
        _with_inherited_aqe(spark, handler)
    )
    if config.every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{config.every.total_seconds()} seconds"
        )
    if is_local_mode(spark):
        # Every batch commits one state store per partition, and streams never coalesce small partitions.
        settings["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    with default_settings(spark, settings):
        return writer.option("checkpointLocation", config.checkpoint).start()


def _with_inherited_aqe(spark: SparkSession, handler: _BatchHandler) -> _BatchHandler:
    """Wrap `handler` to use the AQE setting of `spark`, since a stateful stream disables AQE in its own session.

    Without AQE, Spark ignores the table's rebalance hint, and each state partition writes a separate file
    for every date. The stateful operators are planned before `handler` is called, so they are unaffected.
    """
    parent_aqe = spark.conf.get(_AQE_SETTING)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        previous_aqe = conf.get(_AQE_SETTING)
        conf.set(_AQE_SETTING, parent_aqe)
        try:
            handler(batch, batch_id)
        finally:
            conf.set(_AQE_SETTING, previous_aqe)

    return process_batch
