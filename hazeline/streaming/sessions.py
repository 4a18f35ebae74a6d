"""Alert sessions per station, extended and merged as readings arrive, however late.

Spark's session windows require either a watermark, which drops late readings, or complete output mode,
which rewrites the whole result in every batch. The sink table holds the state instead. Sessions are stored
as one partial session per calendar month, so a batch reads only the months of its own readings and writes
only the partial sessions it changes.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.air_quality import reaches_level
from hazeline.functions.times import epoch_micros, to_micros, month_start
from hazeline.operators.rollup import filter_identified_readings
from hazeline.operators.sieve import bloom_prefilter
from hazeline.operators.spans import with_session_number
from hazeline.rules import UNHEALTHY_LEVEL
from hazeline.schemas import DOUBLE, LONG, TEXT, TIME, schema
from hazeline.session import cached
from hazeline.sources.table import Partition
from hazeline.sources.versioned import REMOVED, VersionedTable
from hazeline.streaming.sinks import Progress, for_each_batch

MAX_GAP = timedelta(hours=3)

# `open_until` is the latest time, in `epoch_micros`, at which a reading would still extend the partial session.
_PARTIAL_SESSIONS_SCHEMA = schema(
    station_code=TEXT,
    started_at=TIME,
    ended_at=TIME,
    readings=LONG,
    peak_pm25=DOUBLE,
    open_until=LONG,
)


def sessions_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the sink table for `alert_session_stream`. Read it with `current_sessions`."""
    return VersionedTable(
        spark,
        path,
        _PARTIAL_SESSIONS_SCHEMA,
        Partition.by_month("started_at"),
        ("station_code", "started_at"),
    )


def current_sessions(table: VersionedTable) -> DataFrame:
    """Return all alert sessions so far, including those still open."""
    return _merge_partial_sessions(table.read(), col("station_code")).drop("open_until")


def alert_session_stream(
    stream: DataFrame,
    table: VersionedTable,
    progress: Progress,
    max_gap: timedelta = MAX_GAP,
) -> StreamingQuery:
    """Sessionize each station's unhealthy readings, allowing at most `max_gap` between consecutive readings."""
    return for_each_batch(
        stream,
        lambda batch, batch_id: merge_sessions(table, batch, batch_id, max_gap),
        progress,
    )


def merge_sessions(
    table: VersionedTable, raw: DataFrame, batch_id: int, max_gap: timedelta = MAX_GAP
) -> None:
    """Merge one batch of readings into the stored sessions. Replaying the latest batch is idempotent."""
    with cached(_alert_spans(raw, max_gap)) as spans:
        months = table.versions.rows_by_partition(spans)
        existing = bloom_prefilter(
            table.read(months, before=batch_id), spans, "station_code"
        )
        partials = existing.withColumn("stored_as", col("started_at")).unionByName(
            spans, allowMissingColumns=True
        )
        merged = _merge_partial_sessions(
            partials,
            struct("station_code", month_start("started_at")),
            bool_or(isnull("stored_as")).alias("changed"),
            collect_list("stored_as").alias("absorbed"),
        )
        # Upsert each changed partial session by its start time, and tombstone the stored ones merged into it.
        start_times = explode(array_union(array("started_at"), "absorbed"))
        changes = merged.filter("changed").withColumn("start", start_times)
        start = col("start")
        table.put(
            changes.withColumns(
                {"started_at": start, REMOVED: start != col("started_at")}
            ),
            batch_id,
        )


def _alert_spans(raw: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate unhealthy readings by station, month and time bucket.

    Buckets are `max_gap` wide, so all readings in a group belong to the same session.
    """
    time_col = col("measurement_date")
    time_bucket = epoch_micros(time_col) - pmod(
        epoch_micros(time_col), lit(to_micros(max_gap))
    )
    return (
        filter_identified_readings(raw)
        .filter(reaches_level(col("pm25"), UNHEALTHY_LEVEL))
        .groupBy("station_code", month_start(time_col), time_bucket)
        .agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            count("*").alias("readings"),
            F.max("pm25").alias("peak_pm25"),
            (epoch_micros(F.max(time_col)) + to_micros(max_gap)).alias("open_until"),
        )
        .select(*_PARTIAL_SESSIONS_SCHEMA.names)
    )


def _merge_partial_sessions(
    partials: DataFrame, group_key: Column, *extra_aggs: Column
) -> DataFrame:
    """Merge contiguous partial sessions within each `group_key` into one row, adding any `extra_aggs`."""
    keyed = partials.withColumn("scope", group_key)
    sessionized = with_session_number(
        keyed, "scope", epoch_micros(col("started_at")), col("open_until"), 0
    )
    aggs = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("readings").alias("readings"),
        F.max("peak_pm25").alias("peak_pm25"),
        F.max("open_until").alias("open_until"),
    )
    return (
        sessionized.groupBy("scope", "station_code", "chain")
        .agg(*aggs, *extra_aggs)
        .drop("scope", "chain")
    )
