"""Maintenance jobs: reprocess history under new rules and maintain deduplicated copies of the raw table.

Each job is idempotent, rewrites only the affected date partitions and never modifies the raw table.
"""

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct
from pyspark.sql.types import StructType

from hazeline.functions.times import time_literal
from hazeline.operators.cleaning import (
    ONE_DAY,
    clean_readings,
    is_recent,
    with_processing_time,
    update_aqi,
)
from hazeline.operators.duplicates import (
    LOAD_ORDER,
    deduplicate_readings,
    filter_to_earliest_loads,
)
from hazeline.operators.rollup import daily_sums, filter_identified_readings
from hazeline.plans.history import Change, dates_loaded, dates_transformed
from hazeline.plans.transform import DailyMode, write_daily
from hazeline.rules import DEFAULT_RULES, Rules
from hazeline.schemas import LONG, READING_COLUMNS, READING_KEY, READINGS, schema
from hazeline.session import cached
from hazeline.sources.store import BY_MEASUREMENT_DAY, STATION_TIME_ORDER, Store
from hazeline.sources.table import PartitionValues, Table


@dataclass(frozen=True)
class RebuildReport:
    """The number of date partitions rebuilt and their resulting row counts."""

    dates: int
    analytics_records: int
    daily_records: int


@dataclass(frozen=True)
class MergeReport:
    """Counts of the readings inserted and replaced by a merge."""

    inserted: int
    replaced: int


def rebuild(
    store: Store,
    run_time: datetime,
    rules: Rules = DEFAULT_RULES,
    raw: DataFrame | None = None,
    dates: PartitionValues | None = None,
) -> RebuildReport:
    """Rebuild the analytics and daily tables for `dates` or all history, as if each load were transformed in order.

    `raw` overrides the store's raw table. It must contain all readings for each date it covers.
    """
    change = Change(run_time, dates)
    readings_df = store.raw_readings(dates, raw).select(*READING_COLUMNS)
    change.begin(store)
    # Finding the earliest loads takes extra passes. Cache the input to avoid rescans, unless it is the full history.
    with nullcontext() if dates is None else cached(readings_df):
        cleaned_df = with_processing_time(
            clean_readings(filter_to_earliest_loads(readings_df), rules),
            "transformed_at",
            run_time,
        )
        write_result = store.analytics.replace_partitions(cleaned_df)
    daily_count = write_daily(store, write_result.partitions, run_time)
    change.finish(store, write_result.partitions)
    return RebuildReport(len(write_result.partitions), write_result.rows, daily_count)


def reprocess(
    store: Store,
    loaded_from: date,
    loaded_to: date,
    run_time: datetime,
    rules: Rules = DEFAULT_RULES,
    raw: DataFrame | None = None,
) -> RebuildReport:
    """Rebuild only the dates with a reading loaded between `loaded_from` and `loaded_to`, inclusive."""
    load_window = datetime.combine(loaded_from, time.min), datetime.combine(
        loaded_to, time.max
    )
    in_window = (
        col("loaded_at").between(*map(time_literal, load_window))
        & col("measurement_date").isNotNull()
    )
    candidates_df = store.raw_readings(
        dates_loaded(store, *load_window) if raw is None else None, raw
    )
    return rebuild(
        store,
        run_time,
        rules,
        raw,
        store.raw.rows_by_partition(candidates_df.filter(in_window)),
    )


def reclassify_recent(
    store: Store,
    run_time: datetime,
    bounds: Sequence[float],
    lookback: timedelta = ONE_DAY,
) -> int:
    """Recompute the AQI level of rows transformed within `lookback` using `bounds`, and return the row count.

    Only the date partitions logged by recent transforms are read. AQI levels in the daily table are
    left unchanged; use `reprocess` to update those too.
    """
    analytics = store.analytics
    in_lookback = is_recent("transformed_at", run_time, lookback)
    counts_by_date = analytics.rows_by_partition(
        analytics.read(dates_transformed(store, run_time - lookback)).filter(
            in_lookback
        )
    )
    analytics.replace_partitions(
        update_aqi(analytics.read(counts_by_date), run_time, bounds, lookback)
    )
    write_daily(store, counts_by_date, run_time, DailyMode.SKIP)
    Change(run_time, counts_by_date).finish(store, counts_by_date)
    return sum(counts_by_date.values())


def build_sums(store: Store) -> int:
    """Write the dashboard's pre-aggregated totals and return the row count. Later runs keep them up to date."""
    return store.sums.replace_partitions(daily_sums(store.analytics.read())).rows


def current_readings_table(spark: SparkSession, path: str) -> Table:
    """Return the target table for `merge_corrections`, with one row per station and timestamp."""
    return Table(spark, path, READINGS, BY_MEASUREMENT_DAY, STATION_TIME_ORDER)


def merge_corrections(target: Table, raw: DataFrame) -> MergeReport:
    """Upsert raw rows into `target`, keeping each reading's latest load and breaking ties by highest id.

    The whole row is replaced, including nulls. The result does not depend on how merges are batched or ordered.
    """
    incoming_df = filter_identified_readings(raw).select(
        *READING_COLUMNS, lit(False).alias("stored")
    )
    existing_df = target.read(target.rows_by_partition(incoming_df)).select(
        *READING_COLUMNS, lit(True)
    )
    value_cols = [
        name for name in READING_COLUMNS if name not in (*READING_KEY, *LOAD_ORDER)
    ]
    # An existing row takes precedence over an identical incoming row, which keeps the merge idempotent.
    latest = F.max(struct(*LOAD_ORDER, "stored", *value_cols)).alias("latest")
    merged_df = (
        incoming_df.union(existing_df)
        .groupBy(*READING_KEY)
        .agg(latest, bool_or("stored").alias("known"))
    )
    key_exists = col("known")
    write_result = target.replace_partitions(
        merged_df.select(*READING_KEY, "latest.*", key_exists),
        inserted=~key_exists,
        replaced=key_exists & ~col("stored"),
    )
    return MergeReport(**write_result.tallies)


def write_compacted(raw: DataFrame, path: str) -> Table:
    """Write `raw` to a new table, removing the duplicates created each time incomplete readings are reloaded."""
    table_schema = StructType([*READINGS, *schema(copies=LONG)])
    table = Table(
        raw.sparkSession, path, table_schema, BY_MEASUREMENT_DAY, STATION_TIME_ORDER
    )
    if table.is_written():
        raise FileExistsError(f"{path} already holds a table.")
    table.append(deduplicate_readings(raw, table.partition.name), arranged=True)
    return table
