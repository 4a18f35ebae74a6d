"""Load step: append input readings to the raw table without cleaning, and quarantine unparseable records."""

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hazeline.functions.times import reading_date, time_literal
from hazeline.operators.cleaning import with_processing_time
from hazeline.operators.duplicates import ARRIVAL_ORDER, is_comparable, get_new_raw_rows
from hazeline.operators.records import parse_records, split_rejects
from hazeline.plans.history import unfinished_changes
from hazeline.schemas import RAW
from hazeline.session import workspace
from hazeline.sources.store import Store


@dataclass(frozen=True)
class LoadOptions:
    """Options for parsing and deduplicating records.

    Attributes:
        time_formats: Spark datetime patterns to accept in addition to the defaults.
        keep_original: Store a JSON copy of each record in `original_row_data`.
        nulls_equal: Also deduplicate readings that have a null pollutant value.
    """

    time_formats: tuple[str, ...] = ()
    keep_original: bool = False
    nulls_equal: bool = False


DEFAULT_LOAD_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load: extracted = inserted + duplicate + failed."""

    rows_extracted: int
    rows_inserted: int
    rows_duplicate: int
    rows_failed: int


@dataclass(frozen=True)
class Load:
    """A row of the loads table: the id range reserved by a run and the dates of its readings.

    `loaded_at` is unique per load, so transforms and checksums can use it as a key.
    """

    run_id: str
    loaded_at: datetime
    first_id: int
    last_id: int
    dates: list[str]
    fingerprint: int

    @property
    def owns_row(self) -> Column:
        """Predicate matching the raw rows that belong to this load."""
        return col("id").between(self.first_id, self.last_id)


@dataclass(frozen=True)
class _DeliveryStats:
    """Delivery statistics collected in one pass. The fingerprint depends on each record's content and position."""

    records: int
    rejected: int
    last_serial: int
    dates: list[str]
    fingerprint: int

    @staticmethod
    def measures() -> list[Column]:
        date = when(col("reason").isNull(), reading_date("measurement_date"))
        return [
            count("*").alias("records"),
            count("reason").alias("rejected"),
            coalesce(F.max("serial"), lit(0)).alias("last_serial"),
            sort_array(collect_set(date)).cast("array<string>").alias("dates"),
            _fingerprint().alias("fingerprint"),
        ]


def _with_digest(records_df: DataFrame) -> DataFrame:
    return records_df.withColumn("digest", xxhash64("serial", "line_text"))


def _fingerprint() -> Column:
    return coalesce(bit_xor("digest"), lit(0))


def has_loaded(store: Store, records: DataFrame, run_id: str) -> bool:
    """Return whether the run has already loaded exactly these records."""
    (fingerprint,) = _with_digest(records).agg(_fingerprint()).first()
    return any(load.fingerprint == fingerprint for load in get_run_loads(store, run_id))


def get_run_loads(store: Store, run_id: str) -> list[Load]:
    """Return a run's loads, oldest first. A run has multiple loads only if its input changed between attempts."""
    rows = store.loads.read().filter(col("run_id") == run_id).collect()
    return sorted(
        (Load(**row.asDict()) for row in rows), key=lambda load: load.first_id
    )


def load_raw(
    store: Store,
    records: DataFrame,
    run_time: datetime,
    run_id: str,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> LoadReport:
    """Load the records of a `Delivery`, inserting only readings that are not already in the raw table.

    Invalid records are quarantined and never fail the load. Only the date partitions present in the
    delivery are read. Ids are derived from each record's position in the delivery, so a retry
    recognises rows written by an earlier attempt, even those with null values. This also applies under
    a different run id if the earlier run never finished.
    """
    parsed_df = parse_records(
        _with_digest(records), options.time_formats, options.keep_original
    )
    is_rejected = col("reason").isNotNull()
    # Only the quarantine table needs the source columns, so null them out for accepted records before staging.
    source_cols = {
        name: when(is_rejected, col(name)) for name in ("file_name", "line_text")
    }
    # Rejected, comparable and other records are processed separately. Partition them so each branch scans only its own.
    partition_cols = {
        "failed": is_rejected,
        "comparable": ~is_rejected & is_comparable(options.nulls_equal),
    }
    with workspace(store.spark, "delivery") as stage:
        observation = Observation()
        parsed_df = (
            parsed_df.withColumns(source_cols)
            .observe(observation, *_DeliveryStats.measures())
            .drop("digest")
        )
        parsed_df = stage(
            parsed_df.withColumns(partition_cols), divided_by=list(partition_cols)
        )
        metrics = observation.get
        stats = _DeliveryStats(**{**metrics, "dates": list(metrics["dates"])})
        load, resumed = _register_load(store, run_id, run_time, stats)
        accepted_df, rejected_df = split_rejects(parsed_df)
        accepted_df, rejected_df = accepted_df.filter(
            ~col("failed")
        ), rejected_df.filter(col("failed"))
        if stats.rejected:
            store.quarantine.replace_partitions(
                rejected_df.withColumn("run_id", lit(run_id)), [run_id]
            )
        inserted = _insert_new_readings(
            store, accepted_df, load, resumed, options.nulls_equal
        )
    return LoadReport(
        stats.records,
        inserted,
        stats.records - inserted - stats.rejected,
        stats.rejected,
    )


def _insert_new_readings(
    store: Store, accepted_df: DataFrame, load: Load, resumed: bool, nulls_equal: bool
) -> int:
    """Append new readings and return the total number inserted across all attempts of the load."""
    with_ids_df = accepted_df.withColumn("id", col("serial") + load.first_id)
    batch_df = with_ids_df.selectExpr(
        "comparable",
        *ARRIVAL_ORDER,
        *(name for name in RAW.names if name in with_ids_df.columns)
    )
    existing_df = store.raw.read(load.dates)
    new_df = get_new_raw_rows(
        batch_df,
        existing_df.filter(~load.owns_row),
        nulls_equal=nulls_equal,
        divided_by="comparable",
    )
    previously_inserted = 0
    if resumed:
        written_ids_df = existing_df.filter(load.owns_row).select("id")
        new_df = new_df.join(written_ids_df, "id", "left_anti")
        previously_inserted = written_ids_df.count()
    missing_cols = {
        name: lit(None) for name in RAW.names if name not in batch_df.columns
    }
    output_df = with_processing_time(
        new_df.withColumns(missing_cols), "loaded_at", load.loaded_at
    )
    return previously_inserted + store.raw.append(output_df).rows


def _register_load(
    store: Store, run_id: str, run_time: datetime, stats: _DeliveryStats
) -> tuple[Load, bool]:
    """Reserve an id range or reuse an earlier attempt's. Return the load and whether it was resumed."""
    max_id, used_timestamps = None, []
    if store.loads.is_written():
        match_priority = struct(col("run_id") == run_id, "first_id")
        in_same_second = col("loaded_at").between(
            time_literal(run_time), time_literal(run_time + timedelta(seconds=1))
        )
        aggregates = (
            max_by(
                struct("*"),
                when(col("fingerprint") == stats.fingerprint, match_priority),
            ),
            F.max("last_id"),
            collect_list(when(in_same_second, col("loaded_at"))),
        )
        matching_row, max_id, used_timestamps = (
            store.loads.read().agg(*aggregates).first()
        )
        previous_load = matching_row and Load(**matching_row.asDict())
        if previous_load and previous_load.run_id == run_id:
            return previous_load, True
        if previous_load and any(
            change.first_id == previous_load.first_id
            for change in unfinished_changes(store)
        ):
            resumed_load = replace(previous_load, run_id=run_id)
            store.loads.append_row(vars(resumed_load))
            return resumed_load, True
    if max_id is None and store.raw.is_written():
        # The store was seeded with imported history, which already has ids.
        max_id = store.raw.read().agg(F.max("id")).first()[0]
    first_id, loaded_at = (max_id or 0) + 1, run_time
    while loaded_at in used_timestamps:
        loaded_at += timedelta(microseconds=1)
    load = Load(
        run_id,
        loaded_at,
        first_id,
        first_id + stats.last_serial,
        stats.dates,
        stats.fingerprint,
    )
    store.loads.append_row(vars(load))
    return load, False
