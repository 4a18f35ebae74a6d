"""Deduplication of readings.

Duplicates are removed by aggregation. Partial aggregation reduces them before the shuffle, so even
a heavily duplicated reading causes no task skew.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    getbit,
    isnotnull,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from hazeline.functions.times import EPOCH, reading_date, reading_hour, time_literal
from hazeline.operators.rollup import filter_identified_readings
from hazeline.operators.sieve import bloom_prefilter
from hazeline.operators.skew import HotKeys, salted_join
from hazeline.rules import POLLUTANTS
from hazeline.schemas import READING_COLUMNS, READING_KEY, VALUE_KEY
from hazeline.session import checkpoint, shuffle_partitions

# Sort keys that determine the earliest stored row and the earliest incoming record, respectively.
LOAD_ORDER = ("loaded_at", "id")
ARRIVAL_ORDER = ("arrived_at", "file_id", "line_no")

# Caps the broadcast of reloaded hours at this many 64-bit masks (about 40 MB), regardless of the raw table's size.
_HOUR_SLOTS = 2**20

# Deduplicating a range partition holds two sorts of it, and ranges vary in size, so use smaller partitions than usual.
_RANGES_PER_SHARE = 4


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`, with the key's row count in `copies`. Nulls compare equal."""
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    grouped = df.groupBy(*keys).agg(
        F.min(struct(*order_by, *other_columns)).alias("_first"),
        count("*").alias("copies"),
    )
    return grouped.selectExpr(*keys, "_first.*", "copies").selectExpr(
        *df.columns, "copies"
    )


def _filter_to_batch_station_days(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Prefilter `existing` to reduce the shuffle, since a batch covers few of the stored station-days."""
    return bloom_prefilter(
        existing, batch, "station_code", reading_date("measurement_date")
    )


def is_comparable(nulls_equal: bool = False) -> Column:
    """Return whether a reading is eligible for deduplication in `get_new_raw_rows`."""
    return lit(True) if nulls_equal else reduce(and_, map(isnotnull, VALUE_KEY))


def get_new_raw_rows(
    batch: DataFrame,
    raw: DataFrame,
    order_by: Sequence[str] = ARRIVAL_ORDER,
    nulls_equal: bool = False,
    divided_by: str | None = None,
) -> DataFrame:
    """Deduplicate `batch`, keeping the first row by `order_by`, and drop readings already in `raw`.

    Compares timestamp, station code and all six pollutants, but not station name. As in a SQL unique
    constraint, nulls never match, so a reading with a missing value is always new unless `nulls_equal`
    is set. `batch` is scanned more than once. If it is stored partitioned by a column holding `is_comparable`,
    pass that column as `divided_by` to enable partition pruning; it is dropped from the result.
    """
    is_eligible = is_comparable(nulls_equal)
    if divided_by:
        eligible, ineligible = (
            batch.filter(col(divided_by) == value).drop(divided_by)
            for value in (True, False)
        )
    else:
        eligible = batch.filter(is_eligible)
        ineligible = batch.filter(~is_eligible)
    candidates = (
        deduplicate_keep_first(eligible, VALUE_KEY, order_by)
        .drop("copies")
        .alias("batch")
    )
    existing_keys = (
        _filter_to_batch_station_days(
            eligible, raw.filter(is_eligible).selectExpr(*VALUE_KEY)
        )
        .distinct()
        .alias("raw")
    )
    if nulls_equal:
        join_conditions = [
            col(f"batch.{name}").eqNullSafe(col(f"raw.{name}")) for name in VALUE_KEY
        ]
        return candidates.join(existing_keys, join_conditions, "left_anti")
    return ineligible.unionByName(
        candidates.join(existing_keys, list(VALUE_KEY), "left_anti")
    )


def compute_load_metrics(
    files: DataFrame, parsed: DataFrame, raw: DataFrame
) -> DataFrame:
    """Count each file's inserted, duplicate and failed records as if all files were loaded into `raw`.

    `parsed` comes from `parse_records` and is scanned more than once. Among duplicates, the record that
    arrived first counts as inserted.
    """
    is_failed = col("reason").isNotNull()
    inserted = get_new_raw_rows(
        parsed.filter(~is_failed).select(*ARRIVAL_ORDER, *VALUE_KEY), raw
    )
    events = (
        files.select("file_id", lit("listed").alias("event"))
        .union(
            parsed.select("file_id", when(is_failed, "failed").otherwise("accepted"))
        )
        .union(inserted.select("file_id", lit("inserted")))
    )
    counts = {
        event: count_if(col("event") == event)
        for event in ("accepted", "failed", "inserted")
    }
    return events.groupBy("file_id").agg(
        (counts["accepted"] + counts["failed"]).alias("rows_extracted"),
        counts["inserted"].alias("rows_inserted"),
        (counts["accepted"] - counts["inserted"]).alias("rows_duplicate"),
        counts["failed"].alias("rows_failed"),
    )


def get_unprocessed_readings(raw: DataFrame, analytics: DataFrame) -> DataFrame:
    """Return raw rows whose timestamp and station code are not in `analytics`. Scans `raw` more than once.

    A row with a null timestamp or code matches only a row with the same id. `raw` itself is not
    deduplicated: duplicates that arrive together are all returned, while a later correction is dropped.
    """
    join_keys = _reading_join_keys(col("measurement_date"))
    processed_keys = (
        _filter_to_batch_station_days(raw, analytics)
        .withColumns(_reading_join_keys(col("hourly_timestamp")))
        .select(*join_keys)
    )
    return salted_join(
        raw.withColumns(join_keys),
        processed_keys.distinct(),
        list(join_keys),
        "left_anti",
    ).drop(*join_keys)


def _reading_join_keys(time: Column) -> dict[str, Column]:
    code = col("station_code")
    return {
        "_time": coalesce(time, time_literal(EPOCH)),
        "_code": coalesce(code, lit("")),
        "_lone_id": when(
            time.isNull() | code.isNull(), col("id").cast("string")
        ).otherwise(""),
    }


def find_reloaded_readings(raw: DataFrame) -> DataFrame:
    """Return the timestamp, station code and `first_load` of readings that appear in multiple loads."""
    return (
        filter_identified_readings(raw)
        .groupBy(*READING_KEY)
        .agg(
            F.min("loaded_at").alias("first_load"),
            F.max("loaded_at").alias("last_load"),
        )
        .filter(col("first_load") < col("last_load"))
        .drop("last_load")
    )


def filter_to_earliest_loads(raw: DataFrame) -> DataFrame:
    """Keep each reading's earliest load and rows with a null timestamp or code, as nightly transforms do.

    Only rows in station-hours that appear in multiple loads are shuffled. `raw` is scanned more than once.
    """
    single_load, maybe_reloaded = _split_by_reloaded_hours(
        raw.filter(col("loaded_at").isNotNull())
    )
    joined = salted_join(
        maybe_reloaded, find_reloaded_readings(maybe_reloaded), READING_KEY, "left"
    )
    earliest = joined.filter(coalesce("first_load", "loaded_at") == col("loaded_at"))
    return single_load.selectExpr(*raw.columns).union(earliest.selectExpr(*raw.columns))


def _split_by_reloaded_hours(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into single-load and possibly reloaded station-hours, without shuffling either set.

    Each hour is one bit in its station-day's hash bucket. Collisions only add false positives to the second set.
    """
    station_day_hash = xxhash64("station_code", reading_date("measurement_date"))
    bucket = pmod(station_day_hash, lit(_HOUR_SLOTS))
    bit_index = (
        (shiftrightunsigned(station_day_hash, 58) + reading_hour("measurement_date"))
        % 64
    ).cast("int")
    hour_mask = bit_or(
        call_function("shiftleft", lit(1).cast("long"), bit_index)
    ).alias("hours")
    load_masks = (
        filter_identified_readings(raw)
        .groupBy(bucket.alias("_slot"), station_day_hash.alias("day"), "loaded_at")
        .agg(hour_mask)
    )
    preceding_window = (
        Window.partitionBy("day")
        .orderBy("loaded_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = load_masks.withColumn(
        "hours", col("hours").bitwiseAND(bit_or("hours").over(preceding_window))
    )
    reloaded_masks = checkpoint(
        overlaps.filter(col("hours") != 0)
        .groupBy("_slot")
        .agg(bit_or("hours").alias("_hours"))
    )
    joined = raw.withColumn("_slot", bucket).join(
        broadcast(reloaded_masks), "_slot", "left"
    )
    is_maybe_reloaded = coalesce(getbit("_hours", bit_index), lit(0)) == 1
    return joined.filter(~is_maybe_reloaded), joined.filter(is_maybe_reloaded)


def deduplicate_readings(raw: DataFrame, date_column: str | None = None) -> DataFrame:
    """Keep the first loaded row per timestamp, station code and six pollutant values, with a `copies` count.

    If `date_column` is given, add the date under that name and range-partition by date, station and timestamp.
    One shuffle then serves both deduplication and a date-partitioned write, and `raw` is scanned more than once.
    """
    readings = raw.select(*READING_COLUMNS)
    if date_column is None:
        return deduplicate_keep_first(readings, VALUE_KEY, LOAD_ORDER)
    readings = readings.withColumn(date_column, reading_date("measurement_date"))
    range_keys = (date_column, "station_code", "measurement_date")
    dedup_keys = (*range_keys, *POLLUTANTS)
    hot_keys = HotKeys.find(readings, READING_KEY)
    num_partitions = _RANGES_PER_SHARE * shuffle_partitions(raw.sparkSession)
    deduplicated = deduplicate_keep_first(
        readings.filter(~hot_keys.is_hot).repartitionByRange(
            num_partitions, *range_keys
        ),
        dedup_keys,
        LOAD_ORDER,
    )
    if not hot_keys:
        return deduplicated
    # Range partitioning can't split a single station and timestamp, so deduplicate hot keys before rebalancing by date.
    return deduplicated.union(
        deduplicate_keep_first(
            readings.filter(hot_keys.is_hot), dedup_keys, LOAD_ORDER
        ).hint("rebalance", date_column)
    )
