"""Reconcile the analytics and daily tables against raw, and rebuild the dates with discrepancies.

Reconciliation does not rely on logs, so it detects drift from missed loads, external writes or restored backups.
It scans the full history. The nightly job does not need it to recover from interrupted runs.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    getbit,
    lit,
    shiftright,
    struct,
    when,
)

from hazeline.operators.cleaning import clean_readings
from hazeline.operators.duplicates import filter_to_earliest_loads
from hazeline.operators.rollup import daily_aggregates
from hazeline.plans.maintenance import rebuild
from hazeline.rules import DEFAULT_RULES, Rules
from hazeline.schemas import DAILY_SUMMARY
from hazeline.session import checkpoint, materialize
from hazeline.sources.store import Store

_DATE = "measurement_date"
_STATION_DAY = [_DATE, "station_code", "station_name"]


def find_discrepancies(
    store: Store, rules: Rules = DEFAULT_RULES, raw: DataFrame | None = None
) -> DataFrame:
    """Compare the stored rows with those expected under `rules` for each date in the raw table.

    Expected rows are those from each reading's earliest load, plus all rows with no timestamp or station code.
    `missing_readings` counts those absent from analytics, and `surplus_readings` counts duplicate or unexpected
    analytics rows. `wrong_summaries` counts stations whose daily row is missing, duplicated, incorrect or unexpected.
    """
    expected_df = clean_readings(
        filter_to_earliest_loads(store.raw_readings(None, raw)), rules
    )
    analytics_df = store.analytics.read()
    expected_daily_df = (
        _with_exists_flag(expected_df, analytics_df)
        .groupBy(*_STATION_DAY)
        .agg(*daily_aggregates(), count("held").alias("held"))
    )
    actual_daily_df = store.daily.read().withColumnRenamed("aggregation_date", _DATE)

    # Only expected rows have a non-null `held` count.
    is_expected = col("held").isNotNull()
    measures = struct(*DAILY_SUMMARY.names[len(_STATION_DAY) :])
    rows_match = (
        (count("*") == 2) & bool_or(is_expected) & (F.min(measures) == F.max(measures))
    )
    station_days_df = (
        expected_daily_df.unionByName(actual_daily_df, allowMissingColumns=True)
        .groupBy(*_STATION_DAY)
        .agg(
            F.sum(when(is_expected, col("records_count"))).alias("due"),
            F.sum("held").alias("held"),
            rows_match.alias("ok"),
        )
    )
    discrepancies_df = (
        station_days_df.unionByName(
            analytics_df.groupBy(_DATE).count(), allowMissingColumns=True
        )
        .groupBy(_DATE)
        .agg(
            (F.sum("due") - F.sum("held")).alias("missing_readings"),
            (coalesce(F.sum("count"), lit(0)) - F.sum("held")).alias(
                "surplus_readings"
            ),
            count_if(~col("ok")).alias("wrong_summaries"),
        )
    )
    return discrepancies_df.filter(col("missing_readings").isNotNull())


def _with_exists_flag(expected_df: DataFrame, analytics_df: DataFrame) -> DataFrame:
    """Add a `held` column: true if the row's id is in `analytics_df`, otherwise null. Scans `expected_df` twice.

    Ids are compared as bitmaps in blocks of 64. Only blocks with missing ids are joined to the expected rows,
    which avoids shuffling those rows unless many ids are missing.
    """
    block = shiftright("id", 6)
    bit_offset = col("id").bitwiseAND(63).cast("int")
    id_mask = call_function("shiftleft", lit(1).cast("long"), bit_offset)
    expected_bits_df = expected_df.select(
        block.alias("_block"), id_mask.alias("due"), lit(0).alias("held")
    )
    grouped_blocks = expected_bits_df.union(
        analytics_df.select(block, lit(0), id_mask)
    ).groupBy("_block")
    missing_mask = (
        bit_or("due").bitwiseAND(bitwise_not(bit_or("held"))).alias("_absent")
    )
    missing_df = materialize(
        grouped_blocks.agg(missing_mask).filter(col("_absent") != 0), "absent-ids"
    )
    id_exists = getbit(coalesce("_absent", lit(0)), bit_offset) == 0
    return (
        expected_df.withColumn("_block", block)
        .join(missing_df, "_block", "left")
        .withColumn("held", when(id_exists, True))
    )


def reconcile(
    store: Store,
    run_time: datetime,
    rules: Rules = DEFAULT_RULES,
    raw: DataFrame | None = None,
) -> DataFrame:
    """Rebuild inconsistent dates and return the `find_discrepancies` report with a `repaired` flag.

    The raw table and consistent dates are left unchanged. Dates reprocessed under different rules count as
    inconsistent if their summaries differ, so pass the rules that the store is meant to follow.
    """
    needs_repair = (
        (col("missing_readings") != 0)
        | (col("surplus_readings") != 0)
        | (col("wrong_summaries") != 0)
    )
    report_df = checkpoint(
        find_discrepancies(store, rules, raw).withColumn("repaired", needs_repair)
    )
    if dates := store.analytics.rows_by_partition(report_df.filter("repaired")):
        rebuild(store, run_time, rules, raw, dates)
    return report_df
