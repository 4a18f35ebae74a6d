"""Load quality checks on the raw table: late arrivals, ignored corrections and modified rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    datediff,
    from_json,
    get,
    lit,
    min_by,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from hazeline.functions.air_quality import aqi_level
from hazeline.functions.cells import parse_measure
from hazeline.functions.times import reading_date
from hazeline.operators.duplicates import find_reloaded_readings
from hazeline.operators.rollup import filter_identified_readings
from hazeline.operators.skew import salted_join
from hazeline.rules import POLLUTANTS
from hazeline.schemas import CSV_COLUMNS, READING_KEY, TEXT, schema
from hazeline.session import checkpoint

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of stored copy"


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    """Summarize each load's arrival delays in calendar days and count the distinct dates it affects."""
    delay = datediff(reading_date("loaded_at"), reading_date("measurement_date"))
    delay_counts = raw.groupBy("loaded_at", delay.alias("delay")).count()
    days = col("delay")
    buckets = {
        "on_time": days.between(0, 1),
        "late": days >= 2,
        "future_dated": days < 0,
        "undated": days.isNull(),
    }
    return delay_counts.groupBy("loaded_at").agg(
        F.sum("count").alias("readings"),
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in buckets.items()
        ),
        count(days).alias("dates_touched"),
        F.max(days).alias("max_delay_days"),
    )


def ignored_corrections(raw: DataFrame) -> DataFrame:
    """Return corrections that reports ignore because the reading was already loaded.

    A correction arrives after a reading's first load and differs from all of that reading's original rows.
    `level_change` is the change in AQI level relative to the original row with the lowest id.
    """
    readings = filter_identified_readings(raw).select(
        "id", *READING_KEY, "loaded_at", struct(*POLLUTANTS).alias("values")
    )
    reloaded = checkpoint(
        salted_join(readings, find_reloaded_readings(raw), READING_KEY)
    )
    is_original = col("loaded_at") == col("first_load")
    originals = reloaded.filter(is_original)
    join_keys = [*READING_KEY, "values"]
    original_values = originals.select(*join_keys).distinct()
    corrections = salted_join(
        reloaded.filter(~is_original), original_values, join_keys, "left_anti"
    )
    first_originals = originals.groupBy(*READING_KEY).agg(
        F.min("id").alias("original_id"),
        min_by("values.pm25", "id").alias("original_pm25"),
    )
    new_level, old_level = (
        aqi_level(coalesce(pm25, lit(0.0))) for pm25 in ("values.pm25", "original_pm25")
    )
    return salted_join(checkpoint(corrections), first_originals, READING_KEY).select(
        "id",
        "station_code",
        "measurement_date",
        "loaded_at",
        "values.pm25",
        "original_id",
        "original_pm25",
        (new_level - old_level).alias("level_change"),
    )


def raw_backup_audit(raw: DataFrame) -> DataFrame:
    """Compare each row's pollutant values with the JSON backup of its source record, skipping rows without one.

    `status` is match, mismatch or unreadable, and `differing` lists the mismatched pollutants.
    """
    backup_schema = schema(
        **dict.fromkeys(
            [*(CSV_COLUMNS[name] for name in POLLUTANTS), _END_SENTINEL], TEXT
        )
    )
    # from_json ignores content after the first value, so wrap the backup in an array with a trailing sentinel.
    # The backup is a single complete object if and only if the sentinel is parsed as the second element.
    json_array = concat(
        lit("["), "original_row_data", lit(f', {{"{_END_SENTINEL}": ""}}]')
    )
    backups = raw.filter(col("original_row_data").isNotNull()).select(
        "id",
        *POLLUTANTS,
        from_json(json_array, ArrayType(backup_schema), _STRICT_JSON).alias("parsed"),
    )
    backup = get("parsed", 0)
    sentinel = get("parsed", 1)
    is_readable = (
        (size("parsed") == 2) & backup.isNotNull() & sentinel[_END_SENTINEL].isNotNull()
    )
    mismatches = (
        when(~parse_measure(backup[CSV_COLUMNS[name]]).eqNullSafe(col(name)), name)
        for name in POLLUTANTS
    )
    compared = backups.select(
        "id", when(is_readable, concat_ws(",", *mismatches)).alias("differing")
    )
    differing = col("differing")
    status = (
        when(differing.isNull(), "unreadable")
        .when(differing == "", "match")
        .otherwise("mismatch")
    )
    return compared.select("id", status.alias("status"), differing)
