"""As-of join: match each row to the nearest preceding, and optionally following, point of a time series."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    last,
    lit,
    pmod,
    struct,
    when,
)

from hazeline.functions.times import epoch_micros, to_micros
from hazeline.operators.ordering import CHUNK_COLUMN, split_large_groups
from hazeline.operators.sieve import bloom_prefilter
from hazeline.session import checkpoint


def asof_join(
    probe_df: DataFrame,
    points_df: DataFrame,
    join_key: str,
    time_col: str,
    tolerance: timedelta,
    look_ahead: bool = False,
) -> DataFrame:
    """Add `before`, the latest point with the same join key at or before each row's time, within `tolerance`.

    With `look_ahead`, also add `after`, the earliest point strictly after the row. Each is a struct of
    `at`, the point's time in `epoch_micros`, and its other columns; it is null if no point matches or
    the row's key or time is null. `probe_df` must have a unique `id`, and `points_df` at most one row
    per key and time.

    Both sides are unioned and sorted in time buckets as wide as the tolerance, which avoids a pairwise join
    and spreads hot keys across buckets. Each bucket gets a copy of the nearest point from adjacent buckets.
    Buckets that are still too large are split by time into chunks, with boundary points replicated likewise.
    """
    bucket_width = to_micros(tolerance)
    bucket_keys = ["_bucket", join_key]
    bucketed_points_df = checkpoint(
        _replicate_points_to_buckets(
            points_df, join_key, time_col, bucket_width, look_ahead
        )
    )
    is_probe = col("_point").isNull()
    union_df = _with_time_bucket(probe_df, time_col, bucket_width).unionByName(
        bucketed_points_df, allowMissingColumns=True
    )
    unsplit_df, chunked_df = split_large_groups(
        union_df, bucket_keys, ["_at", is_probe, "id"]
    )
    merged_df = unsplit_df.unionByName(chunked_df).unionByName(
        _get_chunk_boundary_points(chunked_df, bucket_keys), allowMissingColumns=True
    )

    # The bucket comes first because Spark sorts fastest when the leading key has high cardinality.
    time_window = Window.partitionBy(*bucket_keys, CHUNK_COLUMN).orderBy(
        "_at", is_probe
    )
    preceding_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    nearest = {"before": last("_point", ignorenulls=True).over(preceding_window)}
    if look_ahead:
        nearest["after"] = F.expr("lead(_point) IGNORE NULLS").over(time_window)
    matches = {
        name: when(F.abs(col(f"{name}.at") - col("_at")) <= bucket_width, col(name))
        for name in nearest
    }
    return (
        merged_df.withColumns(nearest)
        .filter(is_probe)
        .withColumns(matches)
        .select(*probe_df.columns, *matches)
    )


def prefilter_points(
    probe_df: DataFrame,
    points_df: DataFrame,
    join_key: str,
    time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Keep all points within `tolerance` of a probe row, allowing false positives. Useful when `probe_df` is small."""
    bucket_width = to_micros(tolerance)
    nearby_buckets = explode(
        array(*(col("_bucket") + offset * bucket_width for offset in (-1, 0, 1)))
    )
    probe_buckets_df = _with_time_bucket(probe_df, time_col, bucket_width).withColumn(
        "_bucket", nearby_buckets
    )
    return bloom_prefilter(
        _with_time_bucket(points_df, time_col, bucket_width),
        probe_buckets_df,
        join_key,
        "_bucket",
    ).drop("_at", "_bucket")


def _with_time_bucket(df: DataFrame, time_col: str, bucket_width: int) -> DataFrame:
    timestamped_df = df.withColumn("_at", epoch_micros(col(time_col)))
    return timestamped_df.withColumn(
        "_bucket", col("_at") - pmod("_at", lit(bucket_width))
    )


def _replicate_points_to_buckets(
    points_df: DataFrame,
    join_key: str,
    time_col: str,
    bucket_width: int,
    look_ahead: bool,
) -> DataFrame:
    """Assign points to time buckets and copy each bucket's last point to the next bucket.

    With `look_ahead`, also copy its first point to the previous bucket.
    """

    def build_replica(point: Column, offset: int) -> Column:
        return struct((col("_bucket") + offset).alias("_bucket"), point.alias("_point"))

    value_cols = [
        name for name in points_df.columns if name not in (join_key, time_col)
    ]
    point = struct(col("_at").alias("at"), *value_cols).alias("_point")
    bucketed_df = _with_time_bucket(
        points_df.dropna(subset=[join_key, time_col]), time_col, bucket_width
    ).select(join_key, "_bucket", point)
    replicas = [
        build_replica(F.max("_point"), bucket_width),
        *([build_replica(F.min("_point"), -bucket_width)] if look_ahead else []),
    ]
    replicas_df = (
        bucketed_df.groupBy("_bucket", join_key)
        .agg(array(*replicas).alias("loans"))
        .select(join_key, inline("loans"))
    )
    return bucketed_df.unionByName(replicas_df).withColumn("_at", col("_point.at"))


def _get_chunk_boundary_points(
    chunked_df: DataFrame, bucket_keys: list[str]
) -> DataFrame:
    """For each chunk of a bucket, return the last point of the preceding chunks and the first of the following ones."""
    bounds_df = chunked_df.groupBy(*bucket_keys, CHUNK_COLUMN).agg(
        F.min("_point").alias("first"), F.max("_point").alias("last")
    )
    chunk_window = Window.partitionBy(*bucket_keys).orderBy(CHUNK_COLUMN)
    adjacent_points = array(
        *(
            F.expr(f"{expr} IGNORE NULLS").over(chunk_window)
            for expr in ("lag(last)", "lead(first)")
        )
    )
    replicas_df = bounds_df.withColumn("around", adjacent_points).select(
        *bucket_keys, CHUNK_COLUMN, explode("around").alias("_point")
    )
    return replicas_df.filter(col("_point").isNotNull()).withColumn(
        "_at", col("_point.at")
    )
