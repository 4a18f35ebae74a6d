"""Running totals, ranks and exact medians over ordered groups of any size.

A window function processes each group in a single task. Groups too large for that are range-partitioned
into ordered chunks, and only one summary row per chunk is exchanged between them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile, spark_partition_id

from hazeline.operators.skew import HotKeys, salted_join
from hazeline.session import checkpoint, shuffle_partitions

CHUNK_COLUMN = "_piece"

# Maximum group size for Spark's built-in median, which buffers a group's values in one task's memory.
_MAX_ROWS_IN_MEMORY = 5_000_000


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Range bounds are resampled on each execution, so checkpoint to keep chunk assignments stable.
    partitioned = df.repartitionByRange(shuffle_partitions(df.sparkSession), *order_by)
    return checkpoint(partitioned.withColumn(CHUNK_COLUMN, spark_partition_id()))


def split_large_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of small groups and of large groups, both with `CHUNK_COLUMN` added.

    A small group is a single chunk. A large group is split into bounded-size chunks ordered by
    `order_by`; tied rows share a chunk. If `keys` is empty, the table is one large group.
    """
    single_chunk = df.withColumn(CHUNK_COLUMN, lit(0))
    if not keys:
        return single_chunk.limit(0), _range_partition(df, order_by)
    hot_keys = HotKeys.find(df, keys)
    if not hot_keys:
        return single_chunk, single_chunk.limit(0)
    return single_chunk.filter(~hot_keys.is_hot), _range_partition(
        df.filter(hot_keys.is_hot), [*keys, *order_by]
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], weight: str
) -> DataFrame:
    """Add `total_before`, the sum of `weight` over a group's preceding rows, and `group_total`.

    Rows that tie on `order_by` are excluded from each other's `total_before`. `df` is scanned more than once.
    """
    small_groups, large_groups = split_large_groups(df, keys, order_by)
    chunk_totals = large_groups.groupBy(*keys, CHUNK_COLUMN).agg(
        F.sum(weight).alias("_own")
    )
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(CHUNK_COLUMN).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    chunk_offsets = chunk_totals.select(
        *keys,
        CHUNK_COLUMN,
        (F.sum("_own").over(cumulative_window) - col("_own")).alias("_earlier"),
        (F.sum("_own").over(group_window) - col("_own")).alias("_elsewhere"),
    )
    # Append the other chunks' totals to each chunk as one extra row to avoid a join.
    combined = small_groups.unionByName(large_groups).unionByName(
        chunk_offsets, allowMissingColumns=True
    )
    ordered_window = Window.partitionBy(*keys, CHUNK_COLUMN).orderBy(*order_by)
    chunk_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ties_window = ordered_window.rangeBetween(Window.currentRow, Window.currentRow)

    def get_offset(name: str) -> Column:
        return coalesce(F.max(name).over(chunk_window), lit(0))

    totals = {
        "total_before": get_offset("_earlier")
        + F.sum(weight).over(ordered_window)
        - F.sum(weight).over(ties_window),
        "group_total": get_offset("_elsewhere") + F.sum(weight).over(chunk_window),
    }
    return (
        combined.withColumns(totals)
        .filter(col("_earlier").isNull())
        .select(*df.columns, *totals)
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add each row's rank as `output_column`: 1 plus the number of strictly preceding rows in its group."""
    running_counts = with_running_total(
        df.withColumn("_one", lit(1)), keys, order_by, "_one"
    )
    return running_counts.select(
        *df.columns, (col("total_before") + 1).alias(output_column)
    )


def group_medians(
    df: DataFrame, keys: Sequence[str], value: Column, output_column: str
) -> DataFrame:
    """Return one row per group with non-null values, with their exact median in `output_column`.

    Avoids Spark's built-in `median`, which buffers all distinct values of a group in one task's memory.
    """
    value_counts = checkpoint(
        df.filter(value.isNotNull()).groupBy(*keys, value.alias("_value")).count()
    )
    running_counts = with_running_total(value_counts, keys, ["_value"], "count")
    count_before = col("total_before")
    total = col("group_total")
    middle_values = running_counts.filter(
        (2 * count_before <= total) & (2 * (count_before + col("count")) >= total)
    )
    return middle_values.groupBy(*keys).agg(
        (F.min("_value") / 2 + F.max("_value") / 2).alias(output_column)
    )


def with_median_and_mad(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add each group's exact `median` and median absolute deviation, `mad`, to its rows.

    `df` needs a unique `id` and non-null keys. Groups that fit in one task need only a single shuffle.
    """
    median_inputs = {
        "median": col(value_column),
        "mad": F.abs(col(value_column) - col("median")),
    }
    hot_keys = HotKeys.find(df, keys, _MAX_ROWS_IN_MEMORY)
    small_groups = df.filter(~hot_keys.is_hot)
    large_groups = df.filter(hot_keys.is_hot)
    for name, expr in median_inputs.items():
        small_groups = small_groups.withColumn(
            name, percentile(expr, 0.5).over(Window.partitionBy(*keys))
        )
    if not hot_keys:
        return small_groups
    for name, expr in median_inputs.items():
        large_groups = salted_join(
            large_groups,
            checkpoint(group_medians(large_groups, keys, expr, name)),
            keys,
        )
    return small_groups.unionByName(large_groups)
