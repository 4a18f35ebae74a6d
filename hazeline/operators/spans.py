"""Sessionization of overlapping or nearly adjacent time intervals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if


def with_session_number(
    intervals: DataFrame, key: str, start: Column, end: Column, max_gap: int
) -> DataFrame:
    """Add `chain`, a per-key session number that increments when the gap since the latest prior end exceeds `max_gap`.

    All intervals for a key are processed in one task, so first aggregate readings into intervals, such as
    hours. Grouping the result by key and `chain` needs no further shuffle.
    """
    ordered_window = Window.partitionBy(key).orderBy(start, end)
    max_prior_end = F.max(end).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn("_breaks", start - max_prior_end > max_gap)
    return flagged.withColumn("chain", count_if("_breaks").over(ordered_window)).drop(
        "_breaks"
    )
