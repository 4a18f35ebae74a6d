"""Per-station PM2.5 baselines computed by sigma clipping.

Readings are first aggregated to a count per station and value. Low-cardinality stations are then
clipped to convergence within a single task. The rest need one distributed pass per iteration.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, greatest, lit, sqrt, when

from hazeline.operators.skew import salted_join
from hazeline.schemas import DOUBLE, INT, LONG, TEXT, schema
from hazeline.session import checkpoint

MAX_VALUES_IN_TASK = 1_000_000

_STATION = ["station_code"]
_BASELINES_SCHEMA = schema(
    station_code=TEXT,
    readings=LONG,
    kept=LONG,
    rounds=INT,
    mean_pm25=DOUBLE,
    sd_pm25=DOUBLE,
    max_pm25=DOUBLE,
)

# The threshold is inclusive. This tolerance prevents floating-point error from clipping boundary values.
_TOLERANCE_FACTOR = 1 + 1e-12


def sigma_clipped_baselines(
    raw: DataFrame, sigmas: float = 3.0, max_values_in_task: int = MAX_VALUES_IN_TASK
) -> DataFrame:
    """Remove PM2.5 values more than `sigmas` standard deviations from their station's mean, until convergence.

    Returns each station's total count (`readings`), retained count (`kept`), number of iterations that removed
    values (`rounds`), and the mean, population standard deviation and maximum of the retained values.
    """
    if sigmas < 1:
        raise ValueError(
            "Clipping at less than one standard deviation could remove every value."
        )
    threshold = sigmas * _TOLERANCE_FACTOR
    valid_df = raw.where(col("station_code").isNotNull() & (col("pm25") >= 0))
    counts_df = checkpoint(valid_df.groupBy("station_code", "pm25").count())
    cardinality_df = counts_df.groupBy("station_code").agg(count("*").alias("values"))
    large_stations_df = checkpoint(
        cardinality_df.where(col("values") > max_values_in_task).drop("values")
    )
    if large_stations_df.isEmpty():
        return _clip_in_task(counts_df, threshold)
    small_groups_df = salted_join(
        counts_df, large_stations_df, _STATION, "left_anti", row_key=["pm25"]
    )
    large_groups_df = checkpoint(
        salted_join(
            counts_df, large_stations_df, _STATION, "left_semi", row_key=["pm25"]
        )
    )
    return _clip_in_task(small_groups_df, threshold).unionByName(
        _clip_distributed(large_groups_df, threshold)
    )


def _clip_in_task(counts_df: DataFrame, threshold: float) -> DataFrame:
    # A nested function is serialized with the task, so executors don't need this package installed.
    def clip_station(station_pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = station_pdf.sort_values("pm25")
        values = sorted_pdf["pm25"].to_numpy()
        weights = sorted_pdf["count"].to_numpy()
        reading_count, iterations = weights.sum(), 0
        while True:
            mean = values[0] + np.average(values - values[0], weights=weights)
            stddev = np.sqrt(np.average((values - mean) ** 2, weights=weights))
            is_inlier = np.abs(values - mean) <= threshold * stddev
            if is_inlier.all():
                break
            values = values[is_inlier]
            weights = weights[is_inlier]
            iterations = iterations + 1
        station_code = station_pdf["station_code"].iloc[0]
        return pd.DataFrame(
            [
                (
                    station_code,
                    reading_count,
                    weights.sum(),
                    iterations,
                    mean,
                    stddev,
                    values[-1],
                )
            ]
        )

    return counts_df.groupBy("station_code").applyInPandas(
        clip_station, _BASELINES_SCHEMA
    )


def _summary_aggregates(origin: Column) -> list[Column]:
    """Return count-weighted aggregates. An `origin` near the mean keeps the variance numerically stable."""
    pm25, weight = col("pm25"), col("count")
    moment1, moment2 = (
        F.sum(weight * F.pow(pm25 - origin, power)) / F.sum(weight) for power in (1, 2)
    )
    has_variance = F.min(pm25) < F.max(pm25)
    return [
        F.sum(weight).alias("kept"),
        (first(origin) + moment1).alias("mean_pm25"),
        when(has_variance, sqrt(greatest(moment2 - moment1 * moment1, lit(0.0))))
        .otherwise(0.0)
        .alias("sd_pm25"),
        F.min(pm25).alias("min_pm25"),
        F.max(pm25).alias("max_pm25"),
    ]


def _clip_distributed(counts_df: DataFrame, threshold: float) -> DataFrame:
    """Clip in distributed passes. Retained values always form one interval, so the state is one row per station."""
    pm25, low, high, mean = (
        col(name) for name in ("pm25", "min_pm25", "max_pm25", "mean_pm25")
    )
    is_inlier = pm25.between(low, high) & (
        (low == high) | (F.abs(pm25 - mean) <= col("sd_pm25") * threshold)
    )
    was_clipped = col("kept") < col("had")
    initial_state = {"readings": col("kept"), "rounds": lit(0), "settled": lit(False)}
    state_df = checkpoint(
        counts_df.groupBy("station_code")
        .agg(*_summary_aggregates(lit(0.0)))
        .withColumns(initial_state)
    )
    while not (active_df := state_df.where(~col("settled"))).isEmpty():
        updated_df = (
            salted_join(counts_df, active_df, _STATION, row_key=["pm25"])
            .where(is_inlier)
            .groupBy("station_code", "readings", "rounds", col("kept").alias("had"))
            .agg(*_summary_aggregates(mean))
            .withColumns(
                {
                    "rounds": col("rounds") + was_clipped.cast("int"),
                    "settled": ~was_clipped,
                }
            )
        )
        state_df = checkpoint(
            state_df.where("settled").unionByName(updated_df.drop("had"))
        )
    return state_df.select(*_BASELINES_SCHEMA.names)
