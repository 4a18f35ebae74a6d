"""Distinguish sensor faults from real pollution peaks to prioritise outliers for manual review.

There are no fault labels, so the model learns normal behaviour. A real peak coincides with higher gas
concentrations, high pollution at nearby stations, calm weather and a rise in both particle sizes. A
reading's anomaly score, the `surprise` column, is its residual from that model in standard deviations. A
mixture model of real peaks and faults, fitted to all outliers' scores, converts it to a probability.
"""

import math
import warnings
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    floor,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)

from hazeline.functions.times import epoch_day, epoch_hour
from hazeline.impact.sites import filter_located_sites, deduplicate_station_sites
from hazeline.impact.weather import WEATHER_MEASURES, aggregate_daily_weather
from hazeline.models.linear import LinearModel, Moments, encode_nullable_features
from hazeline.operators.ordering import with_rank
from hazeline.operators.rollup import (
    STATION_DAY,
    STATION_HOUR,
    filter_identified_readings,
    valid_value,
)
from hazeline.operators.skew import HotKeys, salted_join
from hazeline.rules import DEFAULT_RULES, GASES, PARTICLES, POLLUTANTS, Rules
from hazeline.session import (
    checkpoint,
    default_settings,
    shuffle_partitions,
    materialize,
)

# Degrees of freedom of the Student's t distribution that models the heavy-tailed residuals of real readings.
_TAIL = 8
# Each histogram bin is 1% wider than the previous one, so 71,000 bins cover even the largest double.
_BIN_WIDTH = 0.01
# Scores whose density for real readings is below this threshold are initialised as faults.
_RARE = 4e-4
# Two pseudo-observations regularise the mixture when there are few or no faults.
_PRIOR_FAULTS = (15.0, 35.0)
_MIN_FAULT_SPREAD = 3.0
_MIN_ERROR_VARIANCE = 1e-4
_EM_TOLERANCE = 1e-9
_MAX_EM_STEPS = 100_000

_CONTEXT_FEATURES = ("nearby", *WEATHER_MEASURES)

# Target number of readings for one task to aggregate and sort in memory.
_READINGS_PER_TASK = 250_000
# Lets data partitioned by area and day be joined on area, day and station without another shuffle.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def sensor_fault_scores(
    raw_df: DataFrame,
    sites_df: DataFrame,
    weather_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    cell_size_m: int = 10_000,
) -> DataFrame:
    """Score every reading above a particle limit, ranking the most likely fault as `check_order` 1.

    The `expected_*` columns hold the predicted concentrations. Stations count as nearby if they share
    a square grid cell with sides of `cell_size_m` metres.
    """
    above_limit = (col("pm10") > rules.pm10_max) | (col("pm25") > rules.pm25_max)
    log_cols = {f"log_{name}": log1p(valid_value(name)) for name in POLLUTANTS}
    timestamp = col("measurement_date")
    readings_df = raw_df.withColumns(
        {**log_cols, "hour": epoch_hour(timestamp), "day": epoch_day(timestamp)}
    )
    inlier_cols = (
        when(above_limit, None).otherwise(col(name)).alias(name) for name in log_cols
    )
    masked_df = filter_identified_readings(readings_df).select(
        *STATION_DAY, "hour", *inlier_cols, above_limit.alias("suspect")
    )
    with default_settings(raw_df.sparkSession, _COPARTITIONED_JOIN_CONF):
        hourly_df = materialize(
            _build_hourly_context(masked_df, sites_df, weather_df, cell_size_m),
            "station-hours",
        )

    features = encode_nullable_features(
        {
            name: col(name)
            for name in (*(f"log_{gas}" for gas in GASES), *_CONTEXT_FEATURES)
        }
    )
    labels = [f"log_{name}" for name in PARTICLES]
    inlier_moments = Moments.of(hourly_df.withColumns(features), [*features, *labels])
    models = {label: inlier_moments.fit(label, list(features)) for label in labels}

    context_df = hourly_df.filter("suspect").select(*STATION_HOUR, *_CONTEXT_FEATURES)
    outliers_df = salted_join(
        readings_df.filter(above_limit), context_df, STATION_HOUR, "left"
    ).withColumns(features)
    expected_cols = (
        models[f"log_{name}"].concentration.alias(f"expected_{name}")
        for name in PARTICLES
    )
    score = _anomaly_score(models, inlier_moments).alias("surprise")
    scored_df = checkpoint(
        outliers_df.select(
            "id", "station_code", timestamp, *PARTICLES, *expected_cols, score
        )
    )
    result_df = scored_df.withColumn("fault_probability", _fault_probability(scored_df))
    return with_rank(result_df, [], [desc("surprise"), "id"], "check_order")


def _build_hourly_context(
    readings_df: DataFrame, sites_df: DataFrame, weather_df: DataFrame, cell_size_m: int
) -> DataFrame:
    """Return station-hours with daily weather and `nearby`, the mean log PM2.5 of the area's other stations.

    The hourly aggregation, the weather join and the neighbour window share one shuffle by area and day.
    """
    grid_cell = concat_ws(
        " ", *(floor(col(axis) / cell_size_m) for axis in ("x_m", "y_m"))
    )
    areas_df = deduplicate_station_sites(filter_located_sites(sites_df)).select(
        "station_code", grid_cell.alias("area")
    )
    num_partitions = max(
        shuffle_partitions(readings_df.sparkSession),
        math.ceil(readings_df.count() / _READINGS_PER_TASK),
    )

    def repartition_by_area_day(df: DataFrame) -> DataFrame:
        # Safe to broadcast: one small row per station. A station without coordinates gets its own area.
        joined_df = df.join(broadcast(areas_df), "station_code", "left")
        area = coalesce("area", concat(lit("station "), "station_code"))
        return joined_df.withColumn("area", area).repartition(
            num_partitions, "area", "day"
        )

    if hot_keys := HotKeys.find(readings_df, STATION_DAY):
        readings_df = readings_df.filter(~hot_keys.is_hot).unionByName(
            _aggregate_hourly_means(readings_df.filter(hot_keys.is_hot))
        )
    daily_weather_df = repartition_by_area_day(
        aggregate_daily_weather(weather_df)
    ).hint("shuffle_hash")
    hourly_df = _aggregate_hourly_means(
        repartition_by_area_day(readings_df), "area"
    ).join(daily_weather_df, ["area", *STATION_DAY], "left")
    log_pm25 = col("log_pm25")
    area_hour_window = Window.partitionBy("hour", "area", "day")
    neighbour_sum = F.sum(log_pm25).over(area_hour_window) - coalesce(
        log_pm25, lit(0.0)
    )
    neighbour_count = count(log_pm25).over(
        area_hour_window
    ) - log_pm25.isNotNull().cast("int")
    return hourly_df.withColumn(
        "nearby", try_divide(neighbour_sum, neighbour_count)
    ).drop("area", "day")


def _aggregate_hourly_means(readings_df: DataFrame, *keys: str) -> DataFrame:
    means = (avg(f"log_{name}").alias(f"log_{name}") for name in POLLUTANTS)
    return readings_df.groupBy(*keys, *STATION_DAY, "hour").agg(
        *means, bool_or("suspect").alias("suspect")
    )


def _anomaly_score(
    models: Mapping[str, LinearModel], inlier_moments: Moments
) -> Column:
    """Return the largest z-score of the PM10 and PM2.5 residuals and their absolute difference, floored at 0."""
    pm10_residual, pm25_residual = (
        col(label) - model.score for label, model in models.items()
    )
    (pm10_variance, covariance), (_, pm25_variance) = inlier_moments.error_covariances(
        models
    ).tolist()
    residuals = (
        (pm10_residual, pm10_variance),
        (pm25_residual, pm25_variance),
        (
            F.abs(pm10_residual - pm25_residual),
            pm10_variance + pm25_variance - 2 * covariance,
        ),
    )
    z_scores = (
        residual / math.sqrt(max(variance, _MIN_ERROR_VARIANCE))
        for residual, variance in residuals
    )
    return greatest(lit(0.0), *z_scores)


def _fault_probability(scored_df: DataFrame) -> Column:
    """Fit the mixture to an uncapped histogram of anomaly scores and look up each row's probability by bin."""
    bin_index = F.round(log1p("surprise") / _BIN_WIDTH).cast("int")
    counts_by_bin = dict(scored_df.groupBy(bin_index).count().collect())
    counts = np.array(
        [
            counts_by_bin.get(index, 0)
            for index in range(max(counts_by_bin, default=0) + 1)
        ]
    )
    return lit(_fit_mixture(np.expm1(np.arange(len(counts)) * _BIN_WIDTH), counts))[
        bin_index
    ]


def _fit_mixture(scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate the fault probability at each anomaly score by expectation-maximisation.

    Fits the fault component's mixture weight and the mean and standard deviation of its Gaussian.
    """
    norm_constant = (
        2
        * math.exp(math.lgamma((_TAIL + 1) / 2) - math.lgamma(_TAIL / 2))
        / math.sqrt(_TAIL * math.pi)
    )
    real_pdf = norm_constant * (1 + scores**2 / _TAIL) ** (-(_TAIL + 1) / 2)
    posteriors = (real_pdf < _RARE).astype(float)
    augmented_scores = np.append(scores, _PRIOR_FAULTS)
    for _ in range(_MAX_EM_STEPS):
        fault_counts = np.append(counts * posteriors, np.ones(len(_PRIOR_FAULTS)))
        fault_rate = fault_counts.sum() / (counts.sum() + 2 * len(_PRIOR_FAULTS))
        mean = np.average(augmented_scores, weights=fault_counts)
        stddev = max(
            math.sqrt(np.average((augmented_scores - mean) ** 2, weights=fault_counts)),
            _MIN_FAULT_SPREAD,
        )
        # Hold the fault density constant above its mean, or the heavy tail of real readings would dominate again.
        clipped_z = np.minimum(scores - mean, 0) / stddev
        fault_pdf = np.exp(-(clipped_z**2) / 2) / (stddev * math.sqrt(2 * math.pi))
        previous = posteriors
        posteriors = (
            fault_rate
            * fault_pdf
            / (fault_rate * fault_pdf + (1 - fault_rate) * real_pdf)
        )
        if np.abs(posteriors - previous).max() < _EM_TOLERANCE:
            return posteriors
    warnings.warn(
        "The share and size of faults haven't settled; read the probabilities as rough.",
        stacklevel=2,
    )
    return posteriors
