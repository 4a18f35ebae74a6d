"""Cluster stations by their normalised daily NO2 profile.

Traffic sites peak at rush hour, industrial sites peak during shifts, and parks stay nearly flat.
"""

import warnings
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    collect_list,
    count,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    var_pop,
    zip_with,
)

from hazeline.functions.rounding import exact_mean
from hazeline.functions.times import reading_hour
from hazeline.operators.rollup import measured
from hazeline.session import checkpoint

_HOURS = 24
# Distances between profiles below this threshold are rounding error.
_TOLERANCE = 1e-9


def build_daily_profiles(raw_df: DataFrame, pollutant: str = "no2") -> DataFrame:
    """Build each station's `profile`: its 24 hour-of-day means divided by their average.

    Stations without all 24 hours or without a positive average are dropped.
    """
    hour = reading_hour("measurement_date").alias("hour")
    aggregations = (count("*").alias("readings"), exact_mean(pollutant).alias("mean"))
    hourly_df = (
        measured(raw_df, pollutant).groupBy("station_code", hour).agg(*aggregations)
    )
    stations_df = hourly_df.groupBy("station_code").agg(
        F.sum("readings").alias("readings"),
        sort_array(collect_list(struct("hour", "mean")))["mean"].alias("cycle"),
        exact_mean("mean").alias("level"),
    )
    return stations_df.filter((size("cycle") == _HOURS) & (col("level") > 0)).select(
        "station_code",
        "readings",
        transform("cycle", lambda mean: mean / col("level")).alias("profile"),
    )


def cluster_station_profiles(
    raw_df: DataFrame,
    num_clusters: int = 4,
    seed: int = 0,
    max_unexplained_ratio: float = 0.5,
    starts: int = 10,
) -> DataFrame:
    """Return each station's k-means `cluster` and the `distance` from its profile to the centroid.

    K-means can converge to a poor local optimum, so it is restarted, keeping the best result, until at most
    `max_unexplained_ratio` of the variance is unexplained. Warns if none of the `starts` attempts meets
    that threshold, e.g. when the profiles have no cluster structure.
    """
    profiles_df = checkpoint(build_daily_profiles(raw_df)).withColumn(
        "features", array_to_vector("profile")
    )
    exploded_df = profiles_df.select(posexplode("profile").alias("hour", "value"))
    hourly_squares_df = exploded_df.groupBy("hour").agg(
        (var_pop("value") * count("*")).alias("squares")
    )
    total_sum_squares = hourly_squares_df.agg(F.sum("squares")).first()[0]
    if total_sum_squares is None:
        return profiles_df.select(
            "station_code",
            "readings",
            lit(0).alias("cluster"),
            lit(0.0).alias("distance"),
        )

    results = []
    for attempt in range(starts):
        model = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            initSteps=3,
            maxIter=200,
            tol=_TOLERANCE,
        ).fit(profiles_df)
        results.append(
            _refine_until_converged(
                profiles_df, np.array(model.clusterCenters()), num_clusters
            )
        )
        if (
            results[-1].squares
            <= max_unexplained_ratio * total_sum_squares + _TOLERANCE
        ):
            break
    best = min(results, key=lambda result: result.squares)
    if best.squares > max_unexplained_ratio * total_sum_squares + _TOLERANCE:
        warnings.warn(
            f"The best grouping leaves {best.squares / total_sum_squares:.0%} unexplained.",
            stacklevel=2,
        )
    return _assign_clusters(profiles_df, best.centres).select(
        "station_code", "readings", "cluster", "distance"
    )


@dataclass(frozen=True)
class _ClusteringResult:
    centres: np.ndarray
    squares: float


def _assign_clusters(profiles_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the index of the nearest centroid as `cluster` and the Euclidean `distance` to it."""

    def build_candidate(centroid: Column, cluster_id: Column) -> Column:
        diffs = zip_with("profile", centroid, lambda value, mean: value - mean)
        distance = sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
        return struct(distance.alias("distance"), cluster_id.alias("cluster"))

    nearest = array_min(transform(array(*map(lit, centroids)), build_candidate))
    return profiles_df.select("*", inline(array(nearest)))


def _refine_until_converged(
    profiles_df: DataFrame, centroids: np.ndarray, num_clusters: int
) -> _ClusteringResult:
    """Run Lloyd's algorithm from MLlib's centroids, reseeding empty clusters with the farthest profile.

    Every iteration lowers the within-cluster sum of squares, so the loop terminates.
    """
    while True:
        cluster_stats = (
            _assign_clusters(profiles_df, centroids)
            .groupBy("cluster")
            .agg(
                array(*(avg(col("profile")[hour]) for hour in range(_HOURS))).alias(
                    "mean"
                ),
                F.sum(col("distance") ** 2).alias("squares"),
                F.max(struct("distance", "profile")).alias("worst"),
            )
        )
        cluster_stats = sorted(cluster_stats.collect())
        means = np.array([row["mean"] for row in cluster_stats])
        farthest = max(row.worst for row in cluster_stats)
        if len(cluster_stats) < num_clusters and farthest.distance > _TOLERANCE:
            centroids = np.vstack(
                [centroids[[row.cluster for row in cluster_stats]], farthest.profile]
            )
        elif (
            means.shape == centroids.shape
            and np.abs(means - centroids).max() <= _TOLERANCE
        ):
            return _ClusteringResult(means, sum(row.squares for row in cluster_stats))
        else:
            centroids = means
