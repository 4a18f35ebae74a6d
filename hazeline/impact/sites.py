"""Geospatial analysis of the station network: site types, population exposure and coverage gaps."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    lower,
    min_by,
    sqrt,
    struct,
    trim,
    when,
)

from hazeline.functions.air_quality import reaches_level
from hazeline.functions.rounding import exact_sum, rounded_mean, rounded_mean_of_sum
from hazeline.functions.times import reading_date
from hazeline.operators.nearest import nearest_join, squared_length
from hazeline.rules import PM10_LIMIT, SENSITIVE_LEVEL
from hazeline.schemas import DOUBLE, INT, LONG, schema
from hazeline.session import checkpoint, literal_rows

UNKNOWN_SITE_TYPE = "unknown"
_COMPARED_POLLUTANTS = ("so2", "no2", "pm10", "pm25")
_SELECTED_SITES_SCHEMA = schema(
    pick_no=INT, site_id=LONG, x_m=LONG, y_m=LONG, population=LONG, distance_m=DOUBLE
)


def filter_located_sites(sites: DataFrame) -> DataFrame:
    """Return the sites with non-null coordinates."""
    return sites.filter(col("x_m").isNotNull() & col("y_m").isNotNull())


def deduplicate_station_sites(sites: DataFrame) -> DataFrame:
    """Deduplicate sites by station code, keeping the one with the lowest `site_id`."""
    agg_exprs = (
        min_by(name, "site_id").alias(name)
        for name in sites.columns
        if name != "station_code"
    )
    return (
        sites.filter(col("station_code").isNotNull())
        .groupBy("station_code")
        .agg(*agg_exprs)
    )


def _with_nearest_monitor(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the nearest monitor's `target_id` (a struct of `site_id` and `station_code`) and squared distance."""
    monitors = filter_located_sites(sites).filter(col("station_code").isNotNull())
    targets = monitors.select(
        struct("site_id", "station_code").alias("target_id"), "x_m", "y_m"
    )
    return nearest_join(
        filter_located_sites(points).select("site_id", "x_m", "y_m", "population"),
        targets,
    )


def site_type_comparison(analytics: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute pollutant means by station site type, weighting all readings equally."""
    station_totals = analytics.groupBy("station_code").agg(
        count("*").alias("readings"),
        *(
            exact_sum(f"{name}_clean").alias(f"{name}_sum")
            for name in _COMPARED_POLLUTANTS
        ),
        *(
            count(f"{name}_clean").alias(f"{name}_count")
            for name in _COMPARED_POLLUTANTS
        ),
    )
    normalized_type = lower(trim("site_type"))
    site_type = (
        when(normalized_type != "", normalized_type)
        .otherwise(UNKNOWN_SITE_TYPE)
        .alias("site_type")
    )
    mean_exprs = (
        rounded_mean_of_sum(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
            f"avg_{name}"
        )
        for name in _COMPARED_POLLUTANTS
    )
    return (
        station_totals.join(deduplicate_station_sites(sites), "station_code", "left")
        .groupBy(site_type)
        .agg(
            count("station_code").alias("stations"),
            F.sum("readings").alias("readings"),
            *mean_exprs,
        )
    )


def population_exposure(
    raw: DataFrame, sites: DataFrame, min_level: int = SENSITIVE_LEVEL
) -> DataFrame:
    """For each date, count residents whose nearest station measured PM2.5, and those where it reached `min_level`."""
    station_population = (
        _with_nearest_monitor(sites, sites)
        .groupBy(col("target_id.station_code").alias("station_code"))
        .agg(F.sum("population").alias("residents"))
    )
    daily_exposure = (
        raw.filter(col("measurement_date").isNotNull() & (col("pm25") >= 0))
        .groupBy(
            reading_date("measurement_date").alias("measurement_date"), "station_code"
        )
        .agg(bool_or(reaches_level(col("pm25"), min_level)).alias("exposed"))
    )
    residents = coalesce("residents", lit(0))
    return (
        daily_exposure.join(station_population, "station_code", "left")
        .groupBy("measurement_date")
        .agg(
            F.sum(residents).alias("covered_population"),
            F.sum(when(col("exposed"), residents).otherwise(0)).alias(
                "exposed_population"
            ),
        )
    )


def tree_planting_sites(
    analytics: DataFrame, sites: DataFrame, pm10_limit: float = PM10_LIMIT
) -> DataFrame:
    """Return the populated sites whose nearest reporting station has a mean PM10 above `pm10_limit`."""
    station_means = checkpoint(
        analytics.groupBy("station_code").agg(
            rounded_mean("pm10_clean").alias("avg_pm10")
        )
    )
    target_id = struct("site_id", "station_code", "avg_pm10").alias("target_id")
    monitors = (
        filter_located_sites(sites)
        .join(station_means, "station_code")
        .select(target_id, "x_m", "y_m")
    )
    populated = (
        filter_located_sites(sites)
        .filter(col("population") > 0)
        .select("site_id", "x_m", "y_m", "population")
    )
    distance = sqrt("squared_distance").alias("distance_m")
    return (
        nearest_join(populated, monitors)
        .select(
            "site_id",
            "population",
            "target_id.station_code",
            distance,
            "target_id.avg_pm10",
        )
        .filter(col("avg_pm10") > pm10_limit)
    )


def new_station_placement(sites: DataFrame, num_stations: int = 20) -> DataFrame:
    """Greedily select `num_stations` populated sites, each the farthest from all existing and selected stations.

    Each selection depends on the previous one, so every iteration scans the candidates and collects one row.
    """
    unmonitored_sites = sites.filter(
        col("station_code").isNull() & (col("population") > 0)
    )
    candidates = checkpoint(
        _with_nearest_monitor(unmonitored_sites, sites).drop("target_id")
    )
    selected_sites = []
    squared_distance = col("squared_distance")
    for rank in range(1, num_stations + 1):
        site = (
            candidates.withColumn("farness", squared_distance)
            .orderBy(desc("farness"), "site_id")
            .first()
        )
        if site is None:
            break
        selected_sites.append(
            (
                rank,
                site.site_id,
                site.x_m,
                site.y_m,
                site.population,
                math.sqrt(site.farness),
            )
        )
        candidates = candidates.filter(col("site_id") != site.site_id)
        squared_distance = least(
            squared_distance,
            squared_length(col("x_m") - site.x_m, col("y_m") - site.y_m),
        )
    return literal_rows(sites.sparkSession, selected_sites, _SELECTED_SITES_SCHEMA)
