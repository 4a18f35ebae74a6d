"""Cluster stations that exceed the NO2 limit into candidate low-emission zones.

Stations are bucketed into grid cells small enough that all stations in a cell are neighbours. Two cells
share an edge if a station in one is within the distance threshold of its nearest station in the other.
Zones are the connected components of this cell graph, which avoids enumerating all station pairs or
all neighbour pairs.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    struct,
)

from hazeline.functions.rounding import rounded_mean
from hazeline.impact.sites import filter_located_sites, deduplicate_station_sites
from hazeline.operators.components import connected_components
from hazeline.operators.nearest import nearest_join
from hazeline.operators.skew import salted_join
from hazeline.rules import NO2_LIMIT
from hazeline.session import checkpoint


def low_emission_zones(
    analytics: DataFrame,
    sites: DataFrame,
    no2_limit: float = NO2_LIMIT,
    max_distance_m: int = 5000,
) -> DataFrame:
    """Assign a zone to each station whose mean NO2 exceeds the limit.

    A zone contains all such stations that are transitively connected by hops of at most `max_distance_m`
    metres. The zone id is the lowest site id in the zone.
    """
    station_means = analytics.groupBy("station_code").agg(
        rounded_mean("no2_clean").alias("avg_no2")
    )
    polluted = station_means.filter(col("avg_no2") > no2_limit).join(
        deduplicate_station_sites(filter_located_sites(sites)), "station_code"
    )
    cell_size = math.isqrt(max_distance_m**2 // 2) + 1
    cell_key = _cell(
        *(col(axis) - pmod(axis, lit(cell_size)) for axis in ("x_m", "y_m"))
    )
    stations = checkpoint(
        polluted.select(
            "station_code", "avg_no2", "site_id", "x_m", "y_m", cell_key.alias("node")
        )
    )

    components = connected_components(
        _build_cell_edges(stations, cell_size, max_distance_m)
    )
    labelled = salted_join(stations, components, ["node"], "left", ["site_id"])
    members = checkpoint(labelled.withColumn("zone", coalesce("component", "node")))
    zones = members.groupBy("zone").agg(
        F.min("site_id").alias("zone_id"), count("*").alias("zone_stations")
    )
    joined = salted_join(members, zones, ["zone"], row_key=["site_id"])
    return joined.select("station_code", "avg_no2", "zone_id", "zone_stations")


def _cell(west: Column, south: Column) -> Column:
    return struct(west.alias("west"), south.alias("south"))


def _build_cell_edges(
    stations: DataFrame, cell_size: int, max_distance_m: int
) -> DataFrame:
    offsets = range(
        -math.ceil(max_distance_m / cell_size),
        math.ceil(max_distance_m / cell_size) + 1,
    )
    # Edges are undirected, so each cell only needs to probe the forward half of its neighbourhood.
    forward_cells = (
        _cell(col("node.west") + dx * cell_size, col("node.south") + dy * cell_size)
        for dx, dy in product(offsets, offsets)
        if (dx, dy) > (0, 0)
    )
    probes = stations.select(
        col("node").alias("a"),
        explode(array(*forward_cells)).alias("b"),
        "x_m",
        "y_m",
        "site_id",
    )
    targets = stations.select(
        col("node").alias("b"), col("site_id").alias("target_id"), "x_m", "y_m"
    )
    return (
        nearest_join(probes, targets, ["b"])
        .filter(col("squared_distance") <= max_distance_m**2)
        .select("a", "b")
    )
