"""Exact nearest-neighbour join on planar coordinates, with no distance limit.

Both sides are indexed on a grid that is refined level by level. Each point cell keeps only the target
cells that could still contain a nearest neighbour of one of its points. Once no cell has more than
`_LEAF_TARGETS` targets, each point is compared with the targets in its remaining candidate cells.
Dense areas need more levels, but never a cross join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    call_function,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    transform,
)

from hazeline.operators.skew import salted_join
from hazeline.session import checkpoint, shuffle_partitions

# Each level splits a cell 4 by 4. A one-metre cell has a single position, so refinement always terminates.
_STEP_BITS = 2
_LEAF_TARGETS = 8


def squared_length(dx: Column, dy: Column) -> Column:
    """Return the squared length of an offset in whole metres. The double result is exact at Earth scale."""
    dx, dy = dx.cast("double"), dy.cast("double")
    return dx * dx + dy * dy


@dataclass(frozen=True)
class _Grid:
    """Square cells 2^bits metres wide, indexed from the south-west; at `top_bits` one cell covers the extent."""

    west: int
    south: int
    top_bits: int

    @classmethod
    def around(cls, positions: DataFrame) -> "_Grid":
        bounds = positions.agg(
            F.min("x_m"), F.max("x_m"), F.min("y_m"), F.max("y_m")
        ).first()
        west, east, south, north = (bound or 0 for bound in bounds)
        return cls(west, south, max(east - west, north - south).bit_length())

    def cell(self, bits: int | Column) -> Column:
        return struct(
            call_function("shiftright", col("x_m") - self.west, lit(bits)).alias(
                "column"
            ),
            call_function("shiftright", col("y_m") - self.south, lit(bits)).alias(
                "row"
            ),
        )


def nearest_join(
    points: DataFrame, targets: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each point's nearest `target_id` and the `squared_distance` to it, breaking ties by lowest id.

    Both sides need non-null integer `x_m` and `y_m`. Only targets that match the point on `keys` are
    considered, and unmatched points are dropped. The rows of `points` must be unique;
    they are scanned once per grid level.
    """
    unique_targets = checkpoint(
        targets.groupBy(*keys, "x_m", "y_m").agg(F.min("target_id").alias("target_id"))
    )
    grid = _Grid.around(
        points.select("x_m", "y_m").union(unique_targets.select("x_m", "y_m"))
    )
    levels = _choose_grid_levels(unique_targets, keys, grid)
    root_cell = grid.cell(grid.top_bits)
    pairs = unique_targets.select(
        *keys, root_cell.alias("point_cell"), root_cell.alias("target_cell")
    ).distinct()
    for coarse, fine in pairwise(levels):
        cells = grid.cell(coarse), grid.cell(fine)
        point_boxes = _compute_bounding_boxes(points, "point", keys, *cells)
        target_boxes = _compute_bounding_boxes(unique_targets, "target", keys, *cells)
        pairs = checkpoint(
            _refine_candidate_pairs(pairs, point_boxes, target_boxes, keys)
        )

    leaf_cell = grid.cell(levels[-1])
    indexed_targets = unique_targets.select(
        *keys,
        leaf_cell.alias("target_cell"),
        struct("target_id", "x_m", "y_m").alias("target"),
    )
    candidates = pairs.join(indexed_targets, [*keys, "target_cell"]).groupBy(
        *keys, "point_cell"
    )
    candidates = candidates.agg(collect_list("target").alias("_options"))
    # Points are small on disk but expensive to compare, so scan partitions would give each task too many.
    repartitioned = points.repartition(
        shuffle_partitions(points.sparkSession), *points.columns
    )
    indexed_points = repartitioned.distinct().withColumn("point_cell", leaf_cell)
    # Use a left join: an inner join would let Spark broadcast the points and undo the repartitioning.
    joined = salted_join(
        indexed_points,
        candidates,
        [*keys, "point_cell"],
        "left",
        row_key=points.columns,
    )
    # The generator evaluates the nearest candidate once, however many columns and filters reference it.
    return joined.select(
        *points.columns,
        inline(array_compact(array(_nearest_candidate(col("_options"))))),
    )


def _nearest_candidate(candidates: Column) -> Column:
    """Select the nearest target from a point's candidate array. Exploding it would require sorting all pairs."""

    def to_distance_struct(target: Column) -> Column:
        squared_distance = squared_length(
            col("x_m") - target["x_m"], col("y_m") - target["y_m"]
        )
        return struct(
            squared_distance.alias("squared_distance"),
            target["target_id"].alias("target_id"),
        )

    return array_min(transform(candidates, to_distance_struct))


def _choose_grid_levels(
    targets: DataFrame, keys: Sequence[str], grid: _Grid
) -> list[int]:
    """Return cell sizes in bits, from the root to the first level where no cell exceeds `_LEAF_TARGETS`."""
    levels = [*range(grid.top_bits, 0, -_STEP_BITS), 0]
    cell_counts = (
        targets.withColumn("bits", explode(lit(levels)))
        .groupBy(*keys, "bits", grid.cell(col("bits")))
        .count()
    )
    finest_overfull = (
        cell_counts.filter(col("count") > _LEAF_TARGETS).agg(F.min("bits")).first()[0]
    )
    return (
        levels[:1]
        if finest_overfull is None
        else levels[: levels.index(finest_overfull) + 2]
    )


def _compute_bounding_boxes(
    positions: DataFrame,
    prefix: str,
    keys: Sequence[str],
    parent: Column,
    child: Column,
) -> DataFrame:
    """Return the bounding box of each non-empty `child` cell, along with its `parent` cell."""
    bounds = (
        agg_func(axis).alias(f"{prefix}_{name}_{axis}")
        for axis in ("x_m", "y_m")
        for name, agg_func in (("min", F.min), ("max", F.max))
    )
    return positions.groupBy(
        *keys, parent.alias(f"{prefix}_cell"), child.alias(f"{prefix}_child")
    ).agg(*bounds)


def _refine_candidate_pairs(
    pairs: DataFrame,
    point_boxes: DataFrame,
    target_boxes: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Descend one grid level, pruning target cells whose minimum distance exceeds another's maximum."""
    # An isolated target's cell appears in many pairs. Both sides come from a shuffle, so AQE handles the skew.
    child_pairs = pairs.join(target_boxes, [*keys, "target_cell"]).join(
        point_boxes, [*keys, "point_cell"]
    )
    gaps = [
        (
            col(f"point_min_{axis}") - col(f"target_max_{axis}"),
            col(f"target_min_{axis}") - col(f"point_max_{axis}"),
        )
        for axis in ("x_m", "y_m")
    ]
    min_squared_distance = squared_length(*(greatest(*gap, lit(0)) for gap in gaps))
    max_squared_distance = squared_length(*(least(*gap) for gap in gaps))
    upper_bound = F.min(max_squared_distance).over(
        Window.partitionBy(*keys, "point_child")
    )
    return (
        child_pairs.withColumn("possible", min_squared_distance <= upper_bound)
        .filter("possible")
        .select(
            *keys,
            col("point_child").alias("point_cell"),
            col("target_child").alias("target_cell"),
        )
    )
