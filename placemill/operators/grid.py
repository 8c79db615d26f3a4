"""A cubic grid index over Earth-centred coordinates that turns spatial joins into equi-joins.

A region is indexed by the cells at the corners of its bounding ``box``, in a grid whose cells are
larger than that box. Regions of very different sizes use different grids. A point is indexed by
one cell of each grid in use, so a region and a point match at most once.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    log,
    when,
)

from placemill.functions.boxes import longest_side
from placemill.functions.vectors import AXES
from placemill.operators import joins
from placemill.sources.scratch import materialize

# Above this many indexed points, it is worth pruning those in empty cells before the shuffle.
MANY_FILED_POINTS = 5_000_000

# Regions share a grid when their sizes are within this factor of each other.
_SIZE_CLASS_RATIO = 4.0
_MIN_CELL_SIZE_M = 32.0
# Cells are slightly larger than their boxes, so rounding cannot make a box span three cells.
_MARGIN_FACTOR = 1.001


def cell_id_sql(coordinates: Sequence[str], size: str) -> str:
    """Return SQL for the id of the cell of the given size that contains three coordinates.

    Ids are hashes. A collision only adds candidates, which the exact predicate removes.
    """
    indices = ", ".join(f"floor({coordinate} / {size})" for coordinate in coordinates)
    return f"xxhash64({size}, {indices})"


def cell_id(position: str, size: str) -> Column:
    """Return the id of the cell of the given size that contains a position."""
    return expr(cell_id_sql([f"{position}.{axis}" for axis in AXES], size))


def with_cell_size(
    regions: DataFrame, side_m: float | None = None
) -> tuple[DataFrame, list[float]]:
    """Assign each region to a grid. Return the regions with ``cell_size``, and the sizes in use.

    Pass ``side_m`` if all boxes are known to have that size. Otherwise they are measured, which
    gives at most a dozen sizes from building scale to global scale.
    """
    if side_m is not None:
        size = max(side_m, _MIN_CELL_SIZE_M) * _MARGIN_FACTOR
        return regions.withColumn("cell_size", lit(size)), [size]
    required_size = (
        greatest(longest_side("box"), lit(_MIN_CELL_SIZE_M)) * _MARGIN_FACTOR
    )
    size_class = ceil(log(_SIZE_CLASS_RATIO, required_size / _MIN_CELL_SIZE_M))
    size_classes = (
        regions.groupBy(size_class).agg(F.max(required_size).alias("size")).collect()
    )
    sizes = sorted(row["size"] for row in size_classes) or [_MIN_CELL_SIZE_M]
    cell_size = coalesce(*(when(required_size <= size, size) for size in sizes))
    return regions.withColumn("cell_size", cell_size), sizes


def index_regions(regions: DataFrame) -> DataFrame:
    """Return one row per region and ``cell`` of its ``cell_size`` that intersects its ``box``."""
    corners = product(*((f"box.low.{axis}", f"box.high.{axis}") for axis in AXES))
    cells = ", ".join(cell_id_sql(corner, "cell_size") for corner in corners)
    return regions.withColumn("cell", expr(f"explode(array_distinct(array({cells})))"))


def index_points(points: DataFrame, sizes: Sequence[float]) -> DataFrame:
    """Return one row per point and ``cell_size``, with the ``cell`` containing its ``position``."""
    per_grid = points.withColumn("cell_size", explode(lit(list(sizes))))
    return per_grid.withColumn("cell", cell_id("position", "cell_size"))


def join_on_cells(
    regions: DataFrame,
    points: DataFrame,
    sizes: Sequence[float],
    keys: Sequence[str] = (),
) -> joins.BalancedJoin:
    """Build the join of indexed regions to points on ``cell`` and the join ``keys``."""

    def build_join(points_df: DataFrame) -> joins.BalancedJoin:
        sides = (side.drop("cell_size") for side in (regions, points_df))
        return joins.BalancedJoin(*sides, [*keys, "cell"])

    indexed_points = index_points(points, sizes)
    unpruned_join = build_join(indexed_points)
    if unpruned_join.estimated_rights <= MANY_FILED_POINTS:
        return unpruned_join
    return build_join(prune_unmatched_points(indexed_points, regions))


def prune_unmatched_points(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Drop the indexed points of sparse grids whose cell intersects no indexed region.

    Otherwise one oversized region with its own grid would cost a shuffle of all points. A grid is
    sparse if its cells fit into its share of one broadcast, so pruning shuffles no points.
    """
    cell_counts = regions.groupBy("cell_size").count().collect()
    sparse_sizes = [
        size
        for size, num_cells in cell_counts
        if num_cells * len(cell_counts) <= joins.MAX_BROADCAST_ROWS
    ]
    is_sparse = col("cell_size").isin(sparse_sizes)
    occupied_cells = (
        regions.filter(is_sparse).selectExpr("cell", "true as _touched").distinct()
    )
    flagged_points = points.join(broadcast(materialize(occupied_cells)), "cell", "left")
    return flagged_points.filter(~is_sparse | col("_touched")).select(*points.columns)
