"""Distance joins between rows with a ``centre`` and rows with a ``position``.

A ``radius`` is a number of metres or the name of a column of the centres. ``keys`` are additional
equi-join keys; all other column names of the two sides must differ.

All three joins are plain grid joins as long as those are cheap. Where points are dense they
classify a whole cell by the bounding box of its points instead, and subdivide it, one finer grid
at a time, only where the box is inconclusive. The work then scales with the size of the result,
which for ``weighted_distance_join`` and ``knn_join`` is far smaller than the number of pairs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, when

from placemill.functions import boxes
from placemill.functions.binding import with_computed_columns
from placemill.functions.geodesy import (
    HALF_CIRCUMFERENCE_M,
    SHORT_RANGE_M,
    arc_sql,
    chord_sql,
    distance,
)
from placemill.operators import grid
from placemill.operators.joins import (
    BalancedJoin,
    balanced_join,
    lookup_join,
    union_all,
)
from placemill.operators.ranking import top_n_per_group
from placemill.sources.scratch import materialize

# A cell with more points than this is aggregated or split rather than scanned point by point.
CROWDED_POINTS = 128
# ``distance_join`` returns every point in range anyway, so refinement needs denser cells to pay off.
VERY_CROWDED_POINTS = 2048
# Another pass over the data only pays off if it can save about this many distance tests.
WORTHWHILE_PAIRS = 20_000_000

# Sorting a candidate by distance costs about as much as this many distance tests.
_RANKING_COST = 10
# Subdivisions per axis when a cell is split. Few subcells survive pruning in a nearest-neighbour
# search, but a count within a radius keeps all of those along the boundary.
_COUNTING_SPLIT, _NEAREST_SPLIT = 4, 8
_MIN_BOX_SIZE_M = 0.001
_ROUNDING_TOLERANCE_M = 1e-6


def index_disks(
    centres: DataFrame, radius: str | float
) -> tuple[DataFrame, list[float]]:
    """Return one row per centre and candidate ``cell`` for its radius, and the cell sizes in use."""
    disks, sizes = _disks_with_cell_size(centres, radius)
    return disks.drop("cell_size"), sizes


def _disks_with_cell_size(
    centres: DataFrame, radius: str | float
) -> tuple[DataFrame, list[float]]:
    capped_radius = expr(f"least(double({radius}), {HALF_CIRCUMFERENCE_M}D)")
    disks = centres.withColumn("_radius", capped_radius)
    disks = disks.withColumn("box", boxes.box_around("centre", "_radius"))
    side_m = (
        None if isinstance(radius, str) else 2.0 * min(radius, HALF_CIRCUMFERENCE_M)
    )
    disks, sizes = grid.with_cell_size(disks, side_m)
    return grid.index_regions(disks).drop("box"), sizes


def filter_within_radius(candidates: DataFrame, sizes: Sequence[float]) -> DataFrame:
    """Keep the candidate disk-point pairs that are within the radius, and add ``distance_m``."""
    return (
        candidates.filter(f"{chord_sql('centre', 'position')} <= _radius")
        .withColumn(
            "distance_m", distance("centre", "position", up_to_m=max(sizes) / 2)
        )
        .filter("distance_m <= _radius")
        .drop("cell", "cell_size", "_radius")
    )


def distance_join(
    centres: DataFrame, points: DataFrame, radius: str | float, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each centre to the points in its radius, with both sides' columns and ``distance_m``."""
    disks, sizes = _disks_with_cell_size(centres, radius)
    cell_join = grid.join_on_cells(disks, points, sizes, keys)
    max_pairs = max(WORTHWHILE_PAIRS, cell_join.estimated_lefts * VERY_CROWDED_POINTS)
    if cell_join.estimated_pairs > max_pairs:
        refined = _refine_dense_cells(
            disks.drop("cell_size"), sizes, points, keys, _classify_cells_by_radius
        )
        cell_join = _build_cell_join(
            refined.leaves.unionByName(refined.whole), refined.sizes, points, keys
        )
    return filter_within_radius(cell_join.rows(), sizes)


def weighted_distance_join(
    centres: DataFrame,
    points: DataFrame,
    radius: str | float,
    keys: Sequence[str] = (),
    labels: Sequence[str] = (),
    slack_m: float = 0.0,
) -> DataFrame:
    """Return rows whose ``weight`` sums, per centre and ``labels``, to that of the points in range.

    A row represents either one point, with its ``distance_m``, or a pre-aggregated dense cell that
    is fully inside the radius. Points within ``slack_m`` of the boundary may or may not be counted,
    which bounds the work per centre regardless of density. ``points`` is read several times.
    """
    columns = [*centres.columns, *labels, "weight"]
    disks, sizes = _disks_with_cell_size(centres, radius)
    cell_join = grid.join_on_cells(disks, points, sizes, keys)
    if cell_join.estimated_pairs <= WORTHWHILE_PAIRS:
        return filter_within_radius(cell_join.rows(), sizes).select(
            *columns, "distance_m"
        )
    classify_cells = partial(_classify_cells_by_radius, slack_m=slack_m)
    refined = _refine_dense_cells(
        disks.drop("cell_size"), sizes, points, keys, classify_cells
    )
    point_matches = filter_within_radius(
        _build_cell_join(refined.leaves, refined.sizes, points, keys).rows(), sizes
    )
    point_matches = point_matches.select(*columns, "distance_m")
    if not refined.whole_sizes:
        return point_matches
    cell_weights = (
        grid.index_points(points, refined.whole_sizes)
        .groupBy(*keys, "cell", *labels)
        .agg(F.sum("weight").alias("weight"))
    )
    cell_matches = balanced_join(refined.whole, cell_weights, [*keys, "cell"]).select(
        *columns
    )
    return point_matches.unionByName(cell_matches, allowMissingColumns=True)


def knn_join(
    centres: DataFrame,
    points: DataFrame,
    radius: str | float,
    per: Sequence[str],
    tie: str,
    count: int = 1,
    keys: Sequence[str] = (),
    unlike: tuple[str, str] | None = None,
) -> DataFrame:
    """Join each centre to its ``count`` nearest points within its radius.

    Adds ``distance_m`` and the rank ``nearness``. ``per`` identifies a centre, and the points'
    column ``tie`` breaks distance ties. ``unlike`` names a column of the centres and one of the
    points whose values must differ; it is only supported for the single nearest point.
    """
    if unlike and count > 1:
        raise ValueError("'unlike' finds the single nearest point only")
    disks, sizes = index_disks(centres, radius)
    disks = disks.withColumn("_reach", col("_radius"))
    cell_join = _build_cell_join(disks, sizes, points, keys)
    if cell_join.estimated_pairs * _RANKING_COST > WORTHWHILE_PAIRS:
        cell_join = _build_pruned_nearest_join(
            disks, sizes, points, per, tie, count, keys, unlike
        )
    candidates = cell_join.rows(_RANKING_COST).filter(
        f"{chord_sql('centre', 'position')} <= _reach"
    )
    if unlike:
        candidates = candidates.filter(" != ".join(unlike))
    candidates = filter_within_radius(candidates, sizes).drop("_reach")
    return top_n_per_group(candidates, per, ["distance_m", tie], count, rank="nearness")


def _classify_cells_by_radius(reached: DataFrame, slack_m: float = 0.0) -> DataFrame:
    """Drop the cells outside the radius and flag those fully inside, with tolerance ``slack_m``."""
    min_chord = boxes.min_chord_to_box_sql("centre", "_box")
    max_chord = boxes.max_chord_to_box_sql("centre", "_box")
    mostly_inside = "(_near + _far) / 2 <= _radius"
    return (
        with_computed_columns(reached, _near=expr(min_chord), _far=expr(max_chord))
        .withColumn("_near", expr(arc_sql(_chord_bound_sql("_near", -1))))
        .withColumn("_far", expr(arc_sql(_chord_bound_sql("_far", 1))))
        .filter(f"_near <= _radius - {slack_m} or {mostly_inside}")
        .withColumn("_whole", expr(f"_far <= _radius + {slack_m} and {mostly_inside}"))
    )


def _chord_bound_sql(chord: str, sign: int) -> str:
    """Return SQL for a conservative lower (``sign`` -1) or upper (``sign`` 1) bound on a chord.

    Long chords for the same surface distance can differ by a few parts per thousand.
    """
    return f"({chord} + {sign} * if({chord} > {SHORT_RANGE_M}D, {chord} / 100D, {_ROUNDING_TOLERANCE_M}D))"


def _build_pruned_nearest_join(
    disks: DataFrame,
    sizes: Sequence[float],
    points: DataFrame,
    per: Sequence[str],
    tie: str,
    count: int,
    keys: Sequence[str],
    unlike: tuple[str, str] | None,
) -> BalancedJoin:
    """Build the join for ``knn_join``, pruned to the cells and points that can be in the result."""
    # Among points at the same position, only the first few can be any centre's nearest neighbours.
    position_keys = [*keys, "position"]
    cell_aggs, eligible_count = [], col("_points")
    if unlike:
        centre_column, point_column = unlike
        points = top_n_per_group(
            top_n_per_group(points, [*position_keys, point_column], [tie], 1),
            position_keys,
            [tie],
            2,
        )
        cell_aggs = [
            F.min(point_column).alias("_first"),
            F.max(point_column).alias("_last"),
        ]
        eligible_count = expr(
            f"int(_first != {centre_column} or _last != {centre_column})"
        )
    else:
        points = top_n_per_group(points, position_keys, [tie], count)
    points = materialize(points.drop("rank"))

    def prune_cells(reached: DataFrame) -> DataFrame:
        """Shrink the search radius to one certain to hold enough points; drop cells beyond it."""
        distance_window = Window.partitionBy(*per).orderBy("_far")
        upper_bound = expr(_chord_bound_sql("_far", 1))
        search_radius = F.min(when(col("_certain") >= count, upper_bound)).over(
            Window.partitionBy(*per)
        )
        in_range = f"{boxes.min_chord_to_box_sql('centre', '_box')} <= _reach"
        return (
            reached.filter((eligible_count > 0) & expr(in_range))
            .withColumn("_far", expr(boxes.max_chord_to_box_sql("centre", "_box")))
            .withColumn("_certain", F.sum(eligible_count).over(distance_window))
            .withColumn("_reach", least("_reach", search_radius))
            .filter(in_range)
            .withColumn("_whole", lit(False))
        )

    refined = _refine_dense_cells(
        disks,
        sizes,
        points,
        keys,
        prune_cells,
        cell_aggs,
        _RANKING_COST,
        _NEAREST_SPLIT,
    )
    return _build_cell_join(refined.leaves, refined.sizes, points, keys)


def _build_cell_join(
    disks: DataFrame, sizes: Sequence[float], points: DataFrame, keys: Sequence[str]
) -> BalancedJoin:
    return BalancedJoin(
        disks, grid.index_points(points, sizes).drop("cell_size"), [*keys, "cell"]
    )


@dataclass(frozen=True)
class _RefinedCells:
    """Centre-cell pairs to scan point by point (``leaves``) or to include in full (``whole``)."""

    leaves: DataFrame
    sizes: list[float]
    whole: DataFrame
    whole_sizes: list[float]


def _refine_dense_cells(
    disks: DataFrame,
    sizes: Sequence[float],
    points: DataFrame,
    keys: Sequence[str],
    classify_cells: Callable[[DataFrame], DataFrame],
    cell_aggs: Sequence[Column] = (),
    pair_cost: float = 1.0,
    split_factor: int = _COUNTING_SPLIT,
) -> _RefinedCells:
    """Subdivide each centre's dense cells repeatedly for as long as that saves work.

    ``classify_cells`` receives centres joined to each cell's ``_box``, ``_points`` and
    ``cell_aggs``. It drops the cells that cannot affect the result and flags as ``_whole`` those
    that need no further refinement.
    """
    columns = disks.columns
    box = boxes.bounding_box_agg("position").alias("_box")
    is_dense = col("_points") > CROWDED_POINTS
    is_splittable = is_dense & (boxes.longest_side("_box") > _MIN_BOX_SIZE_M)
    finished_levels = []
    all_sizes = set()
    whole_sizes = set()
    parent_ratio = 1
    while True:
        # If no cell is dense, none is classified as whole and the caller saves a join.
        is_whole = col("_whole") if finished_levels else col("_whole") & is_dense
        cell_class = (
            when(is_whole, "whole").when(is_splittable, "split").otherwise("leaf")
        )
        parent = grid.cell_id("position", f"(cell_size * {parent_ratio})").alias(
            "_parent"
        )
        cells = grid.index_points(points, sizes).groupBy(
            *keys, parent, "cell", "cell_size"
        )
        cells = cells.agg(box, F.count("*").alias("_points"), *cell_aggs)
        parent_disks = disks.withColumnRenamed("cell", "_parent")
        candidate_cells = lookup_join(parent_disks, cells, [*keys, "_parent"], "inner")
        classified = materialize(
            classify_cells(candidate_cells).select(
                *columns, "cell_size", "_points", cell_class.alias("_verdict")
            )
        )
        pair_counts = (
            classified.groupBy("_verdict", "cell_size").agg(F.sum("_points")).collect()
        )
        all_sizes.update(sizes)
        whole_sizes.update(
            size for outcome, size, _ in pair_counts if outcome == "whole"
        )
        pairs_to_split = {
            size: pairs for outcome, size, pairs in pair_counts if outcome == "split"
        }
        if sum(pairs_to_split.values()) * pair_cost <= WORTHWHILE_PAIRS:
            break
        finished_levels.append(classified.filter("_verdict != 'split'"))
        disks = classified.filter("_verdict = 'split'").select(*columns)
        sizes = [size / split_factor for size in pairs_to_split]
        parent_ratio = split_factor
    all_cells = union_all([*finished_levels, classified])
    return _RefinedCells(
        leaves=all_cells.filter("_verdict != 'whole'").select(*columns),
        sizes=sorted(all_sizes),
        whole=all_cells.filter("_verdict = 'whole'").select(*columns),
        whole_sizes=sorted(whole_sizes),
    )
