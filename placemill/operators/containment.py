"""Point-in-polygon and polygon-overlap spatial joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, struct

from placemill.functions import boxes
from placemill.functions.binding import with_computed_columns
from placemill.functions.polygons import (
    bounding_box,
    contains,
    prepare_outline,
    polygons_overlap,
    prepare_shape,
)
from placemill.functions.text import fingerprint
from placemill.functions.vectors import AXES
from placemill.functions.wkt import parse_parts, build_polygon
from placemill.operators import grid
from placemill.operators.joins import BalancedJoin, balanced_join
from placemill.session import get_shuffle_partitions
from placemill.sources.scratch import materialize

# Above this many candidate pairs per row, it is cheaper to deduplicate before testing containment.
MANY_TESTS_PER_ROW = 20

# Approximate cost of one point-in-polygon test, relative to a distance test.
_CONTAINMENT_COST = 50


def with_polygon(df: DataFrame, wkt_col: str = "polygon_wkt") -> DataFrame:
    """Add a ``polygon`` column parsed from ``wkt_col``, null if the WKT is missing or invalid."""
    return with_computed_columns(df, polygon=build_polygon(parse_parts(wkt_col)))


def filter_valid_polygons(df: DataFrame, wkt_col: str = "polygon_wkt") -> DataFrame:
    """Return the rows with valid WKT in ``wkt_col``, adding the parsed ``polygon``."""
    return with_polygon(df, wkt_col).filter(col("polygon").isNotNull())


def prepare_areas(polygons: DataFrame) -> DataFrame:
    """Replace ``polygon`` with the ``shape`` and ``box`` that ``point_in_polygon_join`` needs."""
    prepared_cols = {"shape": prepare_shape("polygon"), "box": bounding_box("polygon")}
    return materialize(polygons.withColumns(prepared_cols).drop("polygon"))


def point_in_polygon_join(areas: DataFrame, points: DataFrame) -> DataFrame:
    """Join each prepared area to every point whose ``position`` is inside it.

    When there are many candidate pairs, both sides are deduplicated first, so each distinct shape
    is tested against each distinct position only once.
    """
    candidates = _candidates(areas, points)
    estimated_rows = candidates.estimated_lefts + candidates.estimated_rights
    if candidates.estimated_pairs <= estimated_rows * MANY_TESTS_PER_ROW:
        return _filter_contained(candidates)
    areas = areas.withColumn("_drawing", fingerprint(col("shape")))
    distinct_shapes = areas.select("_drawing", "shape", "box").dropDuplicates(
        ["_drawing"]
    )
    distinct_positions = points.select("position").distinct()
    matches = materialize(
        _filter_contained(
            _candidates(materialize(distinct_shapes), materialize(distinct_positions))
        )
    )
    matched_areas = materialize(
        balanced_join(matches, areas.drop("shape", "box"), ["_drawing"])
    )
    return balanced_join(matched_areas.drop("_drawing"), points, ["position"])


def filter_points_in_polygon(polygon: DataFrame, points: DataFrame) -> DataFrame:
    """Return the points inside a single-row ``polygon``, pushing its bounding box down to the scan."""
    area = prepare_areas(polygon)
    low, high = area.select("box.*").first()
    for axis in AXES:
        points = points.filter(col(f"position.{axis}").between(low[axis], high[axis]))
    return point_in_polygon_join(area, points)


def _candidates(areas: DataFrame, points: DataFrame) -> BalancedJoin:
    areas, cell_sizes = grid.with_cell_size(areas)
    return grid.join_on_cells(grid.index_regions(areas), points, cell_sizes)


def _filter_contained(candidates: BalancedJoin) -> DataFrame:
    is_inside = boxes.box_contains("box", "position") & contains("shape", "position")
    return (
        candidates.rows(_CONTAINMENT_COST)
        .filter(is_inside)
        .drop("cell", "box", "shape")
    )


def find_overlapping_pairs(
    polygons: DataFrame, id_column: str, with_itself: str = "true"
) -> DataFrame:
    """Return the ids (``one``, ``other``) of each pair of overlapping polygons, in arbitrary order.

    A polygon with non-zero area is paired with itself if it meets the condition ``with_itself``.
    """
    prepared = materialize(
        polygons.select(
            col(id_column).alias("id"),
            expr(with_itself).alias("with_itself"),
            bounding_box("polygon").alias("box"),
            "polygon",
        )
    )
    pairs = _intersecting_box_pairs(prepared.drop("polygon"))
    for side in ("one", "other"):
        pairs = pairs.join(
            prepared.selectExpr(f"id as {side}", f"polygon as {side}_polygon"), side
        )
    # Overlap tests are expensive, so repartition by pair first to avoid skew from any one polygon.
    # Outlines are also built after the shuffle, as they are over five times the size of polygons.
    tested_pairs = with_computed_columns(
        pairs.repartition(
            get_shuffle_partitions(polygons.sparkSession), "one", "other"
        ),
        one_outline=prepare_outline("one_polygon"),
        other_outline=prepare_outline("other_polygon"),
        overlaps=polygons_overlap("one_outline", "other_outline"),
    )
    return tested_pairs.filter(col("overlaps")).select("one", "other")


def _intersecting_box_pairs(regions: DataFrame) -> DataFrame:
    """Return each pair of intersecting bounding boxes exactly once.

    To avoid duplicates, a pair is emitted only in the cell of the larger box's grid that contains
    the low corner of their intersection.
    """
    regions, cell_sizes = grid.with_cell_size(regions)
    regions = regions.withColumn("standing", struct("cell_size", "id"))
    probe_sizes = F.filter(
        lit(cell_sizes), lambda size: size >= col("standing.cell_size")
    )
    probe_side = grid.index_regions(
        regions.withColumn("cell_size", explode(probe_sizes))
    ).selectExpr("cell", "id as one", "box as one_box", "standing as one_standing")
    low_corner = [f"greatest(one_box.low.{axis}, box.low.{axis})" for axis in AXES]
    return (
        balanced_join(probe_side, grid.index_regions(regions), ["cell"])
        .filter(boxes.intersect("one_box", "box") & expr("one != id or with_itself"))
        .filter(
            f"one_standing <= standing and {grid.cell_id_sql(low_corner, 'cell_size')} = cell"
        )
        .select("one", col("id").alias("other"))
    )
