"""Postal area outlines derived from place coordinates.

Points are mapped to a quadtree grid on the faces of a cube using a gnomonic projection, so grid
lines are great circles. Each base cell (about 250 m) is assigned to the area with the most places
in it, so outlines never overlap. An area is also assigned any ancestor cell in which it is the only
area and occupies at least three quadrants, which fills the gaps between its places at any point
density. An area with no base cell is assigned the leaf cells (about 2 m) in which it has the most
places.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    greatest,
    lit,
    sort_array,
    struct,
)

from placemill.functions.binding import let_sql, with_computed_columns
from placemill.functions.geodesy import (
    POLAR_RADIUS_M,
    chord_sql,
    coordinates_sql,
    located,
)
from placemill.functions.vectors import AXES, vector_sql
from placemill.functions.wkt import transform_rings_sql, format_polygon
from placemill.operators.joins import lookup_join, union_all
from placemill.operators.ranking import top_n_per_group
from placemill.plans.maps.layers import POSTAL_AREA_KEY, postal_area_columns
from placemill.plans.maps.tracing import trace_regions
from placemill.session import get_shuffle_partitions
from placemill.sources.scratch import materialize

# A point is an outlier (e.g. from swapped coordinates) if its distance from the area's centre
# exceeds both OUTLIER_DISTANCE_M and OUTLIER_FACTOR times the area's median distance.
OUTLIER_DISTANCE_M = 500_000
OUTLIER_FACTOR = 10

# Leaf cells per side of a cube face. An odd number keeps the equator and poles off the grid lines.
_GRID_RESOLUTION = 5_999_999
# A level-n cell spans 2**n leaf cells per side.
_CELL_LEVEL, _TOP_LEVEL = 7, 20
# Chord length of a 60-degree arc. Capping distances at this keeps an outline within a hemisphere,
# even with its largest cells.
_HEMISPHERE_M = 2 * POLAR_RADIUS_M * math.sin(math.radians(30))
_CELL_KEY = ["face", "level", "x", "y"]


def build_postal_outlines(stage: DataFrame) -> DataFrame:
    """Return ``poi_count`` and ``outline_wkt`` for each postal area with a complete key.

    The outline is a MULTIPOLYGON, or null if all the area's places coincide with those of larger
    areas.
    """
    points = materialize(
        located(stage)
        .select(*postal_area_columns(), "row_id", "position")
        .filter(
            "country_code != '' and region != '' and city != '' and postal_code > 0"
        )
    )
    areas = materialize(_compute_area_centres(points))
    leaf_counts = materialize(_count_points_per_cell(_remove_outliers(points, areas)))
    base_cells = materialize(
        _assign_cells_to_areas(
            leaf_counts.select(
                "area", "poi_count", "count", *_ancestor_cell(_CELL_LEVEL)
            )
        )
    )
    assigned_areas = base_cells.select("area").distinct()
    enclaves = materialize(
        _assign_cells_to_areas(leaf_counts).join(assigned_areas, "area", "left_anti")
    )
    enclosing_cells = enclaves.select(
        struct(*_CELL_KEY).alias("spot"), *_ancestor_cell(_CELL_LEVEL)
    )
    signed_cells = [
        _expand_cells(base_cells).withColumn("sign", lit(1)),
        enclaves.withColumn("sign", lit(1)),
        enclosing_cells.join(base_cells, _CELL_KEY).selectExpr(
            "area", "spot.*", "-1 as sign"
        ),
    ]
    outlines = areas.join(_build_outline_wkt(union_all(signed_cells)), "area", "left")
    return outlines.select(*POSTAL_AREA_KEY, "poi_count", "outline_wkt")


def _compute_area_centres(points: DataFrame) -> DataFrame:
    """Pick the place nearest each area's median as ``centre``; its row id is the ``area`` id."""
    median = expr(
        vector_sql(lambda axis: f"percentile_approx(position.{axis}, 0.5, 1000)")
    )
    medians = points.groupBy(*POSTAL_AREA_KEY).agg(
        count("*").alias("poi_count"), median.alias("median")
    )
    order = [expr(chord_sql("position", "median")), "row_id"]
    centres = top_n_per_group(
        lookup_join(points, medians, POSTAL_AREA_KEY), POSTAL_AREA_KEY, order, 1
    )
    return centres.selectExpr(
        *POSTAL_AREA_KEY, "poi_count", "row_id as area", "position as centre"
    )


def _remove_outliers(points: DataFrame, areas: DataFrame) -> DataFrame:
    distance = expr(chord_sql("position", "centre")).alias("away")
    distances = points.join(areas, POSTAL_AREA_KEY).select(
        "area", "poi_count", "position", distance
    )
    median_distances = distances.groupBy("area").agg(
        expr("percentile_approx(away, 0.5, 1000) as usual")
    )
    max_distance = f"least(greatest({OUTLIER_DISTANCE_M}, {OUTLIER_FACTOR} * usual), {_HEMISPHERE_M}D)"
    return lookup_join(distances, median_distances, "area").filter(
        f"away <= {max_distance}"
    )


def _count_points_per_cell(points: DataFrame) -> DataFrame:
    """Count each area's points per leaf (level 0) cell.

    Faces 1 to 3 correspond to the three positive axes, and -1 to -3 to the negative axes.
    """
    points_with_axis = with_computed_columns(
        points,
        vector=array(*(f"position.{axis}" for axis in AXES)),
        axis=greatest(*(expr(f"struct(abs(vector[{n}]), {n} as n)") for n in range(3)))[
            "n"
        ],
    )
    face_coords = (
        "vector[(axis + 1) % 3] / vector[axis]",
        "vector[(axis + 2) % 3] / abs(vector[axis])",
    )
    x, y = (
        f"least(int(({coord} + 1D) / 2D * {_GRID_RESOLUTION}), {_GRID_RESOLUTION - 1})"
        for coord in face_coords
    )
    face = "int(sign(vector[axis])) * (axis + 1)"
    leaf_cells = points_with_axis.selectExpr(
        "area", "poi_count", f"{face} face", "0 level", f"{x} x", f"{y} y"
    )
    return leaf_cells.groupBy(leaf_cells.columns).count()


def _ancestor_cell(level: int | str) -> Sequence[Column | str]:
    """Return the ``_CELL_KEY`` columns of each row's ancestor cell at the given level."""
    ancestor_coords = (
        expr(f"shiftright({axis}, {level} - level) as {axis}") for axis in "xy"
    )
    return "face", expr(f"{level} as level"), *ancestor_coords


def _assign_cells_to_areas(counts: DataFrame) -> DataFrame:
    """Assign each cell to the ``area`` with the most places in it; ties go to the larger area."""
    votes = counts.groupBy(*_CELL_KEY, "area", "poi_count").agg(
        F.sum("count").alias("votes")
    )
    order = [desc("votes"), desc("poi_count"), "area"]
    return top_n_per_group(votes, _CELL_KEY, order, 1).select("area", *_CELL_KEY)


def _expand_cells(cells: DataFrame) -> DataFrame:
    """Expand each cell to the largest ancestor its area qualifies for, then deduplicate."""
    quadrant = "(shiftright(x, above - level - 1) & 1) * 2 + (shiftright(y, above - level - 1) & 1)"
    ancestors = (
        cells.withColumn("cell", struct(*_CELL_KEY))
        .withColumn("above", expr(f"explode(sequence(level, {_TOP_LEVEL}))"))
        .select(
            "area", "cell", expr(quadrant).alias("quarter"), *_ancestor_cell("above")
        )
    )
    eligible = (
        ancestors.groupBy(*_CELL_KEY)
        .agg(
            expr("min(area) = max(area) as is_alone"),
            expr("bit_count(bit_or(shiftleft(1, quarter))) as quarters"),
        )
        .filter(f"is_alone and quarters >= 3 or level = {_CELL_LEVEL}")
    )
    largest = top_n_per_group(
        lookup_join(ancestors, eligible, _CELL_KEY, "inner"),
        ["cell"],
        [desc("level")],
        1,
    )
    return largest.select("area", *_CELL_KEY).distinct()


def _build_outline_wkt(signed_cells: DataFrame) -> DataFrame:
    """Build each area's ``outline_wkt``, adding cells with ``sign`` 1 and subtracting those with -1."""
    corners = (
        signed_cells.selectExpr(
            "*", "stack(4, 0, 0, 0, 1, 1, 0, 1, 1) as (east, north)"
        )
        .groupBy(
            "area",
            "face",
            expr(f"least(shiftleft(x + east, level), {_GRID_RESOLUTION}) as x"),
            expr(f"least(shiftleft(y + north, level), {_GRID_RESOLUTION}) as y"),
        )
        .agg(expr("sum(if(east = north, sign, -sign)) as sign"))
        .filter("sign != 0")
    )
    trace_udf = arrow_udf(
        trace_regions, "array<array<array<struct<x: double, y: double>>>>"
    )
    traced = (
        corners.repartition(get_shuffle_partitions(signed_cells.sparkSession), "area")
        .groupBy("area", "face")
        .agg(collect_list(struct("x", "y", "sign")).alias("corners"))
        .withColumn("polygons", trace_udf("corners"))
    )
    lon_lat_sql = let_sql(
        side="sign(face)",
        turned=f"array(side, side * (2D * at.x / {_GRID_RESOLUTION} - 1D), 2D * at.y / {_GRID_RESOLUTION} - 1D)",
        v=vector_sql(
            lambda axis: f"turned[pmod({AXES.index(axis) + 1} - abs(face), 3)]"
        ),
        result=coordinates_sql("v"),
    )
    ring_sql = let_sql(
        points=f"transform(ring, at -> {lon_lat_sql})",
        result="""named_struct('lons', transform(points.lon, lon -> round(lon, 9)),
            'lats', transform(points.lat, lat -> round(lat, 9)))""",
    )
    return (
        traced.withColumn("parts", expr(transform_rings_sql("polygons", ring_sql)))
        .groupBy("area")
        .agg(flatten(sort_array(collect_list("parts"))).alias("parts"))
        .select(
            "area", format_polygon("parts", like="'MULTIPOLYGON'").alias("outline_wkt")
        )
    )
