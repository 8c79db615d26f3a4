"""Containment, overlap, perimeter and area of parsed polygons with great-circle edges."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct

from placemill.functions.binding import let_sql
from placemill.functions.boxes import box_sql
from placemill.functions.geodesy import (
    ECCENTRICITY_SQUARED,
    EQUATORIAL_RADIUS_M,
    POLAR_RADIUS_M,
    coordinates_sql,
    distance_sql,
    positions_sql,
)
from placemill.functions.vectors import (
    cross_sql,
    dot_sql,
    norm_sql,
    vector_sum_sql,
    unit_vector_sql,
    vector_sql,
)
from placemill.functions.wkt import transform_rings_sql, vertices_sql

# A point within this distance of a ring is on the boundary, which counts as outside.
_BOUNDARY_TOLERANCE_M = 1e-5
# Overlap tests sample points at this offset on either side of an edge.
_EDGE_OFFSET_M = 3e-4
# Edges are grouped into runs with longitude bounds, so a test can prune most of a long ring.
_EDGES_PER_RUN = 32
# Up to this extent and latitude, both in degrees, an edge deviates from its planar approximation
# by less than 1/20 of its squared extent. The tolerance is twice that, plus a rounding margin.
_FLAT_EXTENT, _FLAT_LATITUDE = 1, 80
_TOLERANCE_SQL = "0.1D * extent * extent + 1e-9D"

# The WGS84 authalic (equal-area) sphere and the authalic latitude series (Snyder, 1987).
_E2 = ECCENTRICITY_SQUARED
_AUTHALIC_RADIUS_SQUARED = (
    EQUATORIAL_RADIUS_M**2
    + POLAR_RADIUS_M**2 * math.atanh(math.sqrt(_E2)) / math.sqrt(_E2)
) / 2
_AUTHALIC_SERIES = {
    2: -(_E2 / 3 + 31 * _E2**2 / 180 + 59 * _E2**3 / 560),
    4: 17 * _E2**2 / 360 + 61 * _E2**3 / 1260,
    6: -383 * _E2**3 / 45360,
}

_RING_VERTICES_SQL = positions_sql("ring.lats", "ring.lons")


def _transform_edges_sql(items: str, edge_expr: str) -> str:
    """Build SQL that maps each consecutive pair ``p``, ``q`` of an array to ``edge_expr``."""
    return let_sql(
        items=items,
        result=f"""zip_with(slice(items, 1, size(items) - 1), slice(items, 2, size(items)),
            (p, q) -> {edge_expr})""",
    )


def _sum_sql(values: str, zero: str = "0D") -> str:
    return f"aggregate({values}, {zero}, (subtotal, term) -> subtotal + term)"


def bounding_box(polygon: str) -> Column:
    """Return the bounding box of the vertices, padded for the surface curvature between them."""
    diagonal = norm_sql(lambda a: f"tight.high.{a} - tight.low.{a}")
    min_curve_radius_m = POLAR_RADIUS_M**2 / EQUATORIAL_RADIUS_M
    return expr(
        let_sql(
            corners=vertices_sql(f"{polygon}.parts"),
            tight=box_sql(
                lambda a: f"array_min(corners.{a})", lambda a: f"array_max(corners.{a})"
            ),
            bulge=f"pow({diagonal} / 2D, 2D) / {min_curve_radius_m}D + {_BOUNDARY_TOLERANCE_M}D",
            result=box_sql(
                lambda a: f"tight.low.{a} - bulge", lambda a: f"tight.high.{a} + bulge"
            ),
        )
    )


def prepare_shape(polygon: str) -> Column:
    """Prepare a polygon for ``contains`` by splitting each ring into runs of edges.

    A run is ``plain`` if it avoids the antimeridian and the poles, so its edges can be pruned by
    longitude alone. Its ``slack`` is the maximum deviation of its edges from their planar
    approximation, in degrees of latitude, and is null for a long or polar run.
    """
    run = let_sql(
        lons=f"slice(ring.lons, i, {_EDGES_PER_RUN + 1})",
        lats=f"slice(ring.lats, i, {_EDGES_PER_RUN + 1})",
        west="array_min(lons)",
        east="array_max(lons)",
        poleward="greatest(array_max(lats), -array_min(lats))",
        extent="hypot(east - west, array_max(lats) - array_min(lats))",
        result=f"""named_struct('lons', lons, 'lats', lats, 'west', west, 'east', east,
            'plain', greatest(east - west, -west, east) < 180D and poleward < 90D,
            'slack', if(extent < {_FLAT_EXTENT}D and poleward < {_FLAT_LATITUDE}D,
                        {_TOLERANCE_SQL}, null))""",
    )
    runs = f"transform(sequence(1, size(ring.lons) - 1, {_EDGES_PER_RUN}), i -> {run})"
    parts = transform_rings_sql(f"{polygon}.parts", runs)
    return expr(f"named_struct('parts', {parts}, 'northern', {polygon}.northern)")


def contains(shape: str, position: str) -> Column:
    """Return whether a position is inside an exterior ring, outside its holes and on no boundary.

    Uses ray casting: a ring contains the point if it crosses the point's meridian an odd number
    of times between the point and the pole that is known to be outside.
    """
    return expr(_contains_sql(shape, position))


def _contains_sql(shape: str, position: str) -> str:
    def can_prune(lon_a: str, lon_b: str) -> str:
        return f"run.plain and ({lon_a} - spot.lon) * ({lon_b} - spot.lon) > 1e-11D"

    # Orthographic projection of an edge endpoint, centered on the point: x is east and y is north.
    def project_vertex(index: str) -> str:
        lat = f"radians(run.lats[{index}])"
        delta_lon = f"radians(run.lons[{index}] - spot.lon)"
        return f"""named_struct(
            'x', cos({lat}) * sin({delta_lon}),
            'y', sin({lat}) * cos(radians(spot.lat))
                 - cos({lat}) * sin(radians(spot.lat)) * cos({delta_lon}))"""

    side = "(a.x * b.y - b.x * a.y)"
    tolerance = f"{_BOUNDARY_TOLERANCE_M / EQUATORIAL_RADIUS_M}D * (abs(a.x - b.x) + abs(a.y - b.y))"
    # A point on an edge yields a null crossing count, which propagates through the enclosing sums.
    exact_crossing = let_sql(
        a=project_vertex("e - 1"),
        b=project_vertex("e"),
        result=f"""if(greatest(abs({side}), a.x * b.x + a.y * b.y) <= {tolerance}, null, int(
            (a.x > 0D) != (b.x > 0D)
            and (a.x > 0D) = (sin(radians(run.lons[e - 1] - run.lons[e])) > 0D)
            and ((a.x > 0D) = ({side} < 0D)) = {shape}.northern))""",
    )
    # Fast path: most edges cross the meridian far enough from the point to skip the trigonometry.
    crossing = let_sql(
        start="run.lons[e - 1] - spot.lon",
        stop="run.lons[e] - spot.lon",
        above="""if(start * stop < -1e-11D, run.lats[e] - spot.lat
            + (run.lats[e - 1] - run.lats[e]) * stop / (stop - start), 0D)""",
        result=f"if(abs(above) > run.slack, int((above < 0D) = {shape}.northern), {exact_crossing})",
    )
    run_crossings = f"""aggregate(sequence(1, size(run.lons) - 1), so_far,
        (n, e) -> if({can_prune("run.lons[e - 1]", "run.lons[e]")}, n, n + {crossing}))"""
    crossings = f"""aggregate(runs, 0,
        (so_far, run) -> if({can_prune("run.west", "run.east")}, so_far, {run_crossings}))"""
    # The exterior ring scores 1 and each hole 2, so only interior points score exactly 1.
    score = _sum_sql(
        f"transform(part, (runs, i) -> {crossings} % 2 * if(i = 0, 1, 2))", "0"
    )
    match_count = (
        f"aggregate({shape}.parts, 0, (holders, part) -> holders + int({score} = 1))"
    )
    return let_sql(
        spot=coordinates_sql(position), result=f"coalesce({match_count} > 0, false)"
    )


def interior_point(polygon: str, shape: str) -> Column:
    """Return a ``struct<lon, lat>`` inside a polygon, or null if its interior is empty.

    Uses the mean of all vertices if it is inside. Otherwise, intersects the polygon with the
    meridian through an edge's midpoint and returns the midpoint of the widest interior interval.
    """
    null_vector = "cast(null as struct<x: double, y: double, z: double>)"
    # Where an edge crosses the meridian's plane, as an angle around the full great circle.
    crossing = let_sql(
        before="p.y * out.x - p.x * out.y",
        after="q.y * out.x - q.x * out.y",
        knot=vector_sql(lambda a: f"abs(after) * p.{a} + abs(before) * q.{a}"),
        result=f"if((before > 0D) != (after > 0D), atan2(knot.z, {dot_sql('knot', 'out')}), null)",
    )
    intervals = _transform_edges_sql(
        "array_append(angles, get(angles, 0) + 2D * pi())",
        "struct(q - p, (p + q) / 2D as angle)",
    )
    candidates = let_sql(
        out=unit_vector_sql("named_struct('x', cut.x, 'y', cut.y, 'z', 0D)"),
        angles=f"""sort_array(array_compact(flatten(
            transform(rings, ring -> {_transform_edges_sql("ring", crossing)}))))""",
        result=f"""transform(sort_array({intervals}, false).angle, angle ->
            named_struct('x', out.x * cos(angle), 'y', out.y * cos(angle), 'z', sin(angle)))""",
    )
    first_inside = f"""aggregate(if(cut is null, array(mean), {candidates}), {null_vector},
        (chosen, choice) -> coalesce(chosen, if({_contains_sql(shape, "choice")}, choice, null)))"""
    midpoints = _transform_edges_sql("ring", vector_sql(lambda a: f"p.{a} + q.{a}"))
    return expr(
        let_sql(
            rings=f"transform(flatten({polygon}.parts), ring -> {_RING_VERTICES_SQL})",
            mean=vector_sum_sql(
                "flatten(transform(rings, ring -> slice(ring, 2, size(ring))))"
            ),
            cuts=f"array_prepend(flatten(transform(rings, ring -> {midpoints})), {null_vector})",
            best=f"aggregate(cuts, {null_vector}, (found, cut) -> coalesce(found, {first_inside}))",
            result=f"if(best is null, null, {coordinates_sql('best')})",
        )
    )


def _arcs_sql(polygon: str) -> str:
    """Build SQL for each ring's edges, as their endpoints and the unit normal of their plane."""
    normal = let_sql(
        step=vector_sql(lambda a: f"q.{a} - p.{a}"),
        result=unit_vector_sql(cross_sql("p", "step")),
    )
    arcs = _transform_edges_sql(
        _RING_VERTICES_SQL, f"named_struct('p', p, 'q', q, 'normal', {normal})"
    )
    return f"transform(flatten({polygon}.parts), ring -> filter({arcs}, arc -> arc.p != arc.q))"


def _straddle_sql(arc: str, plane: str) -> str:
    """Build SQL for the product of the signed distances from an arc's endpoints to a plane.

    ``plane`` is another arc. The product is negative if ``arc`` crosses that arc's plane.
    """
    return " * ".join(dot_sql(f"{plane}.normal", f"{arc}.{end}") for end in "pq")


def prepare_outline(polygon: str) -> Column:
    """Prepare a polygon for ``polygons_overlap``."""
    return struct(
        prepare_shape(polygon).alias("shape"), expr(_arcs_sql(polygon)).alias("rings")
    )


def polygons_overlap(left: str, right: str) -> Column:
    """Return whether two polygons from ``prepare_outline`` share an interior point.

    Any intersection is bounded either by an edge that meets the other polygon or by a whole ring.
    Those edges and the first edge of each ring are therefore offset slightly and split where they
    meet the other polygon, and the midpoint of each segment is tested. Equal, nested and crossing
    polygons all have such a point; polygons that only touch do not.
    """

    def offset_endpoint(end: str) -> str:
        return vector_sql(lambda a: f"arc.{end}.{a} + aside * arc.normal.{a}")

    p_dist = dot_sql("wall.normal", "path.p")
    q_dist = dot_sql("wall.normal", "path.q")
    intersections = f"""transform(walls,
        wall -> if({p_dist} * {q_dist} < 0D, {p_dist} / ({p_dist} - {q_dist}), 0D))"""
    sample_points = _transform_edges_sql(
        f"sort_array(array_union(array(0D, 1D), {intersections}))",
        vector_sql(lambda a: f"path.p.{a} + (p + q) / 2D * (path.q.{a} - path.p.{a})"),
    )
    path_overlaps = let_sql(
        path=f"named_struct('p', {offset_endpoint('p')}, 'q', {offset_endpoint('q')})",
        result=f"""exists({sample_points}, witness ->
            forall(array(pair[1].shape, pair[0].shape), s -> {_contains_sql("s", "witness")}))""",
    )
    arc_overlaps = let_sql(
        walls=f"""filter(flatten(pair[1].rings), wall ->
            {_straddle_sql("wall", "arc")} < 1D and {_straddle_sql("arc", "wall")} < 1D)""",
        result=f"""(size(walls) > 0 or arc.p.x = arcs[0].p.x)
            and exists(array({_EDGE_OFFSET_M}D, -{_EDGE_OFFSET_M}D), aside -> {path_overlaps})""",
    )
    return expr(
        f"""exists(array(array({left}, {right}), array({right}, {left})),
            pair -> exists(pair[0].rings, arcs -> exists(arcs, arc -> {arc_overlaps})))"""
    )


def may_self_intersect(polygon: str) -> Column:
    """Return false if all rings are short and none self-intersects. Long rings are not checked."""
    self_intersects = f"""exists(sequence(2, size(arcs) - 1), i -> exists(
        slice(arcs, if(i = size(arcs) - 1, 2, 1), i - if(i = size(arcs) - 1, 2, 1)),
        earlier -> {_straddle_sql("earlier", "arcs[i]")} < 0D
            and {_straddle_sql("arcs[i]", "earlier")} < 0D))"""
    return expr(
        f"""exists({_arcs_sql(polygon)},
            arcs -> size(arcs) > {_EDGES_PER_RUN} or size(arcs) > 3 and {self_intersects})"""
    )


def perimeter_m(polygon: str) -> Column:
    """Return the total length of all rings on the ellipsoid in meters, including holes."""
    length = _sum_sql(_transform_edges_sql(_RING_VERTICES_SQL, distance_sql("p", "q")))
    return expr(_sum_sql(f"transform(flatten({polygon}.parts), ring -> {length})"))


def area_m2(polygon: str) -> Column:
    """Return the area on the ellipsoid in square meters, excluding holes.

    On the authalic sphere, a ring's area is the signed sum of the triangles between its edges and
    the nearer pole. A sum within the rounding error of its terms is treated as zero.
    """
    series = (
        f"{c}D * sin({math.radians(n)}D * lat)" for n, c in _AUTHALIC_SERIES.items()
    )
    colatitude = f"radians(90D - pole * lat) - pole * ({' + '.join(series)})"
    triangle_area = let_sql(
        sides="tangents[e - 1] * tangents[e]",
        # If an edge crosses the antimeridian, measure both endpoints from it to preserve precision.
        seam="180D * rint((ring.lons[e] - ring.lons[e - 1]) / 360D)",
        turn="radians((ring.lons[e] - seam) - (ring.lons[e - 1] + seam))",
        result="2D * atan2(sides * sin(turn), 1D + sides * cos(turn))",
    )
    ring_area = let_sql(
        pole=f"if({polygon}.northern, 1D, -1D)",
        tangents=f"transform(ring.lats, lat -> tan(({colatitude}) / 2D))",
        triangles=f"transform(sequence(1, size(tangents) - 1), e -> {triangle_area})",
        excess=f"abs({_sum_sql('triangles')})",
        result="if(excess > 1e-14D * array_max(triangles), excess, 0D)",
    )
    part_area = _sum_sql(
        f"transform(part, (ring, i) -> if(i = 0, 1D, -1D) * {ring_area})"
    )
    total_area = _sum_sql(
        f"transform({polygon}.parts, part -> greatest({part_area}, 0D))"
    )
    return expr(f"{_AUTHALIC_RADIUS_SQUARED}D * {total_area}")
