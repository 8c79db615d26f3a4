"""Parsing, validation and formatting of well-known text (WKT) polygons.

A parsed *polygon* is a struct of:

* ``parts``: its polygons, each an array of rings (exterior first) with ``lons`` and ``lats``;
* ``northern``: true if the south pole is guaranteed to be outside it, false if the north pole is.
"""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_size, arrow_udf, expr

from placemill.functions.binding import let_sql
from placemill.functions.geodesy import positions_sql
from placemill.functions.kernels import validate_polygons, parse_wkt

MIN_RING_POSITIONS = 4
PARTS_TYPE = "array<array<struct<lons: array<double>, lats: array<double>>>>"

# Formats any double losslessly and without scientific notation, which some GIS tools cannot parse.
_DECIMAL_FORMAT = "0." + "#" * 340


def transform_rings_sql(parts: str, ring_expr: str) -> str:
    """Build SQL that maps each ring of ``parts`` to ``ring_expr``, which may reference ``ring``."""
    return f"transform({parts}, part -> transform(part, ring -> {ring_expr}))"


def parse_parts(wkt: str) -> Column:
    """Parse the coordinates of a 2D POLYGON or MULTIPOLYGON, returning null for other text.

    The Arrow UDF parses a whole batch at once, several times faster than nested SQL lambdas.
    """

    @arrow_udf(PARTS_TYPE)
    def parse_wkt_udf(texts: pa.Array) -> pa.Array:
        return parse_wkt(texts)

    return parse_wkt_udf(wkt)


def flatten_coordinates_sql(parts: str, axis: str) -> str:
    """Build SQL that flattens the ``lons`` or ``lats`` of all rings into one array."""
    return f"flatten(flatten({parts}).{axis})"


def vertices_sql(parts: str) -> str:
    """Build SQL for the positions of all rings as one array."""
    return positions_sql(
        flatten_coordinates_sql(parts, "lats"), flatten_coordinates_sql(parts, "lons")
    )


def is_closed_sql(ring: str) -> str:
    """Build SQL that checks whether a ring's first and last positions are equal."""
    return f"""({ring}.lons[0] = element_at({ring}.lons, -1)
        and {ring}.lats[0] = element_at({ring}.lats, -1))"""


def build_polygon(parts: Column | str) -> Column:
    """Build a polygon from the given coordinates, returning null if they are invalid.

    Rings must be closed, have at least four positions, all with in-range coordinates, and fit in
    one hemisphere together. Winding order is ignored. When applied directly to ``parse_parts``,
    both UDFs run in a single pass over the batch.
    """

    @arrow_udf(f"struct<parts: {PARTS_TYPE}, northern: boolean>")
    def validate_polygons_udf(coordinates: pa.Array) -> pa.Array:
        return validate_polygons(coordinates, MIN_RING_POSITIONS)

    return validate_polygons_udf(parts)


def position_count(parts: str) -> Column:
    """Count the positions in all rings, including closing positions."""
    return array_size(expr(flatten_coordinates_sql(parts, "lons")))


def format_polygon(parts: str, like: str = "'POLYGON'") -> Column:
    """Format ``parts`` as WKT: a MULTIPOLYGON if the WKT in ``like`` is one, else a POLYGON."""

    def format_list(texts: str) -> str:
        return f"concat('(', array_join({texts}, ', '), ')')"

    lon, lat = (
        f"if(abs({value}) < 0.001D, format_number({value}, '{_DECIMAL_FORMAT}'), string({value}))"
        for value in ("lon", "lat")
    )
    ring = format_list(
        f"zip_with(ring.lons, ring.lats, (lon, lat) -> concat({lon}, ' ', {lat}))"
    )
    polygon = format_list(f"transform(part, ring -> {ring})")
    return expr(
        let_sql(
            texts=f"transform({parts}, part -> {polygon})",
            result=rf"""if({like} rlike r'(?i)\A\s*+MULTI',
                concat('MULTIPOLYGON ', {format_list("texts")}), concat('POLYGON ', texts[0]))""",
        )
    )
