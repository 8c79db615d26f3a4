"""Repair of truncated, unclosed and self-intersecting footprints."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    length,
    lit,
    regexp_replace,
    repeat,
    replace,
    when,
)

from placemill.functions.binding import with_computed_columns
from placemill.functions.geodesy import to_position
from placemill.functions.kernels import resolve_self_intersections
from placemill.functions.polygons import contains, may_self_intersect, prepare_shape
from placemill.functions.text import has_text
from placemill.functions.wkt import (
    MIN_RING_POSITIONS,
    PARTS_TYPE,
    transform_rings_sql,
    format_polygon,
    is_closed_sql,
    parse_parts,
    build_polygon,
    position_count,
)
from placemill.plans.footprints.measures import with_area
from placemill.sources.scratch import materialize


def repair_footprints(stage: DataFrame) -> DataFrame:
    """Return one row per invalid footprint, with its ``fault`` and ``repaired_wkt``.

    * ``cut_off``: the incomplete last vertex is dropped and the remaining geometry is closed.
    * ``unclosed``: each open ring is closed by appending its first vertex.
    * ``self_crossing``: intersections become vertices and all loops get the same winding order.
    * ``unusable``: not a polygon, or coordinates are out of range; it cannot be repaired.

    Holes and polygons left with no area are dropped. ``repaired_wkt`` is either valid or null.
    Use ``area_m2`` and ``holds_own_point`` to assess the quality of the repair.
    """

    @arrow_udf(PARTS_TYPE)
    def resolve_intersections_udf(parts: pa.Array) -> pa.Array:
        return resolve_self_intersections(parts)

    parsed = with_computed_columns(
        stage.filter(has_text("polygon_wkt")),
        whole_text=_repair_truncated_wkt(col("polygon_wkt")),
        written=parse_parts("whole_text"),
        closed=_close_rings("written"),
        polygon=build_polygon("closed"),
    )
    fault = (
        when(isnull("written"), "unusable")
        .when(col("whole_text") != col("polygon_wkt"), "cut_off")
        .when(
            expr(f"exists(flatten(written), ring -> not {is_closed_sql('ring')})"),
            "unclosed",
        )
        .when(isnull("polygon") | (col("closed") != col("written")), "unusable")
    )
    # Filter first so that only the few repair candidates are sent to the Python UDF.
    candidates = materialize(
        with_computed_columns(parsed, fault=fault)
        .filter(col("fault").isNotNull() | may_self_intersect("polygon"))
        .withColumn("position", to_position())
        .selectExpr(
            "row_id", "polygon_wkt as original", "position", "fault", "polygon.parts"
        )
    )
    resolved = with_computed_columns(
        candidates, redrawn=resolve_intersections_udf("parts")
    )
    intersection_fault = when(
        position_count("redrawn") > position_count("parts"), "self_crossing"
    )
    repaired = resolved.select(
        "row_id",
        "position",
        coalesce("fault", intersection_fault).alias("fault"),
        format_polygon("redrawn", like="original").alias("polygon_wkt"),
    ).filter(col("fault").isNotNull())
    has_area = col("area_m2") > 0
    return with_computed_columns(
        with_area(repaired), shape=prepare_shape("polygon")
    ).select(
        "row_id",
        "fault",
        when(has_area, col("polygon_wkt")).alias("repaired_wkt"),
        when(has_area, col("area_m2")).alias("area_m2"),
        when(
            has_area & col("position").isNotNull(), contains("shape", "position")
        ).alias("holds_own_point"),
    )


def _repair_truncated_wkt(wkt: Column) -> Column:
    """Trim truncated WKT to its last complete vertex and close any open parentheses."""

    def count_unclosed_parens(text: Column) -> Column:
        return length(replace(text, lit(")"))) - length(replace(text, lit("(")))

    trimmed = regexp_replace(wkt, r",[^,)]*+\z", "")
    balanced = concat(trimmed, repeat(lit(")"), count_unclosed_parens(trimmed)))
    return when(count_unclosed_parens(wkt) > 0, balanced).otherwise(wkt)


def _close_rings(parts: str) -> Column:
    """Close all rings, then drop holes and polygons that still have too few vertices."""
    lons, lats = (
        f"concat(ring.{axis}, slice(ring.{axis}, 1, 1))" for axis in ("lons", "lats")
    )
    closed_ring = f"if({is_closed_sql('ring')}, ring, named_struct('lons', {lons}, 'lats', {lats}))"
    closed_parts = transform_rings_sql(parts, closed_ring)
    return expr(
        f"""transform(filter({closed_parts}, part -> size(part[0].lons) >= {MIN_RING_POSITIONS}),
            part -> filter(part, ring -> size(ring.lons) >= {MIN_RING_POSITIONS}))"""
    )
