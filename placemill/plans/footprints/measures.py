"""Footprint parsing and area measurement."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    expr,
    flatten,
    when,
)

from placemill.functions.binding import with_computed_columns
from placemill.functions.polygons import area_m2
from placemill.functions.text import has_text
from placemill.functions.wkt import flatten_coordinates_sql, position_count
from placemill.operators.containment import with_polygon


def parse_footprints(stage: DataFrame) -> DataFrame:
    """Return each row's parse ``status`` and, if usable, its ``rings``, counts and bounding box."""
    status = (
        when(col("polygon").isNotNull(), "usable")
        .when(has_text("polygon_wkt"), "unusable")
        .otherwise("missing")
    )
    parts = col("polygon.parts")
    lons, lats = (
        expr(flatten_coordinates_sql("polygon.parts", axis))
        for axis in ("lons", "lats")
    )
    return with_polygon(stage).select(
        "row_id",
        status.alias("status"),
        array_size(parts).alias("polygon_count"),
        array_size(flatten(parts)).alias("ring_count"),
        position_count("polygon.parts").alias("position_count"),
        array_min(lons).alias("min_longitude"),
        array_max(lons).alias("max_longitude"),
        array_min(lats).alias("min_latitude"),
        array_max(lats).alias("max_latitude"),
        parts.alias("rings"),
    )


def with_area(places: DataFrame) -> DataFrame:
    """Add ``polygon`` and ``area_m2`` from ``polygon_wkt``; both are null if it is invalid."""
    return with_computed_columns(with_polygon(places), area_m2=area_m2("polygon"))
