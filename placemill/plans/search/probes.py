"""Spatial searches over typed query rows: points with a radius (probes) and polygons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode, lit

from placemill.functions.clock import minute_of_week
from placemill.functions.geodesy import is_valid_point, located
from placemill.functions.hours import is_open
from placemill.functions.numbers import is_finite
from placemill.functions.text import normalize_text
from placemill.operators.containment import (
    point_in_polygon_join,
    prepare_areas,
    filter_valid_polygons,
)
from placemill.operators.joins import balanced_join
from placemill.operators.proximity import knn_join, distance_join
from placemill.plans.warehouse.side_tables import with_weekly_hours
from placemill.sources.scratch import materialize


def build_search_disks(probes: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``centre``, ``radius_m`` and ``columns`` from probes with a valid point and radius."""
    radius = col("radius_m")
    valid_probes = located(probes.filter(is_finite(radius) & (radius > 0)), "centre")
    return valid_probes.select("centre", "radius_m", *columns)


def search_exact_matches(stage: DataFrame, probes: DataFrame) -> DataFrame:
    """Join probes to places on valid coordinates that are equal to all 15 decimal places."""
    join_keys = ["latitude", "longitude"]
    return balanced_join(
        probes.filter(is_valid_point()).select("probe_id", *join_keys),
        stage.filter(is_valid_point()).select(
            "row_id", "id", "location_name", *join_keys
        ),
        join_keys,
    ).drop(*join_keys)


def search_within_radius(stage: DataFrame, probes: DataFrame) -> DataFrame:
    """Join each valid probe to the places within its radius."""
    points = located(stage).select("row_id", "position")
    pairs = distance_join(build_search_disks(probes, "probe_id"), points, "radius_m")
    return pairs.select("probe_id", "row_id", "distance_m")


def search_within_areas(stage: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each valid polygon to the places it contains."""
    prepared_areas = prepare_areas(
        filter_valid_polygons(areas).select("area_id", "polygon")
    )
    points = located(stage).select("row_id", "position")
    return point_in_polygon_join(prepared_areas, points).select("area_id", "row_id")


def search_nearest_places(
    stage: DataFrame, probes: DataFrame, k: int = 5, radius_m: float = 100_000.0
) -> DataFrame:
    """Return the ``k`` nearest places per probe, filtered by category if the probe has one."""
    centres = located(probes, "centre").select(
        "probe_id", "centre", _requested_category()
    )
    points = located(stage).select("row_id", "position", _category_join_keys())
    nearest = knn_join(
        centres, points, radius_m, ["probe_id"], "row_id", k, keys=["wanted"]
    )
    return nearest.select("probe_id", "nearness", "row_id", "distance_m")


def open_nearby(stage: DataFrame, probes: DataFrame) -> DataFrame:
    """Join each valid probe to places in its radius and category that are open at ``asked_at``."""
    timestamped_probes = probes.filter(col("asked_at").isNotNull())
    minute = minute_of_week("asked_at").alias("minute")
    centres = build_search_disks(
        timestamped_probes, "probe_id", minute, _requested_category()
    )
    places = located(stage).select(
        "row_id", "position", "top_category", "operation_hours"
    )
    places = materialize(with_weekly_hours(places).drop("operation_hours"))
    points = places.select("row_id", "position", "intervals", _category_join_keys())
    return (
        distance_join(centres, points, "radius_m", keys=["wanted"])
        .filter(is_open("intervals", col("minute")))
        .select("probe_id", "row_id", "distance_m")
    )


def _requested_category() -> Column:
    return normalize_text("top_category").alias("wanted")


def _category_join_keys() -> Column:
    """Explode to the place's category and the '' wildcard, so category can be an equi-join key."""
    return explode(
        array_distinct(array(normalize_text("top_category"), lit("")))
    ).alias("wanted")
