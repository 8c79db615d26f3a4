"""Footprint jobs over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from placemill.functions.geodesy import located
from placemill.functions.polygons import area_m2, perimeter_m
from placemill.operators.containment import filter_valid_polygons
from placemill.plans.footprints import containing, measures
from placemill.plans.footprints.repairing import repair_footprints
from placemill.plans.footprints.simplifying import simplify_footprints
from placemill.sources.files import write_table
from placemill.sources.scratch import resolve_output_folder
from placemill.sources.tables import read_table, read_tables


def footprint_parse(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Parse every footprint once and write its rings, counts and bounding box."""
    parsed = measures.parse_footprints(_stage(spark, tables_dir))
    return write_table(
        parsed, f"{resolve_output_folder(spark, output)}/footprints"
    ).drop("rings")


def footprint_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the ground area and perimeter of every valid footprint."""
    return filter_valid_polygons(_stage(spark, tables_dir)).select(
        "row_id",
        area_m2("polygon").alias("area_m2"),
        perimeter_m("polygon").alias("perimeter_m"),
    )


def search_own_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the places whose point lies inside their own footprint."""
    places = containing.in_own_footprint(located(_stage(spark, tables_dir)))
    return places.select("row_id", "id", "location_name")


def footprint_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up the place whose footprint contains each probe position."""
    return containing.places_underfoot(
        *read_tables(spark, tables_dir, "poi_stage", "point_probes")
    )


def footprint_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the pairs of places whose footprints overlap."""
    return containing.overlapping_places(read_table(spark, tables_dir, "poi_stage"))


def footprint_simplify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simplify every valid footprint with a five-metre tolerance."""
    return simplify_footprints(_stage(spark, tables_dir))


def footprint_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair truncated, unclosed and self-intersecting footprints, and list unrepairable ones."""
    return repair_footprints(_stage(spark, tables_dir))


def _stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "poi_stage", spread=True)
