"""Map jobs over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from placemill.functions.geojson import feature
from placemill.plans.maps import layers, outlines, tiles, viewport
from placemill.plans.warehouse.view import staged_view
from placemill.sources.geojson_files import write_feature_lines
from placemill.sources.scratch import resolve_output_folder
from placemill.sources.tables import read_table

HOME_VIEW = {"south": "33.30", "north": "33.60", "west": "-112.10", "east": "-111.80"}


def geojson_feature_export(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Export all places as newline-delimited GeoJSON Features and read the export back."""
    folder = f"{resolve_output_folder(spark, output)}/features"
    places = staged_view(read_table(spark, tables_dir, "poi_stage", spread=True))
    write_feature_lines(places.withColumn("feature", feature("row_id")), folder)
    return layers.read_features(spark, folder)


def geojson_collections(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write one GeoJSON FeatureCollection per postal area, ready to serve as a map layer."""
    places = staged_view(read_table(spark, tables_dir, "poi_stage"))
    return layers.write_postal_layers(places, resolve_output_folder(spark, output))


def search_viewport_store(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write all places to a spatial store and query it for the map's default viewport."""
    folder = f"{resolve_output_folder(spark, output)}/places_by_location"
    viewport.write_store(read_table(spark, tables_dir, "poi_stage"), folder)
    return viewport.read_bounding_box(spark, folder, **HOME_VIEW).select(
        "row_id", "id", "location_name", "top_category", "latitude", "longitude"
    )


def map_tile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the places in each web map tile at zoom levels 0 to 14."""
    return tiles.count_places_per_tile(read_table(spark, tables_dir, "poi_stage"))


def postal_area_outlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive non-overlapping outlines of the postal areas, for use as search polygons."""
    return outlines.build_postal_outlines(read_table(spark, tables_dir, "poi_stage"))
