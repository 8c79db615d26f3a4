"""Estimation jobs over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from placemill.plans.estimates import sketches
from placemill.sources.files import write_table
from placemill.sources.scratch import resolve_output_folder
from placemill.sources.tables import read_table, read_tables


def approx_dimension_sizes(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate large dimensions' cardinalities before a load, from stored per-country sketches."""
    sketches_by_country = sketches.country_sketches(
        read_table(spark, tables_dir, "poi_stage")
    )
    stored_sketches = write_table(
        sketches_by_country, f"{resolve_output_folder(spark, output)}/country_sketches"
    )
    return sketches.estimate_dimension_cardinalities(stored_sketches)


def approx_brand_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate how many callers found each brand in their searches, per week and to date."""
    return sketches.estimate_brand_reach(
        *read_tables(spark, tables_dir, "poi_stage", "point_probes")
    )


def approx_footprint_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of footprint area per category."""
    return sketches.estimate_footprint_quantiles(
        read_table(spark, tables_dir, "poi_stage", spread=True)
    )


def approx_frequent_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the most frequent place names, which produce large name search results."""
    return sketches.estimate_frequent_names(read_table(spark, tables_dir, "poi_stage"))


def approx_radius_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of places within 25 km of each probe position."""
    return sketches.estimate_radius_counts(
        *read_tables(spark, tables_dir, "poi_stage", "point_probes")
    )
