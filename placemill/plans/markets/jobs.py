"""Market analysis jobs that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from placemill.plans.markets import brands, surroundings
from placemill.plans.markets.coverage import select_greedy_cover
from placemill.plans.markets.districts import cluster_districts
from placemill.plans.markets.territories import assign_territories
from placemill.sources.tables import read_table, read_tables


def catchment_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the category mix of each point probe's catchment area."""
    return surroundings.compute_catchment_mix(
        *read_tables(spark, tables_dir, "poi_stage", "point_probes")
    )


def polygon_poi_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the area, place count, density and main category of each polygon probe."""
    return surroundings.compute_area_density(
        *read_tables(spark, tables_dir, "poi_stage", "polygon_probes")
    )


def nearest_competitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find every chain outlet's nearest outlet of another brand in the same category."""
    return surroundings.find_nearest_competitors(
        read_table(spark, tables_dir, "poi_stage")
    )


def category_colocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how often each pair of place categories is co-located."""
    return surroundings.compute_colocation(read_table(spark, tables_dir, "poi_stage"))


def poi_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discover commercial districts as dense, connected clusters of places."""
    return cluster_districts(read_table(spark, tables_dir, "poi_stage"))


def best_coverage_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greedily select up to twenty point probes to maximize the number of places covered."""
    return select_greedy_cover(
        *read_tables(spark, tables_dir, "poi_stage", "point_probes")
    )


def service_territories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divide each country's places into eight compact territories."""
    return assign_territories(read_table(spark, tables_dir, "poi_stage"))


def regional_brand_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the top three brands of each category in each region."""
    return brands.rank_market_leaders(read_table(spark, tables_dir, "poi_stage"))


def brand_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the brand names and ids that belong to one chain across renames and id changes."""
    return brands.group_brand_families(read_table(spark, tables_dir, "poi_stage"))


def tenant_brand_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mine association rules between brands that share a mall, for tenant recommendations."""
    return brands.mine_tenant_association_rules(
        read_table(spark, tables_dir, "poi_stage")
    )
