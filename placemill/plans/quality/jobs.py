"""Data quality jobs that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from placemill.plans.quality import (
    corrections,
    duplicates,
    log_reports,
    parents,
    reports,
)
from placemill.sources.tables import read_table, read_tables


def completeness_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report coverage and audit findings by city, region, country and overall."""
    return reports.build_completeness_report(read_table(spark, tables_dir, "poi_stage"))


def lookup_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List ambiguous lookup values, such as a brand id with several names."""
    return reports.find_ambiguous_lookups(read_table(spark, tables_dir, "poi_stage"))


def review_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a deterministic 1% sample, stratified by country and category, for manual review."""
    return reports.stratified_sample(read_table(spark, tables_dir, "poi_stage"))


def audit_log_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate the audit log by day, severity and message kind."""
    return log_reports.compute_daily_totals(read_table(spark, tables_dir, "audit_log"))


def recurring_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find places that trigger the same warning on consecutive days."""
    return log_reports.find_warning_streaks(
        *read_tables(spark, tables_dir, "audit_log", "poi_stage")
    )


def misplaced_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find places far from their city's centre and classify the likely coordinate error."""
    return corrections.find_misplaced_points(read_table(spark, tables_dir, "poi_stage"))


def point_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propose an interior point for each place whose point is missing or far from its footprint."""
    return corrections.propose_points(
        read_table(spark, tables_dir, "poi_stage", spread=True)
    )


def locality_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propose missing country, region and city values by nearest-neighbour vote."""
    return corrections.propose_localities(read_table(spark, tables_dir, "poi_stage"))


def postal_code_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propose a postal code for each place that lacks one, from its nearest neighbour."""
    return corrections.propose_postal_codes(read_table(spark, tables_dir, "poi_stage"))


def brand_id_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propose the brand's most frequent id for each branded place without a brand id."""
    return corrections.propose_brand_ids(read_table(spark, tables_dir, "poi_stage"))


def parent_link_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that each place's parent exists, is unambiguous, and matches the place's location."""
    return parents.audit_parent_links(read_table(spark, tables_dir, "poi_stage"))


def parent_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propose a parent for each place that has none but lies inside a known mall or campus."""
    return parents.propose_parents(read_table(spark, tables_dir, "poi_stage"))


def parent_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each place to its root ancestor, flagging dangling references and cycles."""
    return parents.find_root_places(read_table(spark, tables_dir, "poi_stage"))


def parent_descendants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate the descendants of each mall, campus or other parent place, at any depth."""
    return parents.aggregate_descendants(read_table(spark, tables_dir, "poi_stage"))


def duplicate_poi_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find pairs of nearby records with near-identical names."""
    return duplicates.find_duplicate_pairs(read_table(spark, tables_dir, "poi_stage"))


def duplicate_poi_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster duplicate records into one group per place and select the surviving record."""
    return duplicates.find_duplicate_groups(read_table(spark, tables_dir, "poi_stage"))


def merged_poi_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each duplicate group into one record, filling missing values from its members."""
    stage = read_table(spark, tables_dir, "poi_stage")
    return duplicates.merge_duplicate_records(
        stage, duplicates.find_duplicate_groups(stage)
    )


def approx_similar_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find near-duplicate place names within each city, as candidates for merging."""
    return duplicates.find_similar_names(read_table(spark, tables_dir, "poi_stage"))
