"""Change feed jobs over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from placemill.plans.changes import current, history
from placemill.plans.changes.growing_dimensions import AppendOnlyDimensions
from placemill.sources.files import write_table
from placemill.sources.scratch import resolve_output_folder
from placemill.sources.tables import split_into_deliveries, read_tables

NUM_DELIVERIES = 3


def poi_upsert(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the changes into the current places table, one batch at a time."""
    stage, changes = read_tables(spark, tables_dir, "poi_stage", "poi_changes")
    places = current.CurrentPlaces(
        spark, f"{resolve_output_folder(spark, output)}/places"
    )
    places.start_from(stage)
    for batch_id, batch in enumerate(
        split_into_deliveries(changes, "received_at", NUM_DELIVERIES), start=1
    ):
        places.merge(batch_id, batch)
    return places.read()


def dimension_incremental_load(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Add the change feed's new members to stored dimensions without changing any existing key."""
    stage, changes = read_tables(spark, tables_dir, "poi_stage", "poi_changes")
    dimensions = AppendOnlyDimensions(spark, resolve_output_folder(spark, output))
    dimensions.start_from(stage)
    for batch_id, batch in enumerate(
        split_into_deliveries(changes, "received_at", 2), start=1
    ):
        dimensions.add(batch_id, batch)
    return dimensions.read()


def poi_history(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each place with its validity period (SCD Type 2)."""
    versions = history.build_version_history(
        *read_tables(spark, tables_dir, "poi_stage", "poi_changes")
    )
    return write_table(
        versions, f"{resolve_output_folder(spark, output)}/history"
    ).select(
        "place_key",
        "version_no",
        "change_id",
        "valid_from",
        "valid_to",
        "location_name",
    )


def poi_net_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the places added, removed or modified since staging, and which columns changed."""
    return current.compute_net_changes(
        *read_tables(spark, tables_dir, "poi_stage", "poi_changes")
    )


def place_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the openings, closures, moves and renames per week, country and category."""
    return history.compute_weekly_turnover(
        *read_tables(spark, tables_dir, "poi_stage", "poi_changes")
    )


def search_radius_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay each radius search against the state of the places as of the search time."""
    tables = read_tables(spark, tables_dir, "poi_stage", "poi_changes", "point_probes")
    return history.search_within_radius_as_of(*tables)
