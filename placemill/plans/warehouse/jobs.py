"""Warehouse jobs that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placemill.functions.text import normalize_text
from placemill.operators.joins import lookup_join
from placemill.plans.staging.cleaning import clean_records
from placemill.plans.warehouse import dimensions, loose_keys, side_tables, view
from placemill.plans.warehouse.migration import migrate
from placemill.plans.warehouse.model import DIMENSION_SCHEMAS, Tables
from placemill.plans.warehouse.store import Refresh, open_warehouse, table_sizes
from placemill.plans.warehouse.updates import apply_changes
from placemill.schema import DETAIL_COLUMNS, PLACE_COLUMNS
from placemill.sources.deliveries import write_files
from placemill.sources.files import write_table
from placemill.sources.scratch import resolve_output_folder
from placemill.sources.tables import split_into_deliveries, read_table, read_tables


def warehouse_load(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Load the warehouse from staging and reconstruct every place from its eleven tables."""
    stage = read_table(spark, tables_dir, "poi_stage")
    tables = Refresh(stage, resolve_output_folder(spark, output)).run()
    return _reconstruct_places(tables, "row_id")


def warehouse_apply_changes(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Load the warehouse, apply the change feed in two batches and reconstruct every place."""
    stage, changes = read_tables(spark, tables_dir, "poi_stage", "poi_changes")
    folder = resolve_output_folder(spark, output)
    Refresh(stage, folder).run()
    for batch in split_into_deliveries(changes, "received_at", 2):
        apply_changes(batch, folder)
    return _reconstruct_places(
        open_warehouse(spark, folder),
        "if(change_id is null, 'stage', 'change') as source",
        "coalesce(change_id, row_id) as source_id",
    )


def warehouse_refresh_restart(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Load, stop a refresh before the fact write, resume it and return per-table row counts."""
    stage = read_table(spark, tables_dir, "poi_stage")
    folder = resolve_output_folder(spark, output)
    Refresh(stage, folder).run()
    Refresh(stage, folder, load_id="rehearsal").write_dimensions()
    return table_sizes(Refresh(stage, folder, load_id="rehearsal").run(), with_ids=True)


def file_to_warehouse(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full migration on the source CSV files and return row counts for all 15 tables."""
    return table_sizes(_run_migration(spark, tables_dir, output))


def migration_dirty_rows(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate the source files and list the incomplete staging rows with their log entry counts."""
    tables = _run_migration(spark, tables_dir, output)
    log_counts = (
        tables["log_event"]
        .groupBy(normalize_text("data_id").alias("place_key"))
        .count()
    )
    incomplete_rows = (
        tables["stage"]
        .filter("not completed_data")
        .withColumn("place_key", normalize_text("id"))
    )
    joined = lookup_join(
        incomplete_rows, log_counts.filter("place_key != ''"), "place_key"
    )
    return joined.select(
        *PLACE_COLUMNS, "completed_data", col("count").alias("log_entries")
    )


def location_name_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign dense, deterministic surrogate keys to distinct place names, in code point order."""
    names = dimensions.numbered_names(
        clean_records(read_table(spark, tables_dir, "poi_stage"))
    )
    return names.select("location_name", "name_id", "poi_count")


def dimension_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the members of the nine label dimensions with their place counts, as pick lists."""
    members = dimensions.label_members(
        clean_records(read_table(spark, tables_dir, "poi_stage"))
    )
    return members.drop("qualifier_spelling")


def location_dimension(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated locations with their points and place counts."""
    locations = dimensions.distinct_locations(
        clean_records(read_table(spark, tables_dir, "poi_stage"))
    )
    location_dim = write_table(
        locations, f"{resolve_output_folder(spark, output)}/location"
    )
    return view.lower_cased(location_dim).select(
        "first_row_id",
        col("id").alias("location_id"),
        *dimensions.LOCATION_COLUMNS,
        col("position").isNotNull().alias("has_point"),
        "poi_count",
    )


def poi_fact_literal_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the fact rows each staging row fans out to under the legacy partial join keys."""
    return loose_keys.compute_fanout(read_table(spark, tables_dir, "poi_stage"))


def complete_poi_view(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the denormalized view of complete places, partitioned by country."""
    folder = resolve_output_folder(spark, output)
    tables = Refresh(
        read_table(spark, tables_dir, "poi_stage"), f"{folder}/warehouse"
    ).run()
    complete_places = (
        view.place_view(tables).filter("completed_data").select(*view.RESULT_COLUMNS)
    )
    return view.publish_by_country(
        view.lower_cased(complete_places), f"{folder}/complete_places"
    )


def opening_hours_table(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write each place's opening hours as merged weekly intervals."""
    intervals = side_tables.build_opening_intervals(
        read_table(spark, tables_dir, "poi_stage")
    )
    return write_table(
        intervals, f"{resolve_output_folder(spark, output)}/opening_hours"
    )


def category_tag_bridge(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the category tag dimension and bridge tables and return their join."""
    folder = resolve_output_folder(spark, output)
    tags = side_tables.explode_place_tags(read_table(spark, tables_dir, "poi_stage"))
    tag_dim = write_table(side_tables.build_tag_dimension(tags), f"{folder}/tag")
    bridge = write_table(
        side_tables.build_tag_bridge(tags, tag_dim), f"{folder}/poi_tag"
    )
    joined = bridge.join(tag_dim, "tag_id")
    return joined.select("row_id", "tag", "tag_id", "tag_order", "tag_rows")


def _reconstruct_places(tables: Tables, *lineage_exprs: str) -> DataFrame:
    places = view.resolved_fact(tables, list(DIMENSION_SCHEMAS))
    loaded_columns = (name for name in DETAIL_COLUMNS if name != "category_tags")
    places = places.drop("brand_id").withColumnRenamed("external_brand_id", "brand_id")
    return view.lower_cased(
        places.selectExpr(*lineage_exprs, "poi_id", "external_id", *loaded_columns)
    )


def _run_migration(spark: SparkSession, tables_dir: str, output: str | None) -> Tables:
    folder = resolve_output_folder(spark, output)
    write_files(read_table(spark, tables_dir, "poi_file_lines"), f"{folder}/delivery")
    return migrate(spark, f"{folder}/delivery", folder)
