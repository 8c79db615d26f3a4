"""Staging jobs that read from a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placemill.plans.staging import audit, cleaning, profiles
from placemill.plans.staging.importing import import_files
from placemill.sources.deliveries import write_files
from placemill.sources.files import write_table
from placemill.sources.scratch import resolve_output_folder
from placemill.sources.tables import read_table

AUDIT_TIME = datetime(2025, 5, 1)


def stage_file_import(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Import the source CSV files into staging and quarantine malformed lines."""
    folder = resolve_output_folder(spark, output)
    write_files(read_table(spark, tables_dir, "poi_file_lines"), f"{folder}/delivery")
    return import_files(spark, f"{folder}/delivery", folder).stage.drop("row_id")


def audit_log_append(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    run_time: datetime = AUDIT_TIME,
) -> DataFrame:
    """Append warnings for the raw staging rows to the audit log and return the full log."""
    audit_log = audit.AuditLog(spark, resolve_output_folder(spark, output))
    audit_log.create(read_table(spark, tables_dir, "audit_log"))
    load_id = f"audit-{run_time:%Y%m%d-%H%M%S}"
    audit_log.append(
        audit.collect_warnings(read_table(spark, tables_dir, "poi_stage")),
        load_id,
        run_time,
    )
    return (
        audit_log.events()
        .join(audit_log.severities(), "log_type", "left")
        .select(
            "log_id",
            "log_type",
            col("log_type_desc").alias("severity"),
            "log_event_desc",
            "data_id",
            "logged_at",
            (col("load") == load_id).alias("is_new"),
        )
    )


def warn_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview the warnings for rows with a null in a required column."""
    stage = read_table(spark, tables_dir, "poi_stage")
    return audit.collect_warnings(stage, ["row_id"], only=audit.INCOMPLETE_MESSAGE)


def warn_brand_id_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview the warnings for rows that have a brand but no brand id."""
    stage = read_table(spark, tables_dir, "poi_stage")
    return audit.collect_warnings(stage, ["row_id"], only=audit.BRAND_ID_MISSING_PREFIX)


def warn_postal_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview the warnings for rows that have a city but no postal code."""
    stage = read_table(spark, tables_dir, "poi_stage")
    return audit.collect_warnings(
        stage, ["row_id"], only=audit.POSTAL_CODE_MISSING_PREFIX
    )


def stage_clean(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Flag complete rows, trim text, fill nulls and write the cleaned staging table."""
    cleaned_df = cleaning.clean_records(read_table(spark, tables_dir, "poi_stage"))
    return write_table(
        cleaned_df, f"{resolve_output_folder(spark, output)}/stage_clean"
    )


def stage_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the null and blank values in each staging column."""
    return profiles.profile_nulls(read_table(spark, tables_dir, "poi_stage"))


def stage_id_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count staging rows and their missing, distinct, duplicate and conflicting ids."""
    return profiles.profile_ids(read_table(spark, tables_dir, "poi_stage"))


def stage_value_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List staging values that exceed their maximum length or are invalid coordinates."""
    return profiles.find_invalid_values(read_table(spark, tables_dir, "poi_stage"))
