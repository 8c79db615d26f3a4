"""End-to-end migration from CSV files to the staging, audit log and warehouse tables."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from placemill.plans.staging.audit import AuditLog, collect_warnings
from placemill.plans.staging.cleaning import clean_records
from placemill.plans.staging.importing import import_files
from placemill.plans.warehouse.key_checks import build_log_tables
from placemill.plans.warehouse.model import Tables
from placemill.plans.warehouse.store import Refresh
from placemill.session import run_concurrently
from placemill.sources.files import plain_name, write_atomically_if_absent


def migrate(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    load_id: str | None = None,
    run_time: datetime | None = None,
) -> Tables:
    """Import a batch of CSV files, log warnings, refresh the warehouse and return all 15 tables.

    Writes ``imports/<load_id>``, ``log`` and ``warehouse`` under the output folder. The returned
    ``stage`` is the import's ``clean_stage``: all staged rows, flagged for completeness and then
    cleaned. Each later batch appends to the log and overwrites the warehouse. Rerunning a failed
    migration with the same ``load_id`` resumes from the originally imported data and does not
    duplicate log entries.
    """
    load_id = plain_name(load_id or f"load-{uuid4().hex}")
    import_result = import_files(
        spark, input_folder, f"{output_folder}/imports/{load_id}"
    )
    audit_log = AuditLog(spark, f"{output_folder}/log")
    cleaned_df = clean_records(import_result.stage)
    cleaned_path = f"{output_folder}/imports/{load_id}/clean_stage"
    warehouse, *_ = run_concurrently(
        spark,
        Refresh(import_result.stage, f"{output_folder}/warehouse", load_id).run,
        lambda: audit_log.create().append(
            collect_warnings(import_result.stage), load_id, run_time or datetime.now()
        ),
        lambda: write_atomically_if_absent(
            spark, cleaned_path, cleaned_df.write.parquet
        ),
    )
    stage = spark.read.schema(cleaned_df.schema).parquet(cleaned_path)
    return {
        "stage": stage,
        "rejected": import_result.rejected,
        **build_log_tables(audit_log),
        **warehouse,
    }
