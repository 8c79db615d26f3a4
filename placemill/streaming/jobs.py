"""Streaming jobs that replay a folder of input tables.

Each job writes its input to the landing folder in several deliveries, in arrival order. The stream
is started for each delivery and stops after processing it, as it would under a scheduler.
"""

from pyspark.sql import DataFrame, SparkSession

from placemill.plans.warehouse.view import staged_view
from placemill.sources.scratch import resolve_output_folder
from placemill.sources.tables import read_table, read_tables
from placemill.streaming.alerts import SearchAlerts
from placemill.streaming.imports import FileImport
from placemill.streaming.places import ChangeAudit, GeofenceEvents, LivePlaceCounts
from placemill.streaming.replay import replay
from placemill.streaming.requests import CallerSessions, HourlyTraffic, SearchAnswers


def stream_file_import(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest incoming CSV files into staging exactly once and return line counts per file."""
    return replay(
        FileImport(spark, *_resolve_stream_folders(spark, output)),
        tables_dir,
        "poi_file_lines",
    )


def stream_audit_log(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Audit changed records as they arrive and log each warning once."""
    return replay(
        ChangeAudit(spark, *_resolve_stream_folders(spark, output)),
        tables_dir,
        "poi_changes",
    )


def stream_live_place_counts(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally maintain the current places and their counts per region and category."""
    stage = read_table(spark, tables_dir, "poi_stage")
    stream = LivePlaceCounts(spark, *_resolve_stream_folders(spark, output), stage)
    return replay(stream, tables_dir, "poi_changes")


def stream_geofence_events(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an event when a place opens in, enters, exits or closes in a geofence."""
    stage, areas = read_tables(spark, tables_dir, "poi_stage", "polygon_probes")
    stream = GeofenceEvents(
        spark, *_resolve_stream_folders(spark, output), stage, areas
    )
    return replay(stream, tables_dir, "poi_changes")


def stream_search_answers(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Answer each incoming search request exactly once and quarantine invalid requests."""
    places = staged_view(read_table(spark, tables_dir, "poi_stage"))
    stream = SearchAnswers(spark, *_resolve_stream_folders(spark, output), places)
    return replay(stream, tables_dir, "search_requests")


def stream_request_hourly(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate search traffic by hour and kind, handling late and duplicate requests."""
    return replay(
        HourlyTraffic(spark, *_resolve_stream_folders(spark, output)),
        tables_dir,
        "search_requests",
    )


def stream_caller_sessions(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each caller's searches as they arrive."""
    return replay(
        CallerSessions(spark, *_resolve_stream_folders(spark, output)),
        tables_dir,
        "search_requests",
    )


def stream_search_alerts(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Alert the past week's searchers when a place is added or updated within their radius."""
    stream = SearchAlerts(spark, *_resolve_stream_folders(spark, output))
    return replay(stream, tables_dir, "point_probes", "poi_changes")


def _resolve_stream_folders(spark: SparkSession, output: str | None) -> tuple[str, str]:
    folder = resolve_output_folder(spark, output)
    return f"{folder}/landing", f"{folder}/tables"
