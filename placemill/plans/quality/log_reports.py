"""Audit log trends. Entries are pre-aggregated by day, so windows only run over daily counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    row_number,
    substring_index,
    unix_date,
)

from placemill.functions.clock import to_calendar_date
from placemill.functions.text import normalize_text
from placemill.operators.joins import lookup_join
from placemill.plans.staging.audit import severity


def compute_daily_totals(audit_log: DataFrame) -> DataFrame:
    """Count entries, places and newly affected places by day, severity and kind.

    ``entries_7d`` is the rolling 7-day total of entries.
    """
    group_columns = ["severity", "kind"]
    first_day = F.min("log_day").over(Window.partitionBy(*group_columns, "place_key"))
    window_7d = (
        Window.partitionBy(*group_columns)
        .orderBy(unix_date("log_day"))
        .rangeBetween(-6, 0)
    )
    return (
        _count_entries_per_day(audit_log)
        .withColumn("first_day", first_day)
        .groupBy("log_day", *group_columns)
        .agg(
            F.sum("entries").alias("entries"),
            expr("count_if(place_key != '') as places"),
            expr("count_if(place_key != '' and log_day = first_day) as new_places"),
        )
        .withColumn("entries_7d", F.sum("entries").over(window_7d))
    )


def find_warning_streaks(
    audit_log: DataFrame, stage: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days on which a place triggered the same kind of warning."""
    day_window = Window.partitionBy("place_key", "kind").orderBy("log_day")
    streaks = (
        _count_entries_per_day(audit_log)
        .filter("severity = 'WARNING' and place_key != ''")
        .withColumn("streak", unix_date("log_day") - row_number().over(day_window))
        .groupBy("place_key", "kind", "streak")
        .agg(
            F.min("log_day").alias("first_day"),
            F.max("log_day").alias("last_day"),
            count("*").cast("int").alias("day_count"),
            F.sum("entries").alias("entries"),
        )
        .filter(col("day_count") >= min_days)
        .drop("streak")
    )
    staged_keys = stage.select(
        normalize_text("id").alias("place_key"), lit(True).alias("still_staged")
    )
    return lookup_join(streaks, staged_keys.distinct(), "place_key").fillna(
        {"still_staged": False}
    )


def _count_entries_per_day(audit_log: DataFrame) -> DataFrame:
    return (
        audit_log.filter(col("logged_at").isNotNull())
        .groupBy(
            to_calendar_date("logged_at").alias("log_day"),
            coalesce(severity(), lit("UNKNOWN")).alias("severity"),
            normalize_text(substring_index("log_event_desc", ":", 1)).alias("kind"),
            normalize_text("data_id").alias("place_key"),
        )
        .agg(count("*").alias("entries"))
    )
