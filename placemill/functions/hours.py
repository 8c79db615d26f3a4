"""Parse and query weekly opening hours such as ``{"Mon": "08:00-12:30,14:00-18:00"}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_size,
    col,
    concat,
    exists,
    flatten,
    greatest,
    json_object_keys,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from placemill.functions.binding import with_computed_columns
from placemill.functions.clock import MINUTES_PER_DAY, MINUTES_PER_WEEK
from placemill.functions.json_text import json_object

DAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_RANGE_PATTERN = rf"{_TIME_PATTERN}-(?:{_TIME_PATTERN}|24:00)"
_TIME_RANGE_LIST_PATTERN = rf"\A{_TIME_RANGE_PATTERN}(?:,{_TIME_RANGE_PATTERN})*+\z"
_INTERVALS_TYPE = "array<struct<start_minute: int, end_minute: int>>"


def with_open_intervals(df: DataFrame) -> DataFrame:
    """Parse ``operation_hours`` into sorted, disjoint ``intervals`` in minutes since Monday 00:00.

    Intervals are half-open: ``[start_minute, end_minute)``. A time range that ends at or before
    its start continues into the next day, and is split at Sunday midnight. Any unknown key or
    malformed range invalidates the whole value and sets ``intervals`` to null.
    """
    hours = col("operation_hours")
    daily_hours = array(*(f"_week.{day}" for day in DAYS))
    n_valid_days = array_size(
        F.filter(daily_hours, lambda spans: spans.rlike(_TIME_RANGE_LIST_PATTERN))
    )
    n_keys = array_size(array_distinct(json_object_keys(hours)))
    is_valid = col("_week").isNotNull() & (n_valid_days == n_keys)
    spans = flatten(array_compact(transform(daily_hours, _parse_day_intervals)))
    return with_computed_columns(
        df,
        _week=json_object(hours, DAYS),
        intervals=when(is_valid, _merge_intervals(spans)),
    ).drop("_week")


def is_open(intervals: Column | str, minute: Column) -> Column:
    """Return whether a minute of the week falls in any of the intervals."""
    return exists(
        intervals, lambda i: (i["start_minute"] <= minute) & (minute < i["end_minute"])
    )


def open_minutes(intervals: Column | str) -> Column:
    """Return the total minutes per week covered by the intervals."""
    return aggregate(
        intervals, lit(0), lambda acc, i: acc + i["end_minute"] - i["start_minute"]
    )


def _make_interval(start: Column, end: Column) -> Column:
    return struct(start.alias("start_minute"), end.alias("end_minute"))


def _parse_day_intervals(spans: Column, day: Column) -> Column:
    def parse_minute_of_week(span: Column, pos: int) -> Column:
        minute_of_day = span.substr(pos, 2).cast("int") * 60 + span.substr(
            pos + 3, 2
        ).cast("int")
        return day * MINUTES_PER_DAY + minute_of_day

    def parse_span(span: Column) -> Column:
        start = parse_minute_of_week(span, 1)
        raw_end = parse_minute_of_week(span, 7)
        end = when(raw_end > start, raw_end).otherwise(raw_end + MINUTES_PER_DAY)
        sunday_night = _make_interval(start, lit(MINUTES_PER_WEEK))
        monday_morning = _make_interval(lit(0), end - MINUTES_PER_WEEK)
        return when(
            end <= MINUTES_PER_WEEK, array(_make_interval(start, end))
        ).otherwise(array(sunday_night, monday_morning))

    return flatten(transform(split(spans, ","), parse_span))


def _merge_intervals(intervals: Column) -> Column:
    def merge_or_append(merged: Column, interval: Column) -> Column:
        last = try_element_at(merged, lit(-1))
        end = greatest(last["end_minute"], interval["end_minute"])
        preceding = F.slice(merged, 1, size(merged) - 1)
        return when(
            interval["start_minute"] <= last["end_minute"],
            concat(preceding, array(_make_interval(last["start_minute"], end))),
        ).otherwise(concat(merged, array(interval)))

    return aggregate(
        sort_array(intervals), array().cast(_INTERVALS_TYPE), merge_or_append
    )
