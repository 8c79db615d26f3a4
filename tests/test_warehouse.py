"""Tests for loading, refreshing and validating the warehouse."""

from collections import Counter
from itertools import groupby
from pathlib import Path

import pytest

from placemill.plans.staging.audit import AuditLog, collect_warnings
from placemill.plans.warehouse import jobs
from placemill.schema import PLACE_COLUMNS, REQUIRED_COLUMNS
from tests.support import plain
from tests.support.tables import assert_same_rows, trim_spaces, fold


def test_migration_row_counts_match_individual_steps(tables, build):
    lines = plain.parse_delivered_lines(tables)
    records = [dict(zip(PLACE_COLUMNS, line.record)) for line in lines if line.record]
    staged_tables = build(poi_stage=records)
    refresh_sql = (
        Path(jobs.__file__).with_name("warehouse_refresh_restart.sql").read_text()
    )
    assert dict(tables.run(jobs.file_to_warehouse)) == {
        "stage": len(records),
        "rejected": sum(line.outcome == "rejected" for line in lines),
        "log_type": 3,
        "log_event": collect_warnings(staged_tables.frame("poi_stage")).count(),
        **{
            table_name: row_count
            for table_name, row_count, _ in staged_tables.query(refresh_sql)[1]
        },
    }


def test_opening_intervals_match_consecutive_open_minutes(tables):
    expected = []
    for hours, rows in plain.group_by(
        tables.rows("poi_stage"), lambda r: r.operation_hours
    ).items():
        indexed_minutes = enumerate(sorted(plain.open_minutes(hours)))
        for _, interval in groupby(indexed_minutes, lambda pair: pair[1] - pair[0]):
            interval = [minute for _, minute in interval]
            expected += [(row.row_id, interval[0], interval[-1] + 1) for row in rows]
    assert_same_rows(tables.run(jobs.opening_hours_table), expected)


def test_dirty_rows_report_has_cleaned_values_and_warning_counts(tables):
    lines = plain.parse_delivered_lines(tables)
    records = [dict(zip(PLACE_COLUMNS, line.record)) for line in lines if line.record]
    warning_counts, dirty_records = Counter(), []
    for record in records:
        is_incomplete = any(record[column] is None for column in REQUIRED_COLUMNS)
        dependent_columns = (("brand", "brand_id"), ("city", "postal_code"))
        warning_counts[fold(record["id"])] += is_incomplete + sum(
            record[a] is not None is record[b] for a, b in dependent_columns
        )
        dirty_records += [record] * is_incomplete

    def clean_value(column, value):
        if column in ("latitude", "longitude") or (column, value) == ("id", None):
            return value
        return value or 0 if column == "postal_code" else trim_spaces(value)

    warning_counts[""] = None
    expected = [
        (
            *map(clean_value, record, record.values()),
            False,
            warning_counts[fold(record["id"])],
        )
        for record in dirty_records
    ]
    assert_same_rows(tables.run(jobs.migration_dirty_rows), expected)
