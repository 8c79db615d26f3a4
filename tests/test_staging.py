"""Tests for file ingestion, staging cleanup and the audit log."""

from collections import Counter
from datetime import datetime

import pytest

from placemill.plans.staging import importing, jobs
from placemill.plans.staging.audit import AuditLog, collect_warnings
from placemill.plans.staging.cleaning import (
    clean_records,
    fill_nulls,
    trim_text_columns,
)
from placemill.plans.staging.importing import import_files
from placemill.sources.deliveries import HEADER
from placemill.sources.files import rename
from tests.support import plain
from tests.support.tables import assert_same_rows


def test_every_line_is_staged_quarantined_or_skipped(tables, tmp_path):
    lines = plain.parse_delivered_lines(tables)
    staged_rows = tables.run(jobs.stage_file_import, str(tmp_path))
    assert_same_rows(
        staged_rows, [(*line.record, False) for line in lines if line.record]
    )
    rejected_df = tables.spark.read.parquet(f"{tmp_path}/rejected").select(
        "file_name", "line_text"
    )
    assert_same_rows(
        rejected_df.collect(),
        [(line.file, line.text) for line in lines if line.outcome == "rejected"],
    )


def test_import_stages_valid_lines_and_records_rejection_reasons(spark, tmp_path):
    def build_csv_line(postal_code="7", latitude="1", name="Ola"):
        return f"p1,,,,,,,{postal_code},{name},{latitude},2,,,,,,"

    # Synthetic malformed lines, mapped to their expected rejection reasons.
    malformed_lines = {
        build_csv_line(name='"Ola'): "broken_quoting",
        build_csv_line(name="Ola,Ola"): "field_count",
        build_csv_line(postal_code="AB1"): "bad_postal_code",
        build_csv_line(latitude="1234567"): "bad_latitude",
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "week 1.csv").write_text(
        "\r\n".join([HEADER, build_csv_line(), *malformed_lines, build_csv_line()])
    )
    result = import_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert result.stage.select("row_id").distinct().count() == 2
    assert_same_rows(
        result.rejected.collect(),
        [("week 1.csv", reason, line) for line, reason in malformed_lines.items()],
    )


def test_resumed_import_ignores_later_source_changes(spark, tmp_path, monkeypatch):
    def fail_on_rejected_rename(spark, source, target):
        if target.endswith("rejected"):
            raise InterruptedError
        rename(spark, source, target)

    input_file = tmp_path / "week.csv"
    output_dir = f"{tmp_path}/out"
    # The truncated lines are synthetic test data.
    input_file.write_text("p1" + "," * 16 + "\np2,cut")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(importing, "rename", fail_on_rejected_rename)
        import_files(spark, str(input_file), output_dir)
    input_file.write_text("p3,cut")
    result = import_files(spark, str(input_file), output_dir)
    assert [row.id for row in result.stage.collect()] == ["p1"]
    assert [row.line_text for row in result.rejected.collect()] == ["p2,cut"]


def test_audit_log_append_preserves_entries_and_continues_id_sequence(tables):
    existing_entries = tables.rows("audit_log")
    log_rows = tables.run(jobs.audit_log_append)
    log_type_names = {1: "ERROR", 2: "WARNING", 3: "INFO"}
    assert_same_rows(
        (row[:-1] for row in log_rows if not row.is_new),
        [
            (
                r.log_id,
                r.log_type,
                log_type_names.get(r.log_type),
                r.log_event_desc,
                r.data_id,
                r.logged_at,
            )
            for r in existing_entries
        ],
    )
    warning_jobs = (
        jobs.warn_incomplete,
        jobs.warn_brand_id_missing,
        jobs.warn_postal_missing,
    )
    expected = [row for job in warning_jobs for row in tables.run(job)]
    new_entries = [row for row in log_rows if row.is_new]
    assert_same_rows(
        (row[1:-1] for row in new_entries),
        [
            (2, "WARNING", row.log_event_desc, row.data_id, datetime(2025, 5, 1))
            for row in expected
        ],
    )
    max_id = max(row.log_id for row in existing_entries)
    assert sorted(row.log_id for row in new_entries) == list(
        range(max_id + 1, max_id + 1 + len(new_entries))
    )


def test_audit_log_append_is_idempotent_per_load_and_ids_start_at_one(
    awkward, tmp_path
):
    audit_log = AuditLog(awkward.spark, str(tmp_path)).create()
    warnings_df = collect_warnings(awkward.frame("poi_stage"))
    for load_id in ("monday", "monday", "tuesday"):
        audit_log.append(warnings_df, load_id, datetime(2025, 3, 9, 2, 30))
    entries = audit_log.events().collect()
    warning_count = warnings_df.count()
    assert Counter(row.load for row in entries) == {
        "monday": warning_count,
        "tuesday": warning_count,
    }
    assert sorted(row.log_id for row in entries) == list(
        range(1, 2 * warning_count + 1)
    )
    assert {row.logged_at for row in entries} == {datetime(2025, 3, 9, 2, 30)}


def test_cleaning_is_idempotent(awkward):
    cleaned_df = clean_records(awkward.frame("poi_stage"))
    assert_same_rows(
        fill_nulls(trim_text_columns(cleaned_df)).collect(), cleaned_df.collect()
    )
