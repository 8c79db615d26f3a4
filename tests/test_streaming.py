"""Tests that streaming results match batch results regardless of arrival order or failures."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from placemill.schema import PLACE_COLUMNS, REQUIRED_COLUMNS
from placemill.streaming import jobs
from placemill.streaming.places import ChangeAudit
from placemill.streaming.replay import write_to_landing
from tests.support import globe, plain
from tests.support.tables import assert_same_rows, trim_spaces


def test_file_import_reports_line_counts_per_file(tables):
    expected = []
    for file, lines in plain.group_by(
        plain.parse_delivered_lines(tables), lambda line: line.file
    ).items():
        outcome_counts = Counter(line.outcome for line in lines)
        records = [
            dict(zip(PLACE_COLUMNS, line.record)) for line in lines if line.record
        ]
        incomplete_count = sum(
            any(record[column] is None for column in REQUIRED_COLUMNS)
            for record in records
        )
        expected.append(
            (
                file,
                len(records),
                outcome_counts["rejected"],
                outcome_counts["skipped"],
                incomplete_count,
            )
        )
    assert_same_rows(tables.run(jobs.stream_file_import), expected)


def test_search_returns_matches_and_records_invalid_requests(tables, tmp_path):
    stage_rows = tables.rows("poi_stage")
    requests = plain.requests(tables)
    places = globe.BruteForcePlaces(stage_rows)
    routes = {
        request.request_id: plain.route_request(request.criteria)
        for request in requests
    }
    expected = [
        (request.request_id, row.row_id, routes[request.request_id][0])
        for request in requests
        for row in plain.find_matching_rows(request.criteria, stage_rows, places)
    ]
    assert_same_rows(tables.run(jobs.stream_search_answers, str(tmp_path)), expected)
    invalid_df = tables.spark.read.parquet(f"{tmp_path}/tables/invalid").select(
        "request_id", "error_text"
    )
    assert_same_rows(
        invalid_df.collect(),
        [(request_id, error) for request_id, (_, error) in routes.items() if error],
    )


def test_hourly_request_metrics(tables):
    def get_group_key(request):
        criteria = plain.parse_strict_json(request.criteria)
        if not isinstance(criteria, dict):
            request_type = (
                "default" if plain.is_empty_request(request.criteria) else "invalid"
            )
        elif trim_spaces(plain.given(criteria, "Area")):
            request_type = "area"
        else:
            request_type = (
                "polygon"
                if trim_spaces(plain.given(criteria, "WktPolygon"))
                else "attributes"
            )
        return (
            request.requested_at.replace(minute=0, second=0, microsecond=0),
            request_type,
        )

    expected = []
    for key, requests in plain.group_by(plain.requests(tables), get_group_key).items():
        late_count = sum(
            r.received_at - r.requested_at > timedelta(hours=1) for r in requests
        )
        expected.append(
            (
                *key,
                len(requests),
                len({r.caller_id for r in requests} - {None}),
                late_count,
            )
        )
    assert_same_rows(tables.run(jobs.stream_request_hourly), expected)


def test_geofence_enter_and_exit_events(tables):
    timelines = plain.build_timelines(tables)
    events = [event for timeline in timelines.values() for event in timeline]
    for event in events:
        event.areas = set()
    active_places = globe.BruteForcePlaces(
        event for event in events if not event.is_delete
    )
    for area in tables.rows("polygon_probes"):
        for event in active_places.inside(area.polygon_wkt):
            event.areas.add(area.area_id)
    expected = [
        (
            event.change_id,
            area_id,
            place_key,
            event.changed_at,
            "enter" if area_id in event.areas else "exit",
        )
        for place_key, timeline in timelines.items()
        for previous, event in pairwise([None, *timeline])
        if event.change_id is not None
        for area_id in event.areas ^ (previous.areas if previous else set())
    ]
    assert_same_rows(tables.run(jobs.stream_geofence_events), expected)


def test_search_alerts_report_nearby_changes_within_one_week(tables):
    upserts = [change for change in plain.changes(tables) if not change.is_delete]
    expected = [
        (probe.probe_id, change.change_id, probe.caller_id, change.id, distance_m)
        for probe, matches in plain.compute_catchments(tables, upserts)
        for change, distance_m in matches
        if probe.asked_at
        and timedelta() < change.changed_at - probe.asked_at <= timedelta(hours=168)
    ]
    assert_same_rows(tables.run(jobs.stream_search_alerts), expected)


@pytest.mark.parametrize(
    ("copies_within", "remembered"), [(None, 3), ("1 hour", 3), ("1 millisecond", 1)]
)
def test_deduplication_state_expires_when_configured_without_dropping_late_rows(
    build, tmp_path, copies_within, remembered
):
    def build_change(change_id, year):
        timestamp = datetime(year, 1, 1)
        return {
            "change_id": change_id,
            "changed_at": timestamp,
            "received_at": timestamp,
            "is_delete": False,
        }

    tables = build(
        poi_changes=[
            build_change(1, 2025),
            build_change(2, 2025),
            build_change(3, 1999),
        ]
    )
    stream = ChangeAudit(tables.spark, f"{tmp_path}/landing", f"{tmp_path}/tables")
    stream.copies_within = copies_within
    for batch_filter in ("change_id <= 2", "change_id >= 2"):
        write_to_landing(
            tables.frame("poi_changes").filter(batch_filter),
            stream.landing,
            "poi_changes",
        )
        query = stream.start()
        query.awaitTermination()
    assert sorted(row.change_id for row in stream.read().collect()) == [1, 2, 3]
    assert query.lastProgress.stateOperators[0].numRowsTotal == remembered


def corrupt_non_matching_files(directory, column, value):
    """Corrupt the Parquet files with no row where `column` equals `value` and return their count."""
    files = directory.rglob("*.parquet")
    non_matching_files = [
        file for file in files if value not in pq.read_table(file)[column].to_pylist()
    ]
    for file in non_matching_files:
        file.write_text("unreadable on purpose")
    return len(non_matching_files)


@pytest.fixture
def scattered(build):
    """Build places along the equator in one geofence, with an exit change and a one-place search."""
    timestamps = {
        "received_at": datetime(2025, 3, 3),
        "changed_at": datetime(2025, 3, 3),
    }
    stage_records = [
        {"row_id": n, "id": f"p{n}", "latitude": 0.3, "longitude": n} for n in range(80)
    ]
    return build(
        poi_stage=stage_records,
        polygon_probes=[
            {"area_id": 1, "polygon_wkt": "POLYGON ((-5 -1, 85 -1, 40 20, -5 -1))"}
        ],
        poi_changes=[
            {
                "change_id": 1,
                "is_delete": False,
                "id": "p7",
                "region": "ZV",
                **timestamps,
            }
        ],
        search_requests=[
            {"request_id": 1, "criteria": '{"Area": "0.3 7", "LocationRadius": 5}'}
        ],
    )
