"""Tests for applying the change feed to the persisted warehouse."""

from placemill.plans.warehouse import jobs
from tests.support import plain
from tests.support.tables import assert_same_rows, trim_spaces, fold


def get_final_fact_records(tables) -> list[tuple]:
    """Return (source, source ID, raw record) for each fact row after applying all changes."""
    latest_events = {
        key: events[-1] for key, events in plain.build_timelines(tables).items()
    }
    latest_changes = {
        key: event
        for key, event in latest_events.items()
        if event.change_id is not None
    }
    unchanged_rows = [
        row for row in tables.rows("poi_stage") if fold(row.id) not in latest_changes
    ]
    return [("stage", row.row_id, row) for row in unchanged_rows] + [
        ("change", event.change_id, event)
        for event in latest_changes.values()
        if not event.is_delete
    ]


def test_applies_latest_change_per_place(tables):
    def normalize_record(row) -> tuple:
        brand = fold(row.brand) or None
        category = fold(row.top_category) or None
        text_values = (
            row.country_code,
            row.city,
            row.region,
            row.operation_hours,
            row.geometry_type,
        )
        return (
            *(
                row.id and trim_spaces(row.id),
                trim_spaces(row.parent_id),
                brand,
                brand and fold(row.brand_id),
            ),
            *(
                category,
                category and fold(row.sub_category) or None,
                row.postal_code or 0,
            ),
            *(fold(row.location_name), row.latitude, row.longitude),
            *map(fold, (*text_values, row.polygon_wkt)),
        )

    rows = tables.run(jobs.warehouse_apply_changes)
    assert len({row.poi_id for row in rows}) == len(rows)
    assert_same_rows(
        (row[:2] + row[3:] for row in rows),
        (
            (source, source_id, *normalize_record(record))
            for source, source_id, record in get_final_fact_records(tables)
        ),
    )
