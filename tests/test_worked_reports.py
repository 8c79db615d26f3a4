"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime

from placemill.plans.changes import jobs as changes
from placemill.plans.maps import jobs as maps
from placemill.plans.markets import jobs as markets
from placemill.plans.quality import jobs as quality
from placemill.plans.staging import jobs as staging
from placemill.plans.warehouse import jobs as warehouse
from tests.support.tables import assert_same_rows


def build_numbered_records(
    columns: str, *rows: tuple, number: str = "row_id"
) -> list[dict]:
    return [
        {number: n, **dict(zip(columns.split(), row))}
        for n, row in enumerate(rows, start=1)
    ]


def march_datetime(day: int) -> datetime:
    return datetime(2025, 3, day, 12)


def test_staging_profiles(build):
    tables = build(
        poi_stage=build_numbered_records(
            "id region latitude longitude",
            ("a", "ZV", 90, -180),
            ("A ", "ZV", 90, -180),
            ("b", "  ", 0, None),
            ("b", "ZV    ", "90.000001", 0),
            (" ", None, 1, 181),
        )
    )
    null_profile = {row[0]: row[1:] for row in tables.run(staging.stage_null_profile)}
    assert [
        null_profile[column] for column in ("region", "latitude", "longitude", "brand")
    ] == [
        (1, 1, True),
        (0, 0, False),
        (1, 0, True),
        (5, 0, True),
    ]
    assert tables.run(staging.stage_id_profile) == [(5, 1, 2, 2, 1)]
    assert sorted(tables.run(staging.stage_value_checks)) == [
        (3, "longitude", "b", "missing"),
        (4, "latitude", "b", "out_of_range"),
        (4, "region", "b", "too_long"),
        (5, "longitude", " ", "out_of_range"),
    ]


def test_map_tile_counts(build):
    rows = [(10, 10, "b"), (20, 100, "A "), (-1, 180, None), (86, 0, "polar")]
    tables = build(
        poi_stage=build_numbered_records("latitude longitude top_category", *rows)
    )
    assert sorted(row for row in tables.run(maps.map_tile_counts) if row.zoom <= 2) == [
        (0, 0, 0, 3, "a"),
        (1, 1, 0, 2, "a"),
        (1, 1, 1, 1, None),
        (2, 2, 1, 1, "b"),
        (2, 3, 1, 1, "a"),
        (2, 3, 2, 1, None),
    ]


def test_completeness_rollup(build):
    stage_records = build_numbered_records(
        "id country_code region city brand postal_code "
        "latitude longitude top_category location_name",
        ("a", "XA", "ZV", "Datum", None, 7, 1, 1, " ", "Pier"),
        ("A", "xa", "zv", "datum ", "Acme", None, 1, 1, "Ferries", "Pier"),
        (None, "XA", "ZV", None),
    )
    assert_same_rows(
        build(poi_stage=stage_records).run(quality.completeness_rollup),
        [
            ("city", "xa", "zv", "datum", 2, 1, 1, 1, 1, 0.5),
            ("city", "xa", "zv", "", 1, 0, 0, 0, 0, 0.0),
            ("region", "xa", "zv", None, 3, 1, 1, 1, 1, 1 / 3),
            ("country", "xa", None, None, 3, 1, 1, 1, 1, 1 / 3),
            ("total", None, None, None, 3, 1, 1, 1, 1, 1 / 3),
        ],
    )


def test_brand_id_conflicts_backfill_and_families(build):
    rows = [
        ("Acme", "B2"),
        ("ACME", "b2"),
        ("Acme", "B1"),
        ("Apex", "B1"),
        ("B1", "B9"),
    ]
    tables = build(
        poi_stage=build_numbered_records(
            "brand brand_id", *rows, ("acme", " "), ("Solo", None)
        )
    )
    assert sorted(tables.run(quality.lookup_key_conflicts)) == [
        ("brand", "acme", 2, 3, "b2"),
        ("brand_id", "b1", 2, 2, "acme"),
    ]
    assert_same_rows(
        tables.run(quality.brand_id_backfill),
        [(6, "acme", "b2", 2, 2 / 3), (7, "solo", None, 0, None)],
    )
    assert sorted(tables.run(markets.brand_families)) == [
        ("acme", "b1", "b1", "acme", 4),
        ("acme", "b2", "b1", "acme", 4),
        ("apex", "b1", "b1", "acme", 4),
        ("b1", "b9", "b9", "b1", 1),
    ]


def test_regional_brand_leaders(build):
    outlets = ((*outlet, "X", "Z", "T") for outlet in zip("pPqrstu", "dddcbaa"))
    stage_records = build_numbered_records(
        "id brand country_code region top_category", *outlets
    )
    expected_leaders = [(1, "a", 2, 1 / 3), (2, "d", 2, 1 / 3), (3, "b", 1, 1 / 6)]
    assert_same_rows(
        build(poi_stage=stage_records).run(markets.regional_brand_leaders),
        [("x", "z", "t", *leader, 10 / 36) for leader in expected_leaders],
    )


def test_tenant_brand_association_rules(build):
    stage_records = build_numbered_records(
        "parent_id brand", *zip("mMmnnop ", "aAbabacb")
    )
    assert_same_rows(
        build(poi_stage=stage_records).run(markets.tenant_brand_rules),
        [("a", "", "b", 2, 2 / 3, 4 / 3), ("b", "", "a", 2, 1.0, 4 / 3)],
    )


def test_category_tag_bridge(build):
    stage_records = build_numbered_records(
        "category_tags", ("Wifi, ,bar,WIFI ,deck",), ("bar",), (" ",), (None,)
    )
    bridge_rows = build(poi_stage=stage_records).run(warehouse.category_tag_bridge)
    assert sorted(
        (row.row_id, row.tag_order, row.tag, row.tag_rows) for row in bridge_rows
    ) == [
        (1, 1, "wifi", 1),
        (1, 2, "bar", 2),
        (1, 3, "deck", 1),
        (2, 1, "bar", 2),
    ]
    assert sorted(
        tag_id for _, tag_id in {(row.tag, row.tag_id) for row in bridge_rows}
    ) == [1, 2, 3]


def test_daily_audit_log_and_recurring_warnings(build):
    entries = [("p", 1), ("P ", 2), ("p", 2), ("p", 3), ("q", 3), ("p", 9)]
    log_records = build_numbered_records(
        "log_type log_event_desc data_id logged_at",
        *(
            (2, f"No Code: {day}", place_id, march_datetime(day))
            for place_id, day in entries
        ),
        (7, "Odd", None, march_datetime(3)),
        (2, "No Code", "p", None),
        number="log_id",
    )
    tables = build(
        audit_log=log_records, poi_stage=build_numbered_records("id", ("P",))
    )
    assert sorted(tables.run(quality.audit_log_daily)) == [
        (date(2025, 3, 1), "WARNING", "no code", 1, 1, 1, 1),
        (date(2025, 3, 2), "WARNING", "no code", 2, 1, 0, 3),
        (date(2025, 3, 3), "UNKNOWN", "odd", 1, 0, 0, 1),
        (date(2025, 3, 3), "WARNING", "no code", 2, 2, 1, 5),
        (date(2025, 3, 9), "WARNING", "no code", 1, 1, 0, 3),
    ]
    assert tables.run(quality.recurring_warnings) == [
        ("p", "no code", date(2025, 3, 1), date(2025, 3, 3), 3, 4, True)
    ]


def test_poi_history_and_net_changes(build):
    change_feed = [
        ("a", 5, False, "Quay", "Datum"),
        ("A", 2, False, " Pier ", None),
        ("b", 3, True),
        ("b", 4, False, "Kiosk"),
        ("c", 6, False, "Stall"),
        ("c", 6, False, "Shed"),
        ("d", 7, True),
    ]
    stage_rows = [("a", "Old"), ("a", "Pier"), ("b", "Kiosk"), ("d", "Hut")]
    tables = build(
        poi_stage=build_numbered_records("id location_name", *stage_rows),
        poi_changes=build_numbered_records(
            "id received_at changed_at is_delete location_name city",
            *(
                (place_id, march_datetime(20), march_datetime(day), *rest)
                for place_id, day, *rest in change_feed
            ),
            number="change_id",
        ),
    )
    assert sorted(tables.run(changes.poi_history)) == [
        ("a", 1, None, None, march_datetime(5), "Pier"),
        ("a", 2, 1, march_datetime(5), None, "Quay"),
        ("b", 1, None, None, march_datetime(3), "Kiosk"),
        ("b", 2, 4, march_datetime(4), None, "Kiosk"),
        ("c", 1, 6, march_datetime(6), None, "Shed"),
        ("d", 1, None, None, march_datetime(7), "Hut"),
    ]
    assert sorted(tables.run(changes.poi_net_changes)) == [
        ("a", "modified", "location_name,city", 2),
        ("c", "added", None, 2),
        ("d", "removed", None, 1),
    ]
