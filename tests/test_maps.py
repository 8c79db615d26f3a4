"""Tests for GeoJSON exports, the spatially partitioned store and postal area outlines."""

import json
from decimal import Decimal

import pytest

from placemill.operators.containment import (
    find_overlapping_pairs,
    filter_valid_polygons,
)
from placemill.plans.maps import jobs, viewport
from tests.support import globe, plain
from tests.support.tables import fold


def parsed(text):
    return json.loads(text, parse_float=Decimal)


def postal_areas(tables):
    return plain.group_by(
        globe.BruteForcePlaces(tables.rows("poi_stage")).rows,
        lambda row: (
            fold(row.country_code),
            fold(row.region),
            fold(row.city),
            row.postal_code or 0,
        ),
    )


def sort_by_id(features):
    return sorted(features, key=lambda feature: int(feature["properties"]["id"]))


def test_feature_export_round_trips(tables):
    exported = sorted(tables.run(jobs.geojson_feature_export))
    expected = sort_by_id(map(plain.feature, tables.rows("poi_stage")))
    assert [parsed(row.feature) for row in exported] == expected
    for row, feature in zip(exported, expected):
        names = ("LocationName", "SubCategory", "PostalCode", "OperationHours")
        point = (
            feature["geometry"]["coordinates"] if feature["geometry"] else [None, None]
        )
        assert list(row[2:]) == point + [feature["properties"][name] for name in names]


def test_postal_area_collections_contain_all_features(tables):
    areas = postal_areas(tables)
    collections = tables.run(jobs.geojson_collections)
    assert len(collections) == len(areas)
    for collection in collections:
        rows, document = areas[collection[:4]], parsed(collection.geojson)
        ids = [row.row_id for row in rows]
        assert collection[4:7] == (len(ids), min(ids), max(ids))
        assert document["type"] == "FeatureCollection"
        assert sort_by_id(document["features"]) == sort_by_id(map(plain.feature, rows))


def test_bounding_box_read_filters_rows_and_prunes_partitions(awkward, tmp_path):
    spark = awkward.spark
    store_path = f"{tmp_path}/store"
    stage = awkward.rows("poi_stage")
    viewport.write_store(awkward.frame("poi_stage"), store_path)
    assert spark.read.parquet(store_path).count() == len(stage)
    for bbox in [
        (0, 0, 0, 0),
        (-90, 90, -180, 180),
        ("-36.5", "-36", "179.9999", "-179.999"),
    ]:
        south, north, west, east = map(Decimal, bbox)
        expected = [
            row.row_id
            for row in globe.BruteForcePlaces(stage).rows
            if south <= row.latitude <= north
            and (west <= row.longitude) + (row.longitude <= east) == 1 + (west <= east)
        ]
        actual = viewport.read_bounding_box(spark, store_path, *bbox).collect()
        assert expected and sorted(row.row_id for row in actual) == expected

    for file in (tmp_path / "store" / "latitude_block=2").rglob("*.parquet"):
        file.write_text("unreadable on purpose")
    assert viewport.read_bounding_box(spark, store_path, **jobs.HOME_VIEW).count() > 0


def test_outlines_do_not_overlap(tables):
    outlines = tables.run(jobs.postal_area_outlines)
    expected_counts = {
        key: len(rows)
        for key, rows in postal_areas(tables).items()
        if all(key) and key[3] > 0
    }
    assert {row[:4]: row.poi_count for row in outlines} == expected_counts
    wkt_rows = list(enumerate(row.outline_wkt for row in outlines if row.outline_wkt))
    polygons = filter_valid_polygons(
        tables.spark.createDataFrame(wkt_rows, "id int, polygon_wkt string")
    )
    assert wkt_rows and sorted(find_overlapping_pairs(polygons, "id").collect()) == [
        (n, n) for n, _ in wkt_rows
    ]


def test_outlines_contain_nearly_all_pois_of_their_postal_area(large_sample):
    areas = postal_areas(large_sample)
    outlines = large_sample.run(jobs.postal_area_outlines)
    with_wkt = [row for row in outlines if row.outline_wkt]
    inside_count = sum(
        len(globe.BruteForcePlaces(areas[row[:4]]).inside(row.outline_wkt))
        for row in with_wkt
    )
    assert inside_count >= 0.97 * sum(row.poi_count for row in outlines)
    assert len(with_wkt) >= 0.9 * len(outlines)


def test_outlines_cover_large_area_and_single_poi_enclave(build):
    grid_points = [
        (7, 50 + n // 28 * 0.02, 10 + n % 28 * 0.032) for n in range(28 * 28)
    ]
    rows = [
        *grid_points,
        (8, 50.2001, 10.3201),
        (9, 90, 0),
        (10, 0, 180),
        (7, 10.3, 50.3),
    ]
    city_fields = {"country_code": "XA", "region": "ZV", "city": "Datum"}
    stage = [
        {
            "row_id": n,
            "postal_code": code,
            "latitude": lat,
            "longitude": lon,
            **city_fields,
        }
        for n, (code, lat, lon) in enumerate(rows)
    ]
    tables = build(poi_stage=stage)
    outlines = {
        row.postal_code: row.outline_wkt
        for row in tables.run(jobs.postal_area_outlines)
    }
    for code, outline in outlines.items():
        inside = globe.BruteForcePlaces(tables.rows("poi_stage")).inside(outline)
        inlier_ids = [n for n, row in enumerate(rows[:-1]) if row[0] == code]
        assert [row.row_id for row in inside] == inlier_ids
    assert globe.area_m2(globe.polygon(outlines[7])) > 0.75 * 60_000**2
