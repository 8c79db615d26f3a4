"""Compare the search jobs with brute-force reference implementations."""

import json
import math
from collections import Counter
from decimal import Decimal
from statistics import mean

import pytest

from placemill.plans.search import jobs
from tests.support import globe, plain
from tests.support.tables import assert_same_rows, trim_spaces, fold

TEXT_KEYS = [*plain.ATTRIBUTES, "Area"]


def parse_json_object(text):
    criteria = plain.parse_strict_json(text)
    return criteria if isinstance(criteria, dict) else None


def assert_features_match_rows(document, rows):
    """Assert that the FeatureCollection matches the rows' full Features, ignoring ids and case."""

    def normalize(feature):
        properties = [
            value and value.lower() for value in feature["properties"].values()
        ]
        point = feature["geometry"] and tuple(feature["geometry"]["coordinates"])
        return feature["type"], point, *feature["properties"], *properties[1:]

    collection = json.loads(document, parse_float=Decimal)
    assert collection["type"] == "FeatureCollection"
    expected = Counter(normalize(plain.feature(row)) for row in rows)
    assert Counter(map(normalize, collection["features"])) == expected


def test_criteria_are_parsed_as_strict_json(tables):
    expected = []
    for request in plain.requests(tables):
        criteria = parse_json_object(request.criteria) or {}
        texts = [plain.given(criteria, key) for key in (*TEXT_KEYS, "WktPolygon")]
        radius = plain.number(plain.given(criteria, "LocationRadius"))
        point = [*map(plain.coordinate, plain.parse_area_tokens(criteria)), None, None][
            :2
        ]
        expected.append((request.request_id, *texts, radius, *point))
    assert_same_rows(tables.run(jobs.criteria_extract), expected)


def test_criteria_arrays_explode_to_one_row_per_object(tables):
    expected = []
    for request in plain.requests(tables):
        parsed = plain.parse_strict_json(request.criteria)
        for position, item in enumerate(
            parsed if isinstance(parsed, list) else [parsed], start=1
        ):
            if isinstance(item, dict):
                texts = [plain.given(item, key) for key in TEXT_KEYS]
                radius = plain.number(plain.given(item, "LocationRadius"))
                expected.append((request.request_id, position, *texts, radius))
    assert_same_rows(tables.run(jobs.criteria_rows), expected)


def test_routing_returns_search_mode_or_first_error(tables):
    expected = [
        (r.request_id, *plain.route_request(r.criteria)) for r in plain.requests(tables)
    ]
    assert_same_rows(tables.run(jobs.request_routing), expected)


def test_attribute_search(tables):
    expected = [
        (request.request_id, row.row_id)
        for request in plain.requests(tables)
        if plain.route_request(request.criteria)[0] == "attributes"
        for row in plain.filter_by_attributes(
            tables.rows("poi_stage"), parse_json_object(request.criteria)
        )
    ]
    assert_same_rows(tables.run(jobs.search_attributes), expected)


def test_default_search(tables):
    matches = globe.BruteForcePlaces(tables.rows("poi_stage")).within(
        plain.DEFAULT_POINT, 200
    )
    expected = [
        (row.row_id, row.id, row.location_name, distance_m)
        for row, distance_m in matches
    ]
    assert_same_rows(tables.run(jobs.search_default_nearby), expected)


def test_default_search_uses_ellipsoidal_distance(build):
    """With spherical distance, the first POI would be outside the radius and the second inside."""
    stage = [
        {"row_id": 1, "latitude": 33.452026, "longitude": -111.947017},
        {"row_id": 2, "latitude": 33.450225, "longitude": -111.944863},
    ]
    (result,) = build(poi_stage=stage).run(jobs.search_default_nearby)
    assert (result.row_id, round(result.distance_m, 2)) == (1, 199.71)


def test_radius_search(tables):
    expected = [
        (probe.probe_id, row.row_id, distance_m)
        for probe, matches in plain.compute_catchments(tables)
        for row, distance_m in matches
    ]
    assert_same_rows(tables.run(jobs.search_radius), expected)


def test_polygon_search(tables):
    places = globe.BruteForcePlaces(tables.rows("poi_stage"))
    expected = [
        (area.area_id, row.row_id)
        for area in tables.rows("polygon_probes")
        for row in places.inside(area.polygon_wkt)
    ]
    assert_same_rows(tables.run(jobs.search_polygon), expected)


def test_nearest_search(tables):
    places = globe.BruteForcePlaces(tables.rows("poi_stage"))
    expected = []
    for probe in globe.BruteForcePlaces(tables.rows("point_probes")).rows:
        candidates = places.within(globe.point_of(probe), 100_000)
        matches = [
            c
            for c in candidates
            if fold(probe.top_category) in ("", fold(c[0].top_category))
        ]
        for rank, (row, distance_m) in enumerate(
            plain.sort_by_distance(matches)[:5], start=1
        ):
            expected.append((probe.probe_id, rank, row.row_id, distance_m))
    assert_same_rows(tables.run(jobs.search_nearest), expected)


def test_open_now_search(tables):
    expected = [
        (probe.probe_id, row.row_id, distance_m)
        for probe, matches in plain.compute_catchments(tables)
        if (asked_at := probe.asked_at)
        for row, distance_m in matches
        if fold(probe.top_category) in ("", fold(row.top_category))
        and (asked_at.weekday() * 24 + asked_at.hour) * 60 + asked_at.minute
        in plain.open_minutes(row.operation_hours)
    ]
    assert_same_rows(tables.run(jobs.search_open_nearby), expected)


def test_batch_responses_contain_one_feature_per_match(tables):
    stage = tables.rows("poi_stage")
    places = globe.BruteForcePlaces(stage)
    responses = {row.request_id: row for row in tables.run(jobs.poi_search_batch)}
    assert len(responses) == len(plain.requests(tables))
    for request in plain.requests(tables):
        response = responses[request.request_id]
        matches = plain.find_matching_rows(request.criteria, stage, places)
        assert (response.search_mode, response.error_text) == plain.route_request(
            request.criteria
        )
        if response.error_text:
            assert response.feature_count is response.geojson is None
        else:
            assert response.feature_count == len(matches)
            assert_features_match_rows(response.geojson, matches)


def replay_legacy_requests(tables):
    """Map each request id to its legacy mode, two error flags, matched rows and returned rows."""
    stage = tables.rows("poi_stage")
    places = globe.BruteForcePlaces(stage)
    by_point = plain.group_by(places.rows, lambda row: (row.latitude, row.longitude))
    in_own_footprint = [
        row for row in stage if globe.BruteForcePlaces([row]).inside(row.polygon_wkt)
    ]

    def replay_request(text):
        criteria = {} if plain.is_empty_request(text) else parse_json_object(text)
        tokens = plain.parse_area_tokens(criteria or {})
        radius = plain.number(
            trim_spaces(plain.given(criteria or {}, "LocationRadius")) or "0"
        )
        if None in (criteria, radius, *map(plain.number, tokens)):
            return "invalid", None, None, None, None
        if plain.is_empty_request(text):
            mode, matches = "default", plain.find_matching_rows(None, stage, places)
        elif tokens:
            mode, matches = "point", by_point[tuple(map(plain.coordinate, tokens))]
        elif trim_spaces(plain.given(criteria, "WktPolygon")):
            mode, matches = "footprint", in_own_footprint
        else:
            mode, matches = "attributes", plain.filter_by_attributes(stage, criteria)
        nonzero_count = sum(plain.coordinate(token) != 0 for token in tokens)
        with_coordinates = (
            row for row in matches if None not in (row.latitude, row.longitude)
        )
        returned = [
            row
            for row in with_coordinates
            if trim_spaces(row.top_category) and trim_spaces(row.sub_category)
        ]
        return (
            mode,
            nonzero_count == 1,
            nonzero_count == (0 if radius else 2),
            matches,
            returned,
        )

    return {
        request.request_id: replay_request(request.criteria)
        for request in plain.requests(tables)
    }


def test_literal_search_follows_legacy_rules(tables):
    expected = [
        (
            request_id,
            *outcome[:3],
            *(None if rows is None else len(rows) for rows in outcome[3:]),
        )
        for request_id, outcome in replay_legacy_requests(tables).items()
    ]
    assert_same_rows(tables.run(jobs.poi_search_literal), expected)


@pytest.mark.parametrize("name", ["large_sample", "awkward"])
def test_country_wide_searches_each_write_one_valid_geojson_file(
    request, tmp_path, name
):
    tables = request.getfixturevalue(name)
    stage = tables.rows("poi_stage")
    expected = {"all": stage} | plain.group_by(
        stage, lambda r: f"country:{fold(r.country_code)}"
    )
    documents = tables.run(jobs.search_geojson_documents, str(tmp_path))
    assert sorted(row.search_name for row in documents) == sorted(expected)
    assert len(list((tmp_path / "documents").glob("[!.]*"))) == len(expected)
    for document in documents:
        rows = expected[document.search_name]
        assert_features_match_rows(
            (tmp_path / "documents" / document.file_name).read_bytes(), rows
        )
        points = [(row.longitude, row.latitude) for row in rows if globe.point_of(row)]
        bounds = [agg(axis) for axis in zip(*points) for agg in (min, max)] or [
            None
        ] * 4
        assert document[2:] == (len(rows), len(points), *bounds)


def test_criteria_preserve_numeric_literals_verbatim(build):
    payloads = [
        '{"City": 1.50, "Region": 12345678.0, "Country": 1e400, "Area": 111.123456789012345}',
        r'{"City": [1.0, "n2", {"s": -0}], "Region": "n\"5", "Country": true, "Area": "s 1"}',
        '{"City": 01}',
        '{1: 2, "City": "Datum"}',
    ]
    expected = [
        ("1e400", "12345678.0", "1.50", None, None, "111.123456789012345"),
        ("true", 'n"5', '[1.0,"n2",{"s":-0}]', None, None, "s 1"),
    ]
    texts = enumerate([*payloads, f"[{payloads[0]}, {payloads[1]}]"])
    tables = build(
        search_requests=[{"request_id": n, "criteria": text} for n, text in texts]
    )
    extracted = sorted(tables.run(jobs.criteria_extract))
    assert [row[1:7] for row in extracted] == expected + [(None,) * 6] * 3
    assert extracted[0].area_latitude == Decimal("111.123456789012345")
    assert [row[2:8] for row in sorted(tables.run(jobs.criteria_rows))] == expected * 2


def test_unmet_searches(tables):
    poi_keys = [
        (fold(row.city), fold(row.top_category)) for row in tables.rows("poi_stage")
    ]
    cities, categories = (Counter(column) for column in zip(*poi_keys))

    def get_search_key(request):
        criteria = parse_json_object(request.criteria) or {}
        keys = ("City", "POICategory", "Area", "WktPolygon")
        return tuple(fold(plain.given(criteria, key)) for key in keys)

    expected = []
    for (city, category, *spatial), requests in plain.group_by(
        plain.requests(tables), get_search_key
    ).items():
        if city and category and not any(spatial) and (city, category) not in poi_keys:
            reason = "not_in_city" if category in categories else "unknown_category"
            suggestion = None
            if city not in cities:
                edits, _, closest_city = min(
                    (plain.edits(city, c), -n, c) for c, n in cities.items() if c
                )
                reason = "unknown_city"
                suggestion = closest_city if edits <= 2 else None
            callers = {request.caller_id for request in requests} - {None}
            expected.append(
                (city, category, len(requests), len(callers), reason, suggestion)
            )
    assert_same_rows(tables.run(jobs.unmet_searches), expected)


def test_underserved_areas(tables):
    places = globe.BruteForcePlaces(tables.rows("poi_stage"))

    def get_tile_and_category(probe):
        lat, lon = globe.point_of(probe)
        mercator_y = (1 - math.log(math.tan(math.radians(45 + lat / 2))) / math.pi) / 2
        return (
            min(int((lon + 180) / 360 * 8192), 8191),
            int(mercator_y * 8192),
            fold(probe.top_category),
        )

    def nearest_m(probe):
        candidates = places.within(globe.point_of(probe), max(probe.radius_m, 100_000))
        distances = (
            m
            for row, m in candidates
            if fold(row.top_category) == fold(probe.top_category)
        )
        return min(distances, default=math.inf)

    eligible = [
        p
        for p in plain.get_valid_probes(tables)
        if fold(p.top_category) and abs(p.latitude) < 85
    ]
    expected = []
    for key, probes in plain.group_by(eligible, get_tile_and_category).items():
        if unmatched := [
            probe for probe in probes if nearest_m(probe) > probe.radius_m
        ]:
            callers = {probe.caller_id for probe in unmatched} - {None}
            nearest_distances = list(filter(math.isfinite, map(nearest_m, unmatched)))
            expected.append(
                (
                    *key,
                    len(probes),
                    len(unmatched),
                    len(callers),
                    mean(nearest_distances) if nearest_distances else None,
                )
            )
    assert_same_rows(tables.run(jobs.underserved_areas), expected)
