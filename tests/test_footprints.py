"""Tests for footprint geometry against independent reference implementations."""

import time

import numpy as np
import pyarrow as pa
import pytest

from placemill.functions.kernels import resolve_self_intersections
from placemill.operators.containment import with_polygon
from placemill.plans.footprints import jobs
from tests.support import globe, plain
from tests.support.awkward import LARGE_POLYGONS
from tests.support.tables import assert_same_rows, trim_spaces, fold


def usable(tables):
    rows = tables.rows("poi_stage")
    return [(row, parts) for row in rows if (parts := globe.polygon(row.polygon_wkt))]


def flatten_rings(parts):
    return [ring for part in parts for ring in part]


def make_stage_rows(*footprints):
    return [{"row_id": n, "polygon_wkt": wkt} for n, wkt in enumerate(footprints)]


def test_parsing(tables):
    def compute_stats(wkt):
        if not (parts := globe.polygon(wkt)):
            return "unusable" if trim_spaces(wkt) else "missing", *[None] * 7
        lons, lats = zip(
            *(position for ring in flatten_rings(parts) for position in ring)
        )
        counts = len(parts), len(flatten_rings(parts)), len(lons)
        return "usable", *counts, min(lons), max(lons), min(lats), max(lats)

    expected = [
        (row.row_id, *compute_stats(row.polygon_wkt))
        for row in tables.rows("poi_stage")
    ]
    assert_same_rows(tables.run(jobs.footprint_parse), expected, tolerance=0)


def test_parses_ring_with_50k_positions(build):
    angles = np.linspace(0, 2 * np.pi, 50_000, endpoint=False)
    ring = ", ".join(f"{np.cos(t):.9f} {np.sin(t):.9f}" for t in [*angles, 0])
    rows = build(
        poi_stage=make_stage_rows(f"POLYGON (({ring}))", f"POLYGON (({ring}")
    ).run(jobs.footprint_parse)
    assert {(row.status, row.position_count) for row in rows} == {
        ("usable", 50_001),
        ("unusable", None),
    }


def test_parser_accepts_only_finite_ascii_numbers_and_ascii_whitespace(build):
    # These unusual WKT strings are synthetic edge cases.
    statuses = {
        "\vpolygon\t((+0 0.,\n1E0\v.0 , 001 1e-0,0 1e-999\r)\f)\n": "usable",
        "MultiPolygon(((0 0,1 0,1 1,0 0) ) , ( (5 5,6 5,6 6,5 5)))": "usable",
        "POLYGON ((0 0, 1e999 0, 1 1, 0 0))": "unusable",
        "POLYGON ((0 0, nan 0, 1 1, 0 0))": "unusable",
        "POLYGON ((0 0, \u0661 0, 1 1, 0 0))": "unusable",
        "POLYGON ((0 0, 1\u00a00, 1 1, 0 0))": "unusable",
        "POLYGON (((0 0, 1 0, 1 1, 0 0)))": "unusable",
        "POLYGON ((0 0, 1 0, 1 1, 0 0))\nx": "unusable",
    }
    rows = sorted(build(poi_stage=make_stage_rows(*statuses)).run(jobs.footprint_parse))
    assert [row.status for row in rows] == list(statuses.values())


def test_containment_near_edges_uses_great_circle_arcs(build):
    rng, stage_rows = np.random.default_rng(0), []
    for row_id in range(3000):
        centre = rng.uniform([-170, -86], [170, 86])
        vertices = centre + rng.uniform(-1, 1, (3, 2)) * 10 ** rng.uniform(-1.5, 0.3)
        x, y, z = globe.unit(vertices[:2]).sum(axis=0)
        arc_midpoint = np.degrees([np.arctan2(y, x), np.arctan2(z, np.hypot(x, y))])
        arc_offset = arc_midpoint - vertices[:2].mean(axis=0)
        lon, lat = arc_midpoint + arc_offset * rng.choice([-50, -0.9, -0.1, 0.1, 50])
        ring = ", ".join(f"{v_lon} {v_lat}" for v_lon, v_lat in vertices[[0, 1, 2, 0]])
        point = {"latitude": lat, "longitude": lon}
        stage_rows.append(
            {"row_id": row_id, "polygon_wkt": f"POLYGON (({ring}))", **point}
        )
    tables = build(poi_stage=stage_rows)
    contained_ids = {row.row_id for row in tables.run(jobs.search_own_footprint)}
    for row, parts in usable(tables):
        place = globe.BruteForcePlaces([row])
        if globe.distances_to_line_m(parts[0][0], place.vectors).min() > 0.001:
            assert (row.row_id in contained_ids) == bool(place.inside(row.polygon_wkt))


def test_area_and_perimeter(tables):
    expected = [
        (row.row_id, globe.area_m2(p), globe.perimeter_m(p))
        for row, p in usable(tables)
    ]
    assert_same_rows(tables.run(jobs.footprint_measures), expected)


def test_octant_measures_match_published_wgs84_values(build):
    tables = build(
        poi_stage=make_stage_rows("POLYGON ((0 0, 90 0, 0 90, 0 0))", *LARGE_POLYGONS)
    )
    octant, *others = sorted(tables.run(jobs.footprint_measures))
    assert octant.area_m2 == pytest.approx(510_065_621_724_000 / 8, rel=1e-9)
    assert octant.perimeter_m == pytest.approx(
        2 * 10_001_965.729 + 40_075_016.686 / 4, rel=1e-8
    )
    for row, wkt in zip(others, LARGE_POLYGONS, strict=True):
        assert row.perimeter_m == pytest.approx(
            globe.perimeter_m(globe.polygon(wkt)), rel=1e-6
        )


def test_own_footprint(tables):
    contained = [
        row
        for row, _ in usable(tables)
        if globe.BruteForcePlaces([row]).inside(row.polygon_wkt)
    ]
    expected = [(row.row_id, row.id, row.location_name) for row in contained]
    assert_same_rows(tables.run(jobs.search_own_footprint), expected)


def test_lookup(tables):
    probes = globe.BruteForcePlaces(tables.rows("point_probes"))
    hits = [
        (probe, row)
        for row, _ in usable(tables)
        for probe in probes.inside(row.polygon_wkt)
    ]
    hits_by_probe = plain.group_by(hits, lambda hit: hit[0].probe_id)
    expected = []
    for probe in probes.rows:
        rows = [row for _, row in hits_by_probe[probe.probe_id]]
        by_distance = plain.sort_by_distance(
            globe.BruteForcePlaces(rows).within(globe.point_of(probe), np.inf)
        )
        best_row_id = (
            by_distance[0][0].row_id
            if by_distance
            else min((r.row_id for r in rows), default=None)
        )
        expected.append((probe.probe_id, len(rows), best_row_id))
    assert_same_rows(tables.run(jobs.footprint_lookup), expected)


def test_overlaps(tables):
    footprints = usable(tables)
    vertices = [
        globe.unit(np.concatenate(flatten_rings(parts))) for _, parts in footprints
    ]
    centres = np.array([vectors.mean(axis=0) for vectors in vertices])
    radii = np.array(
        [np.linalg.norm(v - c, axis=1).max() for v, c in zip(vertices, centres)]
    )
    expected = []
    for i, (left, left_parts) in enumerate(footprints):
        for j in np.flatnonzero(
            np.linalg.norm(centres - centres[i], axis=1) <= radii + radii[i]
        ):
            right, right_parts = footprints[j]
            if left.row_id < right.row_id and globe.polygons_overlap(
                left_parts, right_parts
            ):
                same_wkt = fold(left.polygon_wkt) == fold(right.polygon_wkt)
                expected.append((left.row_id, right.row_id, same_wkt))
    assert_same_rows(tables.run(jobs.footprint_overlaps), expected)


def test_overlaps_exclude_touching_and_include_edge_only_crossings(build):
    stage_rows = make_stage_rows(
        "POLYGON ((10 50, 11 50, 11 51, 10 50))",
        "POLYGON ((10 50, 11 51, 10 51, 10 50))",
        "POLYGON ((20 0, 23 0, 23 0.1, 20 0.1, 20 0))",
        "POLYGON ((20.5 -1, 20.6 -1, 20.6 3, 20.5 3, 20.5 -1))",
    )
    assert build(poi_stage=stage_rows).run(jobs.footprint_overlaps) == [(2, 3, False)]


def test_simplification_bounds_error_and_vertex_count(tables):
    def count_douglas_peucker(line):
        distances = globe.distances_to_line_m([line[0], line[-1]], globe.unit(line))
        farthest = int(np.argmax(distances))
        if distances[farthest] <= 5:
            return 2
        return (
            count_douglas_peucker(line[: farthest + 1])
            + count_douglas_peucker(line[farthest:])
            - 1
        )

    results = {row.row_id: row for row in tables.run(jobs.footprint_simplify)}
    assert len(results) == len(usable(tables))
    for row, parts in usable(tables):
        result = results[row.row_id]
        simplified_parts = globe.polygon(result.simple_wkt)
        assert list(map(len, simplified_parts)) == list(map(len, parts))
        assert result.positions_before == sum(map(len, flatten_rings(parts)))
        assert result.positions_after == sum(map(len, flatten_rings(simplified_parts)))
        for ring, simplified in zip(
            flatten_rings(parts), flatten_rings(simplified_parts)
        ):
            remaining = iter(ring)
            assert simplified[0] == ring[0] and all(
                position in remaining for position in simplified
            )
            assert globe.distances_to_line_m(simplified, globe.unit(ring)).max() <= 5.05
            assert len(simplified) <= 2 * count_douglas_peucker(ring)


def test_repair_handles_each_fault_type(build):
    # These footprints are intentionally invalid.
    square = "0 0, 0.001 0, 0.001 0.001, 0 0.001"
    square_area = globe.area_m2(globe.polygon(f"POLYGON (({square}, 0 0))"))
    cases = [
        (f"POLYGON (({square}))", "unclosed", square_area),
        (f"POLYGON (({square}, 0", "cut_off", square_area),
        (f"MULTIPOLYGON ((({square}, 0 0)), ((5 5, 5.", "cut_off", square_area),
        (
            "POLYGON ((0 0, 0.001 0.001, 0.001 0, 0 0.001, 0 0))",
            "self_crossing",
            square_area / 2,
        ),
        ("POLYGON ((0 0, 0.001 0, 0.0", "cut_off", None),
        ("POLYGON ((0 0, 1 0, 1 95, 0 0))", "unusable", None),
        ("POINT (1 2)", "unusable", None),
    ]
    stage_rows = make_stage_rows(
        *(wkt for wkt, _, _ in cases), f"POLYGON (({square}, 0 0))", " ", None
    )
    repaired = build(poi_stage=stage_rows).run(jobs.footprint_repair)
    assert_same_rows(
        [(row.row_id, row.fault, row.area_m2) for row in repaired],
        [(n, fault, area) for n, (_, fault, area) in enumerate(cases)],
    )


def test_repair_removes_self_intersections_and_preserves_coverage(build):
    rng = np.random.default_rng(3)
    rings = [
        rng.uniform(0, 0.01, (num_vertices, 2)).round(7).tolist()
        for num_vertices in (5, 9, 40)
    ]
    wkts = [
        f"POLYGON (({', '.join(f'{x} {y}' for x, y in [*r, r[0]])}))" for r in rings
    ]
    samples = globe.unit(rng.uniform(0, 0.01, (200, 2)))
    repaired = build(poi_stage=make_stage_rows(*wkts)).run(jobs.footprint_repair)
    assert len(repaired) == len(wkts)
    for row in repaired:
        before, after = (
            globe.polygon(wkt) for wkt in (wkts[row.row_id], row.repaired_wkt)
        )
        assert (
            globe.polygon_contains(before, samples)
            == globe.polygon_contains(after, samples)
        ).all()
    repaired_tables = build(
        poi_stage=make_stage_rows(*(row.repaired_wkt for row in repaired))
    )
    assert repaired_tables.run(jobs.footprint_repair) == []


def test_repair_reports_all_unusable_footprints_and_returns_usable_wkt(tables):
    repaired = tables.run(jobs.footprint_repair)
    rows_with_wkt = [
        row for row in tables.rows("poi_stage") if trim_spaces(row.polygon_wkt)
    ]
    assert {r.row_id for r in rows_with_wkt if not globe.polygon(r.polygon_wkt)} <= {
        r.row_id for r in repaired
    }
    repaired_wkts = [row.repaired_wkt for row in repaired if row.repaired_wkt]
    assert repaired_wkts and all(map(globe.polygon, repaired_wkts))


def test_hemisphere_check_is_exact_at_boundary(build):
    def to_wkt(lats, lons):
        positions = [f"{lon} {lat}" for lat, lon in zip(lats, lons)]
        return f"POLYGON (({', '.join([*positions, positions[0]])}))"

    def fits_hemisphere(lats, lons):
        """Return whether a great circle through two vertices has all the others on one side."""
        lat, lon = np.radians(lats), np.radians(lons)
        points = np.array(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        ).T
        triple_products = np.cross(points[:, None], points) @ points.T
        return bool(((triple_products > 1e-12).sum(axis=2) == len(points) - 2).any())

    skewed_lons = [0, 10, 20, 30, 120, -120]
    rng = np.random.default_rng(3)
    rings = [(rng.uniform(-35, 60, 8), rng.uniform(-180, 180, 8)) for _ in range(300)]
    expected = [fits_hemisphere(*ring) for ring in rings] + [
        True,
        True,
        False,
        False,
        True,
    ]
    rings += [([latitude] * 6, skewed_lons) for latitude in (0.001, -0.00001, 0)]
    rings += [([0.001] * 6 + [-0.01], [*skewed_lons, -60])]
    rings += [([0.001] * 3002, [*np.linspace(0, 30, 3000), 120, -120])]
    tables = build(poi_stage=make_stage_rows(*(to_wkt(*ring) for ring in rings)))
    parsed = with_polygon(tables.frame("poi_stage")).orderBy("row_id").collect()
    assert [row.polygon is not None for row in parsed] == expected


def test_resolves_self_intersections_in_near_linear_time():
    angles = np.linspace(0, 2 * np.pi, 50_000, endpoint=False)
    angles[[7, 8, 30_000, 30_001]] = angles[[8, 7, 30_001, 30_000]]
    lons, lats = ([*axis, axis[0]] for axis in (5 * np.cos(angles), 5 * np.sin(angles)))
    start_time = time.process_time()
    resolved = resolve_self_intersections(pa.array([[[{"lons": lons, "lats": lats}]]]))
    assert time.process_time() - start_time < 10
    assert len(resolved[0][0][0]["lons"]) == len(lons) + 4
    assert resolve_self_intersections(resolved) == resolved
