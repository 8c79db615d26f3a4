"""Compare the market analysis jobs with brute-force reference implementations."""

from collections import Counter

import numpy as np
import pytest

from placemill.plans.markets import coverage, jobs
from tests.support import globe, plain
from tests.support.tables import assert_same_rows, fold


def category(row):
    return fold(row.top_category)


def reference_greedy_picks(tables, largest_radius_m=np.inf):
    catchments = {
        probe.probe_id: {row.row_id for row, _ in matches}
        for probe, matches in plain.compute_catchments(tables)
        if probe.radius_m <= largest_radius_m
    }
    covered, picks = set(), []
    while len(picks) < 20:
        best = min(
            catchments,
            key=lambda probe_id: (-len(catchments[probe_id] - covered), probe_id),
        )
        if not (added := catchments[best] - covered):
            break
        covered |= added
        picks.append((len(picks) + 1, best, len(added), len(covered)))
    return picks


def test_catchment_category_mix(tables):
    expected = []
    for probe, matches in plain.compute_catchments(tables):
        for name, group in plain.group_by(
            matches, lambda pair: category(pair[0])
        ).items():
            brands = {fold(row.brand) for row, _ in group} - {""}
            nearest_m = min(distance_m for _, distance_m in group)
            expected.append(
                (
                    probe.probe_id,
                    name,
                    len(group),
                    len(brands),
                    nearest_m,
                    len(group) / len(matches),
                )
            )
    assert_same_rows(tables.run(jobs.catchment_category_mix), expected)


def test_polygon_poi_density(tables):
    places = globe.BruteForcePlaces(tables.rows("poi_stage"))
    summaries = {row.area_id: row for row in tables.run(jobs.polygon_poi_density)}
    assert len(summaries) == len(tables.rows("polygon_probes"))
    for area in tables.rows("polygon_probes"):
        summary = summaries[area.area_id]
        parts = globe.polygon(area.polygon_wkt)
        if not parts:
            assert summary[1:] == (None,) * 4
            continue
        inside = places.inside(area.polygon_wkt)
        counts = Counter(filter(None, map(category, inside)))
        assert summary.poi_count == len(inside)
        assert summary.main_category == min(
            counts, key=lambda c: (-counts[c], c), default=None
        )
        assert summary.pois_per_km2 == (
            len(inside) / summary.area_km2 if summary.area_km2 else None
        )
        # The numerical integration mesh is too coarse for continent-sized polygons.
        if globe.perimeter_m(parts) < 1e6:
            assert summary.area_km2 == pytest.approx(
                globe.area_m2(parts) / 1e6, rel=1e-6
            )


def test_nearest_competitor(tables):
    outlets = globe.BruteForcePlaces(
        r for r in tables.rows("poi_stage") if fold(r.brand) and category(r)
    )
    expected = []
    for row in outlets.rows:
        competitors = plain.sort_by_distance(
            (other, distance_m)
            for other, distance_m in outlets.within(globe.point_of(row), 10_000)
            if category(other) == category(row) and fold(other.brand) != fold(row.brand)
        )
        ranked = [
            (other.row_id, fold(other.brand), distance_m)
            for other, distance_m in competitors
        ] or [[None] * 3]
        expected.append(
            (
                row.row_id,
                fold(row.brand),
                *ranked[0],
                sum(m <= 500 for _, m in competitors),
            )
        )
    assert_same_rows(tables.run(jobs.nearest_competitor), expected)


def test_category_colocation(tables):
    places = globe.BruteForcePlaces(filter(category, tables.rows("poi_stage")))
    pair_counts = Counter()
    poi_counts = Counter()
    totals = Counter(map(category, places.rows))
    for row in places.rows:
        neighbours = places.within(globe.point_of(row), 200)
        category_pairs = [
            (category(row), category(other))
            for other, _ in neighbours
            if other is not row
        ]
        pair_counts.update(category_pairs)
        poi_counts.update(set(category_pairs))
    expected = [
        (*pair, pair_counts[pair], poi_counts[pair], poi_counts[pair] / totals[pair[0]])
        for pair in pair_counts
    ]
    assert_same_rows(tables.run(jobs.category_colocation), expected)


def test_districts_match_reference_dbscan(tables):
    places = globe.BruteForcePlaces(tables.rows("poi_stage"))
    neighbours = {
        row.row_id: {
            other.row_id for other, _ in places.within(globe.point_of(row), 100)
        }
        for row in places.rows
    }
    core_ids = {
        row_id
        for row_id, neighbour_ids in neighbours.items()
        if len(neighbour_ids) >= 5
    }
    district_by_id = plain.components(
        core_ids,
        [
            (row_id, other_id)
            for row_id in core_ids
            for other_id in neighbours[row_id] & core_ids
        ],
    )
    expected = []
    for row_id, neighbour_ids in neighbours.items():
        district_id = min(
            (district_by_id[other_id] for other_id in neighbour_ids & core_ids),
            default=None,
        )
        expected.append(
            (
                row_id,
                (
                    "core"
                    if row_id in core_ids
                    else "noise" if district_id is None else "border"
                ),
                district_id,
            )
        )
    assert_same_rows(tables.run(jobs.poi_districts), expected)


def test_coverage_sites_match_greedy_reference(tables):
    assert sorted(tables.run(jobs.best_coverage_sites)) == reference_greedy_picks(
        tables
    )


def test_small_shortlist_does_not_change_selected_sites(awkward, monkeypatch):
    monkeypatch.setattr(coverage, "SHORTLIST", 8)
    probes = awkward.frame("point_probes").filter("radius_m <= 90")
    picks = coverage.select_greedy_cover(awkward.frame("poi_stage"), probes)
    assert sorted(picks.collect()) == reference_greedy_picks(
        awkward, largest_radius_m=90
    )


def test_territories_match_reference_kmeans(tables):
    rows = globe.BruteForcePlaces(
        sorted(tables.rows("poi_stage"), key=lambda row: row.row_id)
    ).rows
    expected = []
    for country, country_rows in plain.group_by(
        rows, lambda row: fold(row.country_code)
    ).items():
        vectors = globe.BruteForcePlaces(country_rows).vectors
        centroids = globe.unit(
            list(dict.fromkeys(globe.point_of(row)[::-1] for row in country_rows))[:8]
        )
        for _ in range(11):
            labels = ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            for label in set(labels):
                centroids[label] = vectors[labels == label].mean(axis=0)
        expected += [
            (row.row_id, country, int(label) + 1)
            for row, label in zip(country_rows, labels)
        ]
    assert_same_rows(tables.run(jobs.service_territories), expected)
