"""Tests that approximate aggregations stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from placemill.plans.estimates import jobs, sketches
from tests.support import globe, plain
from tests.support.tables import fold


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_dimension_sizes(tables):
    stage_rows = tables.rows("poi_stage")
    groups = {
        None: stage_rows,
        **plain.group_by(stage_rows, lambda row: fold(row.country_code)),
    }
    estimates = tables.run(jobs.approx_dimension_sizes)
    assert len(estimates) == len(groups)
    for estimate in estimates:
        rows = groups[estimate.country_code]
        assert estimate.geo_level == ("total" if rows is stage_rows else "country")
        assert estimate.row_count == len(rows)
        assert estimate.ids == approx_count(len({fold(row.id) for row in rows}))
        assert estimate.names == approx_count(
            len({fold(row.location_name) for row in rows})
        )
        assert estimate.postal_areas == approx_count(
            len({(fold(r.city), r.postal_code or 0) for r in rows})
        )
        locations = {
            (
                r.latitude,
                r.longitude,
                *map(fold, (r.location_name, r.polygon_wkt, r.operation_hours)),
            )
            for r in rows
        }
        assert estimate.locations == approx_count(len(locations))


def test_brand_reach(tables):
    callers = defaultdict(set)
    for probe, matches in plain.compute_catchments(tables):
        if probe.asked_at and probe.caller_id is not None:
            week_start = probe.asked_at.date() - timedelta(
                days=probe.asked_at.weekday()
            )
            for brand in {fold(row.brand) for row, _ in matches} - {""}:
                callers[brand, week_start].add(probe.caller_id)
    estimates = tables.run(jobs.approx_brand_reach)
    assert sorted(row[:2] for row in estimates) == sorted(callers)
    for brand, week, weekly_reach, cumulative_reach in estimates:
        callers_to_date = (
            ids
            for (name, week_start), ids in callers.items()
            if name == brand and week_start <= week
        )
        assert weekly_reach == approx_count(len(callers[brand, week]))
        assert cumulative_reach == approx_count(len(set().union(*callers_to_date)))


def test_footprint_quantiles(tables):
    usable_rows = [
        row for row in tables.rows("poi_stage") if globe.polygon(row.polygon_wkt)
    ]
    categories = plain.group_by(usable_rows, lambda row: fold(row.top_category))
    estimates = tables.run(jobs.approx_footprint_quantiles)
    assert len(estimates) == len(categories)
    for name, count, *quantiles in estimates:
        areas = sorted(
            globe.area_m2(globe.polygon(row.polygon_wkt)) for row in categories[name]
        )
        assert count == len(areas)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low = areas[max(math.floor((probability - 0.005) * count), 1) - 1]
            high = areas[min(math.ceil((probability + 0.005) * count), count) - 1]
            assert low * 0.999 <= estimate <= high * 1.001


def test_frequent_names(tables):
    counts = Counter(
        filter(None, (fold(row.location_name) for row in tables.rows("poi_stage")))
    )
    estimates = tables.run(jobs.approx_frequent_names)
    assert_frequent(estimates, counts)


def test_frequent_names_when_cardinality_exceeds_sketch_capacity(spark):
    """Half of the rows have unique names, and the rest follow a long-tailed distribution."""
    name_sql = "if(id % 2 = 0, string(id), concat('chain ', int(pow(id * 7919 % 1000003, 2) / 1e9)))"
    stage_df = spark.range(1_000_000).selectExpr(f"{name_sql} as location_name")
    counts = Counter(stage_df.toArrow()["location_name"].to_pylist())
    assert_frequent(sketches.estimate_frequent_names(stage_df).collect(), counts)


def assert_frequent(estimates, counts):
    total = counts.total()
    assert {name for name, n in counts.items() if n >= total / 1000} <= {
        row[0] for row in estimates
    }
    assert estimates
    for name, estimate, named_rows in estimates:
        assert named_rows == total
        assert abs(estimate - counts[name]) <= total / 2000 <= counts[name]


def test_radius_counts(tables, crowded):
    places, probes = (
        globe.BruteForcePlaces(tables.rows(name))
        for name in ("poi_stage", "point_probes")
    )
    estimates = dict(jobs.approx_radius_counts(tables.spark, tables.folder).collect())
    assert len(estimates) == len(probes.rows)
    for point, colocated_probes in plain.group_by(probes.rows, globe.point_of).items():
        (estimate,) = {estimates[probe.probe_id] for probe in colocated_probes}
        assert (
            len(places.within(point, 24_000))
            <= estimate
            <= len(places.within(point, 26_000))
        )
