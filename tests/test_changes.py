"""Tests for change feed processing, including independence from batch boundaries."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np

from placemill.plans.changes import jobs
from placemill.plans.changes.current import CurrentPlaces
from placemill.plans.changes.growing_dimensions import AppendOnlyDimensions
from placemill.sources.tables import split_into_deliveries
from tests.support import globe, plain
from tests.support.tables import assert_same_rows, fold


def test_merge_handles_out_of_order_and_replayed_batches(awkward, tmp_path):
    places = CurrentPlaces(awkward.spark, str(tmp_path))
    places.start_from(awkward.frame("poi_stage"))
    newest_first = split_into_deliveries(awkward.frame("poi_changes"), "changed_at", 4)[
        ::-1
    ]
    for batch_id, batch_df in enumerate([*newest_first, newest_first[1]], start=1):
        places.merge(batch_id, batch_df)
    assert places.effect_of(5).isEmpty()
    assert_same_rows(places.read().collect(), awkward.run(jobs.poi_upsert))


def test_member_ids_are_independent_of_batching_and_replays(awkward, tmp_path):
    dimensions = AppendOnlyDimensions(awkward.spark, str(tmp_path))
    dimensions.start_from(awkward.frame("poi_stage"))
    first, second, third = split_into_deliveries(
        awkward.frame("poi_changes"), "received_at", 3
    )
    for batch_id, batch_df in [
        (1, first),
        (1, first),
        (2, second),
        (3, second),
        (4, third),
    ]:
        dimensions.add(batch_id, batch_df)
    assert_same_rows(
        dimensions.read().collect(), awkward.run(jobs.dimension_incremental_load)
    )


def test_turnover(tables):
    counts = defaultdict(lambda: np.zeros(4, dtype=int))
    for timeline in plain.build_timelines(tables).values():
        states = {
            event.changed_at: None if event.is_delete else event for event in timeline
        }
        for (_, old), (changed_at, new) in pairwise([(None, None), *states.items()]):
            points = [globe.point_of(state) for state in (old, new) if state]
            flags = [
                bool(new and not old),
                bool(old and not new),
                bool(old and new and all(points) and globe.vincenty(*points)[0] > 100),
                bool(
                    old and new and fold(old.location_name) != fold(new.location_name)
                ),
            ]
            if any(flags) and changed_at > datetime.min:
                week = changed_at.date() - timedelta(days=changed_at.weekday())
                place = new or old
                counts[
                    week, fold(place.country_code), fold(place.top_category)
                ] += flags
    expected = [(*group_key, *totals.tolist()) for group_key, totals in counts.items()]
    assert_same_rows(tables.run(jobs.place_turnover), expected)


def test_as_of_search_returns_versions_current_at_request_time(tables):
    timelines = plain.build_timelines(tables)
    events = [event for timeline in timelines.values() for event in timeline]
    expected = []
    for probe, matches in plain.compute_catchments(tables, events):
        for event, distance_m in matches if probe.asked_at else ():
            history = [
                e for e in timelines[fold(event.id)] if e.changed_at <= probe.asked_at
            ]
            if history and history[-1] is event and not event.is_delete:
                expected.append(
                    (probe.probe_id, fold(event.id), event.change_id, distance_m)
                )
    assert_same_rows(tables.run(jobs.search_radius_as_of), expected)
