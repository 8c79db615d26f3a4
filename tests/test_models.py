"""Tests for held-out accuracy on the large sample and valid output with little training data."""

import math
from collections import Counter
from datetime import datetime, time, timedelta
from statistics import mean

import numpy as np

from placemill.plans.models import jobs
from placemill.plans.models.matching import predict_match_scores
from tests.support import plain
from tests.support.tables import assert_same_rows, fold


def held_out(rows):
    return [row for row in rows if row.row_use == "test"]


def test_category_prediction_accuracy(large_sample):
    test_rows = held_out(large_sample.run(jobs.category_prediction))
    assert mean(row.predicted_category == row.true_category for row in test_rows) >= 0.8


def test_every_non_training_row_gets_a_known_category(awkward):
    stage = awkward.rows("poi_stage")
    train_labels = {
        row.row_id: fold(row.top_category)
        for row in stage
        if fold(row.top_category) and row.row_id % 5
    }
    predictions = awkward.run(jobs.category_prediction)
    assert sorted(row.row_id for row in predictions) == [
        r.row_id for r in stage if r.row_id not in train_labels
    ]
    assert all(row.predicted_category in train_labels.values() for row in predictions)
    assert all(0 <= row.confidence <= 1 for row in predictions)


def test_predicted_areas_are_mostly_within_a_factor_of_two(large_sample):
    predictions = large_sample.run(jobs.footprint_area_model)
    assert all(0 < row.predicted_area_m2 < math.inf for row in predictions)
    assert (
        mean(
            0.5 <= r.predicted_area_m2 / r.true_area_m2 <= 2
            for r in held_out(predictions)
        )
        >= 0.5
    )


def test_models_fit_one_training_row_and_return_nulls_without_any(build):
    labelled_row = {
        "row_id": 1,
        "top_category": "Ferries",
        "polygon_wkt": "POLYGON ((0 0, 1 0, 1 1, 0 0))",
    }
    one_label = build(poi_stage=[labelled_row, {"row_id": 2}])
    no_labels = build(poi_stage=[{"row_id": 2}])
    assert one_label.run(jobs.category_prediction) == [
        (2, "fill", None, "ferries", 1.0)
    ]
    assert one_label.run(jobs.footprint_area_model)[0].predicted_area_m2 > 0
    assert no_labels.run(jobs.category_prediction) == [(2, "fill", None, None, None)]
    assert no_labels.run(jobs.footprint_area_model) == [(2, "fill", None, None)]


def test_duplicate_match_accuracy(large_sample):
    test_rows = held_out(large_sample.run(jobs.duplicate_match_model))
    assert mean(row.predicted == row.same_place for row in test_rows) >= 0.9


def test_match_scores_are_symmetric(awkward):
    stage = awkward.frame("poi_stage")
    labels = awkward.frame("match_labels")
    unlabelled = labels.selectExpr(
        "label_id + 1000", "row_id_a", "row_id_b", "int(null)"
    )
    swapped = labels.selectExpr("label_id + 2000", "row_id_b", "row_id_a", "int(null)")
    scored = predict_match_scores(
        stage, labels.union(unlabelled).union(swapped)
    ).collect()
    scores = {row.label_id: row.match_score for row in scored}
    assert all(0 <= score <= 1 for score in scores.values())
    assert all(
        scores[label_id] == scores[label_id + 1000]
        for label_id in scores
        if label_id // 1000 == 1
    )
    assert all((row.row_use == "fill") == (row.same_place is None) for row in scored)


def test_match_model_handles_single_class_labels(build):
    labels = [
        {"label_id": n, "row_id_a": 1, "row_id_b": 1, "same_place": 1} for n in (4, 5)
    ]
    tables = build(poi_stage=[{"row_id": 1}], match_labels=labels)
    assert tables.run(jobs.duplicate_match_model) == [(5, "test", 1, 1.0, 1)]


def test_forecast_beats_constant_baseline(large_sample):
    timestamps = [request.requested_at for request in plain.requests(large_sample)]
    start = datetime.combine(max(timestamps).date() - timedelta(days=6), time())
    baseline = sum(ts < start for ts in timestamps) / (
        (start.date() - min(timestamps).date()).days * 24
    )
    actual = Counter(ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps)
    forecast = large_sample.run(jobs.search_volume_forecast)
    hours = [start + timedelta(hours=n) for n in range(168)]
    assert_same_rows(
        [row[:2] for row in forecast], [(hour, actual[hour]) for hour in hours]
    )
    mae = mean(abs(row.forecast_requests - row.actual_requests) for row in forecast)
    assert mae <= 0.9 * mean(abs(baseline - row.actual_requests) for row in forecast)


def test_forecast_is_zero_without_history(awkward):
    forecast = awkward.run(jobs.search_volume_forecast)
    assert len({row.hour_start for row in forecast}) == 168
    assert sum(row.actual_requests for row in forecast) == len(plain.requests(awkward))
    assert {row.forecast_requests for row in forecast} == {0.0}


def test_city_types_explain_variance_in_category_mix(large_sample):
    keys = [
        tuple(map(fold, (row.country_code, row.region, row.city, row.top_category)))
        for row in large_sample.rows("poi_stage")
    ]
    counts = Counter(filter(all, keys))
    city_sizes = Counter(key[:3] for key in counts.elements())
    categories = sorted({key[3] for key in counts})
    cities = large_sample.run(jobs.city_types)
    assert {city[:3]: city.poi_count for city in cities} == {
        c: n for c, n in city_sizes.items() if n >= 10
    }

    def sum_of_squares(rows):
        profiles = np.array(
            [[counts[*r[:3], name] / r.poi_count for name in categories] for r in rows]
        )
        return ((profiles - profiles.mean(axis=0)) ** 2).sum()

    clusters = plain.group_by(cities, lambda city: city.city_type)
    assert sorted(clusters) == [1, 2, 3, 4]
    assert sum(map(sum_of_squares, clusters.values())) <= 0.8 * sum_of_squares(cities)


def test_injected_anomalies_rank_first_and_report_main_trait(build):
    def square_wkt(side):
        return f"POLYGON ((10 50, {10 + side} 50, {10 + side} {50 + side}, 10 {50 + side}, 10 50))"

    normal_row = {
        "top_category": "Bakeries",
        "sub_category": "Bread",
        "city": "Datum",
        "latitude": 50,
        "longitude": 10,
        "operation_hours": '{"Mon":"06:00-18:00","Tue":"06:00-18:00"}',
        "polygon_wkt": square_wkt(0.0001),
    }
    anomalies = {
        "size": {"polygon_wkt": square_wkt(0.1)},
        "hours": {"operation_hours": '{"Sun":"03:00-03:30"}'},
        "position": {"latitude": -50},
        "sub_category": {"sub_category": "Tyres"},
    }
    rows = (
        [normal_row | overrides for overrides in anomalies.values()]
        + [normal_row] * 64
        + [{}]
    )
    stage = [row | {"row_id": n} for n, row in enumerate(rows)]
    ranked = sorted(
        build(poi_stage=stage).run(jobs.record_anomaly_scores),
        key=lambda r: r.anomaly_rank,
    )
    assert [row.anomaly_rank for row in ranked] == list(range(1, len(stage) + 1))
    assert [(row.row_id, row.main_trait) for row in ranked[:4]] == list(
        enumerate(anomalies)
    )
    assert ranked[3].anomaly_score > 5 and ranked[4].anomaly_score == 0


def make_city_rows(*category_lists):
    """Build staging rows with one city for each list of categories."""
    places = [
        (f"city {n}", category)
        for n, categories in enumerate(category_lists)
        for category in categories
    ]
    return [
        {
            "row_id": n,
            "country_code": "XA",
            "region": "ZV",
            "city": city,
            "top_category": category,
        }
        for n, (city, category) in enumerate(places)
    ]


def test_rare_categories_distinguish_city_types(build):
    common_categories = [f"common {n % 260}" for n in range(260 * 21)]
    stage = make_city_rows(
        common_categories, *[["rare a"] * 10, ["rare b"] * 10, ["rare c"] * 10] * 2
    )
    types = [
        row.city_type for row in sorted(build(poi_stage=stage).run(jobs.city_types))
    ]
    assert sorted(types[:4]) == [1, 2, 3, 4] and types[1:4] == types[4:]


def test_city_types_with_fewer_distinct_profiles_than_clusters(build):
    stage = make_city_rows([f"common {n}" for n in range(256)], *[["other"] * 10] * 60)
    type_counts = Counter(
        row.city_type for row in build(poi_stage=stage).run(jobs.city_types)
    )
    assert sorted(type_counts) == [1, 2] and sorted(type_counts.values()) == [1, 60]


def test_rare_brand_predicts_category_despite_large_vocabulary(build):
    tags = ",".join(f"tag {n}" for n in range(40_000))
    rows = [(None, "tagged", tags)] * 3 + [
        ("Solo", "local", None),
        ("Solo", None, None),
    ]
    stage = [
        {
            "row_id": n,
            "brand": brand,
            "top_category": category,
            "category_tags": row_tags,
        }
        for n, (brand, category, row_tags) in enumerate(rows, start=1)
    ]
    (prediction,) = build(poi_stage=stage).run(jobs.category_prediction)
    assert prediction.predicted_category == "local"
