"""Tests for the shared operators on skewed inputs with hot keys or spatial hotspots."""

import random
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    expr,
    spark_partition_id,
    xxhash64,
)

from placemill.functions.geodesy import distance, located, to_position
from placemill.operators import proximity
from placemill.operators.components import connected_components
from placemill.operators.forest import Forest
from placemill.operators.joins import balanced_join, lookup_join
from placemill.operators.ordering import OrderedGroups, with_row_number
from placemill.operators.ranking import top_n_per_group
from placemill.operators.similarity import (
    bounded_levenshtein,
    under_nearby_edit_keys,
    under_own_edit_keys,
)
from tests.support import globe, plain
from tests.support.tables import assert_same_rows, get_executed_plan

NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def compute_distances(spark, pairs):
    df = spark.createDataFrame(
        np.array(pairs, dtype=float).tolist(), ["a", "b", "c", "d"]
    )
    endpoints = df.select(
        to_position("a", "b").alias("one"), to_position("c", "d").alias("other")
    )
    return [
        distance_m
        for (distance_m,) in endpoints.select(distance("one", "other")).collect()
    ]


def test_distance_matches_vincenty_at_all_scales(spark):
    rng = np.random.default_rng(1)
    starts = rng.uniform((-90, -180), (90, 180), (3000, 2))
    offsets = rng.uniform(-1, 1, (3000, 2)) * 10 ** rng.uniform(-5, 2.2, (3000, 1))
    ends = np.clip(starts + offsets, (-90, -180), (90, 180))
    expected = globe.vincenty(starts, ends)
    assert compute_distances(spark, np.hstack([starts, ends])) == pytest.approx(
        expected, rel=3e-7, abs=1e-7
    )


def test_distance_matches_published_values_near_antipodes(spark):
    """Check half a meridian and the example in Karney's "Algorithms for geodesics" (2013)."""
    pairs = [
        (0, 0, 0, 180),
        (90, 0, -90, 0),
        (30, 10, -30, -170),
        (-30, 0, 29.9, 179.8),
    ]
    expected = [20_003_931.459] * 3 + [19_989_832.828]
    assert compute_distances(spark, pairs) == pytest.approx(expected, rel=1e-8)


def test_balanced_join_spreads_hot_key_across_partitions(spark):
    left = spark.range(12_000).selectExpr("id as a", "if(id % 3 = 0, -1, id) as key")
    actual = balanced_join(left, left.withColumnRenamed("a", "b"), ["key"])
    expected = left.join(left.withColumnRenamed("a", "b"), "key")
    checksum = count("*"), bit_xor(xxhash64("a", "b"))
    assert actual.agg(*checksum).first() == expected.agg(*checksum).first()
    assert largest_partition_fraction(actual) < 0.35


def test_lookup_join_on_aggregate_uses_aqe_skew_join(spark, settings):
    settings(
        NO_BROADCAST
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    df = spark.range(0, 90_000, 1, 16).selectExpr("id", "if(id % 3 = 0, -1, id) as key")
    joined = lookup_join(df, df.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(joined)


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="type of id"):
        lookup_join(spark.range(1), spark.range(1).selectExpr("int(id) as id"), "id")


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr("id", "id % 2 as key")
    assert ", 3, Partial" in get_executed_plan(
        top_n_per_group(df, ["key"], [desc("id")], 3)
    )


def test_row_numbers_follow_sort_order_across_partitions(spark, settings):
    settings(NO_COALESCE)
    df = spark.range(3000).selectExpr("id * 7919 % 3000 as value").repartition(5)
    df = df.selectExpr(
        "value", "if(value < 10, 'é', if(value < 2900, 'z', 'A')) as kind"
    )
    assert all(
        row.n == row.value + 1 for row in with_row_number(df, "n", ["value"]).collect()
    )
    min_values = {"é": 0, "z": 10, "A": 2900}
    per_kind = with_row_number(df, "n", ["value"], per="kind").collect()
    assert all(row.n == row.value - min_values[row.kind] + 1 for row in per_kind)
    sparse = with_row_number(
        spark.range(0, 100, 1, 10).filter("id > 35 and id not between 50 and 69"), "n"
    )
    assert sorted(row.n for row in sparse.collect()) == list(range(1, 45))


def test_running_total_lag_and_lead_span_blocks_of_a_skewed_group(spark, settings):
    settings(NO_COALESCE)
    df = spark.range(2000).selectExpr(
        "id", "if(id % 2 = 0, 50, id % 101) as key", "id % 7 as amount"
    )
    groups = OrderedGroups.of(df, ["key"], ["id"])
    assert groups.blocked.filter("key = 50").select("_block").distinct().count() > 3
    nullable_amount = expr("nullif(amount, 3)")
    windowed = groups.with_running_total("total", col("amount"))
    windowed = windowed.with_previous("previous", nullable_amount).with_next(
        "next", nullable_amount
    )
    for group in plain.group_by(
        sorted(windowed.rows.collect()), lambda row: row.key
    ).values():
        values = [
            None,
            *(None if row.amount == 3 else row.amount for row in group),
            None,
        ]
        assert [row.total for row in group] == list(
            accumulate(row.amount for row in group)
        )
        assert [(row.previous, row.next) for row in group] == list(
            zip(values, values[2:])
        )


def test_connected_components_on_chain_star_and_random_graphs(spark, settings):
    settings(NO_COALESCE)
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(5000)] + [(-1, -n) for n in range(2, 3000)]
    edges += [tuple(rng.sample(range(10**12, 10**12 + 3000), 2)) for _ in range(1500)]
    expected = plain.components({node for edge in edges for node in edge}, edges)
    actual = connected_components(spark.createDataFrame(edges, "one long, other long"))
    assert dict(actual.collect()) == expected


def test_forest_handles_deep_chain_and_long_cycle(spark):
    chain = spark.range(1, 3000).selectExpr("id as node", "id - 1 as parent")
    cycle = spark.range(700).selectExpr(
        "-1 - id as node", "-1 - (id + 1) % 500 as parent"
    )
    forest = Forest.of(chain.union(cycle))
    assert forest.looping.count() == 700
    assert_same_rows(forest.roots().collect(), [(n, 0, n) for n in range(1, 3000)])
    descendants = forest.descendants().collect()
    assert_same_rows(descendants, [(n, 2999 - n, 2999 - n) for n in range(2999)])


def test_weighted_distance_join_preaggregates_dense_points(spark, monkeypatch):
    monkeypatch.setattr(proximity, "WORTHWHILE_PAIRS", 0)
    dense_grid = spark.range(250_000).selectExpr(
        "id", "50 + id div 500 / 1e5D as latitude", "10 + id % 500 / 1e5D as longitude"
    )
    centres = located(dense_grid.filter("id % 5003 = 0"), "centre").select(
        "id", "centre"
    )
    points = located(dense_grid).selectExpr("position", "1L as weight")
    aggregated = proximity.weighted_distance_join(centres, points, 200.0)
    pairs = proximity.distance_join(centres, points, 200.0)
    assert_same_rows(
        *(df.groupBy("id").sum("weight").collect() for df in (aggregated, pairs))
    )
    assert aggregated.count() < pairs.count() / 10


@pytest.mark.parametrize("spot", [(0.001, 0.001), (1, 1), (0, 60), (70, 0), (2, 177)])
def test_distance_joins_are_exact_when_radius_bisects_a_cluster(spark, crowded, spot):
    rng = np.random.default_rng(6)
    cluster = spot + rng.normal(0, 0.0002, (300, 2))
    radius_m = float(np.median(globe.vincenty((0, 0), cluster)))
    points = located(spark.createDataFrame(cluster.tolist(), ["latitude", "longitude"]))
    points = points.selectExpr("position", "1L as weight")
    centre = located(
        spark.sql("select 0 as latitude, 0 as longitude"), "centre"
    ).select("centre")
    assert proximity.weighted_distance_join(centre, points, radius_m).groupBy().sum(
        "weight"
    ).first() == (150,)
    assert proximity.distance_join(centre, points, radius_m).count() == 150


def test_strings_within_two_edits_share_a_blocking_key(spark):
    rng = random.Random(4)

    def apply_random_edit(text):
        pos = rng.randrange(len(text) + 1)
        return text[:pos] + rng.choice(["", "x", "😀"]) + text[pos + rng.randrange(2) :]

    texts = [
        "".join(rng.choices("abcdefgé😀", k=rng.randrange(30))) for _ in range(3000)
    ]
    pairs = spark.createDataFrame(
        [(text, apply_random_edit(apply_random_edit(text))) for text in texts],
        "a string, b string",
    )
    matched = under_own_edit_keys(pairs, "a").intersect(
        under_nearby_edit_keys(pairs, "b")
    )
    assert pairs.subtract(matched.drop("key")).collect() == []


def test_levenshtein_counts_multibyte_code_points_as_one_character(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("aé語😀", k=rng.randrange(9))) for _ in range(20_000)]
    pairs = spark.createDataFrame(list(pairwise(texts)), "a string, b string")
    for a, b, edits in pairs.withColumn(
        "edits", bounded_levenshtein("a", "b")
    ).collect():
        assert edits == (plain.edits(a, b) if plain.edits(a, b) <= 2 else -1), (a, b)
