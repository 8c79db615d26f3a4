"""Single-linkage clustering of nearby points without enumerating all pairs in dense areas.

A *micro-cluster* (the ``clump`` column) holds the points in a grid cube small enough that they are
all within reach of each other. No edges are needed inside a micro-cluster, and a single pair of
points within reach is enough to link two of them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, struct

from placemill.functions import boxes
from placemill.functions.vectors import AXES, norm_sql
from placemill.operators.joins import semi_join
from placemill.operators.proximity import knn_join
from placemill.sources.scratch import materialize

# The representative points of two linked micro-clusters are at most this many times the reach apart.
REACH_MULTIPLIER = 3


def micro_cluster_id(reach_m: float, keys: Sequence[str] = ()) -> Column:
    """Return the micro-cluster id for a row's ``position``, partitioned by ``keys``."""
    side_m = 0.999 * reach_m / math.sqrt(3)
    return struct(
        *(expr(f"floor(position.{a} / {side_m}D) as {a}") for a in AXES), *keys
    )


def summarize_micro_clusters(points: DataFrame) -> DataFrame:
    """Return each ``clump`` with its bounding box (``extent``) and representative point.

    The representative is the point with the lowest ``row_id``; its ``position`` is included.
    """
    first_position = struct(*(min_by(f"position.{a}", "row_id").alias(a) for a in AXES))
    return materialize(
        points.groupBy("clump").agg(
            F.min("row_id").alias("row_id"),
            first_position.alias("position"),
            boxes.bounding_box_agg("position").alias("extent"),
        )
    )


def to_join_sides(micro_clusters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return micro-clusters as the centre (``one``) and point (``other``) sides of a distance join."""
    cluster_struct = struct("clump", "row_id", "extent")
    return (
        micro_clusters.select(
            cluster_struct.alias("one"), col("position").alias("centre")
        ),
        micro_clusters.select(cluster_struct.alias("other"), "position"),
    )


def extents_within_reach(reach_m: float) -> Column:
    """Check whether two micro-clusters' extents are within reach, for one ordering of each pair."""
    gap = norm_sql(lambda a: f"""greatest(one.extent.low.{a} - other.extent.high.{a},
                               other.extent.low.{a} - one.extent.high.{a}, 0D)""")
    return expr(f"one.row_id < other.row_id and {gap} <= {reach_m}")


def find_linked_micro_clusters(
    candidate_pairs: DataFrame, points: DataFrame, reach_m: float
) -> DataFrame:
    """Return representative row ids (``one``, ``other``) of micro-clusters with points in reach.

    ``candidate_pairs`` is a distance join of ``to_join_sides`` within ``REACH_MULTIPLIER`` times
    the reach, filtered by ``extents_within_reach``. The representative points resolve most pairs;
    only the remaining pairs need a search over the other points.
    """
    candidate_pairs = materialize(candidate_pairs.select("one", "other", "distance_m"))
    id_exprs = ["one.row_id as one", "other.row_id as other"]
    unresolved_pairs = candidate_pairs.filter(col("distance_m") > reach_m).selectExpr(
        *id_exprs,
        "one.clump as clump",
        "other.clump as target",
        "other.extent as target_extent",
    )
    query_points = (
        points.join(unresolved_pairs, "clump")
        .filter(
            f"{boxes.min_chord_to_box_sql('position', 'target_extent')} <= {reach_m}"
        )
        .selectExpr(
            "one", "other", "row_id as scout", "position as centre", "target as clump"
        )
    )
    target_points = semi_join(points, unresolved_pairs.selectExpr("target as clump"))
    knn_matches = knn_join(
        query_points,
        target_points.select("clump", "row_id", "position"),
        reach_m,
        per=["scout", "other"],
        tie="row_id",
        keys=["clump"],
    )
    direct_links = candidate_pairs.filter(col("distance_m") <= reach_m).selectExpr(
        *id_exprs
    )
    return direct_links.unionByName(knn_matches.select("one", "other").distinct())
