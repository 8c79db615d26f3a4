"""Commercial districts as dense, connected clusters of places (exact DBSCAN on a grid)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, lit

from placemill.functions.geodesy import located
from placemill.operators import clumps
from placemill.operators.components import connected_components
from placemill.operators.joins import lookup_join
from placemill.operators.proximity import distance_join
from placemill.operators.ranking import top_n_per_group
from placemill.plans.markets.sites import aggregate_weighted_sites
from placemill.sources.scratch import materialize


def cluster_districts(
    stage: DataFrame, eps_m: float = 100.0, min_places: int = 5
) -> DataFrame:
    """Label each located row as ``core``, ``border`` or ``noise`` and assign its ``district_id``.

    A row is core if at least ``min_places`` rows, including itself, lie within ``eps_m``. Core rows
    within ``eps_m`` of each other share a district, identified by its smallest core ``row_id``.
    A non-core row takes the lowest ``district_id`` among the core rows within ``eps_m``.
    """
    sites = aggregate_weighted_sites(stage).withColumn(
        "clump", clumps.micro_cluster_id(eps_m)
    )
    non_core = materialize(_find_non_core_sites(sites, eps_m, min_places))
    core = materialize(sites.join(non_core, expr("row_id = site"), "left_anti"))
    clustered = materialize(_cluster_core_sites(core, eps_m))
    border_labels = (
        non_core.select(
            col("centre").alias("position"), explode("neighbours").alias("row_id")
        )
        .join(clustered.select("row_id", "district_id"), "row_id")
        .groupBy("position")
        .agg(
            lit("border").alias("point_kind"), F.min("district_id").alias("district_id")
        )
    )
    core_labels = clustered.selectExpr(
        "position", "'core' as point_kind", "district_id"
    )
    return (
        located(stage)
        .join(core_labels.unionByName(border_labels), "position", "left")
        .selectExpr(
            "row_id", "coalesce(point_kind, 'noise') as point_kind", "district_id"
        )
    )


def _find_non_core_sites(sites: DataFrame, eps_m: float, min_places: int) -> DataFrame:
    """Return each non-core ``site`` with its ``neighbours`` (fewer than ``min_places``).

    Every site in a micro-cluster with a total weight of at least ``min_places`` is core. Only
    sites in sparse micro-clusters need a neighbour search, and few of those fit near any one
    point, so the join is linear in the number of sites.
    """
    sparse_clusters = (
        sites.groupBy("clump")
        .agg(F.sum("weight").alias("total"))
        .filter(col("total") < min_places)
    )
    candidates = lookup_join(sites, sparse_clusters, "clump", "left_semi").selectExpr(
        "row_id as site", "position as centre"
    )
    neighbours = distance_join(materialize(candidates), sites.drop("clump"), eps_m)
    return (
        top_n_per_group(neighbours, ["site"], ["row_id"], min_places)
        .groupBy("site", "centre")
        .agg(F.sum("weight").alias("total"), collect_list("row_id").alias("neighbours"))
        .filter(col("total") < min_places)
    )


def _cluster_core_sites(core: DataFrame, eps_m: float) -> DataFrame:
    summaries = clumps.summarize_micro_clusters(core)
    neighbours = distance_join(
        *clumps.to_join_sides(summaries), clumps.REACH_MULTIPLIER * eps_m
    )
    edges = clumps.find_linked_micro_clusters(
        neighbours.filter(clumps.extents_within_reach(eps_m)), core, eps_m
    )
    district_ids = summaries.join(
        connected_components(edges), expr("row_id = node"), "left"
    ).selectExpr("clump", "coalesce(component, row_id) as district_id")
    return core.join(district_ids, "clump").select("row_id", "position", "district_id")
