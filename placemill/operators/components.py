"""Connected components by randomized contraction, for graphs of any size and diameter.

Each task merges the nodes connected by its local edges, each node takes the best-ranked root found
by any task, and the edges between those roots form the contracted graph for the next pass. Each
pass uses a new pseudo-random ranking and removes at least a quarter of the nodes on average, even
from one long chain (Bögeholz, Brand and Todor, "In-database connected component analysis").
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from placemill.functions.kernels import merge_locally
from placemill.operators.joins import lookup_join
from placemill.sources.scratch import materialize, materialize_with_cleanup


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``one``, ``other``) with its ``component``.

    Nodes are 64-bit integers, and a component is identified by its smallest node. Nodes that have
    only self-loops are omitted.
    """

    def label_components() -> DataFrame:
        roots = _find_roots(
            materialize(edges.select("one", "other").filter("one != other")), seed=0
        )
        component_ids = roots.groupBy("root").agg(F.min("node").alias("component"))
        return lookup_join(roots, component_ids, "root").select("node", "component")

    return materialize_with_cleanup(edges.sparkSession, label_components)


def _find_roots(edges: DataFrame, seed: int) -> DataFrame:
    roots = materialize(
        edges.hint("rebalance", "one")
        .mapInArrow(
            partial(merge_locally, seed=seed), "node long, root long, priority long"
        )
        .groupBy("node")
        .agg(min_by("root", "priority").alias("root"))
    )
    contracted_edges = materialize(
        edges.join(roots.selectExpr("node as one", "root as one_root"), "one")
        .join(roots.selectExpr("node as other", "root as other_root"), "other")
        .filter("one_root != other_root")
        .selectExpr(
            "least(one_root, other_root) as one",
            "greatest(one_root, other_root) as other",
        )
        .distinct()
    )
    if contracted_edges.isEmpty():
        return roots
    parent_roots = _find_roots(contracted_edges, seed + 1).selectExpr(
        "node as root", "root as higher"
    )
    return materialize(
        roots.join(parent_roots, "root", "left").selectExpr(
            "node", "coalesce(higher, root) as root"
        )
    )
