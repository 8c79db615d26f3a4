"""Compact service territories: k-means on the unit sphere, for all countries at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_list, lit, sort_array, struct

from placemill.functions.geodesy import is_valid_point
from placemill.functions.text import normalize_columns
from placemill.functions.vectors import AXES
from placemill.operators.ranking import top_n_per_group
from placemill.sources.scratch import materialize

_UNIT_VECTOR_EXPRS = (
    "cos(radians(latitude)) * cos(radians(longitude)) as x",
    "cos(radians(latitude)) * sin(radians(longitude)) as y",
    "sin(radians(latitude)) as z",
)


def assign_territories(stage: DataFrame, k: int = 8, iterations: int = 10) -> DataFrame:
    """Assign each located row a ``territory`` within its country, numbered from 1.

    Centroids are initialized to each country's first ``k`` distinct points, and an empty cluster
    keeps its previous centroid. They are stored in a table with one row per country, so each
    iteration scans the points once and shuffles only partial sums.
    """
    points = materialize(
        stage.filter(is_valid_point())
        .select("row_id", *normalize_columns("country_code"), "latitude", "longitude")
        .selectExpr("*", *_UNIT_VECTOR_EXPRS)
    )
    distinct_points = points.groupBy(
        "country_code", "latitude", "longitude", *AXES
    ).agg(F.min("row_id").alias("row_id"))
    seeds = top_n_per_group(
        distinct_points, ["country_code"], ["row_id"], k, rank="territory"
    )
    centroids = _collect_centroids_by_country(seeds)
    for _ in range(iterations):
        clusters = _assign_nearest_centroid(points, centroids, k).groupBy(
            "country_code", "territory"
        )
        previous = centroids.selectExpr("country_code", "inline(centres)").withColumn(
            "age", lit(1)
        )
        updated = clusters.agg(
            *(avg(axis).alias(axis) for axis in AXES), lit(0).alias("age")
        )
        combined = updated.unionByName(previous).repartition("country_code")
        centroids = _collect_centroids_by_country(
            top_n_per_group(combined, ["country_code", "territory"], ["age"], 1)
        )
    return _assign_nearest_centroid(points, centroids, k).select(
        "row_id", "country_code", "territory"
    )


def _collect_centroids_by_country(centroids: DataFrame) -> DataFrame:
    sorted_centroids = sort_array(collect_list(struct("territory", *AXES)))
    return materialize(
        centroids.groupBy("country_code").agg(sorted_centroids.alias("centres"))
    )


def _assign_nearest_centroid(
    points: DataFrame, centroids: DataFrame, k: int
) -> DataFrame:
    def squared_distance_sql(index: int) -> str:
        return " + ".join(
            f"pow({axis} - get(centres, {index}).{axis}, 2D)" for axis in AXES
        )

    distances_expr = f"array({', '.join(map(squared_distance_sql, range(k)))}) as gaps"
    nearest_expr = "int(array_position(gaps, array_min(gaps))) as territory"
    return (
        points.join(centroids, "country_code")
        .selectExpr("*", distances_expr)
        .selectExpr("*", nearest_expr)
    )
