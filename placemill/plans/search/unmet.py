"""Analysis of zero-result searches, by city and by map tile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnull,
    lit,
    when,
)

from placemill.functions.geodesy import located
from placemill.functions.text import normalize_text, has_text
from placemill.operators import similarity
from placemill.operators.joins import balanced_join, lookup_join
from placemill.operators.proximity import knn_join
from placemill.operators.ranking import top_n_per_group
from placemill.plans.maps.tiles import with_tile
from placemill.plans.search.criteria import distinct_requests, with_criteria
from placemill.plans.search.probes import build_search_disks
from placemill.sources.scratch import materialize


def find_unmet_demand(stage: DataFrame, requests: DataFrame) -> DataFrame:
    """Return zero-result city and category pairs with their demand, reason and suggested city."""
    city = normalize_text("city").alias("city")
    place_counts = materialize(
        stage.groupBy(city, normalize_text("top_category").alias("category")).count()
    )
    unmet_demand = materialize(
        with_criteria(distinct_requests(requests, "caller_id"))
        .filter(has_text("city") & has_text("poi_category"))
        .filter(~has_text("area") & ~has_text("wkt_polygon"))
        .groupBy(city, normalize_text("poi_category").alias("category"))
        .agg(count("*").alias("requests"), count_distinct("caller_id").alias("callers"))
        .join(place_counts, ["city", "category"], "left_anti")
    )
    city_counts = place_counts.groupBy("city").agg(F.sum("count").alias("city_rows"))
    category_counts = place_counts.groupBy("category").agg(
        F.sum("count").alias("category_rows")
    )
    unknown_cities = (
        unmet_demand.select("city").distinct().join(city_counts, "city", "left_anti")
    )
    reason = (
        when(isnull("city_rows"), "unknown_city")
        .when(isnull("category_rows"), "unknown_category")
        .otherwise("not_in_city")
    )
    city_lookup = city_counts.unionByName(
        _suggest_cities(unknown_cities, city_counts), allowMissingColumns=True
    )
    return lookup_join(
        lookup_join(unmet_demand, city_lookup, "city"), category_counts, "category"
    ).select(
        "city",
        "category",
        "requests",
        "callers",
        reason.alias("reason"),
        "suggested_city",
    )


def find_underserved_tiles(
    stage: DataFrame,
    probes: DataFrame,
    zoom: int = 13,
    max_distance_m: float = 100_000.0,
) -> DataFrame:
    """Return the map tile and category pairs that had zero-result radius searches.

    Each row counts all ``searches``, the ``empty_searches`` and their distinct ``callers``. It also
    has the empty searches' mean distance to the nearest match, if any, within ``max_distance_m``.
    """
    category = normalize_text("top_category").alias("category")
    tiled_probes = with_tile(probes.filter(has_text("top_category")), zoom)
    searches = build_search_disks(
        tiled_probes, "probe_id", "caller_id", "tile_x", "tile_y", category
    )
    nearest = knn_join(
        searches.withColumn("horizon_m", greatest("radius_m", lit(max_distance_m))),
        located(stage).select("row_id", "position", category),
        "horizon_m",
        per=["probe_id"],
        tie="row_id",
        keys=["category"],
    )
    is_empty = isnull("distance_m") | (col("distance_m") > col("radius_m"))
    return (
        searches.join(nearest.select("probe_id", "distance_m"), "probe_id", "left")
        .groupBy("tile_x", "tile_y", "category")
        .agg(
            count("*").alias("searches"),
            count_if(is_empty).alias("empty_searches"),
            count_distinct(when(is_empty, col("caller_id"))).alias("callers"),
            avg(when(is_empty, col("distance_m"))).alias("mean_nearest_m"),
        )
        .filter("empty_searches > 0")
    )


def _suggest_cities(unknown_cities: DataFrame, city_counts: DataFrame) -> DataFrame:
    """Match unknown cities to known ones by edit distance, breaking ties by highest place count."""
    known_cities = city_counts.filter("city != ''").withColumnRenamed(
        "city", "suggested_city"
    )
    candidates = balanced_join(
        similarity.under_nearby_edit_keys(unknown_cities, "city").hint("merge"),
        similarity.under_own_edit_keys(known_cities, "suggested_city"),
        ["key"],
    )
    edit_distance = similarity.bounded_levenshtein("city", "suggested_city")
    matches = candidates.withColumn("edits", edit_distance).filter("edits >= 0")
    best_matches = top_n_per_group(
        matches, ["city"], ["edits", desc("city_rows"), "suggested_city"], 1
    )
    return best_matches.select("city", "suggested_city")
