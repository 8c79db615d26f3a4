"""Spatial analysis of catchments, polygon density, competitors and category co-location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    every,
    expr,
    isnull,
    when,
)

from placemill.functions.geodesy import located
from placemill.functions.text import normalize_columns, has_text, null_if_empty
from placemill.operators.containment import point_in_polygon_join, prepare_areas
from placemill.operators.joins import lookup_join
from placemill.operators.proximity import knn_join, weighted_distance_join
from placemill.operators.ranking import most_frequent
from placemill.plans.footprints.measures import with_area
from placemill.plans.markets.sites import aggregate_weighted_sites
from placemill.plans.search.probes import build_search_disks
from placemill.session import run_concurrently
from placemill.sources.scratch import materialize


def compute_catchment_mix(stage: DataFrame, probes: DataFrame) -> DataFrame:
    """Summarize the places within each valid probe's radius by category.

    Each row has the place count, brand count, nearest distance and share of the catchment.
    """
    sites = aggregate_weighted_sites(stage, "top_category", "brand")
    disks = build_search_disks(probes, "probe_id")
    group_cols = ["probe_id", "top_category"]
    has_all_distances = every(col("distance_m").isNotNull())
    mix = materialize(
        weighted_distance_join(
            disks, sites, "radius_m", labels=["top_category", "brand"]
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("weight").alias("poi_count"),
            count_distinct(null_if_empty("brand")).alias("brand_count"),
            when(has_all_distances, F.min("distance_m")).alias("nearest_m"),
        )
    )
    # Dense cells counted in aggregate have no distance, so find the nearest place with a kNN join.
    missing_nearest = mix.filter(isnull("nearest_m")).select(*group_cols)
    if not missing_nearest.isEmpty():
        centres = missing_nearest.join(disks, "probe_id")
        nearest = knn_join(
            centres,
            sites,
            "radius_m",
            per=group_cols,
            tie="row_id",
            keys=["top_category"],
        )
        mix = mix.join(nearest.select(*group_cols, "distance_m"), group_cols, "left")
        mix = mix.withColumn("nearest_m", coalesce("nearest_m", "distance_m")).drop(
            "distance_m"
        )
    catchment_total = F.sum("poi_count").over(Window.partitionBy("probe_id"))
    return mix.withColumn("share", col("poi_count") / catchment_total)


def compute_area_density(stage: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute the place count, main category, size and place density of each area.

    Areas are deduplicated by WKT so that identical polygons are searched only once.
    """
    distinct_wkts = areas.groupBy("polygon_wkt").agg(F.min("area_id").alias("drawing"))
    valid_polygons = with_area(distinct_wkts).filter(col("polygon").isNotNull())
    polygons, sites = run_concurrently(
        stage.sparkSession,
        lambda: prepare_areas(valid_polygons),
        lambda: aggregate_weighted_sites(stage, "top_category"),
    )
    poi_stats = (
        point_in_polygon_join(polygons.select("drawing", "shape", "box"), sites)
        .groupBy("drawing", "top_category")
        .agg(F.sum("weight").alias("places"))
        .groupBy("drawing")
        .agg(
            F.sum("places").alias("poi_count"),
            most_frequent("top_category", "places").alias("main_category"),
        )
    )
    summaries = polygons.join(poi_stats, "drawing", "left").selectExpr(
        "polygon_wkt",
        "coalesce(poi_count, 0) as poi_count",
        "main_category",
        "area_m2 / 1e6D as area_km2",
    )
    return areas.join(summaries, "polygon_wkt", "left").selectExpr(
        "area_id",
        "poi_count",
        "main_category",
        "area_km2",
        "try_divide(poi_count, area_km2) as pois_per_km2",
    )


def find_nearest_competitors(stage: DataFrame, radius_m: float = 10_000.0) -> DataFrame:
    """Find each chain outlet's nearest competitor and count its competitors within 500 m.

    A competitor is an outlet of another brand in the same category.
    """
    outlets = located(stage.filter(has_text("brand") & has_text("top_category")))
    outlets = materialize(
        outlets.select(
            "row_id", *normalize_columns("brand", "top_category"), "position"
        )
    )
    centres = outlets.withColumnRenamed("position", "centre")

    def find_nearest() -> DataFrame:
        competitors = outlets.withColumnsRenamed(
            {"row_id": "rival_row_id", "brand": "rival_brand"}
        )
        return knn_join(
            centres,
            competitors,
            radius_m,
            per=["row_id"],
            tie="rival_row_id",
            keys=["top_category"],
            unlike=("brand", "rival_brand"),
        ).select("row_id", "rival_row_id", "rival_brand", "distance_m")

    def count_nearby() -> DataFrame:
        """Count competitors as all outlets in the category (scope '') minus same-brand outlets."""
        scope_expr = "explode(array('', brand)) as scope"
        sites = (
            outlets.selectExpr("top_category", "position", scope_expr)
            .groupBy("top_category", "scope", "position")
            .agg(expr("sum(if(scope = '', 1, -1)) as weight"))
        )
        scoped_centres = centres.selectExpr(
            "row_id", "top_category", "centre", scope_expr
        )
        neighbours = weighted_distance_join(
            scoped_centres, materialize(sites), 500.0, keys=["top_category", "scope"]
        )
        return neighbours.groupBy("row_id").agg(F.sum("weight").alias("rivals_500m"))

    nearest, counts = run_concurrently(stage.sparkSession, find_nearest, count_nearby)
    return (
        outlets.select("row_id", "brand")
        .join(nearest, "row_id", "left")
        .join(counts, "row_id")
    )


def compute_colocation(stage: DataFrame, radius_m: float = 200.0) -> DataFrame:
    """Measure how often places are within ``radius_m`` of each other, per ordered category pair."""
    sites = aggregate_weighted_sites(
        stage.filter(has_text("top_category")), "top_category"
    )
    centres = sites.selectExpr(
        "row_id as site",
        "top_category as category_a",
        "weight as copies",
        "position as centre",
    )
    points = sites.selectExpr("top_category as category_b", "weight", "position")
    pairs = (
        weighted_distance_join(centres, points, radius_m, labels=["category_b"])
        .groupBy("site", "category_a", "copies", "category_b")
        .agg(expr("sum(weight) - int(category_a = category_b) as neighbours"))
        .filter("neighbours > 0")
        .groupBy("category_a", "category_b")
        .agg(
            expr("sum(copies * neighbours) as pair_count"),
            F.sum("copies").alias("rows_with_neighbour"),
        )
    )
    totals = centres.groupBy("category_a").agg(F.sum("copies").alias("all_rows"))
    joined = lookup_join(pairs, totals, "category_a")
    return joined.withColumn("share", expr("rows_with_neighbour / all_rows")).drop(
        "all_rows"
    )
