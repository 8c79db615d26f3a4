"""Approximate aggregations using sketches whose size is independent of the input row count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from placemill.functions.clock import week_start
from placemill.functions.geodesy import located
from placemill.functions.text import normalize_text, normalize_columns, has_text
from placemill.operators.proximity import weighted_distance_join
from placemill.plans.footprints.measures import with_area
from placemill.plans.markets.sites import aggregate_weighted_sites
from placemill.plans.search.probes import build_search_disks
from placemill.plans.staging.cleaning import clean_postal_code
from placemill.plans.warehouse.dimensions import LOCATION_COLUMNS
from placemill.session import get_shuffle_partitions

# HyperLogLog with 2**14 registers has a relative error of about 0.8%.
_HLL_LG_CONFIG_K = 14
_DIMENSION_KEYS = {
    "ids": ["id"],
    "names": ["location_name"],
    "postal_areas": ["city", "postal_code"],
    "locations": LOCATION_COLUMNS,
}


def country_sketches(stage: DataFrame) -> DataFrame:
    """Compute ``row_count`` and a HyperLogLog sketch of each large dimension, per country."""
    places = stage.withColumn("postal_code", clean_postal_code())
    sketches = (
        _hll_sketch(
            xxhash64(
                *(normalize_text(col(name).cast("string")) for name in key_columns)
            )
        ).alias(dimension)
        for dimension, key_columns in _DIMENSION_KEYS.items()
    )
    by_country = places.groupBy(*normalize_columns("country_code"))
    return by_country.agg(count("*").alias("row_count"), *sketches)


def estimate_dimension_cardinalities(sketches: DataFrame) -> DataFrame:
    """Estimate cardinalities per country and, by merging the ``country_sketches``, in total."""
    merged = sketches.agg(
        lit("total").alias("geo_level"),
        lit(None).cast("string").alias("country_code"),
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in _DIMENSION_KEYS),
    )
    all_levels = merged.unionByName(sketches.withColumn("geo_level", lit("country")))
    return all_levels.withColumns(
        {name: hll_sketch_estimate(name) for name in _DIMENSION_KEYS}
    )


def estimate_brand_reach(stage: DataFrame, probes: DataFrame) -> DataFrame:
    """Estimate the distinct callers with each brand in their radius, per week and to date."""
    valid_probes = probes.dropna(subset=["caller_id", "asked_at"])
    searches = build_search_disks(
        valid_probes, "caller_id", week_start("asked_at").alias("week_start")
    )
    brand_sites = aggregate_weighted_sites(stage.filter(has_text("brand")), "brand")
    cumulative_window = Window.partitionBy("brand").orderBy("week_start")
    return (
        weighted_distance_join(searches, brand_sites, "radius_m", labels=["brand"])
        .select("brand", "week_start", "caller_id")
        .distinct()
        .groupBy("brand", "week_start")
        .agg(_hll_sketch(col("caller_id")).alias("sketch"))
        .select(
            "brand",
            "week_start",
            hll_sketch_estimate("sketch").alias("callers"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "callers_to_date"
            ),
        )
    )


def estimate_footprint_quantiles(stage: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 footprint area per category, within 0.05% rank error."""
    return (
        with_area(stage)
        .filter(col("polygon").isNotNull())
        .groupBy(*normalize_columns("top_category"))
        .agg(
            count("*").alias("footprints"),
            percentile_approx("area_m2", [0.5, 0.9, 0.99], 2000).alias("q"),
        )
        .selectExpr(
            "top_category",
            "footprints",
            "q[0] as p50_m2",
            "q[1] as p90_m2",
            "q[2] as p99_m2",
        )
    )


def estimate_frequent_names(stage: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find names in at least ``1 / inverse_support`` of the named rows, without shuffling names.

    Each task builds a frequent-items sketch whose error is under 25% of that threshold, so a
    cutoff at 75% of it gives no false negatives and excludes all names below 50% of it.
    Sketches are merged in two stages so that no single task has to merge them all.
    """
    max_items_tracked = 12 * inverse_support
    num_merge_groups = int(get_shuffle_partitions(stage.sparkSession) ** 0.5)
    return (
        stage.filter(has_text("location_name"))
        .select(
            normalize_text("location_name").alias("name"),
            (spark_partition_id() % num_merge_groups).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(name, {max_items_tracked}) as sketch"),
        )
        # Group by a constant so that empty input yields no rows instead of an unreadable sketch.
        .groupBy(lit("all"))
        .agg(
            F.sum("rows").alias("named_rows"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) as sketch"),
        )
        .selectExpr(
            "named_rows",
            f"inline(approx_top_k_estimate(sketch, {2 * inverse_support}))",
        )
        .filter(f"count * {inverse_support} >= 0.75 * named_rows")
        .selectExpr("item as location_name", "count as estimated_rows", "named_rows")
    )


def estimate_radius_counts(
    stage: DataFrame,
    probes: DataFrame,
    radius_m: float = 25_000.0,
    slack_m: float = 990.0,
) -> DataFrame:
    """Estimate the number of places within ``radius_m`` of each probe.

    Only places within ``slack_m`` of the search boundary may be miscounted.
    """
    centres = located(probes, "centre").select("probe_id", "centre")
    matches = weighted_distance_join(
        centres, aggregate_weighted_sites(stage), radius_m, slack_m=slack_m
    )
    totals = matches.groupBy("probe_id").agg(F.sum("weight").alias("estimated_pois"))
    return (
        centres.select("probe_id")
        .join(totals, "probe_id", "left")
        .fillna({"estimated_pois": 0})
    )


def _hll_sketch(value: Column) -> Column:
    return hll_sketch_agg(value, _HLL_LG_CONFIG_K)
