"""Completeness and consistency reports for the staging table, and sampling for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    inline,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from placemill.functions.text import normalize_text, normalize_columns, null_if_empty
from placemill.operators.joins import lookup_join
from placemill.operators.ranking import most_frequent
from placemill.plans.staging.audit import lacks_brand_id, lacks_postal_code
from placemill.plans.staging.cleaning import is_complete

# Expected functional dependencies: each lookup column maps to the column it should determine.
LOOKUP_COLUMNS = {
    "brand_id": "brand",
    "brand": "brand_id",
    "postal_code": "city",
    "city": "region",
    "sub_category": "top_category",
}

# Number of leading hash bits used to split a stratum into bins. Each bin is ranked by one task.
_BIN_BITS = 16


def build_completeness_report(stage: DataFrame) -> DataFrame:
    """Roll up row counts and audit findings by city, region, country and overall."""
    geo_columns = ["country_code", "region", "city"]
    metrics = {
        "row_count": lit(True),
        "complete_rows": is_complete(),
        "brand_id_missing": lacks_brand_id(),
        "postal_missing": lacks_postal_code(),
    }
    geo_level = lit(["city", "region", "country", "total"])[bit_count(grouping_id())]
    return (
        stage.groupBy(
            *normalize_columns(*geo_columns),
            null_if_empty(normalize_text("id")).alias("id"),
        )
        .agg(*(count_if(condition).alias(name) for name, condition in metrics.items()))
        .rollup(*geo_columns)
        .agg(
            geo_level.alias("geo_level"),
            count_distinct("id").alias("distinct_ids"),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .selectExpr(
            "geo_level",
            *geo_columns,
            "row_count",
            "distinct_ids",
            "complete_rows",
            "brand_id_missing",
            "postal_missing",
            "complete_rows / row_count as complete_share",
        )
    )


def find_ambiguous_lookups(stage: DataFrame) -> DataFrame:
    """Find values of the ``LOOKUP_COLUMNS`` that map to more than one dependent value."""
    cast_df = stage.withColumn("postal_code", expr("string(nullif(postal_code, 0))"))
    pairs = (
        struct(
            lit(lookup_col).alias("lookup_column"),
            normalize_text(lookup_col).alias("lookup_value"),
            normalize_text(dependent_col).alias("variant"),
        )
        for lookup_col, dependent_col in LOOKUP_COLUMNS.items()
    )
    return (
        cast_df.select(inline(array(*pairs)))
        .filter("lookup_value != '' and variant != ''")
        .groupBy("lookup_column", "lookup_value", "variant")
        .count()
        .groupBy("lookup_column", "lookup_value")
        .agg(
            count("*").alias("variant_count"),
            F.sum("count").alias("row_count"),
            most_frequent("variant", "count").alias("main_variant"),
        )
        .filter("variant_count > 1")
    )


def stratified_sample(stage: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` rows per country and category, with sampling weights.

    The rows with the lowest hashes of ``row_id`` are selected, so the sample is deterministic.
    A histogram of the hashes identifies the bins that contain sampled rows and each bin's rank
    offset. Only those bins are sorted, each independently.
    """
    stratum_key = ["country_code", "top_category"]
    row_hash = xxhash64(lit(seed), "row_id")
    hashed_df = stage.select(
        *normalize_columns(*stratum_key),
        "row_id",
        row_hash.alias("lot"),
        shiftright(row_hash, 64 - _BIN_BITS).alias("bin"),
    )
    stratum_window = Window.partitionBy(*stratum_key)
    sampled_bins = (
        hashed_df.groupBy(*stratum_key, "bin")
        .count()
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn(
            "earlier", F.sum("count").over(stratum_window.orderBy("bin")) - col("count")
        )
        .withColumn("draws", expr(f"(stratum_rows + {one_in - 1}) div {one_in}"))
        .filter("earlier < draws")
    )
    rank_in_bin = row_number().over(
        Window.partitionBy(*stratum_key, "bin").orderBy("lot", "row_id")
    )
    return (
        lookup_join(hashed_df, sampled_bins, [*stratum_key, "bin"], "inner")
        .withColumn("draw_no", col("earlier") + rank_in_bin)
        .filter("draw_no <= draws")
        .selectExpr(
            *stratum_key,
            "draw_no",
            "row_id",
            "stratum_rows",
            "stratum_rows / draws as weight",
        )
    )
