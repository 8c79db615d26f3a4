"""Reproduction of the legacy fact table, for reconciling its row counts with this warehouse.

Legacy loads joined on partial keys: brand by id only, postal code without city, and location
without footprint and hours. Each additional dimension match duplicated the fact row (join fan-out).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from placemill.functions.text import (
    fingerprint,
    normalize_text,
    normalize_columns,
    null_if_empty,
)
from placemill.operators.joins import balanced_join, lookup_join
from placemill.plans.staging.cleaning import clean_postal_code
from placemill.plans.warehouse.model import NO_MEMBER, Tables

_SITE_KEY = ["location_name", "latitude", "longitude"]


def compute_fanout(stage: DataFrame) -> DataFrame:
    """Count each staging row's matches per legacy lookup and the resulting number of fact rows.

    ``false_brand`` flags unbranded places that wrongly match a brand whose id is missing. The
    results are derived from per-key counts, so the fanned-out rows are never materialized.
    """
    details_hash = fingerprint(
        normalize_text("polygon_wkt"), normalize_text("operation_hours")
    )
    normalized_df = stage.select(
        "row_id",
        *normalize_columns("brand", "brand_id", "city", "location_name"),
        clean_postal_code(),
        "latitude",
        "longitude",
        details_hash.alias("details"),
    )
    lookups = {
        "brand_matches": (["brand_id"], null_if_empty("brand")),
        "postal_matches": (["postal_code"], col("city")),
        "location_matches": (_SITE_KEY, col("details")),
    }
    result_df = normalized_df
    for name, (join_keys, distinct_col) in lookups.items():
        match_counts = normalized_df.groupBy(*join_keys).agg(
            count_distinct(distinct_col).alias(name)
        )
        result_df = lookup_join(result_df, match_counts, join_keys)
    return result_df.fillna(0, list(lookups)).selectExpr(
        "row_id",
        *lookups,
        " * ".join(f"greatest({name}, 1)" for name in lookups) + " as fact_rows",
        "brand = '' and brand_matches > 0 as false_brand",
    )


def build_fanout_fact(stage: DataFrame, tables: Tables) -> DataFrame:
    """Build the legacy fact rows, including fan-out duplicates and without the ``id`` column.

    Check the output size with ``compute_fanout`` first. ``tables`` is the warehouse loaded from
    ``stage``.
    """
    partial_keys = stage.select(
        "row_id",
        normalize_text("brand_id").alias("external_brand_id"),
        clean_postal_code(),
        "latitude",
        "longitude",
    )
    lookups = {
        "location": tables["location"].select(
            "id", "location_name_id", "latitude", "longitude"
        ),
        "postal_code": tables["postal_code"].select("id", "postal_code"),
        "brand": tables["brand"].select("id", *normalize_columns("external_brand_id")),
    }
    fact = tables["poi"].drop("id")
    fact_keys = fact.select("row_id", "location_name_id").join(partial_keys, "row_id")
    result_df = fact.drop(*(f"{name}_id" for name in lookups))
    for name, dimension in lookups.items():
        join_keys = dimension.columns[1:]
        matches = balanced_join(
            fact_keys.select("row_id", *join_keys), dimension, join_keys
        )
        result_df = result_df.join(
            matches.selectExpr("row_id", f"id as {name}_id"), "row_id", "left"
        )
    return result_df.fillna(NO_MEMBER, [f"{name}_id" for name in lookups]).select(
        *fact.columns
    )
