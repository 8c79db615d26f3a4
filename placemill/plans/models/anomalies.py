"""Anomaly scoring of place records relative to their category.

The model is a histogram per category and feature (Goldstein and Dengel's histogram-based outlier
score, HBOS). It is a table of counts, so it is fitted in one aggregation and every score is
explainable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    expr,
    greatest,
    lit,
    log,
    struct,
    when,
)

from placemill.functions.geodesy import chord_sql, located, to_position
from placemill.functions.hours import open_minutes
from placemill.functions.text import (
    normalize_text,
    normalize_columns,
    has_text,
    null_if_empty,
)
from placemill.functions.vectors import vector_sql
from placemill.operators.joins import lookup_join
from placemill.operators.ordering import with_row_number
from placemill.plans.footprints.measures import with_area
from placemill.plans.warehouse.side_tables import with_weekly_hours
from placemill.sources.scratch import materialize

FEATURES = ("sub_category", "size", "hours", "position")

_CITY_KEY = ["country_code", "region", "city"]


def compute_anomaly_scores(stage: DataFrame) -> DataFrame:
    """Return each row's ``anomaly_score``, 1-based ``anomaly_rank`` and top contributing feature.

    Each feature contributes log2(mode frequency / value frequency) within the row's category.
    Missing values contribute nothing, since the staging profiles report those.
    """
    features = materialize(_extract_features(stage))
    values = features.unpivot(
        ["row_id", "top_category"], list(FEATURES), "trait", "value"
    ).dropna()
    histogram = values.groupBy("top_category", "trait", "value").count()
    mode_counts = histogram.groupBy("top_category", "trait").agg(
        F.max("count").alias("peak")
    )
    model = lookup_join(histogram, mode_counts, ["top_category", "trait"]).filter(
        "count < peak"
    )
    top_contributor = F.max(struct("bits", "trait", "value"))
    scores = (
        lookup_join(values, model, ["top_category", "trait", "value"], "inner")
        .withColumn("bits", expr("log2(peak / count)"))
        .groupBy("row_id")
        .agg(
            F.round(F.sum("bits"), 6).alias("anomaly_score"),
            top_contributor.alias("worst"),
        )
    )
    scored = (
        features.select("row_id")
        .join(scores, "row_id", "left")
        .fillna({"anomaly_score": 0.0})
    )
    ranked = with_row_number(
        scored.withColumn("normality", -col("anomaly_score")),
        "anomaly_rank",
        ["normality", "row_id"],
    )
    return ranked.selectExpr(
        "row_id",
        "anomaly_score",
        "anomaly_rank",
        "worst.trait as main_trait",
        "worst.value as odd_value",
    )


def _extract_features(stage: DataFrame) -> DataFrame:
    """Return each row's category and ``FEATURES``, with numeric features binned."""
    median_expr = vector_sql(
        lambda axis: f"percentile_approx(position.{axis}, 0.5, 1000)"
    )
    city_centres = (
        located(stage.filter(has_text("city")))
        .groupBy(*normalize_columns(*_CITY_KEY))
        .agg(expr(median_expr).alias("centre"))
    )
    places = stage.select(
        "row_id",
        *normalize_columns("top_category", *_CITY_KEY),
        null_if_empty(normalize_text("sub_category")).alias("sub_category"),
        "polygon_wkt",
        "operation_hours",
        to_position().alias("position"),
    )
    places = materialize(with_area(places).drop("polygon", "polygon_wkt"))
    return lookup_join(
        with_weekly_hours(places, "left"), city_centres, _CITY_KEY
    ).select(
        "row_id",
        "top_category",
        "sub_category",
        _log_bin_label(col("area_m2"), 3.0, "m2").alias("size"),
        _log_bin_label(open_minutes("intervals") / 60, 1.3, "hours a week").alias(
            "hours"
        ),
        _log_bin_label(
            expr(chord_sql("position", "centre")) / 1000, 30.0, "km from its city"
        ).alias("position"),
    )


def _log_bin_label(value: Column, base: float, unit: str) -> Column:
    """Return a bin label such as "up to 81 m2", using powers of ``base`` as bin edges."""
    upper_edge = F.pow(base, ceil(log(base, greatest(value, lit(base)))))
    return when(
        value.isNotNull(), concat(lit("up to "), ceil(upper_edge), lit(f" {unit}"))
    )
