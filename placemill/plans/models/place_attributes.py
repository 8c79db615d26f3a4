"""Models that predict a place's category and footprint area from its text attributes."""

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    log,
    log1p,
    map_from_entries,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from placemill.functions.binding import with_computed_columns
from placemill.functions.text import normalize_text, has_text, null_if_empty
from placemill.operators.joins import lookup_join
from placemill.plans.footprints.measures import with_area
from placemill.plans.models.holdout import split
from placemill.session import get_shuffle_partitions
from placemill.sources.scratch import materialize

# Approximate number of (row, category) pairs scored by each task.
SCORES_PER_TASK = 250_000

_SMOOTHING = 0.1
# Size of the hashed feature space for the area model.
_AREA_NUM_FEATURES = 2**18


def predict_categories(stage: DataFrame) -> DataFrame:
    """Predict the top category of non-training rows with Naive Bayes on name, brand and tags."""
    terms = concat(
        _prefix_terms("brand", array(normalize_text("brand"))),
        _name_terms(),
        _tag_terms(),
    )
    features_df = stage.select(
        "row_id",
        null_if_empty(normalize_text("top_category")).alias("true_category"),
        array_distinct(terms).alias("terms"),
    )
    train_df, inference_df = split(
        features_df, "row_id", col("true_category").isNotNull()
    )
    if train_df.isEmpty():
        scored_df = inference_df.selectExpr(
            "*", "string(null) as predicted_category", "double(null) as confidence"
        )
    else:
        scored_df = _predict_naive_bayes(train_df, inference_df)
    return scored_df.select(
        "row_id", "row_use", "true_category", "predicted_category", "confidence"
    )


def _predict_naive_bayes(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Fit a Naive Bayes model and add ``predicted_category`` and ``confidence`` columns.

    The model is stored as a DataFrame, so the full vocabulary is used. Each in-vocabulary term adds
    the smoothed log probability of an unseen term to every category, plus a ``boost`` to the
    categories it occurred in during training. Only per-category totals are collected to the driver.
    """
    train_terms = train_df.selectExpr(
        "true_category as category", "explode(terms) as term"
    )
    term_counts = materialize(train_terms.groupBy("term", "category").count())
    vocab_size = term_counts.select("term").distinct().count()
    totals = (
        train_df.groupBy("true_category")
        .agg(count("*"), F.sum(size("terms")))
        .collect()
    )
    categories, row_counts, term_totals = map(list, zip(*sorted(totals)))
    log_priors = lit([math.log(row_count) for row_count in row_counts])
    unseen_log_probs = lit(
        [-math.log(total / _SMOOTHING + vocab_size) for total in term_totals]
    )
    boost = struct("category", log1p(col("count") / _SMOOTHING).alias("boost"))
    model_df = term_counts.groupBy("term").agg(collect_list(boost).alias("boosts"))
    # Spark estimates size from stored bytes, ignoring the fan-out by term and category. Without
    # join hints and repartitioning, it would broadcast the rows or use too few tasks.
    num_partitions = max(
        inference_df.count() * len(categories) // SCORES_PER_TASK + 1,
        get_shuffle_partitions(inference_df.sparkSession),
    )
    inference_terms = inference_df.selectExpr("row_id", "explode(terms) as term")
    row_boosts = (
        lookup_join(inference_terms.hint("merge"), model_df, "term", "inner")
        .select("row_id", "boosts")
        .repartition(num_partitions, "row_id")
        .selectExpr("row_id", "posexplode(boosts) as (rank, entry)")
        .groupBy("row_id", "entry.category")
        .agg(F.sum("entry.boost").alias("boost"), expr("count_if(rank = 0) as known"))
        .groupBy("row_id")
        .agg(
            map_from_entries(collect_list(struct("category", "boost"))).alias("boosts"),
            F.sum("known").alias("known"),
        )
    )

    def joint_log_likelihood(category: Column, i: Column) -> Column:
        return (
            log_priors[i]
            + zeroifnull("known") * unseen_log_probs[i]
            + zeroifnull(col("boosts")[category])
        )

    scored_df = with_computed_columns(
        inference_df.repartition(num_partitions, "row_id").join(
            row_boosts.hint("merge"), "row_id", "left"
        ),
        joint=transform(lit(categories), joint_log_likelihood),
        best=array_max("joint"),
    )
    return scored_df.withColumns(
        {
            "predicted_category": lit(categories)[
                expr("int(array_position(joint, best)) - 1")
            ],
            "confidence": expr(
                "1 / aggregate(joint, 0D, (odds, one) -> odds + exp(one - best))"
            ),
        }
    )


def predict_areas(stage: DataFrame) -> DataFrame:
    """Predict the footprint area of non-training rows with ridge regression on log area.

    Tenants often carry their mall's footprint, so tenant status is a feature alongside category,
    brand and name.
    """
    category_path = concat_ws(
        "/", normalize_text("top_category"), normalize_text("sub_category")
    )
    terms = concat(
        _prefix_terms("kind", array(normalize_text("top_category"), category_path)),
        _prefix_terms("tenant", array(has_text("parent_id").cast("string"))),
        _prefix_terms("brand", array(normalize_text("brand"))),
        _name_terms(),
    )
    area = when(col("area_m2") > 0, col("area_m2"))
    features_df = with_area(stage).select(
        "row_id",
        area.alias("true_area_m2"),
        log(area).alias("label"),
        terms.alias("terms"),
    )
    train_df, inference_df = split(features_df, "row_id", col("label").isNotNull())
    if train_df.isEmpty():
        scored_df = inference_df.selectExpr("*", "double(null) as prediction")
    else:
        stages = [
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=_AREA_NUM_FEATURES,
                binary=True,
            ),
            # Without standardization, the L2 penalty shrinks each coefficient like 10 rows would.
            LinearRegression(
                regParam=10 / train_df.count(), standardization=False, maxIter=20
            ),
        ]
        scored_df = Pipeline(stages=stages).fit(train_df).transform(inference_df)
    return scored_df.selectExpr(
        "row_id", "row_use", "true_area_m2", "exp(prediction) as predicted_area_m2"
    )


def _prefix_terms(prefix: str, values: Column) -> Column:
    return transform(values, lambda value: concat(lit(f"{prefix}:"), value))


def _name_terms() -> Column:
    return _prefix_terms(
        "name", regexp_extract_all(normalize_text("location_name"), lit(r"\p{L}+"), 0)
    )


def _tag_terms() -> Column:
    return _prefix_terms(
        "tag", array_remove(F.split(normalize_text("category_tags"), " *, *"), "")
    )
