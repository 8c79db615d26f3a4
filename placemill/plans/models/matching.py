"""Supervised record matching: predict whether two records describe the same place."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit, struct, when

from placemill.functions.geodesy import chord_sql, to_position
from placemill.functions.text import normalize_text, null_if_empty
from placemill.plans.models.holdout import split
from placemill.schema import PLACE_COLUMNS

_COMPARED_COLUMNS = [
    name for name in PLACE_COLUMNS if name not in ("latitude", "longitude")
]
_MISSING_VALUE = -1.0


def predict_match_scores(stage: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a random forest and predict ``match_score`` for the held-out and unlabelled pairs.

    All features are symmetric, so the order of the records in a pair does not matter.
    """
    normalized_cols = (
        null_if_empty(normalize_text(col(name).cast("string"))).alias(name)
        for name in _COMPARED_COLUMNS
    )
    records = stage.select(
        "row_id",
        struct(*normalized_cols, to_position().alias("position")).alias("record"),
    )
    pairs = labels
    for side in "ab":
        pairs = pairs.join(records.toDF(f"row_id_{side}", side), f"row_id_{side}")
    label = when(col("same_place").isin(0, 1), col("same_place"))
    features_df = pairs.select(
        "label_id", label.alias("same_place"), _features().alias("features")
    )
    train_df, scoring_df = split(features_df, "label_id", col("same_place").isNotNull())
    match_rate = train_df.agg(coalesce(avg("same_place"), lit(0.0))).first()[0]
    if match_rate in (0.0, 1.0):
        scored = scoring_df.withColumn("match_score", lit(match_rate))
    else:
        classifier = RandomForestClassifier(
            labelCol="same_place", numTrees=30, maxDepth=6, seed=1
        )
        scored = classifier.fit(train_df).transform(scoring_df)
        scored = scored.withColumn("match_score", vector_to_array("probability")[1])
    return scored.selectExpr(
        "label_id",
        "row_use",
        "same_place",
        "match_score",
        "int(match_score >= 0.5) as predicted",
    )


def _features() -> Column:
    """Build a pair's feature vector from per-column equality, name similarity and distance."""
    max_name_length = "greatest(length(a.location_name), length(b.location_name))"
    tokens = "split(a.location_name, ' '), split(b.location_name, ' ')"
    feature_exprs = [
        *(f"a.{name} = b.{name}" for name in _COMPARED_COLUMNS),
        "levenshtein(a.location_name, b.location_name)",
        f"levenshtein(a.location_name, b.location_name) / {max_name_length}",
        f"array_size(array_intersect({tokens})) / array_size(array_union({tokens}))",
        chord_sql("a.position", "b.position"),
    ]
    return array_to_vector(
        array(
            *(
                F.expr(f"coalesce(double({expr}), {_MISSING_VALUE}D)")
                for expr in feature_exprs
            )
        )
    )
