"""Modelling jobs that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from placemill.plans.models import (
    anomalies,
    cities,
    forecasting,
    matching,
    place_attributes,
)
from placemill.sources.tables import read_table, read_tables


def category_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a classifier on names, brands and tags, and predict missing top categories."""
    stage = read_table(spark, tables_dir, "poi_stage", spread=True)
    return place_attributes.predict_categories(stage)


def footprint_area_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model footprint area by place type, and estimate it for places without a usable footprint."""
    return place_attributes.predict_areas(
        read_table(spark, tables_dir, "poi_stage", spread=True)
    )


def duplicate_match_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a duplicate classifier on labelled pairs and score the test and unlabelled pairs."""
    return matching.predict_match_scores(
        *read_tables(spark, tables_dir, "poi_stage", "match_labels")
    )


def search_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the latest week's hourly search volume and return it alongside the actuals."""
    return forecasting.forecast_last_week(
        read_table(spark, tables_dir, "search_requests")
    )


def city_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster cities into four types by their category mix, to find comparable markets."""
    return cities.cluster_cities(read_table(spark, tables_dir, "poi_stage"))


def record_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank records by how atypical size, hours, position and subcategory are for their category."""
    return anomalies.compute_anomaly_scores(
        read_table(spark, tables_dir, "poi_stage", spread=True)
    )
