"""GeoJSON exports of all places."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    octet_length,
    pmod,
    printf,
    raise_error,
    struct,
    when,
    xxhash64,
)

from placemill.functions.geodesy import is_valid_point
from placemill.functions.geojson import feature, feature_collection, parse_feature
from placemill.functions.text import normalize_columns
from placemill.plans.staging.cleaning import clean_postal_code
from placemill.session import get_shuffle_partitions
from placemill.sources.geojson_files import write_documents

POSTAL_AREA_KEY = ["country_code", "region", "city", "postal_code"]

_NUM_SALT_BUCKETS = 16
# Spark's size limit for a single value or row.
_MAX_SPARK_VALUE_BYTES = 2**31 - 2**20


def postal_area_columns() -> list[Column]:
    """Return the normalized column expressions for ``POSTAL_AREA_KEY``."""
    return [*normalize_columns("country_code", "region", "city"), clean_postal_code()]


def read_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read each GeoJSON line as ``feature`` and extract its id, coordinates and main properties."""
    lines = spark.read.text(folder).withColumn("parsed", parse_feature("value"))
    return lines.selectExpr(
        "bigint(parsed.properties.id) as row_id",
        "value as feature",
        "parsed.geometry.coordinates[0] as longitude",
        "parsed.geometry.coordinates[1] as latitude",
        "parsed.properties.LocationName as location_name",
        "parsed.properties.SubCategory as sub_category",
        "parsed.properties.PostalCode as postal_code",
        "parsed.properties.OperationHours as operation_hours",
    )


def write_postal_layers(places: DataFrame, folder: str) -> DataFrame:
    """Write one FeatureCollection per postal area to ``<folder>/layers`` and return that table.

    Each area's places are salted so that multiple tasks serialize its JSON fragments in parallel.
    The task that writes the layer only concatenates them.
    """
    salted = places.filter(is_valid_point()).withColumns(
        {
            "area": struct(*postal_area_columns()),
            "salt": pmod(xxhash64("row_id"), _NUM_SALT_BUCKETS),
        }
    )
    # Features are larger than their source rows, so build them after the first shuffle.
    fragments = (
        salted.repartition(get_shuffle_partitions(places.sparkSession), "area", "salt")
        .groupBy("area", "salt")
        .agg(
            count("*").alias("features"),
            F.min("row_id").alias("lowest"),
            F.max("row_id").alias("highest"),
            array_join(collect_list(feature("row_id")), ",").alias("text"),
        )
    )
    layer_bytes = F.sum(octet_length("text")).over(Window.partitionBy("area"))
    error_message = printf(
        lit("the layer of %s exceeds 2 GB"), col("area").cast("string")
    )
    validated_text = when(layer_bytes < _MAX_SPARK_VALUE_BYTES, col("text")).otherwise(
        raise_error(error_message)
    )
    layers = (
        fragments.withColumn("text", validated_text)
        .groupBy("area")
        .agg(
            F.sum("features").alias("feature_count"),
            F.min("lowest").alias("min_row_id"),
            F.max("highest").alias("max_row_id"),
            feature_collection(collect_list("text")).alias("geojson"),
        )
    )
    return write_documents(
        layers.select("area.*", *layers.columns[1:]), f"{folder}/layers"
    )
