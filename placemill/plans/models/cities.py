"""Grouping cities by their mix of place categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from placemill.functions.text import normalize_columns
from placemill.operators.ordering import with_row_number
from placemill.sources.scratch import materialize

_CITY_KEY = ["country_code", "region", "city"]


def cluster_cities(stage: DataFrame, types: int = 4, min_places: int = 10) -> DataFrame:
    """Each large enough city with the ``city_type`` that k-means finds for its category shares.

    Every category is an axis of its own. There are never more types than different profiles.
    """
    columns = [*_CITY_KEY, "top_category"]
    counts = stage.groupBy(*normalize_columns(*columns)).count()
    counts = materialize(
        counts.filter(" and ".join(f"{name} != ''" for name in columns))
    )
    axes = with_row_number(
        counts.select("top_category").distinct(), "axis", ["top_category"]
    )
    shares = expr("transform(mix.count, places -> places / poi_count)")
    profiles = materialize(
        counts.join(axes, "top_category")
        .groupBy(*_CITY_KEY)
        .agg(
            F.sum("count").alias("poi_count"),
            sort_array(collect_list(struct("axis", "count"))).alias("mix"),
        )
        .filter(col("poi_count") >= min_places)
        .withColumn(
            "features", _sparse_vector(axes.count() + 1, col("mix.axis"), shares)
        )
        .drop("mix")
    )
    possible = profiles.select("features").distinct().limit(types).count()
    if possible < 2:
        clustered = profiles.withColumn("prediction", lit(0))
    else:
        clustered = (
            KMeans(k=possible, seed=1, solver="row").fit(profiles).transform(profiles)
        )
    return clustered.selectExpr(*_CITY_KEY, "poi_count", "prediction + 1 as city_type")


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """SQL has no constructor for sparse vectors, but reads them from JSON."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector)), schema)["vector"]
