"""Aggregate places into weighted sites so that duplicate positions are processed only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from placemill.functions.geodesy import located
from placemill.functions.text import normalize_columns
from placemill.sources.scratch import materialize


def aggregate_weighted_sites(places: DataFrame, *label_cols: str) -> DataFrame:
    """Group places by ``position`` and normalized ``label_cols``.

    Each site has its row count as ``weight`` and the smallest ``row_id`` in its group.
    """
    grouped = located(places).groupBy("position", *normalize_columns(*label_cols))
    return materialize(
        grouped.agg(count("*").alias("weight"), F.min("row_id").alias("row_id"))
    )
