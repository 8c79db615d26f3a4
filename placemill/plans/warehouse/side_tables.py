"""Tables derived from the two multi-valued staging columns: opening hours and category tags."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    inline,
    posexplode,
    split,
)

from placemill.functions.hours import with_open_intervals
from placemill.functions.text import normalize_text
from placemill.operators.joins import lookup_join
from placemill.operators.ordering import with_row_number


def with_weekly_hours(places: DataFrame, how: str = "inner") -> DataFrame:
    """Add opening ``intervals``, dropping places without parseable hours unless ``how="left"``.

    Many places share the same schedule, so each distinct value is parsed only once.
    """
    schedules = with_open_intervals(places.select("operation_hours").distinct())
    return lookup_join(
        places, schedules.filter(col("intervals").isNotNull()), "operation_hours", how
    )


def build_opening_intervals(stage: DataFrame) -> DataFrame:
    """Return one row per place and weekly opening interval."""
    places = with_weekly_hours(stage.select("row_id", "operation_hours"))
    return places.select("row_id", inline("intervals"))


def explode_place_tags(stage: DataFrame) -> DataFrame:
    """Return one row per place and distinct normalized ``tag``, with its 1-based ``tag_order``."""
    tag_array = split(normalize_text("category_tags"), " *, *")
    tags = posexplode(array_distinct(array_remove(tag_array, ""))).alias("index", "tag")
    return stage.select("row_id", tags).selectExpr(
        "row_id", "tag", "index + 1 as tag_order"
    )


def build_tag_dimension(tags: DataFrame) -> DataFrame:
    """Return one row per ``tag``, with a dense ``tag_id`` surrogate key and its place count."""
    return with_row_number(
        tags.groupBy("tag").agg(count("*").alias("tag_rows")), "tag_id"
    )


def build_tag_bridge(tags: DataFrame, tag_dim: DataFrame) -> DataFrame:
    """Build the bridge table that links places to tag ids."""
    return tags.join(tag_dim, "tag").select("row_id", "tag_id", "tag_order")
