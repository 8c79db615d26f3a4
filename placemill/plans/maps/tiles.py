"""Place counts per Web Mercator tile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, sequence

from placemill.functions.text import normalize_text
from placemill.operators.ranking import most_frequent


def with_tile(df: DataFrame, zoom: int) -> DataFrame:
    """Filter to rows within Web Mercator bounds and add their ``tile_x`` and ``tile_y``."""
    num_tiles = 2**zoom
    unit_coords = {
        "tile_x": "double(longitude + 180) / 360D",
        "tile_y": "(1D - asinh(tan(radians(latitude))) / pi()) / 2D",
    }
    tile_exprs = (
        f"int(least(floor({num_tiles} * {coord}), {num_tiles - 1})) as {name}"
        for name, coord in unit_coords.items()
    )
    in_bounds = (
        "latitude between -85.0511 and 85.0511 and longitude between -180 and 180"
    )
    return df.filter(in_bounds).selectExpr("*", *tile_exprs)


def count_places_per_tile(stage: DataFrame, max_zoom: int = 14) -> DataFrame:
    """Return the place count and main category of each non-empty tile at zoom 0 to ``max_zoom``.

    Places are counted once, at ``max_zoom``, and those counts are rolled up to lower zoom levels.
    """
    category = normalize_text("top_category").alias("category")
    base_counts = (
        with_tile(stage, max_zoom).groupBy("tile_x", "tile_y", category).count()
    )
    return (
        base_counts.withColumn("zoom", explode(sequence(lit(0), lit(max_zoom))))
        .groupBy(
            "zoom",
            expr(f"shiftright(tile_x, {max_zoom} - zoom)").alias("tile_x"),
            expr(f"shiftright(tile_y, {max_zoom} - zoom)").alias("tile_y"),
            "category",
        )
        .agg(F.sum("count").alias("places"))
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            F.sum("places").alias("poi_count"),
            most_frequent("category", "places").alias("main_category"),
        )
    )
