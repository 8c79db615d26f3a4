"""Footprint simplification for map rendering and smaller payloads."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from placemill.functions.binding import with_computed_columns
from placemill.functions.kernels import simplify
from placemill.functions.wkt import (
    MIN_RING_POSITIONS,
    PARTS_TYPE,
    format_polygon,
    position_count,
)
from placemill.operators.containment import filter_valid_polygons


def simplify_footprints(stage: DataFrame, tolerance_m: float = 5.0) -> DataFrame:
    """Simplify each valid footprint, keeping only the vertices needed to stay within tolerance.

    Rings keep their order, their first and last vertices, and at least four vertices in total.
    """

    @arrow_udf(PARTS_TYPE)
    def simplify_udf(parts: pa.Array) -> pa.Array:
        return simplify(parts, tolerance_m, MIN_RING_POSITIONS)

    return with_computed_columns(
        filter_valid_polygons(stage), kept=simplify_udf("polygon.parts")
    ).select(
        "row_id",
        position_count("polygon.parts").alias("positions_before"),
        position_count("kept").alias("positions_after"),
        format_polygon("kept", like="polygon_wkt").alias("simple_wkt"),
    )
