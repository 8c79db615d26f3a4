"""Persistent spatial and attribute indexes of places, for small batches of search requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from placemill.functions import boxes
from placemill.functions.polygons import bounding_box
from placemill.operators import grid
from placemill.plans.search import matching
from placemill.session import run_concurrently
from placemill.sources.incremental import BatchTable
from placemill.sources.scratch import materialize

CELL_SIZE_M = 128_000.0

_PLACE_SCHEMA = (
    "poi_id bigint, position struct<x: double, y: double, z: double>, "
    + ", ".join(f"{column} string" for column in matching.SEARCHED_COLUMNS.values())
)


class PlaceIndex:
    """Index that stores each place once by coarse grid cell and once per attribute."""

    def __init__(self, spark: SparkSession, index_dir: str):
        self._spark = spark
        self._by_cell = BatchTable(
            spark,
            f"{index_dir}/by_cell",
            f"cell bigint, {_PLACE_SCHEMA}",
            filed_by=["cell"],
        )
        self._by_anchor = BatchTable(
            spark,
            f"{index_dir}/by_anchor",
            f"anchor bigint, {_PLACE_SCHEMA}",
            filed_by=["anchor"],
        )

    def file(self, places: DataFrame) -> None:
        """Write the rows of a place view to the index, unless they have already been written."""
        places_by_cell = places.withColumn(
            "cell", grid.cell_id("position", f"{CELL_SIZE_M}D")
        )
        places_by_anchor = places.withColumn("anchor", matching.place_anchors())
        run_concurrently(
            self._spark,
            lambda: self._by_cell.append(0, places_by_cell),
            lambda: self._by_anchor.append(0, places_by_anchor),
        )

    def within_reach(self, requests: DataFrame) -> DataFrame:
        """Return the candidate places for the given routed requests.

        Falls back to a full scan only if a request has no filter or spans more than a cell.
        """
        mode = col("search_mode")
        disks = matching.search_centres(requests.filter(mode.isin("default", "radius")))
        regions = disks.select(
            boxes.box_around("centre", "radius_m").alias("box")
        ).union(requests.filter(mode == "polygon").select(bounding_box("polygon")))
        anchors = matching.attribute_searches(
            requests.filter(mode == "attributes")
        ).select("anchor")
        oversized_regions = regions.filter(boxes.longest_side("box") >= CELL_SIZE_M)
        if not (
            anchors.filter("anchor is null").isEmpty() and oversized_regions.isEmpty()
        ):
            return self._by_cell.read().drop("cell")
        cells = grid.index_regions(
            regions.withColumn("cell_size", lit(CELL_SIZE_M))
        ).select("cell")
        spatial_candidates = self._by_cell.read(matching=cells).drop("cell")
        attribute_candidates = self._by_anchor.read(matching=anchors).drop("anchor")
        return materialize(spatial_candidates.union(attribute_candidates).distinct())
