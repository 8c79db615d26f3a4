"""Check that the core jobs produce their intended physical plans."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from placemill.catalog import discover_jobs
from placemill.functions.geodesy import located
from placemill.operators import grid, joins
from placemill.operators.containment import (
    find_overlapping_pairs,
    prepare_areas,
    filter_valid_polygons,
)
from tests.support.tables import get_executed_plan

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(spark, sample_root):
    return lambda job: get_executed_plan(
        discover_jobs()[job](spark, str(sample_root / "sf0.001"))
    )


@pytest.mark.parametrize(
    "job",
    ["search_attributes", "search_exact_point", "search_radius", "search_polygon"],
)
def test_searches_use_equi_joins_and_no_python_udfs_without_auto_broadcast(
    plan_of, settings, job
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(job)
    assert "SortMergeJoin" in plan
    assert not re.search("NestedLoop|Cartesian|SinglePartition|Python", plan)


def test_radius_search_prunes_poi_scan_to_three_columns(plan_of):
    assert re.search(
        r"FileScan parquet \[row_id#\w+,latitude#\w+,longitude#\w+\]",
        plan_of("search_radius"),
    )


def test_default_search_pushes_down_filter_and_avoids_shuffle(plan_of, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = plan_of("search_default_nearby")
    assert "GreaterThanOrEqual(latitude,33.448" in plan
    assert "Exchange" not in plan


def corrupt_data_pages(file: Path) -> None:
    """Deliberately overwrite a Parquet file's data pages, keeping the footer statistics intact."""
    data = file.read_bytes()
    footer_size = 8 + int.from_bytes(data[-8:-4], "little")
    file.write_bytes(
        data[:4] + b"\xff" * (len(data) - 4 - footer_size) + data[-footer_size:]
    )
    file.with_name(f".{file.name}.crc").unlink()


def triangle_wkt(x: float, y: float, size: float) -> str:
    return f"POLYGON (({x} {y}, {x + size} {y}, {x} {y + size}, {x} {y}))"


def test_one_oversized_polygon_does_not_replicate_all_points(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 50)
    wkt_rows = [(triangle_wkt(n, 10, 0.001),) for n in range(100)] + [
        (triangle_wkt(7, 10, 0.1),)
    ]
    areas = prepare_areas(
        filter_valid_polygons(spark.createDataFrame(wkt_rows, "polygon_wkt string"))
    )
    areas, (fine, coarse) = grid.with_cell_size(areas)
    regions = grid.index_regions(areas)
    places = spark.range(150).selectExpr(
        "id", "10.0002D as latitude", "id + 0.0002D as longitude"
    )
    indexed = grid.index_points(located(places), [fine, coarse]).select(
        "id", "cell_size", "cell"
    )

    candidates = grid.prune_unmatched_points(indexed, regions)
    assert "hashpartitioning" not in get_executed_plan(candidates)
    assert dict(candidates.groupBy("cell_size").count().collect()) == {
        fine: 150,
        coarse: 1,
    }
    region_cells = {row.cell for row in regions.select("cell").collect()}
    assert {row for row in indexed.collect() if row.cell in region_cells} <= set(
        candidates.collect()
    )


def test_overlaps_with_one_large_polygon_are_spread_across_partitions(spark, settings):
    settings(NO_BROADCAST_OR_COALESCE_CONF)
    small_polygons = [
        triangle_wkt(n % 45 * 1e-4, n // 45 * 1e-4, 5e-5) for n in range(2000)
    ]
    rows = list(enumerate([triangle_wkt(-0.001, -0.001, 0.02), *small_polygons]))
    polygons = filter_valid_polygons(
        spark.createDataFrame(rows, "id int, polygon_wkt string")
    )
    pairs = find_overlapping_pairs(polygons, "id", with_itself="false")
    sizes = [size for _, size in pairs.groupBy(spark_partition_id()).count().collect()]
    assert sum(sizes) == len(small_polygons) > 5 * max(sizes)
