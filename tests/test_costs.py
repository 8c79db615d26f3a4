"""Tests that jobs shuffle and materialize wide columns as few times as possible."""

import json
import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from placemill.plans.models import place_attributes
from placemill.plans.quality.duplicates import merge_duplicate_records
from tests.support import costs

PLACES, CORNERS = 300, 200


def ring(x: float, y: float) -> str:
    angles = (2 * math.pi * (n % CORNERS) / CORNERS for n in range(CORNERS + 1))
    vertices = (
        f"{x + math.cos(angle) / 1e3} {y + math.sin(angle) / 1e3}" for angle in angles
    )
    return f"POLYGON (({', '.join(vertices)}))"


STAGE_ROWS = [
    {
        "row_id": n,
        "country_code": "XA",
        "top_category": f"Kind {n % 3}",
        "sub_category": "Any",
        "latitude": 10 if n % 50 else None,
        "longitude": -(n // 2) / 7,
        "polygon_wkt": ring(-(n // 2) / 7, 10 + random.Random(n).random() / 1e3),
    }
    for n in range(PLACES)
]
FOOTPRINT_BYTES = sum(len(row["polygon_wkt"]) for row in STAGE_ROWS)


@pytest.fixture
def wide(build, settings):
    """Build places with long WKT footprints that overlap in pairs, with auto-broadcast disabled."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    criteria = [json.dumps({"POICategory": f"Kind {n % 3}"}) for n in range(6)]
    requests = [{"request_id": n, "criteria": text} for n, text in enumerate(criteria)]
    return build(poi_stage=STAGE_ROWS, search_requests=requests)


def test_category_scoring_partitions_scale_with_row_count(wide, monkeypatch):
    monkeypatch.setattr(place_attributes, "SCORES_PER_TASK", 9, raising=False)
    scored_df = place_attributes.predict_categories(wide.frame("poi_stage"))
    sizes = [
        size for _, size in scored_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == PLACES // 5 and len(sizes) > 12


def test_records_without_duplicates_are_shuffled_once(spark, wide):
    stage_df, rows = wide.frame("poi_stage"), []
    groups_df = stage_df.selectExpr(
        "row_id", "row_id group_id", "1L group_size", "row_id survivor_row_id"
    )
    groups_df = spark.createDataFrame(groups_df.collect())
    shuffle_bytes = costs.measure_shuffle_bytes(
        spark,
        lambda: rows.extend(merge_duplicate_records(stage_df, groups_df).collect()),
    )
    assert [row.polygon_wkt for row in sorted(rows)] == [
        row["polygon_wkt"] for row in STAGE_ROWS
    ]
    assert [row.group_id for row in sorted(rows) if row.longitude is None] == [
        *range(0, PLACES, 50)
    ]
    assert shuffle_bytes < 1.2 * FOOTPRINT_BYTES
