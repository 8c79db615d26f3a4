"""Tests on eight synthetic places with hand-calculated warehouse contents and query results."""

import json

import pytest
from placemill.plans.staging.audit import collect_warnings
from placemill.plans.warehouse.migration import migrate
from placemill.sources.deliveries import HEADER

COLUMNS = (
    "brand brand_id top_category sub_category postal_code location_name city".split()
)
PLACES = {
    1: (
        "Acme",
        "B1",
        "Grocery",
        "Market",
        85008,
        "Acme East",
        "Phoenix",
        33.4503,
        -111.947,
    ),
    2: (
        None,
        None,
        "Grocery",
        None,
        85008,
        "Corner",
        " phoenix ",
        33.452026,
        -111.947017,
    ),
    3: ("Indie", None, "Dining", "Cafe", 85281, "Joe", "Tempe", 33.450225, -111.944863),
    4: (
        "Acme",
        "B1",
        "Grocery",
        "Market",
        85008,
        "Acme South",
        "Tempe",
        33.42,
        -111.94,
    ),
    5: ("Bolt", "B2", "Dining", "Market", 85031, "Twin", "Phoenix", 33.5, -112.1),
    6: ("Bolt", "B2", "Dining", "Market", 85031, "Twin", "Phoenix", 33.5, -112.1),
    7: ("Acme", "B1", "Grocery", "Market", None, "Acme NY", "New York", 40.75, -73.99),
    8: (None, None, None, "Orphan", 85034, "Kiosk", "Phoenix", 33.451, -111.947),
}


def square_wkt(latitude, longitude, half_width=0.0001):
    corners = [(-1, -1), (1, -1), (1, 1), (-1, 1), (-1, -1)]
    ring = ", ".join(
        f"{longitude + x * half_width} {latitude + y * half_width}" for x, y in corners
    )
    return f"POLYGON (({ring}))"


def test_migration_writes_cleaned_staging_rows_with_completeness_flag(spark, tmp_path):
    (tmp_path / "in").mkdir()
    lines = [
        HEADER,
        "p1,,,,Ferries,,,7, Pier ,1,2,XA,Datum,ZV,,,",
        "p2,,,,,,,,Kiosk,,,,,,,,",
    ]
    (tmp_path / "in" / "places.csv").write_text("\n".join(lines))
    migrate(spark, f"{tmp_path}/in", f"{tmp_path}/home", "first")
    stage_df = spark.read.parquet(f"{tmp_path}/home/imports/first/clean_stage")
    rows = stage_df.select(
        "id", "location_name", "city", "postal_code", "completed_data"
    ).collect()
    assert sorted(rows) == [
        ("p1", "Pier", "Datum", 7, True),
        ("p2", "Kiosk", "", 0, False),
    ]
