"""Tests that every job handles empty input tables."""

import pytest

from placemill.catalog import discover_jobs

# Jobs that emit a fixed number of rows even when the input is empty.
FIXED_ROW_COUNTS = {
    "stage_null_profile": 16,
    "stage_id_profile": 1,
    "warehouse_refresh_restart": 11,
    "file_to_warehouse": 15,
    "approx_dimension_sizes": 1,
    "search_geojson_documents": 1,
}


@pytest.mark.parametrize("name", discover_jobs())
def test_job_runs_on_empty_tables(empty, name):
    assert len(empty.run(discover_jobs()[name])) == FIXED_ROW_COUNTS.get(name, 0)
