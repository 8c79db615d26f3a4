"""Compare every job that has a reference SQL statement with that statement's result in DuckDB."""

from pathlib import Path

import pytest

import placemill
from placemill.catalog import discover_jobs
from placemill.llm import jobs as corpus_jobs
from tests.support.tables import assert_same_rows

SQL_FILES = {
    file.stem: file for file in sorted(Path(placemill.__file__).parent.rglob("*.sql"))
}

# Statements that omit a job's arbitrary surrogate keys, as (job, surrogate key, natural key).
WITHOUT_IDS = {
    "loaded_places": ("warehouse_load", "poi_id", "row_id"),
    "distinct_locations": ("location_dimension", "location_id", "first_row_id"),
    "tagged_places": ("category_tag_bridge", "tag_id", "tag"),
}


@pytest.mark.parametrize(
    "name", [name for name in SQL_FILES if name not in WITHOUT_IDS]
)
def test_job_matches_reference_sql(tables, name):
    columns, expected = tables.query(SQL_FILES[name].read_text("utf-8"))
    rows = tables.run(discover_jobs().get(name) or getattr(corpus_jobs, name))
    assert_same_rows(rows, expected)
    assert list(rows[0].asDict()) == columns


@pytest.mark.parametrize("name", WITHOUT_IDS)
def test_job_matches_reference_sql_and_assigns_consecutive_ids(tables, name):
    job, id_column, key_column = WITHOUT_IDS[name]
    columns, expected = tables.query(SQL_FILES[name].read_text("utf-8"))
    rows = tables.run(discover_jobs()[job])
    assert_same_rows(([row[column] for column in columns] for row in rows), expected)
    id_key_pairs = {(row[id_column], row[key_column]) for row in rows}
    natural_keys = {row[key_column] for row in rows}
    assert sorted(surrogate_id for surrogate_id, _ in id_key_pairs) == list(
        range(1, len(natural_keys) + 1)
    )
