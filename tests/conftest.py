"""Shared fixtures for the Spark session and test datasets."""

import os
import re
from pathlib import Path

import pytest

from placemill.catalog import discover_jobs
from placemill.operators import containment, grid, joins, proximity
from placemill.plans.quality import duplicates
from placemill.session import build_session
from tests.support.awkward import build_edge_case_tables
from tests.support.tables import TableSet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry failed tasks once, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # The test data spans a DST transition in this zone, which must not shift wall-clock times.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


def get_jobs_to_precompute(request, *fixtures):
    """Return the jobs referenced by the selected tests that use any of the given fixtures."""
    names = set()
    for test in request.session.items:
        if set(fixtures) & set(test.fixturenames):
            names.update(test.function.__code__.co_names, re.findall(r"\w+", test.name))
    return [job for name, job in discover_jobs().items() if name in names]


def lower_skew_thresholds(patch):
    """Lower the thresholds so that a few dozen rows count as a hot key or a dense grid cell."""
    patch.setattr(joins, "BLOCK_ROWS", 16)
    patch.setattr(grid, "MANY_FILED_POINTS", 0)
    patch.setattr(proximity, "CROWDED_POINTS", 12)
    patch.setattr(proximity, "WORTHWHILE_PAIRS", 0)
    patch.setattr(proximity, "VERY_CROWDED_POINTS", 12)
    patch.setattr(containment, "MANY_TESTS_PER_ROW", 0)
    patch.setattr(duplicates, "CROWDED_NAMES", 12)


@pytest.fixture(scope="session")
def sample(request, spark, sample_root):
    tables = TableSet(spark, sample_root / "sf0.01")
    return tables.run_ahead(get_jobs_to_precompute(request, "sample", "tables"))


@pytest.fixture(scope="session")
def large_sample(request, spark, sample_root):
    tables = TableSet(spark, sample_root / "sf0.1")
    return tables.run_ahead(get_jobs_to_precompute(request, "large_sample"))


@pytest.fixture(scope="session")
def awkward(request, spark, tmp_path_factory):
    tables = TableSet.write(
        spark, tmp_path_factory.mktemp("awkward"), **build_edge_case_tables()
    )
    with pytest.MonkeyPatch.context() as patch:
        lower_skew_thresholds(patch)
        return tables.run_ahead(get_jobs_to_precompute(request, "awkward", "tables"))


@pytest.fixture(scope="session")
def empty(request, spark, tmp_path_factory):
    tables = TableSet.write(spark, tmp_path_factory.mktemp("empty"))
    return tables.run_ahead(get_jobs_to_precompute(request, "empty"))


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    """Provide the unmodified sample, then the edge-case tables with all skew handling forced on."""
    if request.param == "awkward":
        request.getfixturevalue("crowded")
    return request.getfixturevalue(request.param)


@pytest.fixture
def crowded(monkeypatch):
    lower_skew_thresholds(monkeypatch)


@pytest.fixture
def build(spark, tmp_path_factory):
    """Return a factory that writes tables from lists of rows, keyed by table name."""
    return lambda **rows_by_table: TableSet.write(
        spark, tmp_path_factory.mktemp("built"), **rows_by_table
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(original_conf)
