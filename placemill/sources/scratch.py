"""Intermediate tables materialized to shared storage so that they survive executor loss."""

import atexit
import posixpath
import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from placemill.sources.files import TemporaryFolder, write_table

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, TemporaryFolder] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="placemill-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, chosen: str | None = None) -> str:
    """Return a job's output folder: ``chosen`` if given, else a new path in the shared folder."""
    return chosen or posixpath.join(get_shared_folder(spark), f"output-{uuid4().hex}")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up when the current ``scratch_scope`` or application ends."""
    folder = _scope.get()
    if folder is None:
        parent = get_shared_folder(spark)
        if parent not in _application_folders:
            _application_folders[parent] = TemporaryFolder(spark, parent)
        folder = _application_folders[parent]
    return posixpath.join(folder.path, uuid4().hex)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Required for long-running streams."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files as soon as it completes, within the block."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the planner accurate
    size statistics when it decides whether to broadcast a join side.
    """
    return write_table(df, new_scratch_path(df.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return write_table(build(), path)


def materialize_in_passes(
    spark: SparkSession, build: Callable[[int, int], DataFrame], passes: int
) -> DataFrame:
    """Materialize ``build(pass_index, passes)`` for each pass sequentially and union the results.

    Each pass's intermediate tables and shuffle files are deleted before the next pass starts.
    """
    passes = max(passes, 1)
    with short_lived_shuffles(spark):
        pass_dfs = [
            materialize_with_cleanup(spark, partial(build, n, passes))
            for n in range(passes)
        ]
    return reduce(DataFrame.union, pass_dfs)
