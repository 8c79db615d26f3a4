"""Helpers for measuring the shuffle and storage costs of Spark jobs."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by a local session while ``action`` runs."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def measure_stored_bytes(folder: Path | str) -> int:
    """Return the total size in bytes of the Spark part files under a local folder."""
    return sum(part_file.stat().st_size for part_file in Path(folder).rglob("part-*"))
