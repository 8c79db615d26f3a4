"""Append-only dimensions with stable surrogate keys, loaded incrementally from the change feed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from placemill.functions.text import normalize_columns
from placemill.operators.joins import semi_join, union_all
from placemill.operators.ordering import with_row_number
from placemill.session import run_concurrently
from placemill.sources.incremental import BatchTable
from placemill.sources.scratch import materialize

DIMENSIONS = ("country_code", "region", "city", "location_name")

_MEMBER_KEY = ["dimension", "member"]
_SCHEMA = "dimension string, member string, member_id bigint, first_change_id bigint"


class AppendOnlyDimensions:
    """One append-only table of normalized members per dimension column, stored under a folder."""

    def __init__(
        self, spark: SparkSession, folder: str, dimensions: Sequence[str] = DIMENSIONS
    ):
        self._spark = spark
        self._tables = {
            name: BatchTable(spark, f"{folder}/{name}", _SCHEMA) for name in dimensions
        }

    def start_from(self, stage: DataFrame) -> None:
        """Load the distinct staged members as batch 0, assigning ids in lexicographic order."""
        null_change_id = lit(None).cast("bigint").alias("first_change_id")
        self._append(
            0, self._members(stage, null_change_id).distinct(), order=["member"]
        )

    def add(self, batch_id: int, changes: DataFrame) -> None:
        """Append the members first seen in this batch, assigning ids in arrival order."""
        arrival = struct("received_at", col("change_id").alias("first_change_id"))
        batch_members = materialize(
            self._members(changes.filter("not is_delete"), arrival.alias("arrival"))
            .groupBy(*_MEMBER_KEY)
            .agg(F.min("arrival").alias("arrival"))
            .select(*_MEMBER_KEY, "arrival.*")
        )
        existing_members = semi_join(
            self.read(before=batch_id), batch_members.select(*_MEMBER_KEY)
        )
        new_members = batch_members.join(existing_members, _MEMBER_KEY, "left_anti")
        self._append(batch_id, new_members, order=["received_at", "first_change_id"])

    def read(self, before: int | None = None) -> DataFrame:
        """Return the members of all dimensions, optionally only those stored before a batch."""
        return union_all([table.read(before) for table in self._tables.values()])

    def _members(self, records: DataFrame, id_column: Column) -> DataFrame:
        normalized = records.select(id_column, *normalize_columns(*self._tables))
        return normalized.unpivot(
            normalized.columns[0], list(self._tables), "dimension", "member"
        )

    def _append(self, batch_id: int, members: DataFrame, order: Sequence[str]) -> None:
        numbered = with_row_number(members, "member_id", order, per="dimension")

        def append_to_dimension(name: str) -> None:
            table = self._tables[name]
            max_id = table.read(before=batch_id).agg(F.max("member_id")).first()[0] or 0
            new_members = numbered.filter(col("dimension") == name)
            table.append(
                batch_id, new_members.withColumn("member_id", col("member_id") + max_id)
            )

        run_concurrently(
            self._spark, *(partial(append_to_dimension, name) for name in self._tables)
        )
