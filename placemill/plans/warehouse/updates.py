"""Incremental warehouse updates from the change feed, without a full reload.

Each delivery atomically adds one folder to the published version. The folder contains the new
dimension members, the new fact rows, the ids of the superseded or deleted fact rows, and the
latest change for each affected place. Existing rows are never rewritten, so ids are stable.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, map_from_arrays, struct

from placemill.functions.text import normalize_text
from placemill.operators.joins import semi_join
from placemill.operators.ordering import with_row_number
from placemill.plans.changes.current import (
    EVENT_ORDER,
    get_latest_events,
    with_place_key,
)
from placemill.plans.staging.cleaning import clean_records
from placemill.plans.warehouse import dimensions
from placemill.plans.warehouse.fact import build_fact, keyed_rows
from placemill.plans.warehouse.model import Tables
from placemill.plans.warehouse.store import Version
from placemill.session import run_concurrently
from placemill.sources.files import write_atomically_if_absent, write_table
from placemill.sources.scratch import materialize, scratch_scope

_MEMBER_KEY = ["dimension", "member", "qualifier"]


def apply_changes(changes: DataFrame, folder: str) -> None:
    """Apply one delivery of raw changes to the warehouse in ``folder``. Assumes a single writer.

    The latest change for a place, by ``changed_at`` and then ``change_id``, replaces or deletes all
    its fact rows. Changes without an id and already applied or stale changes are ignored, so the
    operation is idempotent. Fact rows created from a change have a ``change_id`` and no ``row_id``.
    """
    spark = changes.sparkSession
    version = Version(spark, folder)
    with scratch_scope(spark):
        latest_changes = materialize(
            _get_latest_changes(changes, version.read("decided"))
        )
        if not latest_changes.isEmpty():
            write_atomically_if_absent(
                spark,
                version.next_delivery,
                partial(_write_delivery, version, latest_changes),
            )


def _get_latest_changes(changes: DataFrame, applied_changes: DataFrame) -> DataFrame:
    """Return the latest change per place, unless the same or a newer one was already applied."""
    applied = applied_changes.select(
        col("place_key").alias("place"), struct(*EVENT_ORDER).alias("known")
    )
    is_stale = expr("place_key = place") & (struct(*EVENT_ORDER) <= col("known"))
    return get_latest_events(with_place_key(changes)).join(
        applied, is_stale, "left_anti"
    )


def _write_delivery(version: Version, deciding: DataFrame, folder: str) -> None:
    spark = deciding.sparkSession
    existing_tables = version.tables()
    records = clean_records(deciding.filter("not is_delete")).withColumn(
        "row_id", col("change_id")
    )
    fact_keys = existing_tables["poi"].select(
        "id", normalize_text("external_id").alias("place_key")
    )
    retired_ids = semi_join(fact_keys, deciding.select("place_key")).select("id")
    keyed_df, (existing_members, new_members), last_ids, *_ = run_concurrently(
        spark,
        lambda: keyed_rows(records),
        lambda: _members(records, existing_tables),
        version.last_ids,
        lambda: retired_ids.write.parquet(f"{folder}/retired"),
        lambda: deciding.select("place_key", *EVENT_ORDER).write.parquet(
            f"{folder}/decided"
        ),
    )

    def offset_ids(df: DataFrame, name: str) -> DataFrame:
        return df.withColumn("id", col("id") + last_ids[name])

    def append_to_dimension(name: str) -> DataFrame:
        return existing_tables[name].unionByName(
            write_table(new_dim_rows[name], f"{folder}/{name}")
        )

    id_offsets = map_from_arrays(lit(list(last_ids)), lit(list(last_ids.values())))
    new_members = new_members.withColumn("id", col("id") + id_offsets[col("dimension")])
    members = new_members.unionByName(existing_members, allowMissingColumns=True)
    unmatched_df = keyed_df.join(
        existing_tables["location"], "location_key", "left_anti"
    )
    new_dim_rows = dimensions.label_tables(new_members, parents=members)
    locations = dimensions.location_table(records, unmatched_df, members)
    new_dim_rows["location"] = offset_ids(locations, "location")
    updated_dims = dict(
        zip(
            new_dim_rows,
            run_concurrently(
                spark, *(partial(append_to_dimension, name) for name in new_dim_rows)
            ),
        )
    )
    fact = offset_ids(build_fact(keyed_df, updated_dims), "poi")
    fact.withColumnRenamed("row_id", "change_id").write.parquet(f"{folder}/poi")


def _members(
    records: DataFrame, existing_tables: Tables
) -> tuple[DataFrame, DataFrame]:
    """Split the records' label members into existing and new, numbering the new ones from 1."""
    incoming = materialize(dimensions.label_members(records))
    existing = materialize(
        semi_join(
            dimensions.stored_members(existing_tables), incoming.select(*_MEMBER_KEY)
        )
    )
    new = incoming.join(existing, _MEMBER_KEY, "left_anti")
    return existing, with_row_number(
        new, "id", ["member", "qualifier"], per="dimension"
    )
