"""Current state of each place under a change feed with late and duplicate events.

A place is identified by ``place_key``, its non-empty normalized id. An *event* either upserts a
full cleaned record or deletes the place. The staged row is the initial event and has no
``change_id``; later changes apply in ``EVENT_ORDER``, regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    desc,
    desc_nulls_last,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from placemill.functions.text import normalize_text
from placemill.operators.ranking import top_n_per_group
from placemill.plans.staging.cleaning import fill_nulls, trim_text_columns
from placemill.schema import DETAIL_COLUMNS, PLACE_TYPES
from placemill.sources.incremental import KeyedTable

EVENT_ORDER = ("changed_at", "change_id")
EVENT_SCHEMA = (
    "place_key string, changed_at timestamp_ntz, change_id bigint, is_delete boolean, "
    + ", ".join(f"{name} {PLACE_TYPES[name]}" for name in DETAIL_COLUMNS)
)


def get_latest_staged_places(stage: DataFrame) -> DataFrame:
    """Deduplicate raw staging rows by ``place_key``, keeping the largest ``row_id``."""
    return top_n_per_group(
        with_place_key(stage), ["place_key"], [desc("row_id")], 1
    ).drop("rank")


def build_initial_events(stage: DataFrame) -> DataFrame:
    """Build the initial event for each staged place."""
    event_defaults = {
        "changed_at": lit(None).cast("timestamp_ntz"),
        "change_id": lit(None).cast("bigint"),
        "is_delete": lit(False),
    }
    return _to_events(get_latest_staged_places(stage).withColumns(event_defaults))


def build_change_events(changes: DataFrame) -> DataFrame:
    """Convert changes with a non-empty ``place_key`` to events, keeping redelivered duplicates."""
    return _to_events(with_place_key(changes))


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event for each place."""
    newest_first = [desc_nulls_last(name) for name in EVENT_ORDER]
    return top_n_per_group(events, ["place_key"], newest_first, 1).drop("rank")


def record() -> Column:
    """Return an event's detail columns as a struct, or null for a delete."""
    return when(~col("is_delete"), struct(*DETAIL_COLUMNS))


class CurrentPlaces:
    """Table storing the latest event for each place.

    Deletes are kept as tombstones so that a late-arriving older change cannot restore the place.
    Each batch writes only the places it references and reads only their buckets.
    """

    def __init__(self, spark: SparkSession, folder: str):
        key_columns = ["place_key"]
        self._table = KeyedTable(
            spark, folder, EVENT_SCHEMA, key_columns, filed_by=key_columns
        )

    def start_from(self, stage: DataFrame) -> None:
        """Load the staged places as batch 0."""
        self._table.merge(0, build_initial_events(stage))

    def merge(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert a batch of changes, ignoring duplicate and stale ones."""
        incoming = get_latest_events(build_change_events(changes))
        batch_keys = with_place_key(changes).select("place_key")
        stored = self._table.read(before=batch_id, matching=batch_keys)
        stored_versions = stored.select(
            "place_key", struct(*EVENT_ORDER).alias("known")
        )
        is_newer = isnull("known") | (struct(*EVENT_ORDER) > col("known"))
        self._table.merge(
            batch_id,
            incoming.join(stored_versions, "place_key", "left").filter(is_newer),
        )

    def effect_of(self, batch_id: int) -> DataFrame:
        """Return a merged batch's delta: ``sign`` is 1 for added records, -1 for retracted ones."""
        new = self._table.set_by(batch_id)
        old = self._table.read(before=batch_id, matching=new.select("place_key"))
        delta = new.withColumn("sign", lit(1)).unionByName(
            old.withColumn("sign", lit(-1))
        )
        return delta.filter("not is_delete")

    def read(self) -> DataFrame:
        """Return the non-deleted places with their latest ``change_id`` and cleaned details."""
        active = self._table.read().filter("not is_delete")
        return active.select("place_key", "change_id", *DETAIL_COLUMNS)


def compute_net_changes(stage: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the places whose net change is ``added``, ``removed`` or ``modified``."""
    events = build_change_events(changes)
    counts = events.groupBy("place_key").agg(
        count_distinct("change_id").alias("change_count")
    )
    final_states = get_latest_events(events).select("place_key", record().alias("new"))
    initial_states = build_initial_events(stage).select(
        "place_key", record().alias("old")
    )
    changed_columns = (
        expr(f"if(old.{n} <=> new.{n}, null, '{n}')") for n in DETAIL_COLUMNS
    )
    outcome = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .otherwise("modified")
    )
    return (
        final_states.join(counts, "place_key")
        .join(initial_states, "place_key", "left")
        .filter("not old <=> new")
        .select(
            "place_key",
            outcome.alias("outcome"),
            when(outcome == "modified", concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            "change_count",
        )
    )


def with_place_key(records: DataFrame) -> DataFrame:
    """Add the normalized id as ``place_key`` and drop rows where it is empty."""
    return records.withColumn("place_key", normalize_text("id")).filter(
        "place_key != ''"
    )


def _to_events(records: DataFrame) -> DataFrame:
    return fill_nulls(trim_text_columns(records)).select(
        "place_key", *EVENT_ORDER, "is_delete", *DETAIL_COLUMNS
    )
