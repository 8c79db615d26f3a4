"""Streaming jobs over the supplier's change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from placemill.functions.geodesy import located
from placemill.functions.text import normalize_columns
from placemill.operators.containment import (
    point_in_polygon_join,
    prepare_areas,
    filter_valid_polygons,
)
from placemill.operators.ordering import OrderedGroups
from placemill.plans.changes.current import (
    EVENT_ORDER,
    CurrentPlaces,
    build_change_events,
    build_initial_events,
)
from placemill.plans.staging.audit import collect_warnings
from placemill.session import run_concurrently
from placemill.sources.incremental import BatchTable, KeyedTable
from placemill.sources.scratch import materialize
from placemill.streaming.base import TableStream

_LOCATION_EVENT_COLUMNS = (
    "place_key",
    "change_id",
    "is_delete",
    "latitude",
    "longitude",
)


class ChangeAudit(TableStream):
    """Appends deduplicated audit warnings for each changed record to ``log``."""

    def __init__(self, spark: SparkSession, landing_dir: str, output_dir: str):
        super().__init__(spark, landing_dir, output_dir)
        self.log = BatchTable(
            spark,
            f"{output_dir}/log",
            "change_id bigint, log_event_desc string, log_type int, data_id string, "
            "logged_at timestamp_ntz",
        )

    def arrivals(self) -> DataFrame:
        # Deduplicate after the audit so that valid records stay out of the streaming state.
        records = self.input("poi_changes").filter("not is_delete")
        warnings_df = collect_warnings(records, keep=["change_id", "received_at"])
        return self.without_copies(warnings_df, "change_id", "log_event_desc")

    def process(self, batch_id: int, batch_df: DataFrame) -> None:
        self.log.append(
            batch_id, batch_df.withColumnRenamed("received_at", "logged_at")
        )

    def read(self) -> DataFrame:
        return self.log.read()


class LivePlaceCounts(TableStream):
    """Maintains the current ``places`` and their ``counts`` per region and category."""

    _GROUP = ("country_code", "region", "top_category")

    def __init__(
        self, spark: SparkSession, landing_dir: str, output_dir: str, stage: DataFrame
    ):
        super().__init__(spark, landing_dir, output_dir)
        self.places = CurrentPlaces(spark, f"{output_dir}/places")
        key_schema = ", ".join(f"{name} string" for name in self._GROUP)
        schema = f"{key_schema}, places bigint, changed_places bigint"
        self.counts = KeyedTable(spark, f"{output_dir}/counts", schema, key=self._GROUP)
        self._stage = stage

    def prepare(self) -> None:
        if not self.counts.batches():
            self.places.start_from(self._stage)
            self._recount(0)

    def arrivals(self) -> DataFrame:
        # The merge is idempotent, so this stream needs no deduplication state.
        return self.input("poi_changes")

    def process(self, batch_id: int, batch_df: DataFrame) -> None:
        self.places.merge(batch_id, batch_df)
        self._recount(batch_id)

    def read(self) -> DataFrame:
        return self.counts.read()

    def _recount(self, batch_id: int) -> None:
        deltas = self.places.effect_of(batch_id).select(
            *normalize_columns(*self._GROUP),
            col("sign").alias("places"),
            expr("if(change_id is null, 0, sign) as changed_places"),
        )
        self.counts.add(batch_id, deltas)


class GeofenceEvents(TableStream):
    """Maintains ``crossings``: the changes in which a place enters or exits a geofence.

    Each change is spatially joined to the areas once, on arrival. A crossing is the difference
    between the areas of two consecutive events, so a late-arriving change only recomputes its own
    crossings and those of the event that now follows it.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        output_dir: str,
        stage: DataFrame,
        areas: DataFrame,
    ):
        super().__init__(spark, landing_dir, output_dir)
        self.timeline = KeyedTable(
            spark,
            f"{output_dir}/timeline",
            "place_key string, changed_at timestamp_ntz, change_id bigint, arrived_in bigint",
            key=["change_id"],
            filed_by=["place_key"],
        )
        self.whereabouts = KeyedTable(
            spark,
            f"{output_dir}/whereabouts",
            "place_key string, change_id bigint, area_id bigint",
            key=["place_key", "change_id", "area_id"],
            filed_by=["place_key"],
        )
        self.crossings = KeyedTable(
            spark,
            f"{output_dir}/crossings",
            "change_id bigint, area_id bigint, place_key string, changed_at timestamp_ntz, "
            "crossing string",
            key=["change_id", "area_id"],
            filed_by=["change_id"],
        )
        self._stage = stage
        self._areas = prepare_areas(
            filter_valid_polygons(areas).select("area_id", "polygon")
        )

    def prepare(self) -> None:
        if not self.whereabouts.batches():
            self._locate(
                0,
                materialize(
                    build_initial_events(self._stage).select(*_LOCATION_EVENT_COLUMNS)
                ),
            )

    def arrivals(self) -> DataFrame:
        events = build_change_events(self.input("poi_changes"))
        return self.without_copies(
            events.select(*_LOCATION_EVENT_COLUMNS, "changed_at"), "change_id"
        )

    def process(self, batch_id: int, batch_df: DataFrame) -> None:
        transitions, _ = run_concurrently(
            self.spark,
            lambda: self._new_steps(batch_id, batch_df),
            lambda: self._locate(batch_id, batch_df),
        )
        signed_events = transitions.selectExpr(
            "*", "stack(2, change_id, 1, previous_id, -1) as (event, sign)"
        )
        event_areas = self.whereabouts.read(
            before=batch_id + 1, matching=batch_df.select("place_key")
        )
        event_areas = event_areas.toDF("place", "located", "area_id")
        crossings = (
            signed_events.join(
                event_areas, expr("place_key = place and event <=> located")
            )
            .groupBy("change_id", "area_id", "place_key", "changed_at")
            .agg(
                expr(
                    "case sum(sign) when 1 then 'enter' when -1 then 'exit' end as crossing"
                )
            )
            .filter(col("crossing").isNotNull())
        )
        stale_crossings = self.crossings.read(
            before=batch_id, matching=transitions.select("change_id")
        )
        self.crossings.merge(batch_id, crossings, replacing=stale_crossings)

    def read(self) -> DataFrame:
        return self.crossings.read()

    def _locate(self, batch_id: int, events: DataFrame) -> None:
        points = located(events.filter("not is_delete"))
        self.whereabouts.merge(batch_id, point_in_polygon_join(self._areas, points))

    def _new_steps(self, batch_id: int, events: DataFrame) -> DataFrame:
        """Upsert events into the timeline; return new changes and their successors with ``previous_id``."""
        self.timeline.merge(batch_id, events.withColumn("arrived_in", lit(batch_id)))
        affected = self.timeline.read(
            before=batch_id + 1, matching=events.select("place_key")
        )
        ordered = OrderedGroups.of(affected, ["place_key"], EVENT_ORDER)
        return materialize(
            ordered.with_previous("previous", struct("change_id", "arrived_in"))
            .rows.filter(f"{batch_id} in (arrived_in, previous.arrived_in)")
            .selectExpr("place_key", *EVENT_ORDER, "previous.change_id as previous_id")
        )
