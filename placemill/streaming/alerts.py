"""Alert recent searchers when a place is added or updated within their search radius."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, sequence

from placemill.functions.clock import add_interval, week_start
from placemill.functions.geodesy import located
from placemill.operators.proximity import distance_join
from placemill.plans.search.probes import build_search_disks
from placemill.session import run_concurrently
from placemill.sources.incremental import BatchTable
from placemill.streaming.base import TableStream, get_time_bounds

WATCH_HOURS = 168

_VECTOR_TYPE = "struct<x: double, y: double, z: double>"


class SearchAlerts(TableStream):
    """Joins the probe and change streams by distance and time, appending matches to ``alerts``.

    Rows on either side can arrive arbitrarily late, so a native stream-stream join would keep both
    streams in state indefinitely, with each skewed grid cell in a single task. Instead, both sides
    are persisted as tables, and each batch reads only the time range that it can match.
    """

    def __init__(self, spark: SparkSession, landing: str, folder: str):
        super().__init__(spark, landing, folder)
        self.searches = BatchTable(
            spark,
            f"{folder}/searches",
            f"probe_id bigint, caller_id bigint, asked_at timestamp_ntz, centre {_VECTOR_TYPE}, "
            "radius_m double",
        )
        self.changes = BatchTable(
            spark,
            f"{folder}/changes",
            f"change_id bigint, id string, changed_at timestamp_ntz, position {_VECTOR_TYPE}",
        )
        self.alerts = BatchTable(
            spark,
            f"{folder}/alerts",
            "probe_id bigint, change_id bigint, caller_id bigint, id string, distance_m double",
        )

    def arrivals(self) -> DataFrame:
        probes = self.input("point_probes").filter(col("asked_at").isNotNull())
        changes = located(self.input("poi_changes").filter("not is_delete"))
        changes = changes.select("change_id", "id", "changed_at", "position")
        return build_search_disks(
            probes, "probe_id", "caller_id", "asked_at"
        ).unionByName(
            self.without_copies(changes, "change_id"), allowMissingColumns=True
        )

    def process(self, batch: int, batch_df: DataFrame) -> None:
        (min_asked_at, max_asked_at), (min_changed_at, max_changed_at), _, _ = (
            run_concurrently(
                self.spark,
                lambda: get_time_bounds(batch_df, "asked_at"),
                lambda: get_time_bounds(batch_df, "changed_at"),
                lambda: self.searches.append(
                    batch, batch_df.filter("probe_id is not null")
                ),
                lambda: self.changes.append(
                    batch, batch_df.filter("change_id is not null")
                ),
            )
        )
        asked_at = col("asked_at")
        changed_at = col("changed_at")
        previous_searches = self.searches.read(before=batch).filter(
            asked_at.between(
                add_interval(min_changed_at, -WATCH_HOURS, "HOUR"), max_changed_at
            )
        )
        candidate_changes = self.changes.read(before=batch + 1).filter(
            changed_at.between(
                min_asked_at, add_interval(max_asked_at, WATCH_HOURS, "HOUR")
            )
        )
        # Join new searches to all changes and previous searches to new ones, so no pair repeats.
        searches = _union_pairings(
            self.searches.read_batches([batch]), previous_searches
        )
        changes = _union_pairings(candidate_changes, self.changes.read_batches([batch]))
        pairs = distance_join(
            searches.withColumn("week", _explode_watched_weeks()),
            changes.withColumn("week", week_start("changed_at")),
            "radius_m",
            keys=["pairing", "week"],
        )
        in_window = (changed_at > asked_at) & (
            changed_at <= add_interval(asked_at, WATCH_HOURS, "HOUR")
        )
        self.alerts.append(batch, pairs.filter(in_window))

    def read(self) -> DataFrame:
        return self.alerts.read()


def _union_pairings(first: DataFrame, second: DataFrame) -> DataFrame:
    return first.withColumn("pairing", lit(1)).unionByName(
        second.withColumn("pairing", lit(2))
    )


def _explode_watched_weeks() -> Column:
    end_date = add_interval("asked_at", WATCH_HOURS, "HOUR").cast("date")
    return explode(sequence(week_start("asked_at"), end_date, expr("interval 7 days")))
