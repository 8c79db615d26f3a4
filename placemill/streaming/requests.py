"""Streaming jobs over search requests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, minute, struct

from placemill.functions.clock import hour_start, add_interval
from placemill.plans.search.criteria import request_kind, routed, with_criteria
from placemill.plans.search.filed_places import PlaceIndex
from placemill.plans.search.matching import all_matches
from placemill.session import run_concurrently
from placemill.sources.incremental import BatchTable, KeyedTable
from placemill.streaming.base import TableStream, get_time_bounds

SESSION_GAP_MINUTES = 30


class SearchAnswers(TableStream):
    """Runs each request once against a place view, writing to ``matches`` or ``invalid``.

    The place index is built on the first start and is not refreshed afterwards.
    """

    def __init__(
        self, spark: SparkSession, landing_dir: str, output_dir: str, places: DataFrame
    ):
        super().__init__(spark, landing_dir, output_dir)
        self.matches = BatchTable(
            spark,
            f"{output_dir}/matches",
            "request_id bigint, row_id bigint, search_mode string",
        )
        self.invalid = BatchTable(
            spark,
            f"{output_dir}/invalid",
            "request_id bigint, criteria string, error_text string",
        )
        self.filed = PlaceIndex(spark, f"{output_dir}/places")
        self._places = places

    def prepare(self) -> None:
        self.filed.file(self._places.withColumn("poi_id", col("row_id")))

    def arrivals(self) -> DataFrame:
        requests = self.input("search_requests").select("request_id", "criteria")
        return routed(self.without_copies(requests, "request_id"))

    def process(self, batch_id: int, batch_df: DataFrame) -> None:
        def write_matches() -> None:
            matches = all_matches(self.filed.within_reach(batch_df), batch_df)
            self.matches.append(batch_id, matches.withColumnRenamed("poi_id", "row_id"))

        invalid_df = batch_df.filter(col("error_text").isNotNull())
        run_concurrently(
            self.spark, write_matches, lambda: self.invalid.append(batch_id, invalid_df)
        )

    def read(self) -> DataFrame:
        return self.matches.read()


class HourlyTraffic(TableStream):
    """Maintains metrics in ``figures`` per hour and request kind, with exact distinct caller counts."""

    def __init__(self, spark: SparkSession, landing_dir: str, output_dir: str):
        super().__init__(spark, landing_dir, output_dir)
        key_schema = "hour_start timestamp_ntz, kind string"
        self.callers = BatchTable(
            spark, f"{output_dir}/callers", f"{key_schema}, caller_id bigint"
        )
        self.figures = KeyedTable(
            spark,
            f"{output_dir}/figures",
            f"{key_schema}, requests bigint, callers bigint, late_requests bigint",
            key=["hour_start", "kind"],
        )

    def arrivals(self) -> DataFrame:
        requests = with_criteria(self.input("search_requests")).select(
            "request_id",
            "caller_id",
            hour_start("requested_at").alias("hour_start"),
            request_kind().alias("kind"),
            (col("received_at") > add_interval("requested_at", 1, "HOUR")).alias(
                "is_late"
            ),
        )
        return self.without_copies(requests, "request_id")

    def process(self, batch_id: int, batch_df: DataFrame) -> None:
        key_cols = ["hour_start", "kind"]
        batch_callers = batch_df.select(*key_cols, "caller_id").dropna().distinct()
        in_batch_hours = col("hour_start").between(
            *get_time_bounds(batch_df, "hour_start")
        )
        seen_callers = self.callers.read(before=batch_id).filter(in_batch_hours)
        self.callers.append(
            batch_id,
            batch_callers.join(seen_callers, batch_callers.columns, "left_anti"),
        )
        request_deltas = batch_df.selectExpr(
            *key_cols, "1 as requests", "int(is_late) as late_requests"
        )
        caller_deltas = self.callers.read_batches([batch_id]).selectExpr(
            *key_cols, "1 as callers"
        )
        self.figures.add(
            batch_id,
            request_deltas.unionByName(caller_deltas, allowMissingColumns=True).fillna(
                0
            ),
        )

    def read(self) -> DataFrame:
        return self.figures.read()


class CallerSessions(TableStream):
    """Maintains each caller's ``sessions``, which late-arriving requests may extend or merge."""

    def __init__(self, spark: SparkSession, landing_dir: str, output_dir: str):
        super().__init__(spark, landing_dir, output_dir)
        self.sessions = KeyedTable(
            spark,
            f"{output_dir}/sessions",
            "caller_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
            "requests bigint, first_request_id bigint",
            key=["caller_id", "session_start"],
            filed_by=["caller_id"],
        )

    def arrivals(self) -> DataFrame:
        requests = self.input("search_requests").filter(col("caller_id").isNotNull())
        caller_requests = requests.select("request_id", "caller_id", "requested_at")
        return self.without_copies(caller_requests, "request_id")

    def process(self, batch_id: int, batch_df: DataFrame) -> None:
        request_sessions = batch_df.selectExpr(
            "caller_id",
            "requested_at as session_start",
            "requested_at as session_end",
            "1L as requests",
            "request_id as first_request_id",
        )
        # Requests in the same half-hour bucket always share a session. Pre-aggregating them leaves
        # even the busiest caller at most two rows per hour for the window that detects gaps.
        half_hour = floor(minute("session_start") / SESSION_GAP_MINUTES)
        partial_sessions = _merge_sessions(
            request_sessions.withColumn(
                "session", struct(hour_start("session_start"), half_hour)
            )
        )
        earliest, _ = get_time_bounds(batch_df, "requested_at")
        may_merge = col("session_end") >= add_interval(
            earliest, -SESSION_GAP_MINUTES, "MINUTE"
        )
        existing = self.sessions.read(
            before=batch_id, matching=batch_df.select("caller_id")
        ).filter(may_merge)
        self.sessions.merge(
            batch_id,
            _merge_sessions(
                _assign_session_numbers(partial_sessions.unionByName(existing))
            ),
            replacing=existing,
        )

    def read(self) -> DataFrame:
        return self.sessions.read()


def _assign_session_numbers(partial_sessions: DataFrame) -> DataFrame:
    """Add a ``session`` number that increments after each inactivity gap for a caller."""
    window = Window.partitionBy("caller_id").orderBy(
        "session_start", "first_request_id"
    )
    active_until = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    after_gap = col("session_start") > add_interval(
        active_until, SESSION_GAP_MINUTES, "MINUTE"
    )
    flagged = partial_sessions.withColumn("after_gap", after_gap)
    return flagged.withColumn("session", count_if("after_gap").over(window))


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    first_request = F.min(struct("session_start", "first_request_id"))
    return (
        partial_sessions.groupBy("caller_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("requests").alias("requests"),
            first_request["first_request_id"].alias("first_request_id"),
        )
        .drop("session")
    )
