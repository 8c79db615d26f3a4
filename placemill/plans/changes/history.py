"""Place history: SCD Type 2 versions, weekly turnover and point-in-time searches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from placemill.functions.clock import to_calendar_date, week_start
from placemill.functions.geodesy import chord_sql, located, to_position
from placemill.functions.text import fingerprint, normalize_text, normalize_columns
from placemill.operators.joins import semi_join
from placemill.operators.ordering import OrderedGroups
from placemill.operators.proximity import distance_join
from placemill.operators.ranking import top_n_per_group
from placemill.plans.changes.current import build_change_events, build_initial_events
from placemill.plans.search.probes import build_search_disks
from placemill.schema import DETAIL_COLUMNS
from placemill.sources.scratch import materialize


def build_version_history(stage: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each place, with detail columns and validity periods.

    A change that leaves the cleaned record unchanged does not create a version. ``valid_from`` is
    null for the staged version and ``valid_to`` is null for the current one.
    """
    details_hash = when(~col("is_delete"), fingerprint(*map(col, DETAIL_COLUMNS)))
    events = _get_effective_events(stage, changes).withColumn(
        "event", monotonically_increasing_id()
    )
    events = materialize(events.withColumn("details", details_hash))
    # Sort and compare only a hash of the detail columns, then join them back at the end.
    event_hashes = events.select(
        "event", "place_key", "changed_at", "is_delete", "details"
    )
    state_changes = (
        OrderedGroups.of(event_hashes, ["place_key"], ["changed_at"])
        .with_previous("details_before", col("details"))
        .keeping(expr("not details <=> details_before"))
        .with_running_total("version_no", expr("int(not is_delete)"))
        .with_next("valid_to", col("changed_at"))
    )
    periods = state_changes.rows.filter("not is_delete").select(
        "event", "version_no", "valid_to"
    )
    return events.join(periods, "event").selectExpr(
        "place_key",
        "int(version_no) as version_no",
        "change_id",
        "changed_at as valid_from",
        "valid_to",
        *DETAIL_COLUMNS,
    )


def compute_weekly_turnover(
    stage: DataFrame, changes: DataFrame, move_threshold_m: float = 100.0
) -> DataFrame:
    """Count opened, closed, moved and renamed places per week, country and category.

    Closures are attributed to the place's previous country and category, and all other events to
    the new ones.
    """
    state = struct(
        *normalize_columns("country_code", "top_category", "location_name"),
        to_position().alias("position"),
    )
    changed_ids = changes.select(*normalize_columns("id"))
    changed_places = semi_join(
        stage.withColumn("id", normalize_text("id")), changed_ids
    )
    events = _get_effective_events(changed_places, changes).select(
        "place_key", "changed_at", when(~col("is_delete"), state).alias("new")
    )
    ordered = OrderedGroups.of(events, ["place_key"], ["changed_at"])
    transitions = ordered.with_previous("old", col("new"))
    conditions = {
        "opened": "old is null and new is not null",
        "closed": "old is not null and new is null",
        "moved": f"{chord_sql('old.position', 'new.position')} > {move_threshold_m}",
        "renamed": "old.location_name != new.location_name",
    }
    market_columns = (
        expr(f"coalesce(new.{n}, old.{n}) as {n}")
        for n in ("country_code", "top_category")
    )
    return (
        transitions.rows.filter(col("changed_at").isNotNull())
        .filter(" or ".join(conditions.values()))
        .groupBy(week_start("changed_at").alias("week_start"), *market_columns)
        .agg(
            *(
                expr(f"count_if({condition}) as {name}")
                for name, condition in conditions.items()
            )
        )
    )


def search_within_radius_as_of(
    stage: DataFrame, changes: DataFrame, probes: DataFrame
) -> DataFrame:
    """Join each valid probe to the places within its radius as of its ``asked_at`` time.

    States that start and end on the same day use that day as an extra join key. A probe therefore
    joins to about one state per place and day, not every state of a frequently updated place.
    """
    events = _get_effective_events(stage, changes).select(
        "place_key", "changed_at", "change_id", "is_delete", "latitude", "longitude"
    )
    ordered = OrderedGroups.of(events, ["place_key"], ["changed_at"])
    states = ordered.with_next("until", col("changed_at")).rows.filter("not is_delete")
    any_day_key = lit("any")
    same_day_key = when(
        to_calendar_date("changed_at") == to_calendar_date("until"),
        to_calendar_date("until").cast("string"),
    )
    points = located(states).select(
        "place_key",
        "change_id",
        "changed_at",
        "until",
        "position",
        coalesce(same_day_key, any_day_key).alias("day"),
    )
    day_keys = explode(
        array(to_calendar_date("asked_at").cast("string"), any_day_key)
    ).alias("day")
    search_disks = build_search_disks(
        probes.filter("asked_at is not null"), "probe_id", "asked_at", day_keys
    )
    return (
        distance_join(search_disks, materialize(points), "radius_m", keys=["day"])
        .filter("changed_at is null or changed_at <= asked_at")
        .filter("until is null or asked_at < until")
        .select("probe_id", "place_key", "change_id", "distance_m")
    )


def _get_effective_events(stage: DataFrame, changes: DataFrame) -> DataFrame:
    """Return initial and change events, keeping only the last change per place and timestamp."""
    dedup_key = ["place_key", "changed_at"]
    deduplicated = top_n_per_group(
        build_change_events(changes), dedup_key, [desc("change_id")], 1
    ).drop("rank")
    return build_initial_events(stage).unionByName(deduplicated)
