"""Point-in-time filtering of captured URLs against blocklists and allowlists.

Each list is a changelog of timestamped entries. An entry is valid until the next one for the same
list and pattern, which turns the log into validity intervals. Captures and intervals are then
unioned into one timeline per rule, where each capture picks up the preceding interval. This as-of
join costs a sort, regardless of how often a rule changed or how many captures a host has.

A pattern is a domain with an optional path. It matches subdomains and everything below that path,
on whole labels and segments. Scheme, user, port, query, fragment and case are ignored, and percent
escapes are decoded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    btrim,
    call_function,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    least,
    length,
    lit,
    lower,
    max_by,
    regexp_extract,
    replace,
    rtrim,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_url_decode,
    when,
)

from placemill.operators.joins import lookup_join
from placemill.operators.ordering import OrderedGroups
from placemill.sources.scratch import materialize

# Valid actions in increasing precedence, which breaks ties between a rule's simultaneous entries.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"(?s)^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
_IP_ADDRESS_PATTERN = r"^(\[.*\]|[0-9.]+)$"
_RULE_KEYS = ("pattern", "list_name")
_CAPTURE_KEYS = ("url", "fetched_at")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries (``list_name``, ``pattern``, ``action``, ``effective_at``) to intervals.

    Each interval has the normalized pattern and runs from ``valid_from`` (inclusive) to
    ``valid_to`` (exclusive, null if still open). ``remove`` only closes the preceding interval.
    Entries without a host, a timestamp or one of the ``ACTIONS`` are ignored, and a null list name
    is treated as an empty string.
    """
    rank = array_position(lit(list(ACTIONS)), lower("action")).cast("int")
    host = _extract_host("pattern")
    segments = _extract_path_segments("pattern")
    changes = (
        entries.filter((host != "") & (rank > 0) & col("effective_at").isNotNull())
        .groupBy(
            concat_ws("/", host, segments).alias("pattern"),
            coalesce("list_name", lit("")).alias("list_name"),
            col("effective_at").alias("valid_from"),
        )
        .agg(element_at(lit(list(ACTIONS)), F.max(rank)).alias("action"))
    )
    ordered = OrderedGroups.of(changes, _RULE_KEYS, ["valid_from"])
    intervals = ordered.with_next("valid_to", col("valid_from")).rows
    return intervals.filter("action != 'remove'").select(
        *_RULE_KEYS, "action", "valid_from", "valid_to"
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the matching ``rule`` to captures (``url``, ``fetched_at``).

    ``rule`` is the highest-precedence interval that matches at fetch time, or null. Precedence is
    by longest host, then longest path, then ``block``, then the list name that sorts last. A
    capture without a host is not blocked; one without a timestamp is evaluated against the latest
    state of the lists. All rows and columns are preserved, including duplicate rows, but existing
    ``blocked`` and ``rule`` columns are replaced. Rows are shuffled once, so omit page contents.
    """
    intervals = materialize(build_validity_intervals(entries))
    candidates = _find_matching_rules(
        captures.select(*_CAPTURE_KEYS).distinct(), intervals
    )
    rule = col("rule")
    precedence = struct(
        length(substring_index("pattern", "/", 1)).alias("host"),
        length("pattern").alias("path"),
        rule["action"],
        "list_name",
    )
    effective_rules = (
        _as_of_join(candidates, intervals)
        .groupBy(*_CAPTURE_KEYS)
        .agg(max_by(rule, precedence).alias("rule"))
        .select(struct(*_CAPTURE_KEYS, "rule").alias("rule"))
    )
    join_condition = (col("url") == rule["url"]) & col("fetched_at").eqNullSafe(
        rule["fetched_at"]
    )
    joined = captures.drop("blocked", "rule").join(
        effective_rules, join_condition, "left"
    )
    return joined.withColumns(
        {"rule": rule["rule"], "blocked": rule["rule"]["action"].eqNullSafe("block")}
    )


def _find_matching_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each capture to every rule that matches its URL, regardless of validity period.

    Each URL is exploded into its host suffixes and path prefixes, up to the depth of the deepest
    listed pattern, and these form the join key.
    """
    max_labels, max_depth = intervals.agg(
        F.max(size(split(substring_index("pattern", "/", 1), r"\."))),
        F.max(size(split("pattern", "/")) - 1),
    ).first()
    host, segments = col("host"), col("segments")
    suffixes = transform(
        sequence(lit(1), least(size(split(host, r"\.")), lit(max_labels or 1))),
        lambda count: call_function("substring_index", host, lit("."), -count),
    )
    hosts = when(host.rlike(_IP_ADDRESS_PATTERN), array(host)).otherwise(suffixes)
    depths = sequence(lit(0), least(size(segments), lit(max_depth or 0)))
    patterns = (
        captures.withColumns(
            {"host": _extract_host("url"), "segments": _extract_path_segments("url")}
        )
        .filter(host != "")
        .withColumn("host", explode(hosts))
        .withColumn("depth", explode(depths))
        .select(
            *_CAPTURE_KEYS,
            concat_ws("/", host, F.slice(segments, 1, "depth")).alias("pattern")
        )
    )
    return lookup_join(
        patterns, intervals.select(*_RULE_KEYS).distinct(), "pattern", "inner"
    )


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the candidates whose rule was in effect at fetch time, with the matching interval."""
    interval_starts = intervals.select(
        *_RULE_KEYS,
        col("valid_from").alias("fetched_at"),
        struct("*").alias("interval")
    )
    timeline = interval_starts.unionByName(candidates, allowMissingColumns=True)
    timeline = timeline.withColumn("undated", col("fetched_at").isNull())
    # Interval rows have a null URL, so they sort before captures with the same timestamp.
    ordered = OrderedGroups.of(timeline, _RULE_KEYS, ["undated", "fetched_at", "url"])
    valid_to = col("rule.valid_to")
    return ordered.with_latest("rule", col("interval")).rows.filter(
        col("url").isNotNull()
        & col("rule").isNotNull()
        & (valid_to.isNull() | (col("fetched_at") < valid_to))
    )


def _extract_host(url_col: str) -> Column:
    return btrim(_url_decode(regexp_extract(lower(url_col), _URL_PATTERN, 1)), lit("."))


def _extract_path_segments(url_col: str) -> Column:
    path = _url_decode(rtrim(regexp_extract(lower(url_col), _URL_PATTERN, 2)))
    return array_remove(split(path, "/"), "")


def _url_decode(text: Column) -> Column:
    return lower(coalesce(try_url_decode(replace(text, lit("+"), lit("%2b"))), text))
