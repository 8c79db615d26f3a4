"""Greedy maximum coverage: select the probes that together cover the most places."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, expr, lit

from placemill.operators.proximity import distance_join, weighted_distance_join
from placemill.plans.markets.sites import aggregate_weighted_sites
from placemill.plans.search.probes import build_search_disks
from placemill.sources.scratch import materialize

# Each shortlisted probe takes one bit of a 64-bit mask.
SHORTLIST = 62

_REPORT_SCHEMA = pa.schema(
    {
        "pick_no": "int32",
        "probe_id": "int64",
        "added_rows": "int64",
        "covered_rows": "int64",
    }
)


def select_greedy_cover(
    stage: DataFrame, probes: DataFrame, max_picks: int = 20
) -> DataFrame:
    """Select probes greedily, each time taking the one that covers the most uncovered places.

    Ties are broken by the smallest ``probe_id``. A probe's marginal gain can only decrease as
    others are selected, so each pass over the data builds a shortlist and selects from it while
    its best probe still beats the last computed gain of every probe outside it. The result is
    the same as running one pass per pick.
    """
    uncovered = aggregate_weighted_sites(stage)
    grouped_disks = build_search_disks(probes, "probe_id").groupBy("centre", "radius_m")
    disks = materialize(grouped_disks.agg(F.min("probe_id").alias("probe_id")))
    selected, total_covered = [], 0
    while True:
        top_probes = (
            weighted_distance_join(disks, uncovered, "radius_m")
            .groupBy("probe_id")
            .agg(F.sum("weight").alias("gain"))
            .orderBy(desc("gain"), "probe_id")
            .take(SHORTLIST + 1)
        )
        if not top_probes:
            break
        shortlist = [row["probe_id"] for row in top_probes[:SHORTLIST]]
        best_excluded = top_probes[SHORTLIST] if len(top_probes) > SHORTLIST else None
        site_masks = _find_covered_sites(disks, shortlist, uncovered)
        # Safe to collect: n circles split the sphere into O(n^2) regions, so there are few masks.
        weight_by_mask = dict(
            site_masks.groupBy("probes").agg(F.sum("weight")).collect()
        )
        selected_mask = 0
        for bit, gain in _iter_guaranteed_picks(
            weight_by_mask, shortlist, best_excluded
        ):
            selected_mask = selected_mask | 1 << bit
            total_covered = total_covered + gain
            selected.append((len(selected) + 1, shortlist[bit], gain, total_covered))
        if len(selected) >= max_picks or best_excluded is None:
            break
        covered = site_masks.filter(col("probes").bitwiseAND(selected_mask) != 0)
        uncovered = materialize(uncovered.join(covered, "row_id", "left_anti"))
    report = [
        dict(zip(_REPORT_SCHEMA.names, pick, strict=True))
        for pick in selected[:max_picks]
    ]
    return stage.sparkSession.createDataFrame(
        pa.Table.from_pylist(report, _REPORT_SCHEMA)
    )


def _find_covered_sites(
    disks: DataFrame, shortlist: list[int], sites: DataFrame
) -> DataFrame:
    """Return each site covered by the shortlist, with a bitmask of the ``probes`` covering it."""
    bit = array_position(lit(shortlist).cast("array<bigint>"), col("probe_id")) - 1
    shortlisted = disks.filter(col("probe_id").isin(shortlist)).withColumn(
        "bit", bit.cast("int")
    )
    return (
        distance_join(shortlisted, sites, "radius_m")
        .groupBy("row_id", "weight")
        .agg(expr("bit_or(shiftleft(1L, bit)) as probes"))
    )


def _iter_guaranteed_picks(
    weight_by_mask: dict[int, int], shortlist: Sequence[int], best_excluded: Row | None
) -> Iterator[tuple[int, int]]:
    """Yield each pick's bit index and gain until a probe outside the shortlist might be better."""
    while weight_by_mask:
        gains = [
            sum(weight for mask, weight in weight_by_mask.items() if mask >> bit & 1)
            for bit in range(len(shortlist))
        ]
        best = min(range(len(shortlist)), key=lambda bit: (-gains[bit], shortlist[bit]))
        if best_excluded and (-best_excluded.gain, best_excluded.probe_id) < (
            -gains[best],
            shortlist[best],
        ):
            return
        yield best, gains[best]
        weight_by_mask = {
            mask: weight
            for mask, weight in weight_by_mask.items()
            if not mask >> best & 1
        }
