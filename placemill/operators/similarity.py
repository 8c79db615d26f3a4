"""Blocking keys for finding similar texts with an equi-join instead of comparing all pairs."""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_union,
    explode,
    expr,
    levenshtein,
    lit,
    regexp_extract_all,
    sequence,
    size,
    xxhash64,
)

from placemill.session import get_shuffle_partitions

MAX_EDITS = 2

_NUM_SEGMENTS = 6


def bounded_levenshtein(left: str, right: str) -> Column:
    """Return the Levenshtein distance in code points, or -1 if it exceeds ``MAX_EDITS``."""
    return levenshtein(left, right, MAX_EDITS)


def under_own_edit_keys(rows: DataFrame, text: str) -> DataFrame:
    """Return one row per index ``key``: a hash of the text without two of its six segments.

    Two edits change at most two segments, so a text within ``MAX_EDITS`` has one of these keys
    among its probe keys from ``under_nearby_edit_keys``. The same two texts may share several keys.
    """
    return _with_edit_blocking_keys(rows, text, [(0, 0)])


def under_nearby_edit_keys(rows: DataFrame, text: str) -> DataFrame:
    """Return one row per probe ``key``, for matching indexed texts within ``MAX_EDITS``."""
    return _with_edit_blocking_keys(rows, text, list(product((-1, 0, 1), repeat=2)))


def _with_edit_blocking_keys(
    rows: DataFrame, text: str, length_deltas: Sequence[tuple[int, int]]
) -> DataFrame:
    """Generate a key for each pair of omitted segments and each change in their lengths."""
    variants = ", ".join(
        f"struct({first}, {second}, {first_delta}, {first_delta + second_delta})"
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for first_delta, second_delta in length_deltas
    )

    def offset_sql(segment: str) -> str:
        return f"int(({segment}) * _length div {_NUM_SEGMENTS})"

    key = f"""xxhash64(
        _length, _first, _second,
        left({text}, {offset_sql("_first")}),
        substr({text}, {offset_sql("_first + 1")} + _shift + 1,
               {offset_sql("_second")} - {offset_sql("_first + 1")}),
        right({text}, _length - {offset_sql("_second + 1")}))"""
    return (
        rows.selectExpr(
            "*", f"inline(array({variants})) as (_first, _second, _shift, _growth)"
        )
        .selectExpr("*", f"length({text}) - _growth as _length")
        .selectExpr(*rows.columns, f"{key} as key")
    )


def trigrams(text: str) -> Column:
    """Return the distinct trigrams of a text, in code points."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(...))."), 1))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the size of the intersection of two sets divided by the size of their union."""
    return size(array_intersect(left, right)) / size(array_union(left, right))


def explode_minhash_bands(
    rows: DataFrame, items: Column, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Return one row per distinct input row and MinHash LSH ``band`` of its ``items``.

    Two sets with Jaccard similarity ``s`` match on a given band with probability
    ``s ** hashes_per_band``. A row's items stay in one partition, so the MinHash values are
    computed without another shuffle.
    """
    minhashes = ", ".join(f"min(xxhash64(_item, {n}))" for n in range(hashes_per_band))
    return (
        rows.withColumn("_row", xxhash64(*rows.columns))
        .repartition(get_shuffle_partitions(rows.sparkSession), "_row")
        .withColumn("_item", explode(items))
        .withColumn("_band", explode(sequence(lit(1), lit(num_bands))))
        .withColumn("_item", xxhash64("_band", "_item"))
        .groupBy("_row", "_band", *rows.columns)
        .agg(expr(f"xxhash64({minhashes}) as band"))
        .drop("_row", "_band")
    )
