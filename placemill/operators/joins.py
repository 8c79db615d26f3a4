"""Equi-joins that stay balanced when the join keys are skewed."""

from collections.abc import Sequence
from functools import reduce
from heapq import nlargest
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)

from placemill.session import get_shuffle_partitions

# A hot key is salted into blocks of about this many rows from each side.
BLOCK_ROWS = 1024
# Only the heaviest keys are salted. Any other key accounts for under 1 / MAX_HOT_KEYS of the work.
MAX_HOT_KEYS = 10_000
# This many rows of a few numeric columns make a hash table of 100 to 200 MB.
MAX_BROADCAST_ROWS = 2_000_000

_SALT_COLUMNS = ("_left_slice", "_right_slice")
_NUM_ID_RANGES = 16
_SLICES_PER_TASK = 4
_COUNTED_PER_BLOCK = 32
_BROADCAST_ROW_LIMIT = 200_000
# Shuffling a row costs about as much as this many distance tests.
_SHUFFLE_COST = 8


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a materialized table of a few numeric columns for broadcast if its row count allows.

    A larger table gets a sort-merge join hint, which shuffles both sides.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df.hint("merge")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row, or a few, per join key.

    Adaptive query execution splits skewed partitions only if the join does not share its shuffles,
    as it would with an aggregate or window on the same key. Adding the key's hash to the join keys
    gives it separate shuffles. A lookup table that turns out to be small is broadcast instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = _key_hash(df, lookup_df, keys)
    df, lookup_df = (side.withColumn("_hash", key_hash) for side in (df, lookup_df))
    return df.join(lookup_df, [*keys, "_hash"], how).drop("_hash")


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join ``df`` to ``keys`` on all columns of ``keys``, which may have duplicates."""
    return lookup_join(df, keys.distinct(), keys.columns, "left_semi").select(
        *df.columns
    )


def id_range_predicate(ids: DataFrame) -> Column:
    """Build a file-skipping predicate that covers a materialized column of non-negative ids.

    The predicate is a few ranges with literal bounds. Computing them collects one row per
    logarithmic bucket, so at most 16,384 rows regardless of the number of ids.
    """
    (id_column,) = ids.columns
    buckets = ids.groupBy(floor(log2(col(id_column) + 1) * 256)).agg(
        F.min(id_column), F.max(id_column)
    )
    bounds = [
        bound
        for _, *bucket_bounds in sorted(buckets.collect())
        for bound in bucket_bounds
    ]
    gaps = nlargest(
        _NUM_ID_RANGES - 1, batched(bounds[1:-1], 2), key=lambda gap: gap[1] - gap[0]
    )
    bounds = sorted([*bounds[:1], *chain(*gaps), *bounds[-1:]])
    ranges = (
        f"{id_column} >= {low} and {id_column} <= {high}"
        for low, high in batched(bounds, 2)
    )
    return expr(" or ".join(ranges) or "false")


def balanced_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], pair_cost: float = 1.0
) -> DataFrame:
    """Run a skew-aware many-to-many inner join. See ``BalancedJoin``."""
    return BalancedJoin(left, right, on).rows(pair_cost)


class BalancedJoin:
    """An inner join that estimates its workload up front and salts hot keys to avoid task skew.

    The work for a key is the product of its two row counts, which the size of a shuffle partition
    does not reveal. That work is therefore estimated first, and each hot key's rows are salted into
    a grid of blocks: a row is assigned to one slice of its own side and replicated to every slice
    of the other. Each pair is joined in exactly one block, regardless of the estimate. The inputs
    are read more than once, so materialize expensive ones.
    """

    def __init__(self, left: DataFrame, right: DataFrame, on: Sequence[str]):
        self._sides = {"left": left, "right": right}
        self._on = list(on)
        self._key = _key_hash(left, right, on)
        self._width = get_shuffle_partitions(left.sparkSession)
        self._groups = self._workload().collect()
        self.estimated_lefts: float = sum(group.lefts for group in self._groups)
        self.estimated_rights: float = sum(group.rights for group in self._groups)
        self.estimated_pairs: float = sum(group.pairs for group in self._groups)

    def rows(self, pair_cost: float = 1.0) -> DataFrame:
        """Return the joined rows. ``pair_cost`` is the caller's cost per row, in distance tests."""
        row_counts = self.estimated_lefts, self.estimated_rights
        non_skewed_pairs = sum(
            group.pairs for group in self._groups if group.key is None
        )
        # Spark plans by input bytes. It accounts for neither the fan-out of the join nor the
        # rows that an explode has added to a small table which it intends to broadcast.
        needs_repartition = (
            non_skewed_pairs * pair_cost > sum(row_counts) * _SHUFFLE_COST
        )
        must_shuffle = needs_repartition or min(row_counts) > _BROADCAST_ROW_LIMIT
        # If the large side is not shuffled, keys that are skewed only on that side are harmless.
        hot_keys = [
            group
            for group in self._groups
            if group.key is not None and (must_shuffle or group.pairs > BLOCK_ROWS**2)
        ]
        hot_keys_df = self._slice_counts(hot_keys) if hot_keys else None

        def prepare_unsalted(df: DataFrame) -> DataFrame:
            if hot_keys_df is not None:
                df = df.join(hot_keys_df, self._key == hot_keys_df["_key"], "left_anti")
            if needs_repartition:
                df = df.repartition(self._width, *self._on)
            return df.hint("merge") if must_shuffle else df

        pairs = prepare_unsalted(self._sides["left"]).join(
            prepare_unsalted(self._sides["right"]), self._on
        )
        if hot_keys_df is None:
            return pairs
        left = self._salted(hot_keys_df, "left", "right")
        right = self._salted(hot_keys_df, "right", "left")
        return pairs.unionByName(
            left.join(right, [*self._on, *_SALT_COLUMNS]).drop(*_SALT_COLUMNS)
        )

    def _slice_counts(self, hot_keys: Sequence[Row]) -> DataFrame:
        """Build a broadcast table of each hot ``_key`` and its number of salt slices per side."""
        columns = {"_key": [group.key for group in hot_keys]}
        for side in self._sides:
            block_counts = (
                int(group[f"{side}s"] // BLOCK_ROWS) + 1 for group in hot_keys
            )
            columns[f"_{side}_slices"] = [
                min(n, _SLICES_PER_TASK * self._width) for n in block_counts
            ]
        return broadcast(
            self._sides["left"].sparkSession.createDataFrame(pa.table(columns))
        )

    def _salted(self, hot_keys_df: DataFrame, own: str, other: str) -> DataFrame:
        df = self._sides[own]
        own_salt = pmod(xxhash64(*df.columns), col(f"_{own}_slices"))
        other_salt = explode(sequence(lit(0), col(f"_{other}_slices") - 1))
        return (
            df.join(hot_keys_df, self._key == hot_keys_df["_key"])
            .select(
                *df.columns,
                own_salt.alias(f"_{own}_slice"),
                other_salt.alias(f"_{other}_slice"),
            )
            .repartition(self._width, *self._on, *_SALT_COLUMNS)
            .hint("merge")
        )

    def _workload(self) -> DataFrame:
        """Estimate the row and pair counts of up to ``MAX_HOT_KEYS`` hot keys.

        Keys that are not hot are aggregated under a null key. Sampling a few rows per block is
        accurate enough, for a fraction of the shuffle.
        """
        sample_weight = max(BLOCK_ROWS / _COUNTED_PER_BLOCK, 1.0)
        left, right = (
            df.select(self._key.alias("key"), lit(side).alias("side"))
            for side, df in self._sides.items()
        )
        counts = (
            f"count_if(side = '{side}') * {sample_weight}D as {side}s"
            for side in self._sides
        )
        is_hot = f"greatest(lefts, {sample_weight}D) * greatest(rights, {sample_weight}D) > {BLOCK_ROWS**2}"
        return (
            left.union(right)
            .sample(1 / sample_weight, seed=0)
            .groupBy("key")
            .agg(*map(expr, counts))
            .groupBy(expr(f"if({is_hot}, key, null) as key"))
            .agg(
                F.sum("lefts").alias("lefts"),
                F.sum("rights").alias("rights"),
                expr("sum(lefts * rights) as pairs"),
            )
            .orderBy(col("key").isNotNull(), expr("pairs + lefts + rights").desc())
            .limit(MAX_HOT_KEYS + 1)
        )


def _key_hash(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys. Types must match, as equal values of different types hash differently."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"the two sides of a join differ in the type of {', '.join(mismatched_keys)}"
        )
    return xxhash64(*keys)
