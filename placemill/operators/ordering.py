"""Row numbers and running aggregates over tables and groups of any size.

A window function sends each group to a single task. These operators range-partition the sorted
rows instead, process the partitions in parallel, and pass small summaries between them.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from placemill.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame, name: str, order_by: Sequence[str] = (), per: str | None = None
) -> DataFrame:
    """Add a column ``name`` that numbers the rows from 1 without gaps.

    The numbers are deterministic if ``order_by`` is unique per row. Without an ordering they are
    arbitrary, and no row is shuffled. ``per`` names a non-null, low-cardinality string column;
    numbering restarts for each of its values.
    """
    group_columns = [per] if per else []
    if group_columns or order_by:
        df = df.repartitionByRange(*group_columns, *order_by).sortWithinPartitions(
            *group_columns, *order_by
        )
    # Materialize the ids so that the counts and rows stay consistent even if tasks are retried.
    with_ids = materialize(df.withColumn(name, monotonically_increasing_id()))
    partition = shiftright(name, _ROW_BITS).cast("int")
    counts = (
        with_ids.groupBy(partition.alias("partition"), *group_columns).count().collect()
    )

    sizes = _sum_counts(counts, "partition")
    cumulative_sizes = accumulate(
        (sizes[index] for index in range(max(sizes, default=0))), initial=0
    )
    offsets = from_json(lit(str(list(cumulative_sizes))), "array<bigint>")
    row_number = offsets[partition] + col(name) % 2**_ROW_BITS + 1
    if per and counts:
        sizes = _sum_counts(counts, per)
        values = sorted(sizes)
        group_offsets = accumulate((sizes[value] for value in values[:-1]), initial=0)
        row_number -= map_from_arrays(lit(values), lit(list(group_offsets)))[col(per)]
    return with_ids.withColumn(name, row_number)


def range_bucket(boundaries: DataFrame) -> Column:
    """Return a row's bucket index: the number of ``boundaries`` less than or equal to it.

    ``boundaries`` is a few rows of integers, compared with the row's columns of the same names.
    Nulls are ordered first. The boundaries are collected into a literal for binary search.
    """
    rows = [row.asDict() for row in boundaries.collect()]
    sorted_boundaries = sort_array(
        from_json(lit(json.dumps(rows)), ArrayType(boundaries.schema))
    )
    steps = [2**power for power in range(len(rows).bit_length(), -1, -1)]

    def advance(state: Column, step: Column) -> Column:
        is_reached = get(sorted_boundaries, state["passed"] + step - 1) <= state["row"]
        return state.withField(
            "passed", state["passed"] + when(is_reached, step).otherwise(0)
        )

    initial_state = struct(
        struct(*boundaries.columns).alias("row"), lit(0).alias("passed")
    )
    return F.aggregate(lit(steps), initial_state, advance)["passed"]


def _sum_counts(count_rows: Sequence, column: str) -> Counter:
    totals = Counter()
    for row in count_rows:
        totals[row[column]] += row["count"]
    return totals


@dataclass(frozen=True)
class OrderedGroups:
    """Ordered groups of rows, range-partitioned into blocks so a skewed group spans many tasks.

    The ``keys`` must not be null, and ``order`` must be unique within a group.
    """

    blocked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition ``df`` into blocks of about equal size. Nulls are ordered first."""
        partitioned = df.repartitionByRange(*keys, *order)
        return cls(
            materialize(partitioned.withColumn("_block", spark_partition_id())),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.blocked.drop("_block")

    def keeping(self, condition: Column) -> "OrderedGroups":
        """Filter the rows by ``condition`` and materialize the result for further steps."""
        return replace(self, blocked=materialize(self.blocked.filter(condition)))

    def with_running_total(self, name: str, value: Column) -> "OrderedGroups":
        """Add the sum of ``value`` over the group's rows up to and including each row."""

        def add_prefix_sums(in_block: Column, carry_over: Column) -> Column:
            return value + coalesce(in_block, lit(0)) + coalesce(carry_over, lit(0))

        return self._scan(name, value, F.sum, add_prefix_sums, asc)

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add ``value`` from the group's previous row (lag), or null on the first row."""
        entry = struct(*self.order, value.alias("_value"))
        return self._scan(
            name, entry, F.max, lambda *partials: coalesce(*partials)["_value"], asc
        )

    def with_latest(self, name: str, value: Column) -> "OrderedGroups":
        """Add the last non-null ``value`` from the group's preceding rows."""
        entry = when(value.isNotNull(), struct(*self.order, value.alias("_value")))
        return self._scan(
            name, entry, F.max, lambda *partials: coalesce(*partials)["_value"], asc
        )

    def with_next(self, name: str, value: Column) -> "OrderedGroups":
        """Add ``value`` from the group's next row (lead), or null on the last row."""
        entry = struct(*self.order, value.alias("_value"))
        return self._scan(
            name, entry, F.min, lambda *partials: coalesce(*partials)["_value"], desc
        )

    def _scan(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
        direction: Callable[[str], Column],
    ) -> "OrderedGroups":
        """Aggregate the preceding rows in the same block and in other blocks, then combine both."""

        def preceding_window(keys: Sequence[str], order: Sequence[str]):
            window = Window.partitionBy(*keys).orderBy(*map(direction, order))
            return window.rowsBetween(Window.unboundedPreceding, -1)

        block_keys = [*self.keys, "_block"]
        # Only one group can carry over into a block, so this has at most one row per block.
        carry_over = (
            self.blocked.groupBy(*block_keys)
            .agg(aggregate(value).alias("_far"))
            .withColumn(
                "_far", aggregate("_far").over(preceding_window(self.keys, ["_block"]))
            )
            .filter(col("_far").isNotNull())
        )
        in_block = aggregate(value).over(preceding_window(block_keys, self.order))
        scanned = self.blocked.join(broadcast(carry_over), block_keys, "left")
        scanned = scanned.withColumn(name, combine(in_block, col("_far"))).drop("_far")
        return replace(self, blocked=scanned)
