"""Parent-child hierarchy traversal to any depth in a logarithmic number of joins."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, size

from placemill.operators.ordering import OrderedGroups
from placemill.sources.scratch import materialize

# The jump distance grows by this factor from one jump table to the next.
_JUMP_RADIX = 4


@dataclass(frozen=True)
class Forest:
    """Parent links indexed by jump tables of increasingly distant ancestors (pointer jumping).

    Jump table ``rungs[k]`` lists, for each node that is deep enough, its ancestors at one to four
    strides of ``4**k`` links. Construction stops when a level eliminates no node: any remaining
    nodes lead into a cycle. The transitive closure is never built, so deep chains are as cheap as
    wide hierarchies such as malls.
    """

    links: DataFrame
    rungs: Sequence[DataFrame]
    looping: DataFrame

    @classmethod
    def of(cls, links: DataFrame) -> "Forest":
        """Build the jump tables from one row (``node``, ``parent``) per node that has a parent."""
        links = jumps = materialize(links.select("node", "parent"))
        jump_tables = []
        previous_count = None
        remaining_count = jumps.count()
        while remaining_count not in (0, previous_count):
            next_jumps = jumps.selectExpr("node as parent", "parent as onward")
            jump_table = jumps.withColumn("above", array("parent"))
            for _ in range(_JUMP_RADIX - 1):
                # A finished path keeps its last ancestor, to avoid skew on null join keys.
                jump_table = jump_table.join(next_jumps, "parent", "left").selectExpr(
                    "node",
                    "coalesce(onward, parent) as parent",
                    "if(onward is null, above, concat(above, array(onward))) as above",
                )
            jump_tables.append(materialize(jump_table))
            jumps = jump_tables[-1].filter(size("above") == _JUMP_RADIX).drop("above")
            previous_count = remaining_count
            remaining_count = jumps.count()
        return cls(links, jump_tables, jumps.select("node"))

    def sound_links(self) -> DataFrame:
        """Return the links of the nodes that do not lead into a cycle."""
        return self.links.join(self.looping, "node", "left_anti")

    def roots(self) -> DataFrame:
        """Return the ``root`` and ``depth`` of each ``node`` in ``sound_links``."""
        paths = self.sound_links().selectExpr("node", "node as root", "0L as depth")
        for level, jump_table in reversed(list(enumerate(self.rungs))):
            jumps = jump_table.selectExpr(
                "node as root", "parent", "size(above) as strides"
            )
            paths = paths.join(jumps, "root", "left").selectExpr(
                "node",
                "coalesce(parent, root) as root",
                f"depth + coalesce(strides, 0) * {_JUMP_RADIX**level}L as depth",
            )
        return paths

    def descendants(self) -> DataFrame:
        """Return the ``descendants`` count and subtree ``height`` of each ``node`` with children.

        Nodes that lead into a cycle are excluded. The result is materialized.
        """
        children = self.sound_links().selectExpr(
            "parent as node", "1L descendants", "1L height"
        )
        return self._totals_below(children, ["descendants"])

    def distinct_below(
        self, nodes: DataFrame, label_columns: Sequence[str], descendants: DataFrame
    ) -> DataFrame:
        """Count the distinct values of each label column among each ``node``'s descendants.

        Only nodes with a labelled descendant are returned. ``nodes`` provides the labels, and
        ``descendants`` is the result of that method. In preorder a subtree is a contiguous range.
        A value contributes +1 at each parent of a node that has it, and -1 at the lowest common
        ancestor (LCA) of each two such parents that are consecutive in preorder. It therefore sums
        to one in every subtree that contains it (Hui, 1992), without needing a row per ancestor.
        """
        ranks = materialize(self._preorder(descendants))
        parents = ranks.toDF("parent", "parent_rank")
        links = materialize(self.sound_links().join(parents, "parent"))
        rank_forest = Forest.of(
            links.join(ranks, "node").selectExpr("rank node", "parent_rank parent")
        )
        label_values = (
            links.join(nodes.select("node", *label_columns), "node")
            .unpivot("parent_rank", list(label_columns), "label", "value")
            .dropna()
            .distinct()
            .withColumnRenamed("parent_rank", "node")
        )
        ordered = OrderedGroups.of(label_values, ["label", "value"], ["node"])
        consecutive_pairs = ordered.with_previous("earlier", col("node")).rows.dropna()
        lca_offsets = rank_forest._meetings(consecutive_pairs).selectExpr(
            "node", "label", "-1L as count"
        )
        counts = ordered.rows.selectExpr("node", "label", "1L count").union(
            materialize(lca_offsets)
        )
        count_exprs = (
            f"if(label = '{name}', count, 0) as {name}" for name in label_columns
        )
        totals = rank_forest._totals_below(
            counts.selectExpr("node", *count_exprs, "0L height"), label_columns
        )
        return (
            totals.withColumnRenamed("node", "rank")
            .join(ranks, "rank")
            .select("node", *label_columns)
        )

    def _totals_below(
        self, amounts: DataFrame, sum_columns: Sequence[str]
    ) -> DataFrame:
        """Sum ``sum_columns`` and find the maximum ``height`` over each ``node``'s subtree."""

        def aggregate_by_node(df: DataFrame) -> DataFrame:
            sums = (F.sum(name).alias(name) for name in sum_columns)
            return df.groupBy("node").agg(*sums, F.max("height").alias("height"))

        totals = aggregate_by_node(amounts)
        # Propagating totals that cover one stride up by zero to three strides makes them cover four.
        for level, jump_table in enumerate(self.rungs):
            height = f"height + strides * {_JUMP_RADIX**level}L as height"
            totals = aggregate_by_node(
                _with_jump_ancestors(totals, jump_table).selectExpr(
                    "stop as node", *sum_columns, height
                )
            )
        return materialize(totals)

    def _preorder(self, descendants: DataFrame) -> DataFrame:
        """Return the preorder ``rank`` of each ``node`` that has children."""
        siblings = descendants.join(self.links, "node", "left").selectExpr(
            "node", "struct(parent) as family", "descendants + 1 as size"
        )
        ordered = OrderedGroups.of(siblings, ["family"], ["node"])
        ranks = ordered.with_running_total("through", col("size")).rows.selectExpr(
            "node", "through - size + 1 as rank"
        )
        # Each iteration turns ranks relative to the ancestor one stride up into ranks relative to
        # the ancestor four strides up.
        for jump_table in self.rungs:
            ranks = materialize(ranks)
            ancestor_ranks = _with_jump_ancestors(
                ranks.select("node"), jump_table
            ).join(ranks.toDF("stop", "rank"), "stop")
            ranks = ancestor_ranks.groupBy("node").agg(F.sum("rank").alias("rank"))
        return ranks

    def _meetings(self, pairs: DataFrame) -> DataFrame:
        """Replace each ``node`` with its lowest ancestor that is at most ``earlier``, if any."""
        for jump_table in reversed(self.rungs):
            ancestor = expr(
                "coalesce(array_min(filter(above, stop -> stop > earlier)), node)"
            )
            pairs = pairs.join(jump_table.drop("parent"), "node", "left")
            pairs = pairs.withColumn("node", ancestor).drop("above")
        return pairs.join(self.links, "node").withColumn("node", col("parent"))


def _with_jump_ancestors(df: DataFrame, jump_table: DataFrame) -> DataFrame:
    """Explode each row by the nodes (``stop``) zero to three ``strides`` above its ``node``."""
    ancestors_sql = (
        f"concat(array(node), slice(coalesce(above, array()), 1, {_JUMP_RADIX - 1}))"
    )
    joined = df.join(jump_table.drop("parent"), "node", "left")
    return joined.selectExpr("*", f"posexplode({ancestors_sql}) as (strides, stop)")
