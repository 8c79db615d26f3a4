"""Pack conversations into prefix trees so that shared leading turns are trained on only once.

Sorting conversations by their turns gives the depth-first order of their prefix tree, in which each
shares its longest prefix with its predecessor. The trees can therefore be built in one pass over
range partitions, which also avoids skew when most conversations start with the same system prompt.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, isnull, sort_array, struct

from placemill.llm import ragged
from placemill.llm.batches import map_batches, shared, slices, batch_by_weight
from placemill.llm.chat_template import ChatTemplate, parse_turns
from placemill.llm.tables import plain_text
from placemill.session import get_shuffle_partitions

_INTERVAL_TYPE = "struct<start: int, end: int>"
TREE_SCHEMA = (
    "token_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    f"nodes array<struct<start: int, end: int, ancestors: array<{_INTERVAL_TYPE}>, weight: int>>, "
    "conversations array<struct<conv_id: long, node: int>>"
)
CONVERSATION_SCHEMA = (
    "conv_id long, formatted string, turns array<struct<role: string, text: string>>, "
    "loss_text string, n_tokens long"
)

_TOKENS_PER_BATCH = 2**19


def pack_conversations(
    turns: DataFrame, template: ChatTemplate, max_tokens: int = 8192
) -> DataFrame:
    """Pack turns (``conv_id``, ``turn``, ``role``, ``text``) into prefix trees, one tree per row.

    Tokens are stored in depth-first order, with position ids relative to their own conversations.
    Each node is one turn. Its tokens attend to earlier tokens from ``start`` onward and to the
    half-open intervals in ``ancestors``. ``weight`` is the number of conversations that contain the
    node, for loss weighting. ``conversations`` maps each conversation to its last node.

    A tree is limited to ``max_tokens`` tokens or conversations, and the next tree repeats any
    prefix it needs. A conversation is a single record and is never split or truncated: one that
    exceeds the limit gets its own tree.

    Null roles and texts are treated as empty strings. Turns are ordered by ``turn`` (nulls last),
    then role, then text, and duplicate rows are kept. Rows with a null ``conv_id`` are dropped, and
    other columns are ignored.
    """
    entry = struct(
        isnull("turn").alias("unnumbered"), "turn", plain_text("role"), plain_text()
    )
    conversations = (
        turns.filter(col("conv_id").isNotNull())
        .groupBy(col("conv_id").cast("long").alias("conv_id"))
        .agg(sort_array(collect_list(entry)).alias("turns"))
        .select(
            expr("transform(turns, t -> xxhash64(t.role, t.text))").alias("path"),
            "conv_id",
            col("turns.role").alias("roles"),
            col("turns.text").alias("texts"),
        )
    )
    load_template = shared(turns.sparkSession, template)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        trees = _build_trees(
            _encode_conversations(batches, load_template()), max_tokens
        )
        for group in batch_by_weight(trees, lambda tree: tree.size, _TOKENS_PER_BATCH):
            yield _trees_to_columns(group)

    partitioned = conversations.repartitionByRange(
        get_shuffle_partitions(turns.sparkSession), "path", "conv_id"
    )
    sorted_df = partitioned.sortWithinPartitions("path", "conv_id").drop("path")
    return map_batches(sorted_df, pack_partition, TREE_SCHEMA)


def unpack_conversations(trees: DataFrame, template: ChatTemplate) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn attends to.

    Each output row has the ``formatted`` text, the ``turns`` parsed from it, the ``loss_text``
    selected by the loss mask, and ``n_tokens``.
    """
    load_template = shared(trees.sparkSession, template)

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        chat_template = load_template()
        for batch in slices(batches, "token_ids"):
            ids = batch["token_ids"].flatten().to_numpy()
            mask = batch["loss_mask"].flatten().to_numpy(zero_copy_only=False)
            for group in batch_by_weight(
                _iter_attended_indices(batch), lambda x: len(x[1]), _TOKENS_PER_BATCH
            ):
                conv_ids, paths = zip(*group)
                indices = np.concatenate(paths)
                offsets = ragged.lengths_to_offsets(list(map(len, paths)))
                formatted = chat_template.render(ids[indices], offsets)
                loss_texts = chat_template.masked_text(
                    ids[indices], mask[indices], offsets
                )
                turns = list(map(parse_turns, formatted))
                yield conv_ids, formatted, turns, loss_texts, np.diff(offsets)

    input_df = trees.select("token_ids", "loss_mask", "nodes", "conversations")
    return map_batches(input_df, unpack_partition, CONVERSATION_SCHEMA)


@dataclass
class _Node:
    ids: np.ndarray
    loss: np.ndarray
    number: int = 0
    start: int = 0
    position: int = 0
    ancestors: tuple[tuple[int, int], ...] = ()
    weight: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.ids)

    def lineage(self) -> tuple[tuple[int, int], ...]:
        """Return the token intervals of this node and its ancestors, merging adjacent ones."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return *self.ancestors[:-1], (self.ancestors[-1][0], self.end)
        return *self.ancestors, (self.start, self.end)


@dataclass
class _Tree:
    nodes: list[_Node] = field(default_factory=list)
    conversations: list[tuple[int, int]] = field(default_factory=list)
    last_path: list[_Node] = field(default_factory=list)
    size: int = 0

    def shared_turns(self, turns: Sequence[_Node]) -> int:
        """Return the number of leading turns shared with the most recently added conversation."""
        for depth, (turn, node) in enumerate(zip(turns, self.last_path)):
            if not np.array_equal(turn.ids, node.ids):
                return depth
        return min(len(turns), len(self.last_path))

    def add(self, conv_id: int, turns: Sequence[_Node], prefix_len: int) -> None:
        path = self.last_path = self.last_path[:prefix_len]
        for node in turns[prefix_len:]:
            node.number, node.start = len(self.nodes), self.size
            if path:
                node.position = path[-1].position + len(path[-1].ids)
                node.ancestors = path[-1].lineage()
            self.nodes.append(node)
            path.append(node)
            self.size = node.end
        for node in path:
            node.weight += 1
        self.conversations.append((conv_id, path[-1].number))


def _encode_conversations(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[tuple[int, list[_Node]]]:
    for batch in slices(batches, "texts"):
        texts, turn_offsets = ragged.from_lists(batch["texts"])
        ids, mask, offsets = template.encode(batch["roles"].flatten(), texts)
        turns = [
            _Node(ids[start:end], mask[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        for conv_id, (first, last) in zip(
            batch["conv_id"].to_pylist(), pairwise(turn_offsets)
        ):
            yield conv_id, turns[first:last]


def _build_trees(
    conversations: Iterator[tuple[int, list[_Node]]], max_tokens: int
) -> Iterator[_Tree]:
    tree = _Tree()
    for conv_id, turns in conversations:
        prefix_len = tree.shared_turns(turns)
        n_new = sum(len(turn.ids) for turn in turns[prefix_len:])
        is_full = (
            n_new
            and tree.size + n_new > max_tokens
            or len(tree.conversations) >= max_tokens
        )
        if tree.nodes and (is_full or not prefix_len):
            yield tree
            tree, prefix_len = _Tree(), 0
        tree.add(conv_id, turns, prefix_len)
    if tree.nodes:
        yield tree


def _trees_to_columns(trees: Sequence[_Tree]) -> Sequence:
    nodes = [node for tree in trees for node in tree.nodes]
    offsets = ragged.lengths_to_offsets([tree.size for tree in trees])
    positions = ragged.concat_ranges(
        np.array([node.position for node in nodes]),
        np.array([len(node.ids) for node in nodes]),
    )
    return (
        ragged.to_lists(np.concatenate([node.ids for node in nodes]), offsets),
        ragged.to_lists(positions, offsets),
        ragged.to_lists(np.concatenate([node.loss for node in nodes]), offsets),
        [
            [(n.start, n.end, n.ancestors, n.weight) for n in tree.nodes]
            for tree in trees
        ],
        [tree.conversations for tree in trees],
    )


def _iter_attended_indices(trees: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each conversation's id and its indices into the batch's flattened token array."""
    _, offsets = ragged.from_lists(trees["token_ids"])
    rows = zip(
        offsets.tolist(), trees["nodes"].to_pylist(), trees["conversations"].to_pylist()
    )
    for offset, nodes, conversations in rows:
        for conversation in conversations:
            last = nodes[conversation["node"]]
            spans = [
                np.arange(span["start"], span["end"])
                for span in (*last["ancestors"], last)
            ]
            yield conversation["conv_id"], offset + np.concatenate(spans)
