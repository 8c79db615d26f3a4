"""Exact Jaccard comparison between blocks of sets, without materializing a row per pair of sets.

Sets that are likely to be similar form a ``family``, which is partitioned into blocks of bounded
size. A task computes the intersection sizes of two blocks as one matrix product. For each set it
emits only the link count and the lowest set in its connected component.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from placemill.functions.kernels import label_components
from placemill.llm import ragged
from placemill.llm.batches import map_batches
from placemill.operators.joins import lookup_join
from placemill.sources.scratch import materialize

# Target block size, in shingles or, when the sets are small, in sets.
BLOCK_SHINGLES = 2**18
BLOCK_SETS = 2**9

_MAX_MATRIX_CELLS = 2**22


def with_part_counts(sets: DataFrame) -> DataFrame:
    """Add ``parts``, the number of blocks per family, to sets with ``family`` and ``size``."""
    block_fraction = greatest(col("size") / BLOCK_SHINGLES, lit(1 / BLOCK_SETS))
    large_families = (
        sets.groupBy("family")
        .agg(ceil(F.sum(block_fraction)).alias("parts"))
        .filter("parts > 1")
    )
    return lookup_join(
        sets.drop("parts"), materialize(large_families), "family"
    ).fillna({"parts": 1})


def find_all_links(sets: DataFrame, family_pairs: DataFrame, percent: int) -> DataFrame:
    """Compare all sets of families ``one`` and ``other`` (structs of ``family`` and ``parts``)."""
    block_pairs = (
        family_pairs.withColumn("one_part", expr("explode(sequence(0, one.parts - 1))"))
        .hint("rebalance")
        .withColumn("other_part", expr("explode(sequence(0, other.parts - 1))"))
        .filter("one != other or one_part <= other_part")
    )
    return _link_block_pairs(sets, block_pairs, percent)


def find_sampled_links(
    sets: DataFrame, family_pairs: DataFrame, percent: int
) -> DataFrame:
    """Compare block i only with blocks i and i + 1 of the other family, keeping the cost linear."""
    block_pairs = family_pairs.selectExpr(
        "*", "explode(sequence(0, least(one.parts, other.parts) - 1)) as one_part"
    ).withColumn("other_part", expr("explode(array(one_part, one_part + 1))"))
    return _link_block_pairs(sets, block_pairs, percent)


def _link_block_pairs(
    sets: DataFrame, block_pairs: DataFrame, percent: int
) -> DataFrame:
    """Return rows of ``set_id``, ``root`` and ``links`` (total ``copies`` of the linked sets)."""
    set_struct = struct("set_id", "size", "copies", "shingles")
    blocks = materialize(
        sets.groupBy("family", pmod(xxhash64("set_id"), "parts").alias("part")).agg(
            collect_list(set_struct).alias("sets")
        )
    )
    paired_blocks = (
        block_pairs.selectExpr(
            "one.family as one", "one_part", "other.family other", "other_part"
        )
        .join(blocks.toDF("one", "one_part", "one_sets"), ["one", "one_part"])
        .join(blocks.toDF("other", "other_part", "other_sets"), ["other", "other_part"])
        .withColumn("same", expr("one = other and one_part = other_part"))
        .filter("not same or size(one_sets) > 1")
        .select("same", "one_sets", expr("if(same, null, other_sets) as other_sets"))
    )
    schema = "set_id long, root long, links long"
    return materialize(
        map_batches(paired_blocks, partial(_compare_block_pairs, percent), schema)
    )


class _Block(NamedTuple):
    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    shingles: np.ndarray
    owners: np.ndarray


def _unpack_blocks(blocks: pa.ListArray) -> Iterator[_Block]:
    sets, block_bounds = ragged.from_lists(blocks)
    *numeric_columns, packed_shingles = sets.flatten()
    numeric_columns = [column.to_numpy() for column in numeric_columns]
    shingles, set_bounds = ragged.from_binaries(packed_shingles, np.uint64)
    for start, end in pairwise(block_bounds.tolist()):
        yield _Block(
            *(column[start:end] for column in numeric_columns),
            shingles[set_bounds[start] : set_bounds[end]],
            ragged.row_indices(set_bounds[start : end + 1]),
        )


def _compare_block_pairs(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    for batch in batches:
        sides = _unpack_blocks(batch["one_sets"]), _unpack_blocks(batch["other_sets"])
        results = [
            _link_blocks(left, left if is_self_pair else right, percent)
            for is_self_pair, left, right in zip(batch["same"].to_pylist(), *sides)
        ]
        if results:
            yield [np.concatenate(column) for column in zip(*results)]


def _link_blocks(left: _Block, right: _Block, percent: int) -> Sequence[np.ndarray]:
    intersections = _intersection_sizes(left, right)
    adjacency = 100 * intersections >= percent * (
        left.sizes[:, None] + right.sizes - intersections
    )
    if right is left:
        np.fill_diagonal(adjacency, False)
        ids = left.ids
        link_counts = adjacency @ left.copies
    else:
        ids = np.concatenate([left.ids, right.ids])
        link_counts = np.concatenate(
            [adjacency @ right.copies, left.copies @ adjacency]
        )
    rows, columns = np.nonzero(adjacency)
    roots = label_components(rows, columns + len(ids) - len(right.ids), len(ids))
    return (
        ids[link_counts > 0],
        ids[roots[link_counts > 0]],
        link_counts[link_counts > 0],
    )


def _intersection_sizes(left: _Block, right: _Block) -> np.ndarray:
    """Count the shingles that each set in ``left`` shares with each set in ``right``."""
    blocks = [left] if right is left else [left, right]
    shingles, shingle_indices = np.unique(
        np.concatenate([block.shingles for block in blocks]), return_inverse=True
    )
    set_indices = np.concatenate(
        [block.owners + i * len(left.ids) for i, block in enumerate(blocks)]
    )
    num_sets = sum(len(block.ids) for block in blocks)
    tile_width = min(max(_MAX_MATRIX_CELLS // num_sets, 1), len(shingles))
    intersections = np.zeros((len(left.ids), len(right.ids)), dtype=np.int64)
    for start in range(0, len(shingles), tile_width):
        in_tile = (shingle_indices >= start) & (shingle_indices < start + tile_width)
        incidence = np.zeros((num_sets, tile_width), dtype=np.float32)
        incidence[set_indices[in_tile], shingle_indices[in_tile] - start] = 1
        intersections += (
            incidence[: len(left.ids)] @ incidence[-len(right.ids) :].T
        ).astype(np.int64)
    return intersections
