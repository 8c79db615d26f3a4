"""Compute exact unigram token counts without materializing the tokens.

The best segmentation of a prefix does not depend on what follows it. The distinct pre-tokens of a
batch are therefore inserted into a trie, level by level, and each node's forward score and token
count are computed once, however many pre-tokens share it. A pre-token's count is read from its
terminal node.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from placemill.llm import ragged
from placemill.llm.batches import map_texts
from placemill.llm.pieces import Vocabulary
from placemill.llm.unigram import MAX_SHORT_ROW_BYTES, pre_tokenize, viterbi

# Larger batches share more prefixes, and a trie needs less memory than a lattice.
_TRIE_TEXT_BYTES = 2**23


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``n_tokens``, consistent with ``unigram.encode``, and its ``n_bytes``.

    Null and empty texts count as 0, and texts are never truncated. Ties between segmentations go to
    the one with the longer last piece. Every row gets a result, including duplicates and rows with
    a null id. Only the text and the ``keep`` columns are read, and there is no shuffle.
    """
    schema = "n_tokens long, n_bytes long"
    return map_texts(
        docs, partial(_count_batch_tokens, vocabulary), schema, keep, _TRIE_TEXT_BYTES
    )


def _count_batch_tokens(vocabulary: Vocabulary, texts: pa.Array) -> Sequence:
    pre_tokens = pre_tokenize(vocabulary, texts)
    counts = count_tokens_per_pre_token(vocabulary, pre_tokens.data, pre_tokens.bounds)
    _, byte_bounds = ragged.from_binaries(texts)
    return ragged.row_sums(counts[pre_tokens.numbers], pre_tokens.text_bounds), np.diff(
        byte_bounds
    )


class TrieLevel(NamedTuple):
    """The nodes at one depth of a trie, ordered by parent, and the rows that terminate at them."""

    child_bounds: np.ndarray
    labels: np.ndarray
    ending_rows: np.ndarray
    terminals: np.ndarray


def build_trie_levels(
    data: np.ndarray, bounds: np.ndarray, rows: np.ndarray
) -> Iterator[TrieLevel]:
    """Build a trie breadth-first from non-empty ``rows`` of bytes, yielding one level per byte."""
    positions = bounds[rows]
    nodes = np.zeros(len(rows), dtype=np.int64)
    num_parents = 1
    while len(rows):
        edges, nodes = np.unique(nodes << 8 | data[positions], return_inverse=True)
        positions = positions + 1
        is_terminal = positions == bounds[rows + 1]
        child_bounds = ragged.lengths_to_offsets(
            np.bincount(edges >> 8, minlength=num_parents)
        )
        yield TrieLevel(
            child_bounds, edges & 0xFF, rows[is_terminal], nodes[is_terminal]
        )
        rows = rows[~is_terminal]
        positions = positions[~is_terminal]
        nodes = nodes[~is_terminal]
        num_parents = len(edges)


def count_tokens_per_pre_token(
    vocabulary: Vocabulary, data: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the number of tokens in each pre-token.

    Each node propagates its partially matched pieces to its children. A partial match has a state
    in the vocabulary trie and a path: the forward score at the start of the piece, the piece's
    length so far and the preceding token count, bit-packed so that the best path is the maximum.
    """
    counts = np.zeros(len(bounds) - 1, dtype=np.int64)
    is_long = np.diff(bounds) > MAX_SHORT_ROW_BYTES
    nodes = states = paths = np.zeros(1, dtype=np.int64)
    for level in build_trie_levels(data, bounds, np.flatnonzero(~is_long)):
        fanout = np.diff(level.child_bounds)[nodes]
        nodes = ragged.concat_ranges(level.child_bounds[nodes], fanout)
        active, states = vocabulary.trie.step(
            np.repeat(states, fanout), level.labels[nodes]
        )
        nodes = nodes[active]
        paths = np.repeat(paths, fanout)[active] + (1 << 8)

        piece_ids = vocabulary.trie.value[states]
        complete_indices = np.flatnonzero(piece_ids >= 0)
        best_paths = np.full(len(level.labels), np.iinfo(np.int64).min)
        candidate_paths = (
            paths[complete_indices]
            + (vocabulary.scores[piece_ids[complete_indices]] << 16)
            + 1
        )
        np.maximum.at(best_paths, nodes[complete_indices], candidate_paths)
        counts[level.ending_rows] = best_paths[level.terminals] & 0xFF

        nodes = np.concatenate([nodes, np.arange(len(best_paths))])
        states = np.concatenate([states, np.zeros_like(best_paths)])
        paths = np.concatenate([paths, best_paths & ~0xFF00])
    # Use Viterbi for very long pre-tokens: they share few prefixes and would add a level per byte.
    _, piece_bounds = viterbi(
        vocabulary, *ragged.take_rows(data, bounds, np.flatnonzero(is_long))
    )
    counts[is_long] = np.diff(piece_bounds)
    return counts
