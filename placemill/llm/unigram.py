"""SentencePiece unigram encoding (Viterbi search) and decoding (Kudo, 2018).

The only normalization is one prepended space, so decoding is lossless. Encoding picks the
segmentation with the highest sum of log scores, breaking ties in favour of the longer last piece.
Characters not covered by any piece use byte fallback.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import BinaryType, StructType

from placemill.llm import ragged
from placemill.llm.batches import map_batches, map_texts, shared, slices
from placemill.llm.pieces import Vocabulary

# Pre-tokens up to this length use the vectorized search, which advances each by one byte per step.
MAX_SHORT_ROW_BYTES = 255

_EDGE_BITS = 32


def encode(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``token_ids``, ``n_tokens`` and a ``round_trip`` flag for exact decoding.

    Null and empty texts have no tokens. Texts are never truncated. Every row gets a result,
    including duplicates and rows with a null id. Only ``text`` and the ``keep`` columns are read.
    """
    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    return map_texts(docs, partial(_encode_and_verify, vocabulary), schema, keep)


def decode(
    df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids`` into ``text``.

    A null list decodes to an empty string. Null, control and unknown ids are skipped, and fallback
    bytes that are not valid UTF-8 become U+FFFD.
    """
    passthrough_cols = [
        name for name in keep if name.lower() not in ("token_ids", "text")
    ]
    load_vocab = shared(df.sparkSession, vocabulary)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        vocab = load_vocab()
        for batch in slices(batches, "token_ids"):
            ids, offsets = ragged.from_lists(batch["token_ids"])
            ids = ids.fill_null(-1).to_numpy()
            valid_idx = np.flatnonzero((ids >= 0) & (ids < len(vocab)))
            yield *batch.columns[:-1], detokenize(
                vocab, ids[valid_idx], np.searchsorted(valid_idx, offsets)
            )

    schema = StructType([*df.select(passthrough_cols).schema]).add("text", BinaryType())
    decoded = map_batches(
        df.select(*passthrough_cols, "token_ids"), decode_batches, schema
    )
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


def _encode_and_verify(vocabulary: Vocabulary, texts: pa.Array) -> Sequence:
    ids, offsets = tokenize(vocabulary, texts)
    round_trip = pc.equal(
        detokenize(vocabulary, ids, offsets), texts.cast(pa.large_binary())
    )
    return ragged.to_lists(ids, offsets), np.diff(offsets), round_trip


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens of a batch: ``numbers`` indexes the distinct pre-tokens."""

    data: np.ndarray
    bounds: np.ndarray
    numbers: np.ndarray
    text_bounds: np.ndarray


def pre_tokenize(vocabulary: Vocabulary, texts: pa.Array) -> PreTokens:
    """Split texts between any two bytes that are never adjacent in a piece, e.g. before a word.

    Every segmentation has a boundary there, so the pre-tokens can be segmented independently.
    """
    data, offsets = ragged.from_binaries(texts)
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], 0x20)
    offsets = offsets + ragged.lengths_to_offsets(non_empty)
    is_boundary = np.ones(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = ~vocabulary.adjacent.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return PreTokens(
        *ragged.distinct_rows(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def tokenize(vocabulary: Vocabulary, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece ids for a batch of texts, and their per-text offsets."""
    pre_tokens = pre_tokenize(vocabulary, texts)
    ids, offsets = ragged.take_rows(
        *viterbi(vocabulary, pre_tokens.data, pre_tokens.bounds), pre_tokens.numbers
    )
    return ids, offsets[pre_tokens.text_bounds]


def detokenize(
    vocabulary: Vocabulary, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Convert rows of piece ids back to bytes, stripping the leading space."""
    data, piece_offsets = ragged.take_rows(
        vocabulary.surface, vocabulary.surface_bounds, ids
    )
    texts = ragged.to_binaries(data, piece_offsets[offsets])
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )


class _Lattice(NamedTuple):
    """Edges between byte positions, one per piece occurrence, ordered by increasing length."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray


def viterbi(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece ids and offsets of the best segmentation of each non-empty row of bytes."""
    lattice = _build_lattice(vocabulary, data, offsets)
    lengths = np.diff(offsets)
    is_long = lengths > MAX_SHORT_ROW_BYTES
    # Each edge's end position relative to its row; 0 marks the edges of long rows.
    depths = (ragged.concat_ranges(1, lengths) * np.repeat(~is_long, lengths))[
        lattice.ends - 1
    ]
    depth_order = np.argsort(depths.astype(np.uint8), kind="stable")
    long_row_edges, *edges_by_depth = np.split(
        depth_order, np.cumsum(np.bincount(depths, minlength=1))[:-1]
    )
    scores = vocabulary.scores[lattice.pieces]
    starts, ends = offsets[:-1], offsets[1:]
    path = np.concatenate(
        [
            _viterbi_vectorized(
                lattice, scores, edges_by_depth, starts[~is_long], ends[~is_long]
            ),
            _viterbi_sequential(
                lattice, scores, long_row_edges, starts[is_long], ends[is_long]
            ),
        ]
    )
    piece_at = np.full(len(data), -1, dtype=np.int32)
    piece_at[lattice.starts[path]] = lattice.pieces[path]
    positions = np.flatnonzero(piece_at >= 0)
    return piece_at[positions], np.searchsorted(positions, offsets)


def _build_lattice(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> _Lattice:
    """Build the lattice by traversing the trie from all byte positions at once."""
    is_interior = np.ones(len(data) + 1, dtype=bool)
    is_interior[offsets] = False
    ends = np.arange(len(data))
    states = np.zeros(len(data), dtype=np.int64)
    edges_by_length = [(ends[:0], ends[:0], ends[:0])]
    while len(ends):
        matched, states = vocabulary.trie.step(states, data[ends])
        ends = ends[matched] + 1
        pieces = vocabulary.trie.value[states]
        terminal = np.flatnonzero(pieces >= 0)
        edges_by_length.append(
            (ends[terminal] - len(edges_by_length), ends[terminal], pieces[terminal])
        )
        active = np.flatnonzero(is_interior[ends])
        ends, states = ends[active], states[active]
    return _Lattice(*map(np.concatenate, zip(*edges_by_length)))


def _viterbi_vectorized(
    lattice: _Lattice,
    scores: np.ndarray,
    edges_by_depth: list[np.ndarray],
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Return the best-path edges for many short rows, given their edges grouped by end depth."""
    # Pack a path's score and last edge into one integer, so a single max selects both.
    best = np.full(ends.max(initial=0) + 1, np.iinfo(np.int64).min)
    is_interior = np.ones(len(best), dtype=bool)
    is_interior[starts] = False
    for edges in edges_by_depth:
        sources = lattice.starts[edges]
        path_scores = (best[sources] >> _EDGE_BITS) * is_interior[sources] + scores[
            edges
        ]
        np.maximum.at(best, lattice.ends[edges], path_scores << _EDGE_BITS | edges)
    path = [ends[:0]]
    while len(ends):
        path.append(best[ends] & (2**_EDGE_BITS - 1))
        ends = lattice.starts[path[-1]]
        ends = ends[is_interior[ends]]
    return np.concatenate(path)


def _viterbi_sequential(
    lattice: _Lattice,
    scores: np.ndarray,
    edges: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Return the best-path edges for long rows, which are too few to benefit from vectorization."""
    edges = edges[np.argsort(lattice.starts[edges], kind="stable")]
    edge_offsets = np.append(np.searchsorted(lattice.starts[edges], starts), len(edges))
    path = []
    for start, end, (lo, hi) in zip(
        starts.tolist(), ends.tolist(), pairwise(edge_offsets)
    ):
        row_edges = edges[lo:hi]
        best = [0] + [-np.inf] * (end - start)
        backpointers = [0] * (end - start + 1)
        columns = (
            row_edges,
            lattice.starts[row_edges] - start,
            lattice.ends[row_edges] - start,
            scores[row_edges],
        )
        for edge, source, target, score in zip(*map(memoryview, columns)):
            if best[source] + score > best[target]:
                best[target], backpointers[target] = best[source] + score, edge
        while end > start:
            path.append(backpointers[end - start])
            end = lattice.starts[path[-1]]
    return np.array(path, dtype=np.int64)
