"""64-bit hashing of words and word n-grams for batches of texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placemill.llm.ragged import (
    lengths_to_offsets,
    from_binaries,
    mix64,
    concat_ranges,
    row_sums,
    find_true_runs,
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], dtype=np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The flattened words of a batch. ``starts`` and ``ends`` are byte offsets into the batch."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Lowercase A to Z and split texts on ASCII whitespace (U+0009 to U+000D, U+0020)."""
    data, text_offsets = from_binaries(pc.ascii_lower(texts))
    starts, ends = find_true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), text_offsets
    )
    return Words(
        _hash_words(data, starts, ends),
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
    )


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word in 8-byte chunks. Most words fit in a single chunk."""
    chunk_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = ends - starts
    hashes = mix64(chunk_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_idx] - 1) // 8
    offsets = 8 * concat_ranges(1, tail_counts)
    chunk_sizes = np.minimum(np.repeat(lengths[long_idx], tail_counts) - offsets, 8)
    tail_hashes = mix64(
        chunk_view[np.repeat(starts[long_idx], tail_counts) + offsets]
        & _LOW_BYTE_MASKS[chunk_sizes]
    )
    hashes[long_idx] += row_sums(
        mix64(tail_hashes + offsets.view(np.uint64)),
        lengths_to_offsets(tail_counts),
        np.uint64,
    )
    return mix64(hashes + lengths.view(np.uint64))


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash for each sliding window of ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    ngrams = np.zeros(count, dtype=np.uint64)
    for offset in range(width):
        ngrams *= _HASH_MULTIPLIER
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted hashes, with per-text offsets.

    A text shorter than ``width`` words yields a single shingle, and one with no words yields none.
    """
    words = split_words(texts)
    lengths = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(padded_offsets[-1], dtype=np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = words.hashes
    counts = np.maximum(lengths - width + 1, np.sign(lengths))
    shingles = hash_ngrams(padded, width)[concat_ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, dtype=bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return shingles[unique_idx], np.searchsorted(unique_idx, offsets)
