"""NumPy helpers for ragged arrays (variable-length rows), used inside Spark tasks.

A ragged array is a flat array of ``values`` plus an array of row offsets, ``bounds``: row ``i`` is
``values[bounds[i]:bounds[i + 1]]``. Arrow uses the same layout for strings and lists.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(bounds: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=dtype), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def take_rows(
    values: np.ndarray, bounds: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the rows at ``indices``, in that order."""
    lengths = np.diff(bounds)[indices]
    return values[concat_ranges(bounds[indices], lengths)], lengths_to_offsets(lengths)


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(bounds) - 1, dtype)
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty], dtype=dtype)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values within each row."""
    continues_run = np.zeros(len(mask) + 1, dtype=bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def sliding_extreme(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding-window minimum or maximum over ``width`` values by window doubling."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = ufunc(values[:-step], values[step:])
        window_size += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def from_binaries(
    binaries: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack Arrow binaries or UTF-8 strings into values and offsets. Nulls become empty rows."""
    binaries = binaries.cast(pa.large_binary()).fill_null(b"")
    if isinstance(binaries, pa.ChunkedArray):
        binaries = binaries.combine_chunks()
    if not len(binaries):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = binaries.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binaries) + 1, 8 * binaries.offset)
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binaries(values: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Pack each row into one Arrow binary value, which Spark handles as opaque bytes."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of an Arrow list array. Nulls become empty rows."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(np.asarray(bounds, np.int32), values)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode texts into Unicode code points and offsets. Nulls become empty rows."""
    utf8_bytes, _ = from_binaries(texts)
    values = np.frombuffer(str(utf8_bytes, "utf-8").encode("utf-32-le"), np.uint32)
    return values, lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())


def classify_code_points(values: np.ndarray, predicate: np.ufunc) -> np.ndarray:
    """Apply a predicate such as ``np.strings.isalpha`` to code points using a lookup table."""
    return predicate(np.arange(values.max(initial=0) + 1, dtype=np.uint32).view("U1"))[
        values
    ]


def distinct_rows(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the values and offsets of the distinct rows, and each input row's index into them."""
    encoded = to_binaries(values, bounds).dictionary_encode()
    return *from_binaries(encoded.dictionary, values.dtype), encoded.indices.to_numpy()
