"""Find each document's keys that recur in the corpus, with their counts and first occurrences.

There are about as many shingles or seeds as words, too many to shuffle as individual rows, so
documents are processed in chunks. Each chunk deduplicates its keys and packs them into one request
block per hash bucket. Each bucket aggregates its requests and responds only for recurring keys.
This limits skew: a key shared by a third of all documents costs its bucket one entry per chunk.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from placemill.llm import ragged
from placemill.llm.batches import map_batches, slices
from placemill.llm.tables import plain_text
from placemill.session import get_shuffle_partitions

# Each limit keeps a task's arrays near 100 MB. Larger values produce fewer, larger blocks.
CHUNK_BYTES = 6 * 2**20
BUCKET_KEYS = 2**21

_KEY_SLICE_BYTES = 2**19
_LENGTH_BYTES = 4
_FIELD_DTYPES = {
    "key": np.uint64,
    "row": np.uint16,
    "count": np.uint32,
    "position": np.int32,
    "first_doc": np.int64,
    "first_position": np.int32,
}
_BLOCK_SCHEMA = "bucket int, chunk long, roster binary, " + ", ".join(
    f"`{name}` binary" for name in _FIELD_DTYPES
)
_RESPONSE_FIELDS = ("count", "first_doc", "first_position")

Entries = dict[str, np.ndarray]


class Keys(NamedTuple):
    """Uniformly distributed 64-bit keys for a batch of texts, with optional ascending positions."""

    values: np.ndarray
    bounds: np.ndarray
    positions: np.ndarray | None = None

    def share(self, number: int, num_shards: int) -> "Keys":
        """Return shard ``number``. Shards are similar in size, and equal keys go to one shard."""
        indices = np.flatnonzero(self.values.astype(np.uint32) % num_shards == number)
        positions = None if self.positions is None else self.positions[indices]
        return Keys(
            self.values[indices], np.searchsorted(indices, self.bounds), positions
        )


def summarize_recurring_keys(
    docs: DataFrame,
    keys_of: Callable[[pa.Array], Keys],
    expected_keys: int,
    summarize: Callable[[pa.Table, Entries], Sequence],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``summarize`` to the recurring keys of each chunk. Document ids must be unique.

    ``summarize`` receives the chunk's metadata table (``n_keys`` and every column of ``docs``
    except the text) and one entry per occurrence: the ``key``, its ``row`` in the metadata table
    and its corpus-wide ``count``. Keys with positions also have ``position``, plus ``first_doc``
    and ``first_position`` for their first occurrence, ordered by document id and then position.
    ``expected_keys`` is only used to size the buckets. Set ``column`` to read a column of packed
    values instead of the text.
    """
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    buckets = num_partitions * max(
        math.ceil(expected_keys / (num_partitions * BUCKET_KEYS)), 1
    )
    if column == "text":
        docs = docs.withColumn("text", plain_text())
    # Sort so that a retried task produces the same chunks.
    sorted_docs = docs.sortWithinPartitions("doc_id")
    requests = map_batches(
        sorted_docs,
        partial(_build_request_blocks, keys_of, column, buckets, CHUNK_BYTES),
        _BLOCK_SCHEMA,
    )
    by_bucket = requests.repartitionById(num_partitions, "bucket").sortWithinPartitions(
        "bucket"
    )
    responses = map_batches(by_bucket, _build_response_blocks, _BLOCK_SCHEMA)
    by_chunk = responses.repartition(num_partitions, "chunk").sortWithinPartitions(
        "chunk"
    )
    return map_batches(by_chunk, partial(_summarize_chunks, summarize), schema)


def _build_request_blocks(
    keys_of: Callable[[pa.Array], Keys],
    column: str,
    buckets: int,
    chunk_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Sequence]:
    """Yield each chunk's requests, plus a pass-through block of its metadata and duplicate keys."""
    for chunk in slices(batches, column, chunk_bytes):
        doc_ids = chunk["doc_id"].to_numpy()
        keys = _extract_keys_by_slice(keys_of, chunk, column)
        entries = {
            "key": keys.values,
            "row": ragged.row_indices(keys.bounds, np.uint16),
        }
        if keys.positions is not None:
            entries["position"] = keys.positions
        order = np.argsort(keys.values)
        key_bounds = ragged.run_offsets(keys.values[order])
        first_indices = np.minimum.reduceat(order, key_bounds[:-1])
        requests = _take_entries(entries, first_indices) | {
            "count": np.diff(key_bounds)
        }
        if keys.positions is not None:
            requests["first_doc"] = doc_ids[requests["row"]]
        bucket_ids = (requests["key"] >> 32) * buckets >> 32
        block_bounds = ragged.run_offsets(bucket_ids)
        yield _encode_blocks(
            requests, block_bounds, bucket_ids[block_bounds[:-1]], doc_ids[0]
        )

        metadata = chunk.drop_columns(column).append_column(
            "n_keys", pa.array(np.diff(keys.bounds))
        )
        duplicates = {
            name: np.delete(values, first_indices) for name, values in entries.items()
        }
        metadata_bytes = (
            metadata.schema.serialize().to_pybytes() + metadata.serialize().to_pybytes()
        )
        yield _encode_blocks(
            duplicates,
            [0, len(duplicates["key"])],
            doc_ids[0] % buckets,
            doc_ids[0],
            metadata_bytes,
        )


def _extract_keys_by_slice(
    keys_of: Callable[[pa.Array], Keys], chunk: pa.RecordBatch, column: str
) -> Keys:
    """Extract keys in small slices, since extraction needs several times the keys' own memory."""
    slice_keys = (
        keys_of(part[column]) for part in slices([chunk], column, _KEY_SLICE_BYTES)
    )
    values, bounds, positions = zip(*slice_keys)
    return Keys(
        np.concatenate(values),
        ragged.lengths_to_offsets(np.concatenate([np.diff(part) for part in bounds])),
        None if positions[0] is None else np.concatenate(positions),
    )


def _build_response_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    for bucket in _iter_groups(batches, "bucket"):
        for metadata_batch in bucket.filter(bucket["roster"].is_valid()).to_batches():
            yield metadata_batch.columns
        request_blocks = bucket.filter(bucket["roster"].is_null())
        if len(request_blocks):
            entries, bounds = _decode_blocks(request_blocks)
            recurring_indices, aggregates = _aggregate_recurring_keys(entries)
            responses = _take_entries(entries, recurring_indices) | aggregates
            bounds = np.searchsorted(recurring_indices, bounds)
            is_nonempty = np.diff(bounds) > 0
            yield _encode_blocks(
                responses,
                np.unique(bounds),
                0,
                request_blocks["chunk"].to_numpy()[is_nonempty],
            )


def _aggregate_recurring_keys(entries: Entries) -> tuple[np.ndarray, Entries]:
    """Return the ascending indices of entries with a recurring key, and their aggregates."""
    order = np.argsort(entries["key"])
    key_bounds = ragged.run_offsets(entries["key"][order])
    counts, group_sizes = ragged.row_sums(entries["count"][order], key_bounds), np.diff(
        key_bounds
    )
    is_recurring = counts > 1
    order, group_sizes = (
        order[np.repeat(is_recurring, group_sizes)],
        group_sizes[is_recurring],
    )
    aggregates = {
        "count": np.minimum(counts[is_recurring], np.iinfo(_FIELD_DTYPES["count"]).max)
    }
    if "first_doc" in entries:
        doc_ids = entries["first_doc"][order]
        aggregates["first_doc"] = np.minimum.reduceat(
            doc_ids, ragged.lengths_to_offsets(group_sizes)[:-1]
        )
        first_indices = order[
            doc_ids == np.repeat(aggregates["first_doc"], group_sizes)
        ]
        aggregates["first_position"] = entries["position"][first_indices]
    inverse_order = np.argsort(order)
    return order[inverse_order], {
        name: np.repeat(values, group_sizes)[inverse_order]
        for name, values in aggregates.items()
    }


def _summarize_chunks(
    summarize: Callable[[pa.Table, Entries], Sequence],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Sequence]:
    for chunk in _iter_groups(batches, "chunk"):
        metadata_block = chunk.filter(chunk["roster"].is_valid())
        if len(chunk) > len(metadata_block):
            responses, _ = _decode_blocks(chunk.filter(chunk["roster"].is_null()))
            duplicates, _ = _decode_blocks(metadata_block)
            order = np.argsort(responses["key"])
            response_indices = order[
                np.searchsorted(responses["key"][order], duplicates["key"])
            ]
            duplicates |= {
                name: responses[name][response_indices]
                for name in _RESPONSE_FIELDS
                if name in responses
            }
            entries = {
                name: np.concatenate([responses[name], duplicates[name]])
                for name in responses
            }
            yield summarize(
                pa.ipc.open_stream(metadata_block["roster"][0].as_py()).read_all(),
                entries,
            )


def _take_entries(entries: Entries, indices: np.ndarray) -> Entries:
    return {name: values[indices] for name, values in entries.items()}


def _encode_blocks(
    entries: Entries,
    bounds: Sequence[int],
    bucket: np.ndarray | int,
    chunk_id: np.ndarray | int,
    metadata: bytes | None = None,
) -> Sequence:
    num_blocks = len(bounds) - 1
    encode = _compress_blocks if "position" in entries else ragged.to_binaries
    fields = (
        (
            encode(entries[name].astype(dtype, copy=False), bounds)
            if name in entries
            else pa.nulls(num_blocks)
        )
        for name, dtype in _FIELD_DTYPES.items()
    )
    return (
        np.full(num_blocks, bucket),
        np.full(num_blocks, chunk_id),
        [metadata] * num_blocks,
        *fields,
    )


def _decode_blocks(blocks: pa.Table) -> tuple[Entries, np.ndarray]:
    """Decode blocks into entries and block offsets. All blocks must have the same fields."""
    decode = (
        ragged.from_binaries if blocks["position"].null_count else _decompress_blocks
    )
    columns = {
        name: decode(blocks[name], dtype)
        for name, dtype in _FIELD_DTYPES.items()
        if not blocks[name].null_count
    }
    return {name: values for name, (values, _) in columns.items()}, columns["key"][1]


def _compress_blocks(values: np.ndarray, bounds: Sequence[int]) -> list[bytes]:
    """Encode each block as a length prefix followed by its compressed values.

    Used for keys with positions, whose entries are wide. Values are split into byte planes before
    compression because their high bytes vary little.
    """
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return [
        int(end - start).to_bytes(_LENGTH_BYTES)
        + pa.compress(byte_planes[:, start:end].tobytes(), "zstd", asbytes=True)
        for start, end in pairwise(bounds)
    ]


def _decompress_blocks(
    blocks: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``_compress_blocks`` into values and block offsets."""
    blocks, itemsize = blocks.to_pylist(), np.dtype(dtype).itemsize
    bounds = ragged.lengths_to_offsets(
        [int.from_bytes(block[:_LENGTH_BYTES]) for block in blocks]
    )
    values = np.empty((bounds[-1], itemsize), np.uint8)
    for block, (start, end) in zip(blocks, pairwise(bounds.tolist())):
        byte_planes = pa.decompress(
            block[_LENGTH_BYTES:], (end - start) * itemsize, "zstd", asbytes=True
        )
        values[start:end] = (
            np.frombuffer(byte_planes, np.uint8).reshape(itemsize, end - start).T
        )
    return values.ravel().view(dtype), bounds


def _iter_groups(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Yield one table per run of consecutive rows with the same value in ``column``."""
    batch_slices = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(ragged.run_offsets(batch[column].to_numpy()))
    )
    for _, group in groupby(
        batch_slices, lambda batch_slice: batch_slice[column][0].as_py()
    ):
        yield pa.Table.from_batches(group)
