"""Helpers for running NumPy code over a text column in batches of a few megabytes."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placemill.llm.ragged import lengths_to_offsets, from_lists
from placemill.llm.tables import plain_text

# A task's intermediate arrays use tens of times this much memory.
SLICE_BYTES = 2**21
# Row indices within a slice fit in 13 bits.
SLICE_ROWS = 2**13


def shared[T](spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast a model of bounded size and return a function that loads it on an executor."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(broadcast.value)


def slices(
    batches: Iterable[pa.RecordBatch], column: str | int, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` bytes in ``column``.

    Rows are never split: an oversized row gets its own slice.
    """
    for batch in batches:
        offsets = _byte_offsets(batch.column(column))
        start = 0
        while start < len(batch):
            max_rows = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = int(np.clip(max_rows, 1, SLICE_ROWS))
            yield batch.slice(start, num_rows)
            start += num_rows


def _byte_offsets(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        items, offsets = from_lists(values)
        return _byte_offsets(items)[offsets]
    if pa.types.is_primitive(values.type):
        return np.arange(len(values) + 1) * values.type.byte_width
    return lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())


def batch_by_weight[T](
    items: Iterable[T], weight_fn: Callable[[T], int], threshold: int
) -> Iterator[list[T]]:
    """Batch consecutive items, yielding each batch once its total weight reaches ``threshold``."""
    batch, weight = [], 0
    for item in items:
        batch.append(item)
        weight += weight_fn(item)
        if weight >= threshold:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


def map_batches(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain sequences of columns in schema order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            pairs = zip(columns, fields.types, strict=True)
            yield pa.record_batch(
                [pa.array(values, dtype) for values, dtype in pairs], schema=fields
            )
        # The Python worker outlives the task, so release freed memory for the executor's JVM to use.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return rows.mapInArrow(map_partition, schema)


def map_texts(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns plus those that ``compute`` derives from each row's ``text``.

    ``compute`` is broadcast along with any model it references, and never receives nulls. Other
    columns are not read. A computed column replaces a ``keep`` column of the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough = [name for name in keep if name.lower() not in computed_schema.names]
    load_compute = shared(docs.sparkSession, compute)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        compute_fn = load_compute()
        for batch in slices(batches, len(passthrough), slice_bytes):
            yield *batch.columns[:-1], *compute_fn(batch.columns[-1])

    columns = [*map(col, passthrough), plain_text()]
    inputs = docs.select(*(column.alias(f"c{i}") for i, column in enumerate(columns)))
    return map_batches(
        inputs,
        transform,
        StructType([*docs.select(passthrough).schema, *computed_schema]),
    )
