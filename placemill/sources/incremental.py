"""Incremental Parquet tables, updated in numbered batches with exactly-once semantics.

Each batch is an immutable folder that is written atomically. Processing for batch ``n`` reads its
tables with ``before=n``, so a retry after a failure produces the same result, and writes skip the
folders that already exist.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, expr, lit, pmod, when
from pyspark.sql.types import StructType

from placemill.operators.joins import semi_join
from placemill.operators.ranking import top_n_per_group
from placemill.sources.files import list_partition_numbers, write_atomically_if_absent

# Keys are hashed into slots. Each bucket folder holds a range of slots and is sorted by slot.
_NUM_SLOTS = 2**16
_SLOTS_PER_FOLDER = 2**13
_MAX_LISTED_SLOTS = 256


class BatchTable:
    """An append-only table stored as ``<folder>/batch=<n>``.

    With ``filed_by``, each batch is hash-partitioned on those columns into ``bucket=<b>`` folders,
    so that a lookup of a few keys can skip most files and Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        filed_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._stored_schema = f"{schema}, _slot int, bucket int" if filed_by else schema
        self._slot = pmod(F.hash(*filed_by), _NUM_SLOTS) if filed_by else None

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch numbers, optionally only those less than ``before``."""
        committed = list_partition_numbers(self._spark, self._folder, "batch")
        return [batch for batch in committed if before is None or batch < before]

    def append(self, batch: int, df: DataFrame) -> None:
        """Write ``df`` as a batch, unless that batch already exists."""
        df = df.selectExpr(
            *(
                f"cast({f.name} as {f.dataType.simpleString()}) as {f.name}"
                for f in self._schema
            )
        )
        writer = df.write
        if self._slot is not None:
            bucket = (self._slot / _SLOTS_PER_FOLDER).cast("int")
            bucketed_df = df.withColumns({"_slot": self._slot, "bucket": bucket})
            sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", "_slot"
            )
            writer = sorted_df.write.partitionBy("bucket")
        write_atomically_if_absent(
            self._spark, f"{self._folder}/batch={batch}", writer.parquet
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as of before a batch and semi-joined with ``matching``."""
        return self.read_batches(self.batches(before), self.selection(matching))

    def selection(
        self, matching: DataFrame | None
    ) -> Callable[[DataFrame], DataFrame] | None:
        """Build a filter that prunes buckets and semi-joins with ``matching``, if given."""
        if matching is None:
            return None
        pruning_filter = lit(True)
        if self._slot is not None:
            slots = matching.agg(collect_set(self._slot)).first()[0]
            pruning_filter = col("bucket").isin(
                {slot // _SLOTS_PER_FOLDER for slot in slots}
            )
            if len(slots) <= _MAX_LISTED_SLOTS:
                pruning_filter &= col("_slot").isin(slots)
        return lambda df: semi_join(df.filter(pruning_filter), matching)

    def read_batches(
        self,
        batches: Sequence[int],
        filter_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the given batches, applying ``filter_fn`` if provided."""
        reader = self._spark.read.schema(self._stored_schema)
        if batches:
            paths = (f"{self._folder}/batch={batch}" for batch in batches)
            df = reader.option("basePath", self._folder).parquet(*paths)
        else:
            df = reader.parquet().limit(0)
        return (filter_fn(df) if filter_fn else df).select(*self._schema.names)


class KeyedTable:
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    The first batch is the immutable base. Later batches store only deltas, which are merged with
    the base on read. Every ``snapshot_every`` batches the deltas so far are compacted into a
    snapshot to limit the number of folders read. See ``BatchTable`` for ``filed_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        filed_by: Sequence[str] = (),
        snapshot_every: int = 20,
    ):
        stored_schema = f"{schema}, _batch bigint, _deleted boolean"
        self._changes = BatchTable(spark, f"{folder}/changes", stored_schema, filed_by)
        self._snapshots = BatchTable(
            spark, f"{folder}/snapshots", stored_schema, filed_by
        )
        self._key = list(key)
        self._snapshot_every = snapshot_every

    def batches(self) -> list[int]:
        """Return the committed batch numbers."""
        return self._changes.batches()

    def merge(
        self, batch: int, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the existing rows in ``replacing`` whose key is not in it."""
        changes = df.withColumn("_deleted", lit(False))
        if replacing is not None:
            combined_df = changes.unionByName(
                replacing.withColumn("_deleted", lit(True))
            )
            diff_df = combined_df.groupBy(*replacing.columns).agg(
                when(count("*") == 1, F.max("_deleted")).alias("_deleted")
            )
            changes = top_n_per_group(
                diff_df.dropna(subset="_deleted"), self._key, ["_deleted"], 1
            )
        self._store(batch, changes)

    def add(self, batch: int, increments: DataFrame) -> None:
        """Add ``increments`` to the counter columns, deleting keys whose counters are all zero."""
        counter_cols = [name for name in increments.columns if name not in self._key]
        sum_exprs = [F.sum(name).alias(name) for name in counter_cols]
        batch_totals = increments.groupBy(*self._key).agg(*sum_exprs)
        previous_totals = self.read(
            before=batch, matching=batch_totals.select(*self._key)
        )
        totals = (
            batch_totals.unionByName(previous_totals)
            .groupBy(*self._key)
            .agg(*sum_exprs)
        )
        is_zero = expr(" and ".join(f"{name} = 0" for name in counter_cols))
        self._store(batch, totals.withColumn("_deleted", is_zero))

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as of before a batch and semi-joined with ``matching``."""
        filter_fn = self._changes.selection(matching)
        batches = self._changes.batches(before)
        df = self._changes.read_batches(batches[:1], filter_fn)
        if batches[1:]:
            deltas = self._overlay(before, filter_fn)
            df = self._newest(deltas).unionByName(
                df.join(deltas, self._key, "left_anti")
            )
        return df.filter("not _deleted").drop("_batch", "_deleted")

    def set_by(self, batch: int) -> DataFrame:
        """Return the rows upserted by a committed batch."""
        return (
            self._changes.read_batches([batch])
            .filter("not _deleted")
            .drop("_batch", "_deleted")
        )

    def _store(self, batch: int, changes: DataFrame) -> None:
        self._changes.append(batch, changes.withColumn("_batch", lit(batch)))
        if len(self._pieces(before=batch + 1)[1]) >= self._snapshot_every:
            self._snapshots.append(batch, self._newest(self._overlay(batch + 1, None)))

    def _pieces(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch numbers of the latest snapshot, if any, and the uncompacted deltas."""
        snapshot = self._snapshots.batches(before)[-1:]
        delta_batches = self._changes.batches(before)[1:]
        return snapshot, [
            batch for batch in delta_batches if not snapshot or batch > snapshot[0]
        ]

    def _overlay(self, before: int | None, filter_fn: Callable | None) -> DataFrame:
        snapshot, delta_batches = self._pieces(before)
        snapshot_df = self._snapshots.read_batches(snapshot, filter_fn)
        return snapshot_df.union(self._changes.read_batches(delta_batches, filter_fn))

    def _newest(self, changes: DataFrame) -> DataFrame:
        return top_n_per_group(changes, self._key, [desc("_batch")], 1).drop("rank")
