"""Base class for streams that process numbered, idempotent micro-batches."""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from placemill.schema import TABLE_SCHEMAS
from placemill.sources.scratch import new_scratch_path, scratch_scope


class TableStream(ABC):
    """A stream from the files in ``<landing>/<input name>`` to tables stored under ``folder``.

    Late rows are never dropped. Spark's state store holds only the ids used for deduplication. All
    other state is kept in the tables, to which each batch writes only its changes. Tables that grow
    with the input are organized by key or time, so a batch reads only the files it can affect.

    Ids are retained indefinitely by default. If duplicates arrive within a known delay, set
    ``copies_within`` to that interval (e.g. "30 days") before the first start to expire older ids.
    """

    copies_within: str | None = None

    def __init__(self, spark: SparkSession, landing: str, folder: str):
        self.spark = spark
        self.landing = landing
        self.folder = folder

    @abstractmethod
    def arrivals(self) -> DataFrame:
        """Return the streaming DataFrame to process, with each row appearing once."""

    @abstractmethod
    def process(self, batch: int, batch_df: DataFrame) -> None:
        """Apply a micro-batch to the tables. Batches start at 1, and failed ones are retried."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stream's current persisted result."""

    def prepare(self) -> None:
        """Write the initial table contents as batch 0. Called on every start."""

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume the query. By default it processes all available input and stops."""
        self.prepare()
        return (
            self.arrivals()
            .writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def input(self, table: str) -> DataFrame:
        """Stream an input table's Parquet files from the landing folder with its declared schema."""
        return self.spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(
            f"{self.landing}/{table}"
        )

    def without_copies(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Deduplicate a streaming DataFrame on ``key_cols``."""
        if self.copies_within is None:
            return df.dropDuplicates(list(key_cols))
        # The watermark is based on processing time, so it never drops late rows.
        timestamped_df = df.withColumn("_seen_at", current_timestamp())
        watermarked_df = timestamped_df.withWatermark("_seen_at", self.copies_within)
        return watermarked_df.dropDuplicatesWithinWatermark(list(key_cols)).drop(
            "_seen_at"
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so its stateful operators run exactly once, and read it back in our
        # own session: the streaming session disables adaptive execution, and thus skew handling.
        with scratch_scope(self.spark):
            path = new_scratch_path(self.spark)
            batch_df.write.parquet(path)
            self.process(
                batch_id + 1, self.spark.read.schema(batch_df.schema).parquet(path)
            )


def get_time_bounds(df: DataFrame, time_col: str) -> tuple[Column, Column]:
    """Return the min and max of ``time_col`` as literals, so scans can skip out-of-range files."""
    bounds = df.agg(
        F.min(time_col).cast("string"), F.max(time_col).cast("string")
    ).first()
    min_time, max_time = (lit(bound).cast("timestamp_ntz") for bound in bounds)
    return min_time, max_time
