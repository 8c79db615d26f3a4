"""Streaming ingestion of CSV files from the landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from placemill.plans.staging.cleaning import is_complete
from placemill.schema import PLACE_SCHEMA
from placemill.session import run_concurrently
from placemill.sources import deliveries
from placemill.sources.incremental import BatchTable
from placemill.streaming.base import TableStream

_OUTCOMES = ("accepted", "rejected", "skipped")
_COUNT_COLUMNS = (*_OUTCOMES, "incomplete")


class FileImport(TableStream):
    """Ingests ``<landing>/files`` into ``stage`` and ``rejected``, recording per-file counts."""

    def __init__(self, spark: SparkSession, landing: str, folder: str):
        super().__init__(spark, landing, folder)
        self.stage = BatchTable(
            spark, f"{folder}/stage", f"{PLACE_SCHEMA}, completed_data boolean"
        )
        self.rejected = BatchTable(
            spark, f"{folder}/rejected", deliveries.REJECTED_SCHEMA
        )
        counts_schema = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        self.receipts = BatchTable(
            spark, f"{folder}/receipts", f"file_name string, {counts_schema}"
        )

    def arrivals(self) -> DataFrame:
        lines = deliveries.read_lines(self.spark.readStream, f"{self.landing}/files")
        return deliveries.parse_lines(lines)

    def process(self, batch: int, batch_df: DataFrame) -> None:
        outcome = col("outcome")
        counts_df = batch_df.groupBy("file_name").agg(
            *(count_if(outcome == name).alias(name) for name in _OUTCOMES),
            count_if((outcome == "accepted") & ~is_complete()).alias("incomplete"),
        )
        run_concurrently(
            self.spark,
            lambda: self.stage.append(batch, deliveries.get_accepted_records(batch_df)),
            lambda: self.rejected.append(
                batch, deliveries.get_rejected_lines(batch_df)
            ),
        )
        self.receipts.append(batch, counts_df)

    def read(self) -> DataFrame:
        """Return the accepted, rejected, skipped and incomplete line counts per file."""
        totals = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        return self.receipts.read().groupBy("file_name").agg(*totals)
