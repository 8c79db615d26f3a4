"""Ingestion of a batch of CSV files into a staging table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when

from placemill.schema import PLACE_COLUMNS, PLACE_SCHEMA
from placemill.sources import deliveries
from placemill.sources.files import exists, rename, write_atomically_if_absent

_STAGE_SCHEMA = f"row_id bigint, {PLACE_SCHEMA}, completed_data boolean"


@dataclass(frozen=True)
class ImportResult:
    """The staging and quarantine tables written by an import."""

    stage: DataFrame
    rejected: DataFrame


def import_files(
    spark: SparkSession, input_folder: str, output_folder: str
) -> ImportResult:
    """Write records that match the schema to ``stage`` and quarantine the rest in ``rejected``.

    The files are read and parsed once, so both tables reflect the same snapshot even if the import
    is resumed after the files have changed. Staged rows get a unique ``row_id``.
    """
    partitioned_path = f"{output_folder}/_by_outcome"
    write_atomically_if_absent(
        spark,
        partitioned_path,
        lambda path: _write_lines_by_outcome(spark, input_folder, path),
    )

    def publish_partition(table_name: str, outcome: str, schema: str) -> DataFrame:
        source_path = f"{partitioned_path}/outcome={outcome}"
        table_path = f"{output_folder}/{table_name}"
        if exists(spark, source_path):
            rename(spark, source_path, table_path)
        # An outcome with no rows has no partition directory, so write an empty table instead.
        write_atomically_if_absent(
            spark, table_path, spark.createDataFrame([], schema).limit(0).write.parquet
        )
        return spark.read.schema(schema).parquet(table_path)

    return ImportResult(
        stage=publish_partition("stage", "accepted", _STAGE_SCHEMA),
        rejected=publish_partition("rejected", "rejected", deliveries.REJECTED_SCHEMA),
    )


def _write_lines_by_outcome(spark: SparkSession, input_folder: str, path: str) -> None:
    """Write the parsed lines partitioned by outcome. Only rejected lines keep their raw text."""
    parsed_lines = deliveries.parse_lines(
        deliveries.read_lines(spark.read, input_folder)
    )
    parsed_lines.filter("outcome != 'skipped'").select(
        monotonically_increasing_id().alias("row_id"),
        *PLACE_COLUMNS,
        lit(False).alias("completed_data"),
        "file_name",
        "reason",
        when(col("outcome") == "rejected", col("line_text")).alias("line_text"),
        "outcome",
    ).write.partitionBy("outcome").parquet(path)
