"""Replay archived input tables through a stream for backfills or testing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placemill.operators.joins import lookup_join
from placemill.sources.deliveries import write_files
from placemill.sources.tables import split_into_deliveries, read_table
from placemill.streaming.base import TableStream

# The column that defines the arrival order of each table's rows.
_ARRIVAL_COLUMNS = {
    "poi_changes": "received_at",
    "search_requests": "received_at",
    "point_probes": "probe_id",
}
_FILE_LINES_TABLE = "poi_file_lines"


def replay(
    stream: TableStream, tables_dir: str, *tables: str, deliveries: int = 2
) -> DataFrame:
    """Split tables into deliveries, run the stream after writing each one, and return its result."""
    table_splits = [
        _split_table_into_deliveries(
            read_table(stream.spark, tables_dir, t), t, deliveries
        )
        for t in tables
    ]
    for delivery in zip(*table_splits, strict=True):
        for table, df in zip(tables, delivery, strict=True):
            write_to_landing(df, stream.landing, table)
        stream.start().awaitTermination()
    return stream.read()


def write_to_landing(df: DataFrame, landing_dir: str, table: str) -> None:
    """Append rows of an input table to the landing directory in the format the streams read."""
    if table == _FILE_LINES_TABLE:
        write_files(df, f"{landing_dir}/files")
    else:
        df.write.mode("append").parquet(f"{landing_dir}/{table}")


def _split_table_into_deliveries(
    df: DataFrame, table: str, num_deliveries: int
) -> list[DataFrame]:
    if table != _FILE_LINES_TABLE:
        return split_into_deliveries(df, _ARRIVAL_COLUMNS[table], num_deliveries)
    file_starts = df.groupBy("file_name").agg(F.min("line_id").alias("file_start"))
    file_groups = split_into_deliveries(file_starts, "file_start", num_deliveries)
    return [
        lookup_join(df, file_names, "file_name", "left_semi")
        for file_names in file_groups
    ]
