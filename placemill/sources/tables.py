"""Readers for the input tables, each stored as ``<name>.parquet`` in one folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from placemill.schema import TABLE_SCHEMAS


def read_table(
    spark: SparkSession, tables_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Set ``spread`` for jobs with a high per-row cost: a table with fewer partitions than the cluster
    has cores is repartitioned to use all of them. Larger tables are not shuffled.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    if spread and df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_table(spark, tables_dir, name) for name in names]


def split_into_deliveries(
    df: DataFrame, arrival_col: str, count: int
) -> list[DataFrame]:
    """Split ``df`` into ``count`` deliveries of similar size, by the non-null ``arrival_col``."""
    probabilities = [i / count for i in range(1, count + 1)]
    quantiles = percentile_approx(arrival_col, probabilities, 100).cast("array<string>")
    upper_bounds = df.agg(quantiles).first()[0]
    if upper_bounds is None:
        return [df] * count
    deliveries = []
    for upper_bound in upper_bounds[:-1]:
        has_arrived = col(arrival_col) <= lit(upper_bound).cast(
            df.schema[arrival_col].dataType
        )
        deliveries.append(df.filter(has_arrived))
        df = df.filter(~has_arrived)
    return [*deliveries, df]
