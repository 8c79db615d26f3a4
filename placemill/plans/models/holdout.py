"""Deterministic train/test split of labelled rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from placemill.sources.scratch import materialize

TEST_SPLIT_MODULUS = 5


def split(
    df: DataFrame, id_column: str, is_labelled: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training rows and rows to score, each tagged with its ``row_use``.

    Labelled rows whose id is divisible by ``TEST_SPLIT_MODULUS`` are held out as ``test``.
    Unlabelled rows are tagged ``fill``.
    """
    row_use = (
        when(~is_labelled, "fill")
        .when(col(id_column) % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    df = materialize(df.withColumn("row_use", row_use))
    return df.filter("row_use = 'train'"), df.filter("row_use != 'train'")
