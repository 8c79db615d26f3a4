"""Top-N and mode per group, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the column ``rank``.

    For ``n`` below a thousand Spark applies the limit in every task before the shuffle, so a
    skewed group shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= n)


def most_frequent(text_column: str, count_column: str) -> Column:
    """Aggregate value counts to the most frequent non-empty text; ties go to the smallest."""
    sort_key = struct(
        (-col(count_column)).alias("fewest"), col(text_column).alias("text")
    )
    return F.min(when(col(text_column) != "", sort_key))["text"]
