"""Bind expensive expressions to names so Spark evaluates them once, not at every reference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, stack


def let_sql(result: str, **values: str) -> str:
    """Return SQL for ``result`` with each name bound to its value, like a ``let`` expression.

    Later values may reference earlier ones. Spark does not eliminate common subexpressions inside
    lambdas or conditional branches. As a workaround, each binding aggregates an empty array, which
    passes the initial value straight to the finish lambda.
    """
    for name, value in reversed(values.items()):
        result = (
            f"aggregate(array(), {value}, (same, nothing) -> same, {name} -> {result})"
        )
    return result


def with_computed_columns(df: DataFrame, **values: Column) -> DataFrame:
    """Add columns, in order, that downstream filters and projections reuse without recomputing.

    Predicate pushdown inlines a plain column's expression into every pushed filter. The optimizer
    does not inline through a generator, so each value is wrapped in a single-row ``stack``.
    """
    for name, value in values.items():
        df = df.withColumn(name, stack(lit(1), value))
    return df
