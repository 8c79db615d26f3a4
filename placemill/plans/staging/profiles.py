"""Data profiling of the raw staging table, before cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    length,
    lit,
    map_from_arrays,
    struct,
    trim,
    when,
)

from placemill.functions.text import fingerprint, normalize_text
from placemill.schema import DETAIL_COLUMNS, TEXT_COLUMNS, TEXT_WIDTHS

_COORDINATE_LIMITS = {"latitude": 90, "longitude": 180}


def profile_nulls(stage: DataFrame) -> DataFrame:
    """Count null and blank values in every place column except ``id``, in a single scan."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count_if(isnull(name)).alias("null_count"),
            count_if(trim(name) == "" if name in TEXT_COLUMNS else lit(False)).alias(
                "blank_count"
            ),
        )
        for name in DETAIL_COLUMNS
    ]
    return (
        stage.agg(array(*column_stats).alias("profiles"))
        .select(inline("profiles"))
        .withColumn("has_null", col("null_count") > 0)
    )


def profile_ids(stage: DataFrame) -> DataFrame:
    """Return one row with counts of rows and of missing, distinct, duplicate and conflicting ids.

    An id is conflicting if its rows differ in any other raw place column.
    """
    row_hash = when(normalize_text("id") != "", fingerprint(*map(col, DETAIL_COLUMNS)))
    return (
        stage.groupBy(normalize_text("id").alias("key"), row_hash)
        .count()
        .groupBy("key")
        .agg(F.sum("count").alias("copies"), count("*").alias("variants"))
        .selectExpr(
            "coalesce(sum(copies), 0) as row_count",
            "coalesce(sum(copies) filter (where key = ''), 0) as missing_ids",
            "count_if(key != '') as distinct_ids",
            "count_if(key != '' and copies > 1) as repeated_ids",
            "count_if(key != '' and variants > 1) as conflicting_ids",
        )
    )


def find_invalid_values(stage: DataFrame) -> DataFrame:
    """Return one row per overlong text value and per missing or out-of-range coordinate."""
    checks = {
        name: when(length(name) > max_length, "too_long")
        for name, max_length in TEXT_WIDTHS.items()
    }
    for name, limit in _COORDINATE_LIMITS.items():
        checks[name] = when(isnull(name), "missing").when(
            F.abs(name) > limit, "out_of_range"
        )
    errors_by_column = map_from_arrays(lit(list(checks)), array(*checks.values()))
    return (
        stage.filter(coalesce(*checks.values()).isNotNull())
        .select(
            "row_id", "id", explode(errors_by_column).alias("column_name", "problem")
        )
        .filter(col("problem").isNotNull())
        .select("row_id", "column_name", "id", "problem")
    )
