"""Cleaning of raw staging rows before they are loaded into the warehouse."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, trim

from placemill.schema import REQUIRED_COLUMNS, TEXT_COLUMNS

NO_POSTAL_CODE = 0


def is_complete() -> Column:
    """Check whether all required columns are non-null. Blank strings count as present."""
    return reduce(and_, (col(name).isNotNull() for name in REQUIRED_COLUMNS))


def clean_postal_code() -> Column:
    """Return the postal code, with nulls replaced by 0."""
    return coalesce("postal_code", lit(NO_POSTAL_CODE)).alias("postal_code")


def flag_completeness(raw_df: DataFrame) -> DataFrame:
    """Set the ``completed_data`` flag. Must run on the raw values, before nulls are filled."""
    return raw_df.withColumn("completed_data", is_complete())


def trim_text_columns(places: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from all text columns."""
    return places.withColumns({name: trim(name) for name in TEXT_COLUMNS})


def fill_nulls(places: DataFrame) -> DataFrame:
    """Fill null text with '' and a null postal code with 0. ``id`` and coordinates stay null."""
    filled_columns = {
        name: coalesce(name, lit("")) for name in TEXT_COLUMNS if name != "id"
    }
    return places.withColumns({**filled_columns, "postal_code": clean_postal_code()})


def clean_records(raw_df: DataFrame) -> DataFrame:
    """Flag completeness, trim text and fill nulls. Spark runs this in one pass with no shuffle."""
    return fill_nulls(trim_text_columns(flag_completeness(raw_df)))
