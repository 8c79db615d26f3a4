"""Parse numbers from text more strictly than a cast, which accepts ``NaN``, ``1d`` and tabs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, trim, when

from placemill.schema import COORDINATE

_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def to_integer(text: Column) -> Column:
    """Parse a 32-bit integer, or return null. Surrounding spaces and leading zeros are allowed."""
    return when(text.rlike(r"\A *+[+-]?+\d++ *+\z"), text.try_cast("int"))


def to_double(text: Column) -> Column:
    """Parse digits with an optional sign, decimal point and exponent as a double; else null."""
    return when(text.rlike(rf"\A *+{_NUMBER_PATTERN} *+\z"), text.try_cast("double"))


def to_coordinate(text: Column) -> Column:
    """Parse a number, rounding half away from zero to 15 decimals; null if invalid or too large."""
    # Check the magnitude as a double first so extreme exponents never reach decimal arithmetic.
    magnitude = F.abs(to_double(text))
    return (
        when(magnitude < 1e-16, "0")
        .when(magnitude <= 1e6, trim(text))
        .try_cast(COORDINATE)
    )


def is_finite(number: Column) -> Column:
    """Return whether a double is not null, infinite or NaN."""
    return coalesce(F.abs(number) < float("inf"), lit(False))
