"""Text cleaning and normalization. Only U+0020 counts as a space."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    octet_length,
    sha2,
    trim,
    unhex,
)


def clean_text(text: Column | str) -> Column:
    """Trim leading and trailing spaces and replace null with ''."""
    return coalesce(trim(text), lit(""))


def normalize_text(text: Column | str) -> Column:
    """Clean and lowercase text. All labels and ids are compared in this form."""
    return lower(clean_text(text))


def normalize_columns(*names: str) -> list[Column]:
    """Normalize the given columns, preserving their names."""
    return [normalize_text(name).alias(name) for name in names]


def has_text(text: Column | str) -> Column:
    """Return true unless the text is null, empty or only spaces."""
    return clean_text(text) != ""


def null_if_empty(text: Column | str) -> Column:
    """Replace '' with null so that aggregates and joins ignore it."""
    return nullif(text, lit(""))


def fingerprint(*values: Column) -> Column:
    """Return a null-safe SHA-256 digest to shuffle in place of wide values."""
    texts = [value.cast("string") for value in values]
    lengths = (coalesce(octet_length(text), lit(-1)) for text in texts)
    return unhex(sha2(concat_ws(",", *lengths, *texts), 256))
