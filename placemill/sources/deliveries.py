"""Read and write supplier CSV files: one record per line, with the place columns in order.

Spark's CSV reader tolerates malformed quoting and does not report why a record failed to parse.
Files are therefore read as text, validated against the format, and cast to the declared schema.
Lines are independent, so a large file can be split across tasks.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from placemill.functions.binding import with_computed_columns
from placemill.functions.numbers import to_coordinate, to_integer
from placemill.schema import COORDINATE, PLACE_COLUMNS, PLACE_TYPES

HEADER = ",".join(PLACE_COLUMNS)
REJECTED_SCHEMA = "file_name string, reason string, line_text string"

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_NUMERIC_PARSERS = {"int": to_integer, COORDINATE: to_coordinate}
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_files(lines: DataFrame, folder: str) -> None:
    """Append archived lines (``file_name``, ``line_text``) to a delivery folder.

    Each file becomes a ``file_name=<name>`` partition, so no task has to write a whole file.
    """
    writer = lines.select("file_name", "line_text").write
    writer.mode("append").partitionBy("file_name").text(folder)


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read all lines under ``folder`` as ``file_name`` and ``line_text``, batch or streaming."""
    text_df = reader.option("recursiveFileLookup", "true").text(folder)
    path = col("_metadata.file_path")
    partition_value = regexp_extract(path, r"/file_name=([^/]+)/[^/]+$", 1)
    file_name = (
        when(
            partition_value == "",
            _unescape_partition_value(substring_index(path, "/", -1)),
        )
        .when(partition_value == _HIVE_DEFAULT_PARTITION, "")
        .otherwise(
            _unescape_partition_value(_unescape_partition_value(partition_value))
        )
    )
    return text_df.select(file_name.alias("file_name"), col("value").alias("line_text"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the typed place columns, an ``outcome`` and, for a rejected line, the ``reason``.

    Empty lines and headers are ``skipped``. A line is ``rejected`` for malformed quoting, the wrong
    number of fields or a number that is invalid for its column type, and otherwise ``accepted``.
    Empty fields become null; all other text is preserved as is.
    """
    line = col("line_text")
    # Matching stops at the first malformed field, so only well-formed lines match in full.
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    has_valid_quoting = concat_ws(",", "_written") == line

    values, parse_errors = [], []
    for index, (name, dtype) in enumerate(PLACE_TYPES.items()):
        value = field = get("_fields", index)
        if dtype in _NUMERIC_PARSERS:
            value = _NUMERIC_PARSERS[dtype](field)
            parse_failed = field.isNotNull() & col(f"_record.{name}").isNull()
            parse_errors.append(when(parse_failed, f"bad_{name}"))
        values.append(value.alias(name))
    is_skipped = line.isin("", HEADER)
    reason = (
        when(is_skipped, None)
        .when(col("_fields").isNull(), "broken_quoting")
        .when(size("_fields") != len(PLACE_COLUMNS), "field_count")
        .otherwise(coalesce(*parse_errors))
    )
    outcome = (
        when(is_skipped, "skipped")
        .when(reason.isNull(), "accepted")
        .otherwise("rejected")
    )
    return with_computed_columns(
        lines,
        _written=raw_fields,
        _fields=when(has_valid_quoting, transform("_written", _unquote_field)),
        _record=struct(*values),
    ).select(
        *lines.columns, outcome.alias("outcome"), reason.alias("reason"), "_record.*"
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their file name and rejection reason."""
    return parsed_df.filter("outcome = 'rejected'").select(
        "file_name", "reason", "line_text"
    )


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted lines as staging rows, with ``completed_data`` set to false."""
    accepted_df = parsed_df.filter("outcome = 'accepted'")
    return accepted_df.select(*PLACE_COLUMNS, lit(False).alias("completed_data"))


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _unescape_partition_value(value: Column) -> Column:
    return url_decode(replace(value, lit("+"), lit("%2B")))
