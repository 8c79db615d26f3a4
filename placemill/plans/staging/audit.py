"""Data quality warnings for raw place records, and the audit log that stores them."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, explode, lit, when

from placemill.functions.clock import timestamp_ntz_literal
from placemill.operators.ordering import with_row_number
from placemill.plans.staging.cleaning import is_complete
from placemill.schema import TABLE_SCHEMAS
from placemill.sources.files import exists, plain_name, write_atomically_if_absent

# Severity names, keyed by ``log_type``.
SEVERITIES = {1: "ERROR", 2: "WARNING", 3: "INFO"}
WARNING = 2

# Downstream consumers of the log depend on the exact text of these warnings.
INCOMPLETE_MESSAGE = "Some of result set parameters are missing"
BRAND_ID_MISSING_PREFIX = "Brand ID is missing for Brand: "
POSTAL_CODE_MISSING_PREFIX = "Postal Code is missing for City: "


def lacks_brand_id() -> Column:
    """Check whether a raw record has a brand but a null brand id."""
    return col("brand").isNotNull() & col("brand_id").isNull()


def lacks_postal_code() -> Column:
    """Check whether a raw record has a city but a null postal code."""
    return col("city").isNotNull() & col("postal_code").isNull()


def collect_warnings(
    raw_df: DataFrame, keep: Sequence[str] = (), only: str | None = None
) -> DataFrame:
    """Return one row per raw record and failed check.

    The output has the ``keep`` columns, ``log_type``, ``log_event_desc`` and ``data_id``. All
    checks run in a single scan. ``only`` selects one check by its message prefix constant.
    """
    checks = {
        INCOMPLETE_MESSAGE: (~is_complete(), lit("")),
        BRAND_ID_MISSING_PREFIX: (lacks_brand_id(), col("brand")),
        POSTAL_CODE_MISSING_PREFIX: (lacks_postal_code(), col("city")),
    }
    messages = [
        when(condition, concat(lit(prefix), detail))
        for prefix, (condition, detail) in checks.items()
        if only in (None, prefix)
    ]
    return raw_df.select(
        *keep,
        lit(WARNING).alias("log_type"),
        explode(array(*messages)).alias("log_event_desc"),
        col("id").alias("data_id"),
    ).filter(col("log_event_desc").isNotNull())


def severity(log_type_col: str = "log_type") -> Column:
    """Map a log type code to its severity name, or to null if the code is unknown."""
    return coalesce(
        *(when(col(log_type_col) == code, name) for code, name in SEVERITIES.items())
    )


class AuditLog:
    """An append-only log, stored as the ``log_type`` and ``log_event`` tables in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._types = f"{folder}/log_type"
        self._events = f"{folder}/log_event"

    def create(self, historical_entries: DataFrame | None = None) -> "AuditLog":
        """Write the severity table and backfill any historical entries, unless already stored."""
        values = ", ".join(
            f"({code}L, {code}, '{name}')" for code, name in SEVERITIES.items()
        )
        severities = self._spark.sql(
            f"values {values} as log_type(id, log_type, log_type_desc)"
        )
        write_atomically_if_absent(self._spark, self._types, severities.write.parquet)
        if historical_entries is not None:
            write_atomically_if_absent(
                self._spark,
                f"{self._events}/load=earlier",
                historical_entries.write.parquet,
            )
        return self

    def append(self, entries: DataFrame, load_id: str, run_time: datetime) -> None:
        """Append ``entries``, continuing the ``log_id`` sequence. Idempotent per ``load_id``."""

        def write_entries(path: str) -> None:
            with_row_number(entries, "log_id").select(
                (col("log_id") + self.last_id()).alias("log_id"),
                "log_type",
                "log_event_desc",
                "data_id",
                timestamp_ntz_literal(run_time).alias("logged_at"),
            ).write.parquet(path)

        write_atomically_if_absent(
            self._spark, f"{self._events}/load={plain_name(load_id)}", write_entries
        )

    def last_id(self) -> int:
        """Return the maximum stored ``log_id``, or 0 if the log is empty."""
        if not exists(self._spark, self._events):
            return 0
        return self.events().agg(coalesce(F.max("log_id"), lit(0))).first()[0]

    def severities(self) -> DataFrame:
        """Read the severity lookup table."""
        return self._spark.read.parquet(self._types)

    def events(self) -> DataFrame:
        """Read all log entries, including the ``load`` partition column."""
        schema = f"{TABLE_SCHEMAS['audit_log']}, load string"
        return self._spark.read.schema(schema).parquet(self._events)
