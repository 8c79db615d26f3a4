"""Helpers for reading a directory of input tables from Spark, DuckDB and plain Python."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from decimal import Decimal
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placemill.llm.tables import SCHEMAS
from placemill.schema import TABLE_SCHEMAS
from placemill.sources.tables import read_table

_MAX_CONCURRENT_JOBS = 6
_SCHEMAS = TABLE_SCHEMAS | {name: SCHEMAS[name] for name in ("documents", "benchmark")}


class TableSet:
    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = str(folder)
        self.rows = cache(self._rows)
        self._results: dict[Callable, Future] = {}

    @classmethod
    def write(
        cls, spark: SparkSession, folder: Path, **tables: list[dict]
    ) -> "TableSet":
        """Write the tables as Parquet. Omitted columns are null and omitted tables are empty."""
        for name, ddl in _SCHEMAS.items():
            rows = [_with_decimal_coordinates(row) for row in tables.get(name, [])]
            table = pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(ddl)))
            pq.write_table(table, folder / f"{name}.parquet")
        return cls(spark, folder)

    def frame(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def run(self, job: Callable, *args) -> list:
        """Return a job's output rows for these tables, reusing a precomputed result if possible."""
        if job in self._results and not args:
            return self._results[job].result()
        return self._collect(job, *args)

    def run_ahead(self, jobs: Iterable[Callable]) -> "TableSet":
        """Precompute job results for ``run`` concurrently, since serial runs leave cores idle."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
            self._results = {job: pool.submit(self._collect, job) for job in jobs}
        return self

    def query(self, sql: str) -> tuple[list[str], list[tuple]]:
        with duckdb.connect() as conn:
            for name in _SCHEMAS:
                conn.sql(f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'")
            result = conn.sql(sql)
            return result.columns, result.fetchall()

    def _collect(self, job: Callable, *args) -> list:
        return job(self.spark, self.folder, *args).collect()

    def _rows(self, name: str) -> list[SimpleNamespace]:
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        return [SimpleNamespace(**row) for row in table.to_pylist()]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def trim_spaces(text: str | None) -> str:
    return (text or "").strip(" ")


def fold(text: str | None) -> str:
    return trim_spaces(text).lower()


def assert_same_rows(
    actual: Iterable, expected: Iterable, tolerance: float = 1e-6
) -> None:
    """Assert rows are equal in any order, with a relative or absolute tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_exact_values) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(
            matches
        ), f"{actual_row} is not {expected_row}, with {len(actual)} rows for {len(expected)}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _exact_values(row: tuple) -> list[str]:
    return ["" if isinstance(value, float) else str(value) for value in row]


def _with_decimal_coordinates(row: dict) -> dict:
    columns = (
        column for column in ("latitude", "longitude") if row.get(column) is not None
    )
    return row | {column: round(Decimal(str(row[column])), 15) for column in columns}
