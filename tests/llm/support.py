"""Synthetic test data and reference implementations for the corpus tests."""

import random
from importlib.resources import files

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from placemill.llm.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "12 34 ?!",
    "  Two  spaces\tand\na tab  ",
    "\x00nul\x00 bytes\x00",
    "Straße İstanbul ΣΟΦΟΣ é é ﬁ",
    "no break spaces ▁ marker ▁▁",
    "日本語のテキスト 𝕏 🙂🙂 \U0010ffff",
    '<s> </s> <unk> <0x41> \\ "quoted"',
]


def generate_words(
    rng: random.Random, count: int, vocabulary: int = 100_000
) -> list[str]:
    """Generate random words, most of them longer than eight bytes."""
    return [f"wörd{rng.randrange(vocabulary)}" for _ in range(count)]


def edited(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], generate_words(rng, 1), [words[index], *generate_words(rng, 1)]]
        )
    return words


def documents(spark: SparkSession, rows, *conflicting_cols: str) -> DataFrame:
    """Create a (doc_id, text) DataFrame, with optional extra columns to test name collisions."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string")
    return (
        df.withColumns({name: lit("clash") for name in conflicting_cols})
        if conflicting_cols
        else df
    )


def with_edge_case_ids(texts: list) -> list[tuple]:
    """Enumerate the texts, then repeat the last one as a duplicate row and with a null ID."""
    return [*enumerate(texts), (len(texts) - 1, texts[-1]), (None, texts[-1])]


def levenshtein(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_item != right_item),
                )
            )
    return row[-1]


def run_duckdb_statement(name: str, tables_dir: str) -> list[tuple]:
    """Run one of the package's SQL statements in DuckDB and return its rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.sql(f"CREATE VIEW {table} AS FROM '{tables_dir}/{table}.parquet'")
        return conn.sql(
            files("placemill.llm").joinpath(f"{name}.sql").read_text()
        ).fetchall()
