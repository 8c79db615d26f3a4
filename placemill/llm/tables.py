"""Input tables for the corpus jobs, each stored as ``<name>.parquet`` in a single directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8, struct

from placemill.operators.joins import broadcast_if_small
from placemill.sources.files import get_size_bytes
from placemill.sources.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "pages": "page_id bigint, url string, html string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_table(
    spark: SparkSession, tables_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table. With ``spread``, repartition it if too small for one split per core."""
    path = f"{tables_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if spread and get_size_bytes(spark, path) < num_cores * _MIN_SPLIT_BYTES:
        return df.repartition(num_cores)
    return df


def plain_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit("")).alias(column)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as required by operators that compare documents.

    Rows with a null id are dropped. For duplicate ids the greatest row is kept, compared column by
    column with nulls first. Only the ids and the rows with duplicate ids are shuffled.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if not duplicate_ids.count():
        return docs
    duplicate_ids = broadcast_if_small(materialize(duplicate_ids))
    max_rows = (
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(struct(*docs.columns)).alias("row"))
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").unionByName(
        max_rows.select("row.*")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string. Null ids match every fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(True))
