"""Jobs that run the corpus operators on full input tables with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2

from placemill.llm import toxicity, unigram
from placemill.llm.decontamination import contamination
from placemill.llm.jaccard_join import JaccardJoin
from placemill.llm.language_id import LanguageModel
from placemill.llm.pieces import Vocabulary
from placemill.llm.substring_dedup import SubstringDedup
from placemill.llm.tables import in_fold, read_table
from placemill.llm.token_counts import count_tokens


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents", spread=True)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return JaccardJoin().classes(_read_documents(spark, tables_dir))


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return SubstringDedup().remove(_read_documents(spark, tables_dir))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's contaminated words and matched benchmark items by 10-gram overlap."""
    matches = contamination(
        _read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark")
    )
    digest = sha2(array_join("item_ids", ","), 256)
    return matches.withColumn("item_ids", digest).withColumnRenamed(
        "item_ids", "items_sha256"
    )


def token_counts(
    spark: SparkSession, tables_dir: str, model: str | None = None
) -> DataFrame:
    """Count the tokens in each document."""
    return count_tokens(_read_documents(spark, tables_dir), Vocabulary.load(model))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a toxicity model on a 75% split of the labels and score every document."""
    docs = _read_documents(spark, tables_dir)
    is_held_out = in_fold(2, 4)
    train_labels = read_table(spark, tables_dir, "labels").filter(~is_held_out)
    scores = toxicity.ToxicityModel.fit(docs, train_labels).score(docs)
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        *scores.drop("doc_id", "score").columns,
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a language classifier on an 80% split and predict the language of every document."""
    docs = _read_documents(spark, tables_dir)
    is_held_out = in_fold(0, 5)
    predictions = LanguageModel.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def sentencepiece_tokens(
    spark: SparkSession, tables_dir: str, model: str | None = None
) -> DataFrame:
    """Encode each document as token ids and check that they round-trip to the original text."""
    return unigram.encode(_read_documents(spark, tables_dir), Vocabulary.load(model))
