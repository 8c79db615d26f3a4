"""Corpus pipeline that turns raw documents into token ids.

Each stage takes the previous stage's output. All but the last return the ``documents`` schema and
drop any other columns. Null and empty texts count as clean, so they pass every filter and produce
no tokens, and long texts are evaluated without truncation. Stages that compare documents need a
unique key: they drop rows with a null ``doc_id`` and deduplicate on it, keeping the greatest row.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from placemill.llm import toxicity, unigram
from placemill.llm.decontamination import contamination
from placemill.llm.jaccard_join import JaccardJoin
from placemill.llm.pieces import Vocabulary
from placemill.llm.substring_dedup import SubstringDedup
from placemill.llm.tables import (
    DOCUMENT_COLUMNS,
    in_fold,
    deduplicate_by_id,
    read_table,
)
from placemill.operators.joins import broadcast_if_small
from placemill.sources.scratch import materialize_with_cleanup


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. A quarter of the labels is held out for evaluation."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~in_fold(2, 4))
    scored_df = toxicity.ToxicityModel.fit(docs, train_labels).score(
        docs, DOCUMENT_COLUMNS
    )
    return scored_df.filter(col("score") < toxicity.THRESHOLD).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact or near duplicates."""
    return _exclude_rejected(docs, JaccardJoin().duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, and drop documents left blank as a result."""
    has_removed_words = col("n_removed_words") > 0
    return (
        SubstringDedup()
        .remove(docs, DOCUMENT_COLUMNS)
        .filter(~has_removed_words | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(has_removed_words, length("text")).otherwise(col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    contamination_df = contamination(
        docs, read_table(spark, sf_dir, "benchmark"), slop=0
    )
    return _exclude_rejected(docs, contamination_df.filter("contaminated"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, checking that they decode to its text."""
    return unigram.encode(docs, Vocabulary.load(), ("doc_id", "lang", "source"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet until the next has read it."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents", spread=True)
        *upstream_stages, (_, stage) = stages
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    deduped_df = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    return deduped_df.join(
        broadcast_if_small(rejected.select("doc_id")), "doc_id", "left_anti"
    )
