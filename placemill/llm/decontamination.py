"""Detect benchmark passages in training documents using a positional inverted index.

Each sliding window of a benchmark item is a phrase query. The posting lists of its two rarest terms
are intersected first, each shifted by the term's offset in the window. This leaves few candidates,
so the longer posting lists of the other terms are read only for documents that contain a candidate.
Everything runs in Spark SQL.

A word is a run of digits, ASCII letters and non-ASCII characters, with only A to Z lowercased.
Terms are 64-bit word hashes, and positions are zero-based word offsets within a document.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from placemill.llm.tables import deduplicate_by_id, plain_text
from placemill.operators.joins import broadcast_if_small, lookup_join
from placemill.session import get_shuffle_partitions
from placemill.sources.files import write_table
from placemill.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    new_scratch_path,
    short_lived_shuffles,
)

# Target text size per shard. Sorting a shard's postings takes over ten times this much memory.
SHARD_BYTES = 2**22

_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
# Appended after a document's last word, so its position equals the word count.
_END_SENTINEL = ""
# Posting lists are intersected with an equi-join on buckets of 2**_TILE_BITS positions.
_TILE_BITS = 4
_PROBE_COLUMNS = ("rarest", "second", "distance")


def contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 2
) -> DataFrame:
    """Index the documents in shared scratch space and run ``PositionalIndex.contamination``."""

    def compute_contamination() -> DataFrame:
        index = PositionalIndex.build(docs, new_scratch_path(docs.sparkSession))
        return index.contamination(benchmark, width, slop)

    return materialize_with_cleanup(docs.sparkSession, compute_contamination)


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index with one posting (``term``, ``doc_id``, ``position``) per corpus word.

    As in a search engine, the index is sharded by document and each shard is sorted by term. This
    avoids shuffling postings at build time and spreads very frequent terms across all shards.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PositionalIndex":
        """Index the full text of each document and write the index to the new directory ``path``.

        A null text has no words. Rows with a null ``doc_id`` are dropped, duplicate ids are
        resolved by keeping the greatest text, and other columns are ignored.
        """
        spark = docs.sparkSession
        docs = deduplicate_by_id(docs.select("doc_id", "text"))
        n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        words = posexplode(array_append(_extract_words(), _END_SENTINEL)).alias(
            "position", "word"
        )
        postings = (
            docs.repartition(
                max(n_bytes // SHARD_BYTES + 1, get_shuffle_partitions(spark)), "doc_id"
            )
            .select("doc_id", words)
            .select(_hash_term(col("word")).alias("term"), "doc_id", "position")
        )
        with short_lived_shuffles(spark):
            return cls(write_table(postings.sortWithinPartitions("term"), path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an existing index so it can be reused for another benchmark."""
        return cls(spark.read.parquet(path))

    def matches(
        self, benchmark: DataFrame, width: int = 10, slop: int = 2
    ) -> DataFrame:
        """Find all occurrences of each ``width``-word window of the items (``item_id``, ``text``).

        Each row has ``doc_id``, ``item_id``, the window's ``item_start``, the half-open word range
        from ``start`` to ``end`` in the document, and an ``exact`` flag. In a proximity match, each
        word is within ``slop`` positions of its expected position relative to the rarest word.
        An item shorter than ``width`` forms a single window, and one with null text or no words
        forms none. Duplicate items are counted once.
        """
        if not 0 < width <= 64:
            raise ValueError("a window must have between 1 and 64 words")
        windows = materialize(_build_windows(benchmark, width))
        query_postings = self._lists(windows.select(explode("terms").alias("term")))
        query_plans = materialize(_select_probe_terms(windows, query_postings))
        candidates = materialize(self._candidates(query_plans, slop))

        doc_ids = broadcast_if_small(
            materialize(candidates.select("doc_id").distinct())
        )
        expected_terms = candidates.select(
            "doc_id",
            "phrase",
            "start",
            size("terms").alias("length"),
            posexplode("terms").alias("offset", "term"),
        ).withColumn("expected", col("start") + col("offset"))
        phrase_matches = (
            _intersect_postings(
                expected_terms,
                query_postings.join(doc_ids, "doc_id", "left_semi"),
                slop,
            )
            .groupBy("doc_id", "phrase", "start", "length")
            .agg(
                expr("bit_count(bit_or(shiftleft(1L, offset))) as present"),
                expr("count_if(position = expected) = length as exact"),
                F.min("position").alias("lowest"),
                F.max("position").alias("highest"),
            )
            .filter("present = length")
        )
        return phrase_matches.join(windows, "phrase").selectExpr(
            "doc_id",
            "item_id",
            "item_start",
            "if(exact, start, lowest) as start",
            "if(exact, start + length, highest + 1) as end",
            "exact",
        )

    def contamination(
        self, benchmark: DataFrame, width: int = 10, slop: int = 2
    ) -> DataFrame:
        """Return contamination statistics, one row per document.

        ``n_words`` is the word count and ``n_hit`` is the number of words covered by exact matches.
        ``item_ids`` lists the ``n_items`` items with an exact match, sorted as strings, and
        ``n_near_items`` counts items with only proximity matches. An item with a null id counts
        toward ``n_hit`` but is not listed.
        """
        preceding_rows = (
            Window.partitionBy("doc_id")
            .orderBy("start", "end")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        exact_items = "collect_set(if(exact, string(item_id), null))"
        hits = (
            self.matches(benchmark, width, slop)
            .withColumn(
                "reached", F.max(expr("if(exact, end, 0)")).over(preceding_rows)
            )
            .groupBy("doc_id")
            .agg(
                expr(
                    "sum(if(exact, greatest(end - greatest(start, reached), 0), 0)) as n_hit"
                ),
                expr(f"sort_array({exact_items}) as item_ids"),
                expr(
                    f"size(collect_set(item_id)) - size({exact_items}) as n_near_items"
                ),
            )
        )
        doc_ends = self.postings.filter(col("term") == _hash_term(lit(_END_SENTINEL)))
        return doc_ends.join(hits, "doc_id", "left").selectExpr(
            "doc_id",
            "bigint(position) as n_words",
            "coalesce(n_hit, 0) as n_hit",
            "bigint(coalesce(array_size(item_ids), 0)) as n_items",
            "coalesce(item_ids, array()) as item_ids",
            "coalesce(n_hit, 0) > 0 as contaminated",
            "bigint(coalesce(n_near_items, 0)) as n_near_items",
        )

    def _lists(self, terms: DataFrame) -> DataFrame:
        """Return the postings for the terms in a single-column DataFrame."""
        distinct_terms = broadcast_if_small(materialize(terms.toDF("term").distinct()))
        return self.postings.join(distinct_terms, "term", "left_semi")

    def _candidates(self, query_plans: DataFrame, slop: int) -> DataFrame:
        """Return each phrase's candidate ``start`` positions, where its two rarest terms match.

        Overlapping windows usually have the same term pair and distance, so they share one probe.
        """
        probes = materialize(query_plans.select(*_PROBE_COLUMNS).distinct())
        anchors = (
            self._lists(probes.select("rarest"))
            .selectExpr("term as rarest", "doc_id", "position as anchor")
            .join(broadcast_if_small(probes), "rarest")
            .withColumns({"term": col("second"), "expected": expr("anchor + distance")})
        )
        return (
            _intersect_postings(anchors, self._lists(probes.select("second")), slop)
            .join(query_plans, list(_PROBE_COLUMNS))
            .selectExpr("doc_id", "phrase", "terms", "anchor - rarest_offset as start")
            .distinct()
        )


def _extract_words() -> Column:
    return regexp_extract_all(plain_text(), lit(_WORD_PATTERN), 0)


def _hash_term(word: Column) -> Column:
    is_ascii = octet_length(word) == length(word)
    ascii_lowered = translate(word, ascii_uppercase, ascii_lowercase)
    return xxhash64(when(is_ascii, lower(word)).otherwise(ascii_lowered))


def _build_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each item's sliding windows, with their ``terms`` and a hash of those, ``phrase``."""
    starts = sequence(lit(0), greatest(size("terms") - width, lit(0)))
    return (
        benchmark.select(
            "item_id", transform(_extract_words(), _hash_term).alias("terms")
        )
        .filter("size(terms) > 0")
        .withColumn("item_start", explode(starts))
        .withColumn("terms", F.slice("terms", col("item_start") + 1, width))
        .distinct()
        .withColumn("phrase", xxhash64("terms"))
    )


def _select_probe_terms(windows: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each phrase whose terms all occur in the corpus, with its ``_PROBE_COLUMNS``.

    A one-word phrase uses its only term as both ``rarest`` and ``second``.
    """
    phrase_terms = (
        windows.select("phrase", "terms")
        .distinct()
        .select("*", posexplode("terms").alias("offset", "term"))
    )
    return (
        lookup_join(phrase_terms, postings.groupBy("term").count(), "term", "inner")
        .groupBy("phrase", "terms")
        .agg(sort_array(collect_list(struct("count", "offset", "term"))).alias("slots"))
        .filter("size(slots) = size(terms)")
        .withColumn("next", expr("coalesce(get(slots, 1), slots[0])"))
        .selectExpr(
            "phrase",
            "terms",
            "slots[0].term as rarest",
            "slots[0].offset as rarest_offset",
            "next.term as second",
            "next.offset - slots[0].offset as distance",
        )
    )


def _intersect_postings(
    expected_terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Join rows to postings on ``doc_id`` and ``term``, within ``slop`` of ``expected``."""
    expected = col("expected")
    tiles = sequence(
        *(shiftright(expected + sign * slop, _TILE_BITS) for sign in (-1, 1))
    )
    tiled_postings = postings.withColumn("tile", shiftright("position", _TILE_BITS))
    return (
        expected_terms.withColumn("tile", explode(tiles))
        .join(tiled_postings.hint("merge"), ["doc_id", "tile", "term"])
        .filter(F.abs(col("position") - expected) <= slop)
    )
