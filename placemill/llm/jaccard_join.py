"""Exact Jaccard similarity self-join of documents on their word shingles.

The join is size-aware (Deng, Tao and Li, 2018) and uses prefix filtering. With shingles ordered by
ascending frequency, two sufficiently similar sets share at least one prefix shingle, or at least
two if the prefixes are extended by one.

* Small sets enumerate the two-shingle subsets of their prefixes and use them as join keys. These
  subsets are few, and selective even when the individual shingles are common.
* Large sets would produce too many subsets, so they probe an inverted index of prefix shingles.
* The boundary between small and large minimizes the combined cost, as measured on the data.

Identical sets are deduplicated first. A shingle that occurs only once adds to a set's size but never
to an overlap, and a set with too many of them cannot match, so most documents are pruned before the
join. Posting lists and subsets reference families (MinHash buckets of sets) instead of individual
sets, which keeps them small for large clusters of near-duplicates.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    xxhash64,
)

from placemill.llm import ragged
from placemill.llm.batches import map_texts
from placemill.llm.recurrences import Entries, Keys, summarize_recurring_keys
from placemill.llm.set_blocks import (
    find_all_links,
    find_sampled_links,
    with_part_counts,
)
from placemill.llm.tables import deduplicate_by_id
from placemill.llm.words import shingle_sets
from placemill.operators.components import connected_components
from placemill.operators.joins import (
    balanced_join,
    broadcast_if_small,
    lookup_join,
    union_all,
)
from placemill.sources.scratch import materialize, materialize_with_cleanup

# When link counts are not needed, families with more blocks than this first go through a
# linear-time sampling pass that connects their sets.
CROWDED_PARTS = 8

_MAX_SIZE_BOUNDARY = 4096
_CANDIDATE_SCHEMA = (
    "set_id long, size long, copies long, family long, prefix array<long>, n_indexed int, "
    "n_recurring long, variant binary, shingles binary"
)


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose ``width``-word shingles have Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit
    hash. A text shorter than ``width`` words is a single shingle. Null and blank texts have no
    shingles and match nothing. Texts are never truncated, and the threshold is inclusive.

    Rows with a null ``doc_id`` are dropped, duplicate ids keep the greatest row, and only ``doc_id``
    and ``text`` are read. ``boundary`` overrides the size at which a set is treated as large; it
    affects performance only.
    """

    percent: int = 75
    width: int = 5
    boundary: int | None = None

    def __post_init__(self):
        if not 50 < self.percent <= 100:
            raise ValueError("the threshold must be above 50 and at most 100 percent")

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``n_shingles``, ``component_id`` and ``n_links`` for each document.

        ``component_id`` is the smallest id in the document's connected component, and ``n_links``
        is the number of documents it links to directly. Counting links requires comparing all pairs
        of variants in a near-duplicate cluster, a cost that ``duplicates`` avoids.
        """

        def build() -> DataFrame:
            members, links = self._join(docs, count_links=True)
            link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
            linked_sets = link_counts.join(_find_components(links), "set_id")
            return lookup_join(members, linked_sets, "set_id").selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(component, clique.first) as component_id",
                "clique.copies - 1 + coalesce(links, 0) as n_links",
            )

        return materialize_with_cleanup(docs.sparkSession, build)

    def duplicates(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``component_id`` for all but the smallest id in each component."""

        def build() -> DataFrame:
            members, links = self._join(docs, count_links=False)
            return (
                lookup_join(members, _find_components(links), "set_id")
                .selectExpr(
                    "doc_id", "coalesce(component, clique.first) as component_id"
                )
                .filter("component_id != doc_id")
            )

        return materialize_with_cleanup(docs.sparkSession, build)

    def _join(self, docs: DataFrame, count_links: bool) -> tuple[DataFrame, DataFrame]:
        """Return the document-to-set mapping from ``_variants`` and the links between the sets."""
        docs = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
        members = materialize(self._equal_sets(docs))
        members, sets = self._variants(
            members, materialize(self._candidates(docs, members))
        )
        sets = with_part_counts(sets.withColumn("connected", lit(False)))
        links = []
        if not count_links and not sets.filter(col("parts") > CROWDED_PARTS).isEmpty():
            is_oversized = greatest("one.parts", "other.parts") > CROWDED_PARTS
            oversized_pairs = self._family_pairs(sets).filter(is_oversized)
            links.append(find_sampled_links(sets, oversized_pairs, self.percent))
            sets = with_part_counts(_regroup_by_component(sets, links[0]))
        links.append(find_all_links(sets, self._family_pairs(sets), self.percent))
        return members, union_all(links)

    def _equal_sets(self, docs: DataFrame) -> DataFrame:
        """Label each document with ``set_id`` (min id) and ``copies`` (count) of identical sets."""
        digests = materialize(
            map_texts(docs, self._describe, "n_shingles long, digest binary")
        )
        duplicate_groups = (
            digests.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first"), count("*").alias("copies"))
            .filter("copies > 1")
        )
        return lookup_join(digests, duplicate_groups, "digest").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(first, doc_id) set_id",
            "coalesce(copies, 1) copies",
        )

    def _describe(self, texts: pa.Array) -> Sequence:
        shingles, offsets = shingle_sets(texts, self.width)
        return np.diff(offsets), _hash_rows(shingles, offsets)

    def _candidates(self, docs: DataFrame, members: DataFrame) -> DataFrame:
        """Return the distinct sets with enough recurring shingles to match, and those shingles."""
        copy_counts = members.filter("copies > 1").selectExpr(
            "doc_id", "if(doc_id = set_id, copies, 0) as copies"
        )
        distinct_docs = (
            docs.join(broadcast_if_small(copy_counts), "doc_id", "left")
            .fillna({"copies": 1})
            .filter("copies > 0")
        )
        total_shingles = (
            members.filter("doc_id = set_id").agg(F.sum("n_shingles")).first()[0] or 0
        )
        return summarize_recurring_keys(
            distinct_docs, self._keys, total_shingles, self._prefixes, _CANDIDATE_SCHEMA
        )

    def _keys(self, texts: pa.Array) -> Keys:
        return Keys(*shingle_sets(texts, self.width))

    def _prefixes(self, chunk_docs: pa.Table, entries: Entries) -> Sequence:
        """Compute the ``_CANDIDATE_SCHEMA`` columns for one chunk.

        ``prefix`` holds the recurring shingles of the probe prefix, which finds all smaller matches,
        plus one extra shingle. Larger matches need more overlap, so only the first ``n_indexed``
        shingles are indexed. ``family`` is a MinHash of the shingles whose frequency is close to
        that of the last prefix shingle, which excludes both a near-duplicate's own edits and
        boilerplate shared with unrelated documents.
        """
        sizes = chunk_docs["n_keys"].to_numpy()
        n_recurring = np.bincount(entries["row"], minlength=len(sizes))
        n_probe = n_recurring + 1 + (-self.percent * sizes // 100)
        n_indexed = (
            n_recurring + 1 + (-2 * self.percent * sizes // (100 + self.percent))
        )
        is_candidate = (n_probe > 0) & (sizes > 1)
        entry_mask = is_candidate[entries["row"]]
        rows, counts, keys = (
            entries[name][entry_mask] for name in ("row", "count", "key")
        )
        order = np.lexsort((keys, counts, rows))
        counts = counts[order].astype(np.int64)
        keys = keys[order]
        offsets = ragged.lengths_to_offsets(n_recurring[is_candidate])
        n_probe = n_probe[is_candidate]
        pivot_counts = np.repeat(counts[offsets[:-1] + n_probe - 1], np.diff(offsets))
        is_near_pivot = (2 * counts > pivot_counts) & (counts < 2 * pivot_counts)
        hashes = np.where(
            is_near_pivot, ragged.mix64(keys).view(np.int64), np.iinfo(np.int64).max
        )
        prefixes = keys[ragged.concat_ranges(offsets[:-1], n_probe + 1)].view(np.int64)
        return (
            *(
                chunk_docs[name].to_numpy()[is_candidate]
                for name in ("doc_id", "n_keys", "copies")
            ),
            np.minimum.reduceat(hashes, offsets[:-1]),
            ragged.to_lists(prefixes, ragged.lengths_to_offsets(n_probe + 1)),
            n_indexed[is_candidate],
            np.diff(offsets),
            _hash_rows(keys, offsets),
            ragged.to_binaries(keys, offsets),
        )

    def _variants(
        self, members: DataFrame, sets: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Merge equal-sized sets that differ only in shingles that occur nowhere else.

        Such sets, e.g. documents generated from one template, have the same links to all other
        sets. Returns each document with its representative ``set_id``, and the remaining sets. A
        document's ``clique`` holds the smallest id (``first``) and the count (``copies``) of the
        documents known to be linked without a comparison.
        """
        overlap = col("n_recurring")
        size = col("size")
        is_repeated = (count("*") > 1).alias("is_repeated")
        variant_groups = (
            sets.groupBy("variant", "size", "n_recurring")
            .agg(
                F.min("set_id").alias("first"),
                F.sum("copies").alias("total"),
                is_repeated,
            )
            .filter("is_repeated")
            .withColumn("alike", 100 * overlap >= self.percent * (2 * size - overlap))
            .select("variant", "size", "first", "total", "alike")
        )
        set_mapping = lookup_join(sets, variant_groups, ["variant", "size"], "inner")
        set_mapping = materialize(
            set_mapping.select("set_id", "first", "total", "alike")
        )
        members = lookup_join(members, set_mapping, "set_id").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(first, set_id) as set_id",
            "struct(if(alike, first, set_id) as first, if(alike, total, copies) as copies) clique",
        )
        representatives = (
            sets.join(broadcast_if_small(set_mapping.drop("alike")), "set_id", "left")
            .filter("first is null or first = set_id")
            .withColumn("copies", coalesce("total", "copies"))
        )
        return members, representatives.drop("first", "total", "variant", "n_recurring")

    def _family_pairs(self, sets: DataFrame) -> DataFrame:
        """Return family pairs (``one``, ``other``) whose sets share a prefix shingle or subset.

        Each family is also paired with itself, unless it is already marked ``connected``.
        """
        shingles = sets.selectExpr(
            "*", "posexplode(slice(prefix, 1, size(prefix) - 1)) as (rank, signature)"
        )
        postings = materialize(_aggregate_by_family(shingles, "rank < n_indexed"))
        boundary = (
            choose_size_boundary(sets, postings)
            if self.boundary is None
            else self.boundary
        )
        shingle_pairs = (
            sets.filter(col("size") < boundary)
            .selectExpr("*", "posexplode(prefix) as (rank, second)")
            .selectExpr("*", "explode(slice(prefix, 1, rank)) as first")
            .withColumn("signature", xxhash64("first", "second"))
        )
        subsets = materialize(_aggregate_by_family(shingle_pairs, "rank <= n_indexed"))
        probes = postings.filter(col("size") >= boundary).union(subsets)
        index_entries = postings.union(subsets).filter("indexed")
        matches = balanced_join(
            probes.selectExpr("signature", "struct(family, parts) as one"),
            index_entries.selectExpr("signature", "struct(family, parts) as other"),
            ["signature"],
        )
        cross_family_pairs = matches.filter("one != other").selectExpr(
            "least(one, other) as one", "greatest(one, other) as other"
        )
        family = struct("family", "parts")
        return cross_family_pairs.union(
            sets.filter("not connected").select(family, family)
        ).distinct()


def _hash_rows(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    rows = (values[start:end] for start, end in pairwise(offsets.tolist()))
    return [hashlib.sha256(row).digest()[:16] for row in rows]


def _aggregate_by_family(signatures: DataFrame, indexed_condition: str) -> DataFrame:
    """Return one row per signature and family, with its set count and maximum set size."""
    return signatures.groupBy("signature", "family", "parts").agg(
        count("*").alias("sets"),
        F.max("size").alias("size"),
        F.max(expr(indexed_condition)).alias("indexed"),
    )


def choose_size_boundary(sets: DataFrame, postings: DataFrame) -> int:
    """Return the size boundary that minimizes subsets enumerated plus postings scanned.

    Sets below the boundary enumerate subsets; sets at or above it scan posting lists.
    """
    list_lengths = postings.groupBy("signature").agg(
        count_if("indexed").alias("length")
    )
    scan_costs = lookup_join(
        postings, list_lengths.filter("length > 1"), "signature"
    ).selectExpr("size", "0D as subsets", "sets + coalesce(length, 1) + 0D as scanned")
    subset_costs = sets.selectExpr(
        "size", "size(prefix) / 2 * (size(prefix) - 1)", "0D"
    )
    savings_by_size = (
        scan_costs.union(subset_costs)
        .filter(col("size") < _MAX_SIZE_BOUNDARY)
        .groupBy("size")
        .agg(expr("sum(scanned - subsets)"))
        .collect()
    )
    sizes, savings = zip((0, 0), *sorted(savings_by_size))
    cumulative_savings = list(accumulate(savings))
    return sizes[cumulative_savings.index(max(cumulative_savings))] + 1


def _find_components(links: DataFrame) -> DataFrame:
    edges = links.selectExpr("set_id as one", "root as other")
    return connected_components(edges).withColumnRenamed("node", "set_id")


def _regroup_by_component(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Turn each component of ``links`` into a ``connected`` family, needing no internal comparisons.

    The family id is the component's smallest set id. A collision with another family's id only
    causes extra comparisons.
    """
    regrouped = sets.join(_find_components(links), "set_id", "left").withColumns(
        {"family": coalesce("component", "family"), "connected": isnotnull("component")}
    )
    return materialize(regrouped.drop("component"))
