"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Every word k-mer is a seed, with k small enough that a passage's edits leave at least one intact.
   Each seed is joined with its first occurrence in the corpus, so the number of matches is linear
   rather than quadratic in the number of documents that contain a passage.
2. The matches against each source document are chained with gap costs.
3. Chains are aligned against the source's words to get each passage's boundaries and edit count.
4. If a span's seeds all occur earlier but in scattered places, no chain leads to its other copies.
   Every run of ``min_words`` words in such a span that is not yet removed becomes a long seed and
   is joined in the same way, so no such run remains intact in two documents.
5. Near duplicates of such a span have no long run in common, so the recurring seeds that are not
   yet removed are joined again, this time with every document containing them (see ``bridges``).

Seeds take several times the space of their text, so a large corpus is joined in multiple passes.
Each pass covers one shard of the seeds or documents, and only its results are retained.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from placemill.llm import ragged
from placemill.llm.batches import map_batches, map_texts, slices
from placemill.llm.bridges import WORD_BYTES, BridgeJoin
from placemill.llm.chaining import Aligner, Fragment, find_collinear_chains
from placemill.llm.recurrences import Entries, Keys, summarize_recurring_keys
from placemill.llm.tables import deduplicate_by_id, plain_text
from placemill.llm.words import hash_ngrams, split_words
from placemill.operators.joins import balanced_join, broadcast_if_small, lookup_join
from placemill.session import get_shuffle_partitions
from placemill.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_in_passes,
    short_lived_shuffles,
)

# Target number of seeds per pass. Passes grow beyond it if needed to stay within ``MAX_PASSES``.
PASS_SEEDS = 100_000_000
MAX_PASSES = 4

PASSAGES_TYPE = (
    "array<struct<start: int, end: int, source_id: long, source_start: int, source_end: int, "
    "edits: int>>"
)

_CHAIN_SCHEMA = (
    "doc_id long, repetitive array<array<int>>, sources array<struct<source_id: long, "
    "start: int, end: int, chains: array<array<array<int>>>>>, recurring binary"
)
_ALIGNED_SCHEMA = (
    f"doc_id long, passages {PASSAGES_TYPE}, runs array<struct<seed: long, starts: array<int>>>, "
    "words binary, open binary, n_open long"
)
# ``seeds`` is a bitmask over the 32 positions from ``start``. It marks the seeds whose first
# occurrence is in ``first_doc``, offset by ``shift`` words.
_MATCH_DTYPE = np.dtype(
    [("start", "<i4"), ("seeds", "<u4"), ("first_doc", "<i8"), ("shift", "<i4")]
)
_MATCH_SCHEMA = "doc_id long, matches binary"
_SEEDS_PER_BATCH = 2**18
_TYPICAL_WORD_BYTES = 5


@dataclass(frozen=True)
class SubstringDedup:
    """Find passages of at least ``min_words`` words that also occur in a document with a lower id.

    At least ``identity`` percent of a passage's words must match, with at most ``max_gap_edits``
    edits between two matches. Words are split on ASCII whitespace, and A to Z are lowercased.
    Repetition within a single document is kept. Texts are never truncated, and null or empty texts
    have no passages. Rows with a null ``doc_id`` are dropped, and the greatest row is used for
    duplicate ids. Other columns are read only to be passed through.
    """

    min_words: int = 50
    identity: int = 80
    max_gap_edits: int = 10
    gap_cost: float = 0.0625

    def __post_init__(self):
        if self.seed_words < 1:
            raise ValueError("the shortest passage must have a word that agrees")

    @property
    def seed_words(self) -> int:
        """The exact-match length guaranteed in every passage, however its edits are distributed."""
        return 100 * self.min_words // (100 + (100 - self.identity) * self.min_words)

    @property
    def _aligner(self) -> Aligner:
        return Aligner(self.min_words, self.identity, self.max_gap_edits)

    @property
    def _bridges(self) -> BridgeJoin:
        return BridgeJoin(self._aligner, self.seed_words)

    def passages(self, docs: DataFrame) -> DataFrame:
        """Return the documents that contain duplicate text, with their ``passages`` in text order.

        Each passage has a word range from ``start`` (inclusive) to ``end`` (exclusive), the
        ``source_id`` and range it was aligned with, and the number of ``edits`` between the two.
        Passages may overlap.
        """
        return self._passages(deduplicate_by_id(docs.select("doc_id", "text")))

    def remove(self, docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Remove the duplicate ``passages`` from each ``text`` and add ``n_removed_words``.

        Documents without passages pass through unchanged and unshuffled. A fully duplicated text
        becomes empty. Computed columns replace any ``keep`` columns of the same name.
        """
        computed_schema = StructType.fromDDL(
            f"text string, n_removed_words long, passages {PASSAGES_TYPE}"
        )
        keep_columns = [
            name
            for name in keep
            if name.lower() not in ("doc_id", *computed_schema.names)
        ]
        docs = deduplicate_by_id(docs.select("doc_id", "text", *keep_columns))
        passages = self._passages(docs.select("doc_id", "text"))
        affected_ids = broadcast_if_small(passages.select("doc_id"))
        unchanged_docs = docs.join(affected_ids, "doc_id", "left_anti").withColumns(
            {
                "n_removed_words": lit(0).cast("long"),
                "passages": array().cast(PASSAGES_TYPE),
            }
        )
        affected_docs = (
            docs.join(affected_ids, "doc_id", "left_semi")
            .join(passages, "doc_id")
            .select("doc_id", *keep_columns, plain_text(), "passages")
        )
        schema = StructType(
            [*docs.select("doc_id", *keep_columns).schema, *computed_schema]
        )
        return map_batches(affected_docs, _remove_passages, schema).unionByName(
            unchanged_docs
        )

    def _passages(self, docs: DataFrame) -> DataFrame:
        spark = docs.sparkSession
        docs = docs.withColumn("doc_id", col("doc_id").cast("long"))

        def build_passages() -> DataFrame:
            total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
            estimated_seeds = total_bytes // _TYPICAL_WORD_BYTES
            seeds_per_pass = max(PASS_SEEDS, math.ceil(estimated_seeds / MAX_PASSES))
            num_passes = math.ceil(estimated_seeds / seeds_per_pass)
            chains = materialize_with_cleanup(
                spark, partial(self._chains, docs, estimated_seeds, num_passes)
            )
            sources = materialize_with_cleanup(
                spark, partial(_sources_with_words, chains, docs)
            )
            align_shard = partial(self._aligned, docs, chains, sources)
            aligned = materialize_in_passes(spark, align_shard, num_passes)
            unresolved = aligned.filter("n_open > 0").select(
                "doc_id", "words", "open", "n_open"
            )
            return (
                aligned.select("doc_id", explode("passages").alias("passage"))
                .union(self._repeated_runs(aligned))
                .union(self._bridges.passages(unresolved, seeds_per_pass))
                .groupBy("doc_id")
                .agg(
                    sort_array(collect_list("passage"))
                    .cast(PASSAGES_TYPE)
                    .alias("passages")
                )
            )

        with short_lived_shuffles(spark):
            return materialize_with_cleanup(spark, build_passages)

    def _chains(self, docs: DataFrame, seeds: int, num_passes: int) -> DataFrame:
        """Match and chain seeds into ``_CHAIN_SCHEMA`` rows. ``seeds`` is the estimated total."""
        spark = docs.sparkSession

        def match_shard(number: int, num_shards: int) -> DataFrame:
            def extract_shard_seeds(texts: pa.Array) -> Keys:
                return self._seeds(texts).share(number, num_shards)

            return summarize_recurring_keys(
                docs,
                extract_shard_seeds,
                seeds // num_shards,
                _pack_matches,
                _MATCH_SCHEMA,
            )

        matches = (
            materialize_in_passes(spark, match_shard, num_passes)
            .repartition(get_shuffle_partitions(spark), "doc_id")
            .groupBy("doc_id")
            .agg(collect_list("matches").alias("matches"))
        )
        return map_batches(
            matches,
            lambda batches: map(self._chain, _unpack_matched_seeds(batches)),
            _CHAIN_SCHEMA,
        )

    def _aligned(
        self,
        docs: DataFrame,
        chains: DataFrame,
        sources: DataFrame,
        number: int,
        num_shards: int,
    ) -> DataFrame:
        """Align shard ``number`` of the documents in ``chains`` into ``_ALIGNED_SCHEMA`` rows."""
        in_shard = pmod(xxhash64("doc_id"), num_shards) == number
        docs, chains, sources = (df.filter(in_shard) for df in (docs, chains, sources))
        chains_with_words = (
            chains.drop("sources")
            .join(_lookup_words(chains.select("doc_id"), docs).hint("merge"), "doc_id")
            .join(sources, "doc_id", "left")
        )
        return map_batches(chains_with_words, self._align, _ALIGNED_SCHEMA)

    def _seeds(self, texts: pa.Array) -> Keys:
        """Hash every word k-mer that does not cross a text boundary."""
        words = split_words(texts)
        counts = np.maximum(np.diff(words.bounds) - self.seed_words + 1, 0)
        kmer_hashes = hash_ngrams(words.hashes, self.seed_words)[
            ragged.concat_ranges(words.bounds[:-1], counts)
        ]
        return Keys(
            kmer_hashes,
            ragged.lengths_to_offsets(counts),
            ragged.concat_ranges(0, counts).astype(np.int32),
        )

    def _chain(self, seeds: Entries) -> Sequence:
        """Build ``_CHAIN_SCHEMA`` columns for a batch of documents: candidate chains by source.

        A chain is a candidate if it has the minimum number of seeds guaranteed in a passage or
        overlaps a ``repetitive`` span. A source's ``start`` and ``end`` bound the words needed to
        align its chains. ``recurring`` is a bitmap of the seed positions that could anchor a passage.
        """
        columns = [
            seeds[name]
            for name in ("doc_id", "position", "first_doc", "first_position")
        ]
        recurring = self._recurring(*columns[:2])
        is_repeat = (columns[0] != columns[2]) | (columns[1] != columns[3])
        doc_ids, positions, source_ids, source_positions = (
            column[is_repeat] for column in columns
        )
        repetitive, in_repetitive_span = self._repetitive(doc_ids, positions)

        diagonals = source_positions - positions
        order = np.lexsort((diagonals, source_ids, doc_ids))
        order = order[(source_ids != doc_ids)[order]]
        doc_ids, positions, source_ids, diagonals, in_repetitive_span = (
            column[order]
            for column in (
                doc_ids,
                positions,
                source_ids,
                diagonals,
                in_repetitive_span,
            )
        )
        run_bounds = ragged.run_offsets(
            doc_ids, source_ids, diagonals, _gap_group_ids(positions, self.seed_words)
        )
        run_starts = run_bounds[:-1]
        lengths = (
            positions[run_bounds[1:] - 1] - positions[run_starts] + self.seed_words
        )
        fragments = np.column_stack(
            [positions[run_starts], (positions + diagonals)[run_starts], lengths]
        )
        is_unenclosed = ~self._is_enclosed(
            doc_ids[run_starts], positions[run_starts], lengths
        )
        overlaps_repetitive = is_unenclosed & (
            ragged.row_sums(in_repetitive_span, run_bounds) > 0
        )

        sources_by_doc = defaultdict(list)
        pair_bounds = ragged.run_offsets(doc_ids[run_starts], source_ids[run_starts])
        shared_seed_counts = ragged.row_sums(lengths - self.seed_words + 1, pair_bounds)
        is_candidate = shared_seed_counts >= self._aligner.shared_grams(self.seed_words)
        is_candidate &= ragged.row_sums(is_unenclosed, pair_bounds) > 0
        for i in np.flatnonzero(
            is_candidate | (ragged.row_sums(overlaps_repetitive, pair_bounds) > 0)
        ):
            pair_slice = slice(pair_bounds[i], pair_bounds[i + 1])
            first_index = run_starts[pair_bounds[i]]
            if source := self._source(
                fragments[pair_slice].tolist(), overlaps_repetitive[pair_slice].tolist()
            ):
                sources_by_doc[doc_ids[first_index]].append(
                    (source_ids[first_index], *source)
                )
        ids = sorted(sources_by_doc.keys() | repetitive.keys() | recurring.keys())
        return ids, *(
            [column[doc_id] for doc_id in ids]
            for column in (repetitive, sources_by_doc, recurring)
        )

    def _recurring(self, docs: np.ndarray, positions: np.ndarray) -> dict[int, bytes]:
        """Return a bitmap per document of the seeds in runs long and dense enough for a passage."""
        run_bounds = ragged.run_offsets(
            docs, _gap_group_ids(positions, self._bridges.reach)
        )
        counts = np.diff(run_bounds)
        is_candidate = np.repeat(
            counts >= self._aligner.shared_grams(self.seed_words), counts
        )
        docs = docs[is_candidate]
        positions = positions[is_candidate]
        bitmaps = defaultdict(bytes)
        for start, end in pairwise(ragged.run_offsets(docs)):
            bitmaps[docs[start]] = np.packbits(
                np.bincount(positions[start:end]) > 0
            ).tobytes()
        return bitmaps

    def _is_enclosed(
        self, docs: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Flag short fragments contained in a fragment long enough to be a passage by itself."""
        starts = (ragged.row_indices(ragged.run_offsets(docs)) << 32) + starts
        is_short = lengths < self.min_words
        order = np.lexsort((is_short, starts))
        running_max_end = np.empty_like(starts)
        running_max_end[order] = np.maximum.accumulate(
            np.where(is_short, 0, starts + lengths)[order]
        )
        return is_short & (starts + lengths <= running_max_end)

    def _repetitive(
        self, docs: np.ndarray, positions: np.ndarray
    ) -> tuple[dict, np.ndarray]:
        """Return long spans of consecutive repeated seeds by document, and a mask of their seeds."""
        run_bounds = ragged.run_offsets(docs, _gap_group_ids(positions, 1))
        starts = positions[run_bounds[:-1]]
        ends = positions[run_bounds[1:] - 1] + self.seed_words
        is_long = ends - starts >= self.min_words
        spans_by_doc = defaultdict(list)
        for doc_id, *span in np.column_stack([docs[run_bounds[:-1]], starts, ends])[
            is_long
        ].tolist():
            spans_by_doc[doc_id].append(span)
        return spans_by_doc, np.repeat(is_long, np.diff(run_bounds))

    def _source(self, fragments: list, overlaps_repetitive: list[bool]) -> tuple | None:
        repetitive_flags = {
            Fragment(*fragment): flag
            for fragment, flag in zip(fragments, overlaps_repetitive)
        }
        overlap = self.seed_words - 1
        min_seeds = self._aligner.shared_grams(self.seed_words)
        chains = [
            chain
            for chain in find_collinear_chains(
                list(repetitive_flags), self.gap_cost, overlap
            )
            if sum(fragment.length - overlap for fragment in chain) >= min_seeds
            or any(map(repetitive_flags.get, chain))
        ]
        if not chains:
            return None
        start = min(chain[0].source for chain in chains) - self.min_words
        end = (
            max(chain[-1].source + chain[-1].length for chain in chains)
            + self.min_words
        )
        return max(start, 0), end, chains

    def _align(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in slices(batches, "words"):
            yield list(zip(*map(self._align_document, batch.to_pylist())))

    def _align_document(self, doc: dict) -> tuple:
        """Align chains longest first, skipping those whose words are all already removed."""
        aligner = self._aligner
        words = np.frombuffer(doc["words"], np.uint32)
        target = words.tolist() if doc["sources"] else []
        is_removed = np.zeros(len(words), dtype=bool)
        chains, excerpts, passages = [], {}, []
        for source in doc["sources"] or ():
            source_id, offset = source["source_id"], source["start"]
            excerpts[source_id] = np.frombuffer(source["words"], np.uint32).tolist()
            for chain in source["chains"]:
                chain = [
                    Fragment(target_pos, source_pos - offset, length)
                    for target_pos, source_pos, length in chain
                ]
                start = chain[0].target
                end = chain[-1].target + chain[-1].length
                chains.append((start - end, source_id, start, end, offset, chain))
        for _, source_id, start, end, offset, chain in sorted(chains):
            if not is_removed[start:end].all():
                for passage in aligner.passages(chain, target, excerpts[source_id]):
                    is_removed[passage.start : passage.end] = True
                    source_span = (
                        source_id,
                        passage.source_start + offset,
                        passage.source_end + offset,
                    )
                    passages.append(
                        (passage.start, passage.end, *source_span, passage.edits)
                    )
        long_seeds = self._long_seeds(words, is_removed, doc["repetitive"])
        is_seed_removed = ragged.sliding_extreme(
            np.minimum, is_removed, self.seed_words
        )
        recurring_bitmap = np.frombuffer(doc["recurring"], np.uint8)
        unresolved_bitmap = (
            recurring_bitmap & ~np.packbits(is_seed_removed)[: len(recurring_bitmap)]
        )
        num_unresolved = int(np.bitwise_count(unresolved_bitmap).sum())
        unresolved_fields = (
            (doc["words"], unresolved_bitmap.tobytes())
            if num_unresolved
            else (None, None)
        )
        return doc["doc_id"], passages, long_seeds, *unresolved_fields, num_unresolved

    def _long_seeds(
        self, words: np.ndarray, is_removed: np.ndarray, spans: list
    ) -> list[tuple]:
        """Return the hash and starts of each ``min_words`` run in ``spans`` not fully removed."""
        starts_by_seed = defaultdict(list)
        for start, end in spans:
            remaining = np.flatnonzero(
                ~ragged.sliding_extreme(
                    np.minimum, is_removed[start:end], self.min_words
                )
            )
            if len(remaining):
                hashes = ragged.mix64(words[start:end].astype(np.uint64))
                seeds = hash_ngrams(hashes, self.min_words).view(np.int64)
                for seed, position in zip(
                    seeds[remaining].tolist(), remaining.tolist()
                ):
                    starts_by_seed[seed].append(start + position)
        return list(starts_by_seed.items())

    def _repeated_runs(self, aligned: DataFrame) -> DataFrame:
        """Return a passage for each occurrence of a long seed also found in an earlier document."""
        runs = aligned.select("doc_id", inline("runs"))
        first_occurrences = runs.groupBy("seed").agg(
            expr("min(doc_id) as source_id"),
            expr("min_by(starts[0], doc_id) as origin"),
        )
        return (
            lookup_join(runs, first_occurrences, "seed", "inner")
            .filter("source_id < doc_id")
            .withColumn("start", explode("starts"))
            .selectExpr(
                "doc_id",
                f"""struct(start, start + {self.min_words} as end, source_id,
                    origin as source_start, origin + {self.min_words} as source_end, 0 as edits)""",
            )
        )


def _gap_group_ids(positions: np.ndarray, step: int) -> np.ndarray:
    """Assign group ids to positions, starting a new group after each gap larger than ``step``."""
    return np.cumsum(np.diff(positions, prepend=0) > step)


def _pack_matches(roster: pa.Table, seeds: Entries) -> Sequence:
    """Pack one chunk's recurring seeds as ``_MATCH_DTYPE`` records in ``_MATCH_SCHEMA`` columns."""
    order = np.argsort(seeds["row"].astype(np.int64) << 32 | seeds["position"])
    rows, positions, source_ids, source_positions = (
        seeds[name][order]
        for name in ("row", "position", "first_doc", "first_position")
    )
    starts = positions // 32 * 32
    shifts = source_positions - positions
    run_bounds = ragged.run_offsets(rows, starts, source_ids, shifts)
    run_starts = run_bounds[:-1]
    bitmasks = ragged.row_sums(
        1 << (positions - starts).astype(np.uint32), run_bounds, np.uint32
    )
    fields = starts[run_starts], bitmasks, source_ids[run_starts], shifts[run_starts]
    bounds = ragged.run_offsets(rows[run_starts])
    packed = ragged.to_binaries(np.rec.fromarrays(fields, dtype=_MATCH_DTYPE), bounds)
    return roster["doc_id"].to_numpy()[rows[run_starts][bounds[:-1]]], packed


def _unpack_matched_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
    """Unpack ``matches`` into seeds in text order, yielding a few documents at a time."""
    for batch in slices(batches, "matches"):
        packed, list_bounds = ragged.from_lists(batch["matches"])
        matches, bounds = ragged.from_binaries(packed, _MATCH_DTYPE)
        bounds = bounds[list_bounds]
        rows = ragged.row_indices(bounds)
        doc_ids = batch["doc_id"].to_numpy()
        seed_offsets = ragged.lengths_to_offsets(np.bitwise_count(matches["seeds"]))[
            bounds[:-1]
        ]
        for start, end in pairwise(
            bounds[ragged.run_offsets(seed_offsets // _SEEDS_PER_BATCH)]
        ):
            match_slice = matches[start:end]
            bits = np.unpackbits(
                match_slice["seeds"].copy().view(np.uint8), bitorder="little"
            )
            match_indices, bit_offsets = np.divmod(np.flatnonzero(bits), 32)
            doc_indices = rows[start + match_indices]
            positions = match_slice["start"][match_indices] + bit_offsets
            order = np.argsort(doc_indices << 32 | positions, kind="stable")
            match_indices = match_indices[order]
            positions = positions[order]
            yield {
                "doc_id": doc_ids[doc_indices],
                "position": positions,
                "first_doc": match_slice["first_doc"][match_indices],
                "first_position": positions + match_slice["shift"][match_indices],
            }


def _lookup_words(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the packed ``words`` of the documents in ``ids``, which should be materialized."""
    texts = docs.join(broadcast_if_small(ids), "doc_id", "left_semi")
    return map_texts(texts, _pack_words, "words binary")


def _sources_with_words(chains: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each document's ``sources`` with the source ``words`` needed to align its chains.

    The source of a widely duplicated passage is a hot key, so the join is salted.
    """
    source_refs = chains.select("doc_id", inline("sources"))
    source_ids = materialize(source_refs.selectExpr("source_id as doc_id").distinct())
    words = materialize(_lookup_words(source_ids, docs))
    excerpt_sql = (
        f"substring(words, start * {WORD_BYTES} + 1, (end - start) * {WORD_BYTES})"
    )
    return (
        balanced_join(
            source_refs, words.withColumnRenamed("doc_id", "source_id"), ["source_id"]
        )
        .groupBy("doc_id")
        .agg(
            expr(
                f"collect_list(struct(source_id, start, chains, {excerpt_sql} as words)) sources"
            )
        )
    )


def _pack_words(texts: pa.Array) -> Sequence:
    words = split_words(texts)
    return [ragged.to_binaries(words.hashes.astype(np.uint32), words.bounds)]


def _remove_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Remove the passages' words from each text, along with each word's trailing whitespace."""
    for batch in slices(batches, "text"):
        words = split_words(batch["text"])
        data, bounds = ragged.from_binaries(batch["text"])
        passages, passage_bounds = ragged.from_lists(batch["passages"])
        offsets = np.repeat(words.bounds[:-1], np.diff(passage_bounds))
        start_counts, end_counts = (
            np.bincount(
                offsets + passages.field(field_name).to_numpy(),
                minlength=len(words.starts) + 1,
            )
            for field_name in ("start", "end")
        )
        is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
        text_ends = np.repeat(bounds[1:], np.diff(words.bounds))
        sizes = (
            np.minimum(np.append(words.starts[1:], len(data)), text_ends) - words.starts
        )
        remaining_data = np.delete(
            data, ragged.concat_ranges(words.starts[is_removed], sizes[is_removed])
        )
        bounds = bounds - ragged.lengths_to_offsets(
            ragged.row_sums(sizes * is_removed, words.bounds)
        )
        removed_counts = ragged.row_sums(is_removed, words.bounds)
        yield *batch.columns[:-2], ragged.to_binaries(
            remaining_data, bounds
        ), removed_counts, batch["passages"]
