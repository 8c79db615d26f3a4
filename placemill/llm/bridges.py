"""Near-duplicate detection for texts whose seeds have all occurred earlier, in other places.

When two texts share a seed, diverge, and converge at a second seed, they share a *bridge*: the last
seed before the difference and the first one after it. Using bridges rather than single seeds as the
join key avoids pairing the many texts that only have one frequent line in common. Each occurrence
of a bridge is aligned against earlier ones until one matches. Alignment runs inside tasks, so
candidate pairs are never materialized as rows.

The larger the corpus, the more seeds recur by chance, and any two of them within range form a bridge
that rarely occurs again. Bridges are therefore shuffled in packed form over multiple passes, and
only recurring ones are materialized.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from placemill.llm import ragged
from placemill.llm.batches import SLICE_BYTES, SLICE_ROWS, map_batches, slices
from placemill.llm.chaining import Aligner, Fragment, Passage
from placemill.llm.recurrences import Entries, Keys, summarize_recurring_keys
from placemill.operators import joins
from placemill.session import get_shuffle_partitions
from placemill.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_in_passes,
)

# Number of bytes of each word's hash that alignment compares.
WORD_BYTES = 4

_SEED_SCHEMA = "doc_id long, seed long, position int, before int, after int"
# A seed stored and shuffled as a row takes as much space as this many packed seeds.
_ROW_OVERHEAD = 4
# A fork is a shared seed where texts diverge (``parts``) or converge (``meets``).
_FORK_DTYPE = np.dtype(
    [("position", "<i4"), ("seed", "<i8"), ("parts", "?"), ("meets", "?")]
)
_SEED_DIVERSITY_AGGS = (
    "min(doc_id) < max(doc_id) as is_shared",
    "min(after) < max(after) as parts",
    "min(before) < max(before) as meets",
)
_BLOCK_KEYS = ("bridge", "low_slice", "high_slice")
# Candidate pairs are prefiltered in batches of this size, unless there are too few to benefit.
_PAIR_SCREENING_LIMIT = 2**12
_SMALL_PAIR_COUNT = 4
_MATCH_SCHEMA = "doc_id long, start int, end int, source_id long, source_start int, source_end int, edits int"


@dataclass(frozen=True)
class BridgeJoin:
    """Finds passages in which two seeds of ``seed_words`` words enclose a difference."""

    aligner: Aligner
    seed_words: int

    @property
    def reach(self) -> int:
        """The maximum distance between the starts of two consecutive seeds in a passage."""
        return self.seed_words * self.aligner.max_gap_edits + 1

    def passages(self, texts: DataFrame, keys_per_pass: int) -> DataFrame:
        """Return ``doc_id`` and ``passage`` rows for materialized texts with packed ``words``.

        ``open`` is a bitmap with one bit set for each of a text's ``n_open`` seeds. Each pass is
        limited to roughly the space of ``keys_per_pass`` packed keys.
        """
        spark = texts.sparkSession
        words = texts.select("doc_id", "words")
        occurrences = materialize_with_cleanup(
            spark, partial(self._holders, texts, keys_per_pass)
        )
        blocks = _assign_salted_blocks(materialize(self._excerpts(occurrences, words)))
        matches = map_batches(blocks, self._match, _MATCH_SCHEMA)
        return (
            matches.groupBy("doc_id", "start", "end")
            .agg(F.min(struct(*matches.columns[1:])).alias("passage"))
            .select("doc_id", "passage")
        )

    def _excerpts(self, occurrences: DataFrame, words: DataFrame) -> DataFrame:
        """Extract the ``words`` around each bridge.

        Identical excerpts within a document are deduplicated into one row listing their ``starts``.
        """
        margin = self.aligner.min_words
        length = f"(second - start + {self.seed_words + margin}) * {WORD_BYTES}"
        return (
            _with_words(occurrences, words)
            .withColumn("start", expr(f"greatest(first - {margin}, 0)"))
            .withColumn(
                "words", expr(f"substring(words, start * {WORD_BYTES} + 1, {length})")
            )
            .withColumn("places", expr("array(first - start, second - start)"))
            .groupBy("doc_id", "bridge", "after", "before", "words", "places")
            .agg(sort_array(collect_list("start")).alias("starts"))
        )

    def _holders(self, texts: DataFrame, keys_per_pass: int) -> DataFrame:
        """Return all occurrences of shared bridges whose enclosed text varies by occurrence."""
        recurring = materialize_with_cleanup(
            texts.sparkSession, partial(self._recurring, texts, keys_per_pass)
        )
        gap_words = {
            "after": _word_at(f"first + {self.seed_words}"),
            "before": _word_at("second - 1"),
        }
        bridges = materialize(
            _with_words(recurring, texts).withColumns(gap_words).drop("words")
        )
        bridge_stats = bridges.groupBy("bridge").agg(*map(expr, _SEED_DIVERSITY_AGGS))
        shared_bridges = bridge_stats.filter("is_shared and parts and meets").select(
            "bridge"
        )
        return joins.lookup_join(bridges, shared_bridges, "bridge", "left_semi")

    def _recurring(self, texts: DataFrame, keys_per_pass: int) -> DataFrame:
        """Return the ``first`` and ``second`` seed positions of every recurring ``bridge``."""
        spark = texts.sparkSession
        forks = materialize_with_cleanup(
            spark, partial(self._forks, texts, keys_per_pass)
        )
        num_bridges = forks.agg(F.sum("n_bridges")).first()[0] or 0
        schema = "doc_id long, bridge long, first int, second int"

        def decode_occurrences(docs: pa.Table, bridges: Entries) -> Sequence:
            firsts, spans = np.divmod(bridges["position"], self.reach + 1)
            ids = docs["doc_id"].to_numpy()[bridges["row"]]
            return ids, bridges["key"].view(np.int64), firsts, firsts + spans

        def run_pass(number: int, num_passes: int) -> DataFrame:
            def extract_keys(packed: pa.Array) -> Keys:
                return self._bridges(packed).share(number, num_passes)

            rows = forks.drop("n_bridges")
            return summarize_recurring_keys(
                rows,
                extract_keys,
                num_bridges // num_passes,
                decode_occurrences,
                schema,
                "forks",
            )

        return materialize_in_passes(
            spark, run_pass, math.ceil(num_bridges / keys_per_pass)
        )

    def _forks(self, texts: DataFrame, keys_per_pass: int) -> DataFrame:
        """Return each text's sorted ``forks``, packed as ``_FORK_DTYPE``, and its ``n_bridges``."""

        def find_forks(number: int, num_passes: int) -> DataFrame:
            extract_seeds = partial(self._seeds, number, num_passes)
            seeds = materialize(map_batches(texts, extract_seeds, _SEED_SCHEMA))
            seed_stats = seeds.groupBy("seed").agg(*map(expr, _SEED_DIVERSITY_AGGS))
            seed_stats = materialize(
                seed_stats.filter("is_shared and (parts or meets)")
            )
            forks = seeds.join(joins.broadcast_if_small(seed_stats), "seed")
            return forks.select("doc_id", *_FORK_DTYPE.names)

        num_seeds = texts.agg(F.sum("n_open")).first()[0] or 0
        total_passes = math.ceil(num_seeds * _ROW_OVERHEAD / keys_per_pass)
        forks_by_doc = (
            materialize_in_passes(texts.sparkSession, find_forks, total_passes)
            .repartition("doc_id")
            .groupBy("doc_id")
            .agg(collect_list(struct(*_FORK_DTYPE.names)).alias("forks"))
            .selectExpr("doc_id", *(f"forks.{name}" for name in _FORK_DTYPE.names))
        )
        return map_batches(
            forks_by_doc, self._pack, "doc_id long, forks binary, n_bridges long"
        )

    def _seeds(
        self, number: int, num_passes: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Sequence]:
        """Yield ``_SEED_SCHEMA`` columns for the open seeds that hash to pass ``number``.

        ``before`` and ``after`` are 0 at the boundaries of a text.
        """
        for batch in slices(batches, "words"):
            words, offsets = ragged.from_binaries(batch["words"], np.int32)
            bitmap, bitmap_offsets = ragged.from_binaries(batch["open"])
            set_bits = np.flatnonzero(np.unpackbits(bitmap))
            rows = ragged.row_indices(np.searchsorted(set_bits, 8 * bitmap_offsets))
            positions = (set_bits - 8 * bitmap_offsets[rows]).astype(np.int32)
            starts = offsets[rows] + positions
            ends, hashes = starts + self.seed_words, np.zeros(len(starts), np.uint64)
            for i in range(self.seed_words):
                hashes = ragged.mix64(hashes + words[starts + i].astype(np.uint64))
            before = words[starts - 1] * (positions > 0)
            after = words.take(ends, mode="clip") * (ends < offsets[rows + 1])
            ids, mask = batch["doc_id"].to_numpy()[rows], hashes % num_passes == number
            yield [
                field[mask]
                for field in (ids, hashes.view(np.int64), positions, before, after)
            ]

    def _pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in slices(batches, "seed", SLICE_BYTES // 8):
            fields = [
                batch[name].flatten().to_numpy(zero_copy_only=False)
                for name in _FORK_DTYPE.names
            ]
            forks = np.rec.fromarrays(fields, dtype=_FORK_DTYPE)
            _, offsets = ragged.from_lists(batch["seed"])
            order = np.argsort(ragged.row_indices(offsets) << 32 | forks["position"])
            packed = ragged.to_binaries(forks[order], offsets)
            yield batch["doc_id"], packed, np.diff(self._bridges(packed).bounds)

    def _bridges(self, packed: pa.Array) -> Keys:
        """Return the bridge keys between each text's forks.

        Each position encodes the start of the first seed and the span to the second. If a text
        repeats one of the two seeds, only the occurrence nearest to the other seed is used.
        """
        forks, offsets = ragged.from_binaries(packed, _FORK_DTYPE)
        seeds = forks["seed"].astype(np.uint64)
        indices = np.arange(len(forks))
        sort_keys = ragged.row_indices(offsets) << 32 | forks["position"]
        order = np.argsort(seeds, kind="stable")
        repeats = np.flatnonzero(np.diff(seeds[order]) == 0)
        prev_idx = np.full(len(forks), -1)
        next_idx = np.full(len(forks), len(forks))
        prev_idx[order[repeats + 1]], next_idx[order[repeats]] = (
            order[repeats],
            order[repeats + 1],
        )
        last_idx = np.minimum(
            np.searchsorted(sort_keys, sort_keys + self.reach, "right") - 1, next_idx
        )
        counts = (last_idx - indices) * forks["parts"]
        firsts = np.repeat(indices, counts)
        seconds = ragged.concat_ranges(indices + 1, counts)
        is_bridge = forks["meets"][seconds] & (prev_idx[seconds] <= firsts)
        firsts = firsts[is_bridge]
        seconds = seconds[is_bridge]
        starts = forks["position"][firsts].astype(np.int64)
        spans = sort_keys[seconds] - sort_keys[firsts]
        return Keys(
            ragged.mix64(ragged.mix64(seeds)[firsts] + seeds[seconds]),
            np.searchsorted(firsts, offsets),
            pa.array(starts * (self.reach + 1) + spans).cast(pa.int32()).to_numpy(),
        )

    def _match(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slices(batches, "words")
        )
        blocks = (
            self._match_block(block)
            for _, block in groupby(rows, itemgetter(*_BLOCK_KEYS))
        )
        for matches in batched(chain.from_iterable(blocks), SLICE_ROWS):
            yield list(zip(*matches))

    def _match_block(self, rows: Iterator[dict]) -> Iterator[tuple]:
        """Yield ``_MATCH_SCHEMA`` rows for a block sorted by ``doc_id``.

        Identical excerpts are grouped so that they are compared only once.
        """
        rows_by_excerpt = defaultdict(list)
        for row in rows:
            rows_by_excerpt[row["words"], *row["places"]].append(row)
        for group, source, passage in self._matches(list(rows_by_excerpt.values())):
            offset = source["starts"][0]
            source_span = (
                source["doc_id"],
                offset + passage.source_start,
                offset + passage.source_end,
            )
            for row in group:
                for start in row["starts"] if source["doc_id"] < row["doc_id"] else ():
                    span = start + passage.start, start + passage.end
                    yield row["doc_id"], *span, *source_span, passage.edits

    def _matches(
        self, groups: list[list[dict]]
    ) -> Iterator[tuple[list[dict], dict, Passage]]:
        """Yield the earliest other excerpt that aligns with each group of duplicates, if any."""
        heads = [group[0] for group in groups]
        ids, slice_ids, after, before, seed_positions = (
            np.array([head[name] for head in heads])
            for name in ("doc_id", "slice", "after", "before", "places")
        )
        last_ids = np.array([group[-1]["doc_id"] for group in groups])
        spans = seed_positions[:, 1] - seed_positions[:, 0]
        texts = [_unpack_words(head) for head in heads]
        is_unmatched = np.ones(len(heads), dtype=bool)
        cursor = 0
        segments = None
        while cursor < len(heads) and is_unmatched.any():
            targets = np.flatnonzero(is_unmatched)[:, None]
            sources = np.arange(
                cursor,
                min(cursor + _PAIR_SCREENING_LIMIT // len(targets) + 1, len(heads)),
            )
            cursor += len(sources)
            rows, columns = np.nonzero(
                (ids[sources] < last_ids[targets])
                & (
                    slice_ids[targets] + slice_ids[sources]
                    == heads[0]["low_slice"] + heads[0]["high_slice"]
                )
                & (after[targets] != after[sources])
                & (before[targets] != before[sources])
                & (abs(spans[targets] - spans[sources]) <= self.aligner.max_gap_edits)
            )
            pairs = np.column_stack([targets[rows, 0], sources[columns]])
            if len(pairs) > _SMALL_PAIR_COUNT:
                segments = (
                    self._pieces(texts, seed_positions)
                    if segments is None
                    else segments
                )
                pairs = pairs[self._may_align(segments, spans, *pairs.T)]
            for target, source in pairs.tolist():
                if is_unmatched[target]:
                    seeds = zip(heads[target]["places"], heads[source]["places"])
                    anchors = (Fragment(*pair, self.seed_words) for pair in seeds)
                    words = texts[target].tolist(), texts[source].tolist()
                    if passage := self.aligner.across(*anchors, *words):
                        is_unmatched[target] = False
                        yield groups[target], heads[source], passage

    def _pieces(
        self, texts: list[np.ndarray], seed_positions: np.ndarray
    ) -> np.ndarray:
        """Split each text into the segments before (reversed), across and after its bridge.

        The result is indexed by word, segment and text. Each text is padded with its own index so
        that the padding of different texts never matches.
        """
        length = max(self.aligner.min_words, self.reach)
        segments = np.tile(np.arange(len(texts), dtype=np.uint32), (length, 3, 1))
        for text_idx, (words, (first, second)) in enumerate(
            zip(texts, seed_positions.tolist())
        ):
            text_segments = (
                words[:first][::-1],
                words[first:second],
                words[second + self.seed_words :],
            )
            for segment_idx, segment in enumerate(text_segments):
                segments[: len(segment), segment_idx, text_idx] = segment
        return segments

    def _may_align(
        self,
        segments: np.ndarray,
        spans: np.ndarray,
        targets: np.ndarray,
        sources: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of pairs with a range over the bridge within the length and edit limits."""
        min_words = self.aligner.min_words
        max_edit_pct = 100 - self.aligner.identity
        band = max(self.aligner.max_gap_edits, min_words * max_edit_pct // 100)
        sequences = (
            segments.take(side, axis=2).reshape(len(segments), -1)
            for side in (targets, sources)
        )
        edits = _prefix_edit_distances(*sequences, band).astype(np.int32)
        # No flank or gap may have more than ``band`` edits, however well the other segments score.
        edits[edits > band] = 4 * len(edits)
        lengths = np.arange(len(edits), dtype=np.int32)[:, None]
        pairs = np.arange(len(targets))
        left, gap, right = np.split(max_edit_pct * lengths - 100 * edits, 3, axis=1)
        best_right = np.maximum.accumulate(right[::-1])[::-1]
        min_right_words = np.maximum(
            min_words - self.seed_words - spans[targets] - lengths, 0
        )
        flank_scores = (left + best_right[min_right_words, pairs]).max(axis=0)
        return (
            flank_scores + gap[spans[targets], pairs] + max_edit_pct * self.seed_words
            >= 0
        )


def _with_words(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Join materialized rows to their document's ``words``, without shuffling other texts."""
    doc_ids = joins.broadcast_if_small(materialize(rows.select("doc_id").distinct()))
    words = texts.select("doc_id", "words").join(doc_ids, "doc_id", "left_semi")
    return rows.join(words, "doc_id")


def _word_at(position: str) -> Column:
    word = f"substring(words, ({position}) * {WORD_BYTES} + 1, {WORD_BYTES})"
    return expr(f"bigint(conv(hex({word}), 16, 10))")


def _assign_salted_blocks(excerpts: DataFrame) -> DataFrame:
    """Salt each bridge's excerpts into slices, replicated so every candidate pair shares a block.

    Excerpts with the same ``after`` word never match. When a bridge needs multiple slices, excerpts
    with its most frequent (``usual``) word therefore get dedicated slices, numbered last, which are
    not paired with each other.
    """
    limit = joins.BLOCK_ROWS
    skewed_bridges = (
        excerpts.groupBy("bridge", "after")
        .count()
        .groupBy("bridge")
        .agg(
            F.sum("count").alias("total"), F.max(struct("count", "after")).alias("most")
        )
        .filter(f"total > {limit}")
        .selectExpr(
            "bridge",
            "most.after as usual",
            f"ceil(most.count / {limit}) as usual_slices",
            f"greatest(ceil((total - most.count) / {limit}), 1) as slices",
        )
    )
    salt = "xxhash64(words)"
    slice_id = (
        f"if(after = usual, slices + pmod({salt}, usual_slices), pmod({salt}, slices))"
    )
    paired_slices = "sequence(0L, slices + if(after = usual, 0, usual_slices) - 1)"
    return (
        joins.lookup_join(excerpts, skewed_bridges, "bridge")
        .fillna({"slices": 1, "usual_slices": 0})
        .select(
            *excerpts.columns,
            expr(slice_id).alias("slice"),
            expr(f"explode({paired_slices}) as other"),
        )
        .selectExpr(
            "*", "least(slice, other) low_slice", "greatest(slice, other) high_slice"
        )
        .repartition(get_shuffle_partitions(excerpts.sparkSession), *_BLOCK_KEYS)
        .sortWithinPartitions(*_BLOCK_KEYS, "doc_id", "starts", "places")
    )


def _unpack_words(row: dict) -> np.ndarray:
    return np.frombuffer(row["words"], np.uint32)


def _prefix_edit_distances(
    targets: np.ndarray, sources: np.ndarray, band: int
) -> np.ndarray:
    """Compute, per column, the minimum edit distance from each target prefix to any source prefix.

    Distances greater than ``band`` are capped at ``band + 1``.
    """
    dtype = np.min_scalar_type(len(targets) + 3 * band + 2)
    width = 2 * band + 1
    sources = np.pad(sources, ((band, band), (0, 0)))
    costs = np.repeat(
        abs(np.arange(width) - band).astype(dtype)[:, None], targets.shape[1], axis=1
    )
    edits = np.full((len(targets) + 1, targets.shape[1]), band + 1, dtype)
    edits[0] = 0
    for row, words in enumerate(targets):
        deletion_costs = costs[1:] + 1
        costs += (sources[row : row + width] != words).view(np.uint8)
        np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
        for power in range(band.bit_length()):
            step = 1 << power
            np.minimum(costs[step:], costs[:-step] + step, out=costs[step:])
        if costs.min(axis=0, out=edits[row + 1]).min() > band:
            break
    return np.minimum(edits, band + 1)
