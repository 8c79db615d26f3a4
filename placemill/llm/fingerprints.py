"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer (a substring of ``k`` code points) is an anchor if its first or last s-mer has the minimum
hash among its s-mers. Selection depends only on the k-mer itself, so an edit affects only the
anchors that overlap it. Any ``k - s`` consecutive k-mers contain an anchor, so texts with a common
substring of ``2k - s - 1`` code points share at least one anchor.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from placemill.llm import ragged
from placemill.llm.batches import map_batches, map_texts, slices
from placemill.llm.tables import plain_text

MATCH_FIELDS = (
    "fingerprint string, n_anchors long, likeness double, shift long, in_line double"
)

_SLICE_BYTES = 2**18


class Anchors(NamedTuple):
    """The anchors of one text, in text order. Positions are zero-based code point offsets."""

    hashes: np.ndarray
    positions: np.ndarray

    def digest(self) -> str:
        """Return a 128-bit hex digest of all anchor hashes and positions."""
        return hashlib.sha256(
            self.hashes.tobytes() + self.positions.tobytes()
        ).hexdigest()[:32]

    def distinct(self) -> "Anchors":
        """Deduplicate anchors, keeping the first occurrence of each, and sort them by hash."""
        order = np.argsort(self.hashes)
        first_indices = np.minimum.reduceat(
            order, ragged.run_offsets(self.hashes[order])[:-1]
        )
        return Anchors(self.hashes[first_indices], self.positions[first_indices])


@dataclass(frozen=True)
class Syncmers:
    """Fingerprints full texts, producing one output row per input row without a shuffle.

    Null is treated as an empty text, which has no anchors. A text too short to contain a syncmer is
    hashed as a single anchor. An s-mer that ties for the minimum hash counts as the minimum.
    Duplicate rows and rows with a null id are processed normally, and unlisted columns are ignored.
    """

    k: int = 24
    s: int = 6

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("syncmers need 0 < s < k")

    def fingerprints(
        self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return each text's ``anchors`` (hash and position) and their digest, ``fingerprint``."""
        schema = "fingerprint string, anchors array<struct<hash: long, position: long>>"
        return map_texts(docs, self._listed, schema, keep, _SLICE_BYTES)

    def compare(
        self,
        df: DataFrame,
        other_cols: Sequence[str],
        keep: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Compare each row's ``text`` with the texts in ``other_cols``.

        The result has the text's ``fingerprint`` and ``n_anchors``, plus one ``MATCH_FIELDS``
        struct per compared column. ``likeness`` is the Jaccard similarity of the two anchor sets,
        or 1 if both texts are empty. ``shift`` is the most common offset of shared anchors in code
        points (position in the other text minus position in ``text``), with ties going to the
        lowest value. ``in_line`` is the fraction of shared anchors with that offset. Both are null
        if no anchors are shared.
        """
        match_ddl = ", ".join(f"`{name}` struct<{MATCH_FIELDS}>" for name in other_cols)
        result_schema = StructType.fromDDL(
            f"fingerprint string, n_anchors long, {match_ddl}"
        )
        keep_cols = [
            name for name in keep if name not in (*result_schema.names, "text")
        ]

        def compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            for name in other_cols:
                batches = slices(batches, name, 8 * _SLICE_BYTES)
            for batch in slices(batches, "text", _SLICE_BYTES):
                text_anchors = self.anchors(batch["text"])
                anchor_sets = [anchors.distinct() for anchors in text_anchors]
                yield (
                    *batch.select(keep_cols).columns,
                    [anchors.digest() for anchors in text_anchors],
                    [len(anchors.hashes) for anchors in text_anchors],
                    *(
                        list(map(_match, anchor_sets, self.anchors(batch[name])))
                        for name in other_cols
                    ),
                )

        input_df = df.select(*keep_cols, *map(plain_text, ["text", *other_cols]))
        return map_batches(
            input_df,
            compare_partition,
            StructType([*df.select(keep_cols).schema, *result_schema]),
        )

    def anchors(self, texts: pa.Array) -> list[Anchors]:
        """Compute the anchors of each text in a batch."""
        code_points, offsets = ragged.code_points(texts)
        smer_hashes = self.substring_hashes(code_points)
        min_hashes = ragged.sliding_extreme(
            np.minimum, smer_hashes, self.k - self.s + 1
        )
        first = smer_hashes[: len(min_hashes)]
        last = smer_hashes[self.k - self.s :]
        starts = np.flatnonzero((first == min_hashes) | (last == min_hashes))
        hashes = np.zeros(len(starts), dtype=np.uint64)
        for offset in (*range(0, self.k - self.s, self.s), self.k - self.s):
            hashes = (hashes + smer_hashes[starts + offset]) * 0x9E3779B97F4A7C15
        hashes = ragged.mix64(hashes).view(np.int64)
        lows = np.searchsorted(starts, offsets[:-1]).tolist()
        highs = np.searchsorted(starts, offsets[1:] - self.k, "right").tolist()
        return [
            (
                Anchors(hashes[low:high], starts[low:high] - start)
                if low < high
                else _whole(code_points[start:end])
            )
            for low, high, (start, end) in zip(lows, highs, pairwise(offsets.tolist()))
        ]

    def substring_hashes(self, code_points: np.ndarray) -> np.ndarray:
        """Hash every window of ``s`` code points. These hashes define the s-mer ordering."""
        hashes = np.ones(max(len(code_points) - self.s + 1, 0), dtype=np.uint32)
        for offset in range(self.s):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= 0x9E3779B1
            hashes ^= hashes >> 15
        return hashes

    def _listed(self, texts: pa.Array) -> Sequence:
        text_anchors = self.anchors(texts)
        columns = [np.concatenate(column) for column in zip(*text_anchors)]
        entries = pa.StructArray.from_arrays(columns, ["hash", "position"])
        offsets = ragged.lengths_to_offsets(
            [len(anchors.hashes) for anchors in text_anchors]
        )
        return [anchors.digest() for anchors in text_anchors], ragged.to_lists(
            entries, offsets
        )


def _whole(code_points: np.ndarray) -> Anchors:
    count = min(len(code_points), 1)
    hashes = np.frombuffer(hashlib.sha256(code_points).digest(), np.int64)[:count]
    return Anchors(hashes, np.zeros(count, dtype=np.int64))


def _match(own: Anchors, anchors: Anchors) -> tuple:
    """Compute ``MATCH_FIELDS`` from one text's distinct anchors and all anchors of another."""
    other = anchors.distinct()
    indices = np.searchsorted(other.hashes, own.hashes)
    hits = np.flatnonzero(indices < len(other.hashes))
    hits = hits[other.hashes[indices[hits]] == own.hashes[hits]]
    union_size = len(own.hashes) + len(other.hashes) - len(hits)
    summary = (
        anchors.digest(),
        len(anchors.hashes),
        len(hits) / union_size if union_size else 1.0,
    )
    if not len(hits):
        return *summary, None, None
    shifts = np.sort(other.positions[indices[hits]] - own.positions[hits])
    run_offsets = ragged.run_offsets(shifts)
    counts = run_offsets[1:] - run_offsets[:-1]
    return (
        *summary,
        int(shifts[run_offsets[counts.argmax()]]),
        int(counts.max()) / len(hits),
    )
