"""Collinear chaining of exact matches between two documents, and alignment into passages.

Positions are word offsets, and ranges are half-open.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise, product
from typing import NamedTuple

# (target, source) word skips to try when resynchronizing after a mismatch.
_SKIP_OFFSETS = ((1, 1), (1, 0), (0, 1), (2, 2), (2, 1), (1, 2), (2, 0), (0, 2))


class Fragment(NamedTuple):
    """An exact match of ``length`` words, starting at offsets ``target`` and ``source``."""

    target: int
    source: int
    length: int


class Passage(NamedTuple):
    """A target range aligned to a source range with ``edits`` word-level edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over (value, label) pairs."""

    def __init__(self, size: int):
        self._nodes = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        index += 1
        while index < len(self._nodes):
            self._nodes[index] = max(self._nodes[index], entry)
            index += index & -index

    def best(self, end: int) -> tuple[float, int]:
        entry = self._nodes[0]
        while end:
            entry = max(entry, self._nodes[end])
            end &= end - 1
        return entry


def find_collinear_chains(
    fragments: Sequence[Fragment], gap_cost: float, overlap: int = 0
) -> list[list[Fragment]]:
    """Partition fragments into collinear chains, highest score first, in O(n log n).

    A chain's score is its total fragment length minus ``gap_cost`` per gap word in either text.
    Adjacent fragments may share ``overlap`` words, which must be less than the shortest fragment.
    A linear gap cost separates into one term per side of the gap, so the best predecessor is a
    prefix maximum over source end positions, among the fragments that have already ended in the
    target (Abouelhoda and Ohlebusch, 2005).
    """
    if len(fragments) == 1:
        return [list(fragments)]
    fragments = sorted(fragments)
    ends = sorted(
        (frag.target + frag.length - overlap, i) for i, frag in enumerate(fragments)
    )
    source_ends = sorted(frag.source + frag.length - overlap for frag in fragments)
    tree = _MaxFenwickTree(len(fragments))
    n_inserted = 0
    scores, predecessors = [], []
    for target, source, length in fragments:
        while ends[n_inserted][0] <= target:
            index = ends[n_inserted][1]
            candidate = fragments[index]
            end_sum = candidate.target + candidate.source + 2 * candidate.length
            rank = bisect_left(
                source_ends, candidate.source + candidate.length - overlap
            )
            tree.offer(rank, (scores[index] + gap_cost * end_sum, index))
            n_inserted += 1
        value, index = tree.best(bisect_left(source_ends, source + 1))
        gain = value - gap_cost * (target + source)
        scores.append(length + max(gain, 0))
        predecessors.append(index if gain > 0 else None)
    chains, visited = [], {None}
    for index in sorted(range(len(fragments)), key=lambda i: -scores[i]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(fragments[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


@dataclass(frozen=True)
class Aligner:
    """Aligns chains into passages of at least ``min_words`` words and ``identity``% identity."""

    min_words: int
    identity: int
    max_gap_edits: int

    def shared_grams(self, n: int) -> int:
        """Return the minimum number of shared n-grams in a passage. An edit breaks up to ``n``."""
        return (
            self.min_words - n + 1 - n * self.min_words * (100 - self.identity) // 100
        )

    def passages(
        self, chain: Sequence[Fragment], target: list, source: list
    ) -> Iterator[Passage]:
        """Yield passages by aligning the gaps between fragments and extending both ends.

        A segment that yields no passage is split at the gaps with the most edits and retried.
        """
        gaps = [self._gap_edits(*pair, target, source) for pair in pairwise(chain)]
        segments, covered = [(0, len(gaps))], range(0)
        while segments:
            first, last = segments.pop()
            head, tail = chain[first], chain[last]
            is_covered = (
                head.target in covered and tail.target + tail.length - 1 in covered
            )
            if is_covered or not self._may_agree(head, tail, target, source):
                continue
            max_gap = max(gaps[first:last], default=0)
            if max_gap <= self.max_gap_edits:
                if passage := self._extended(
                    head, tail, sum(gaps[first:last]), target, source
                ):
                    covered = range(passage.start, passage.end)
                    yield passage
                    continue
            if max_gap:
                splits = [
                    first - 1,
                    *(i for i in range(first, last) if gaps[i] == max_gap),
                    last,
                ]
                segments.extend((left + 1, right) for left, right in pairwise(splits))

    def across(
        self, first: Fragment, last: Fragment, target: list, source: list
    ) -> Passage | None:
        """Return the passage spanning two fragments and the gap between them, or None."""
        if not self._may_agree(first, last, target, source):
            return None
        edits = self._gap_edits(first, last, target, source)
        if edits > self.max_gap_edits:
            return None
        return self._extended(first, last, edits, target, source)

    def _gap_edits(
        self, before: Fragment, after: Fragment, target: list, source: list
    ) -> int:
        matched = min(
            before.length, after.target - before.target, after.source - before.source
        )
        return edit_distance(
            target[before.target + matched : after.target],
            source[before.source + matched : after.source],
            self.max_gap_edits,
        )

    def _may_agree(
        self, first: Fragment, last: Fragment, target: list, source: list
    ) -> bool:
        """Check whether the texts share enough bigrams around the fragments to form a passage."""
        margin = self.min_words
        min_bigrams = self.shared_grams(2)
        if max(first.length, last.length) > min_bigrams:
            return True
        target_span = target[
            max(first.target - margin, 0) : last.target + last.length + margin
        ]
        source_span = source[
            max(first.source - margin, 0) : last.source + last.length + margin
        ]
        return (
            sum(map(set(pairwise(source_span)).__contains__, pairwise(target_span)))
            >= min_bigrams
        )

    def _extended(
        self, first: Fragment, last: Fragment, edits: int, target: list, source: list
    ) -> Passage | None:
        """Extend the span from ``first`` to ``last``, which has ``edits`` edits, into a passage.

        Try a strict extension that maintains the identity threshold first, and allow a higher edit
        density at the ends only if that yields no passage.
        """
        min_len = self.min_words
        end = last.target + last.length
        source_end = last.source + last.length
        before = (
            target[max(first.target - min_len, 0) : first.target][::-1],
            source[max(first.source - min_len, 0) : first.source][::-1],
        )
        after = target[end : end + min_len], source[source_end : source_end + min_len]

        def build_passage(left: tuple, right: tuple) -> Passage | None:
            start = first.target - left[0]
            stop = end + right[0]
            total = edits + left[2] + right[2]
            if stop - start < min_len or 100 * total > (100 - self.identity) * (
                stop - start
            ):
                return None
            return Passage(
                start, stop, first.source - left[1], source_end + right[1], total
            )

        if passage := build_passage(self._agreement(*before), self._agreement(*after)):
            return passage
        max_left = self._loose_reach(*before)
        max_right = self._loose_reach(*after)
        if max_left + end - first.target + max_right < self.min_words:
            return None
        ends = product(
            self._loose_ends(*before, max_left), self._loose_ends(*after, max_right)
        )
        candidates = filter(None, (build_passage(*pair) for pair in ends))
        return max(
            candidates, key=lambda p: p.end - p.start - 2 * p.edits, default=None
        )

    def _loose_reach(self, a: list, b: list) -> int:
        """Return an upper bound on the extension length of ``_loose_ends``.

        Each word of ``a`` that does not occur in ``b`` within the band counts as an edit.
        """
        band, edits, max_len = self.max_gap_edits, 0, 0
        for i, word in enumerate(a):
            if word not in b[max(i - band, 0) : i + band + 1]:
                edits += 1
                if edits > band:
                    break
            elif i + 1 >= 2 * edits:
                max_len = i + 1
        return max_len

    def _loose_ends(self, a: list, b: list, max_len: int) -> list[tuple[int, int, int]]:
        """Return the longest extension per edit count, as (length in a, length in b, edits).

        An extension must end on a matching word and have an edit rate of at most 50%.
        """
        ends = [(0, 0, 0)]
        max_edits = min(self.max_gap_edits, max_len // 2)
        for edits, wavefront in enumerate(
            islice(_iter_wavefronts(a, b), max_edits + 1)
        ):
            candidates = [
                (row, row + diagonal, edits)
                for diagonal, row in wavefront.items()
                if row > ends[-1][0]
                and row >= 2 * edits
                and a[row - 1] == b[row + diagonal - 1]
            ]
            if candidates:
                ends.append(max(candidates))
        return ends

    def _agreement(self, a: list, b: list) -> tuple[int, int, int]:
        """Greedily align the list prefixes and return (length in a, length in b, edits).

        An edit is accepted only if enough matching words follow to meet the identity threshold.
        """
        i = j = _common_prefix_length(a, b, 0, 0)
        edits = 0
        while True:
            for skip_a, skip_b in _SKIP_OFFSETS:
                cost = max(skip_a, skip_b)
                matched = _common_prefix_length(a, b, i + skip_a, j + skip_b)
                if 100 * cost <= (100 - self.identity) * (skip_a + matched):
                    i, j = i + skip_a + matched, j + skip_b + matched
                    edits += cost
                    break
            else:
                return i, j, edits


def edit_distance(a: list, b: list, limit: int) -> int:
    """Return the Levenshtein distance, capped at ``limit + 1``, via furthest-reaching diagonals."""
    final_diagonal = len(b) - len(a)
    if abs(final_diagonal) <= limit:
        for edits, wavefront in enumerate(islice(_iter_wavefronts(a, b), limit + 1)):
            if wavefront.get(final_diagonal) == len(a):
                return edits
    return limit + 1


def _iter_wavefronts(a: list, b: list) -> Iterator[dict[int, int]]:
    """Yield the furthest offset into ``a`` on each diagonal, for 0 edits, 1 edit and so on."""
    wavefront, len_a, len_b = {0: -1}, len(a), len(b)
    for edits in range(max(len_a, len_b) + 1):
        prev_row, wavefront = wavefront.get, {}
        for diagonal in range(max(-edits, -len_a), min(edits, len_b) + 1):
            row = max(
                prev_row(diagonal, -2) + 1,
                prev_row(diagonal + 1, -2) + 1,
                prev_row(diagonal - 1, -2),
            )
            max_row = min(len_a, len_b - diagonal)
            while row < max_row and a[row] == b[row + diagonal]:
                row += 1
            wavefront[diagonal] = row if row < max_row else max_row
        yield wavefront


def _common_prefix_length(a: list, b: list, start_a: int, start_b: int) -> int:
    count = 0
    max_len = min(len(a) - start_a, len(b) - start_b)
    while count < max_len and a[start_a + count] == b[start_b + count]:
        count += 1
    return count
