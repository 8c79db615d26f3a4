"""Fuzzy matching of possibly misspelt words against a lexicon.

Each word is represented by a bit-parallel Levenshtein automaton (Wu and Manber, 1992). The automata
for all words traverse the lexicon's trie together, pruning a subtree as soon as none of its terms
can be within the allowed edit distance.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np

from placemill.llm import ragged

# One edit is allowed if both term and word have at least five letters, and two from nine letters.
EDIT_LENGTH_THRESHOLDS = (5, 9)
# Ensures that the automaton states of any word that could match a term fit in 64 bits.
MAX_TERM_LENGTH = 60

_MAX_EDITS = len(EDIT_LENGTH_THRESHOLDS)
_TRAVERSAL_BATCH_SIZE = 2**20


def allowed_edits(lengths: np.ndarray | int) -> np.ndarray:
    """Return the maximum edit distance allowed for each word length."""
    return np.searchsorted(EDIT_LENGTH_THRESHOLDS, lengths, "right")


@dataclass(frozen=True)
class Lexicon:
    """A trie of weighted terms, with nodes numbered in breadth-first order from the root at 0.

    ``weight`` and ``tolerance`` hold the weight and maximum edit distance of the term ending at each
    node; ``tolerance`` is -1 for non-terminal nodes. ``reach`` is the maximum tolerance in a node's
    subtree, and ``shortest`` and ``longest`` are the subtree's minimum and maximum term lengths.
    """

    alphabet: np.ndarray
    letter: np.ndarray
    child_bounds: np.ndarray
    weight: np.ndarray
    tolerance: np.ndarray
    reach: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray
    widest_level: int

    @classmethod
    def of(
        cls, weights: Mapping[str, float], allowlist: Iterable[str] = ()
    ) -> "Lexicon":
        """Build a lexicon from weighted lowercase terms.

        ``allowlist`` holds benign words that would otherwise match as misspellings of a term.
        """
        terms = {word: (0.0, 0) for word in allowlist}
        terms |= {
            term: (weight, allowed_edits(len(term))) for term, weight in weights.items()
        }
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(
                f"a term must have between 1 and {MAX_TERM_LENGTH} letters"
            )
        prefixes = {
            term[:length] for term in terms for length in range(1, len(term) + 1)
        }
        nodes = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        node_ids = {prefix: node_id for node_id, prefix in enumerate(nodes)}
        parents = np.array([node_ids[prefix[:-1]] for prefix in nodes])
        depths = np.array([len(prefix) for prefix in nodes])
        weight, tolerance = map(
            np.array, zip(*(terms.get(node, (0.0, -1)) for node in nodes))
        )
        max_tolerance = tolerance.copy()
        max_length = depths.copy()
        min_length = np.where(tolerance >= 0, depths, MAX_TERM_LENGTH)
        for depth in range(depths.max(), 0, -1):
            level = np.flatnonzero(depths == depth)
            np.maximum.at(max_tolerance, parents[level], max_tolerance[level])
            np.maximum.at(max_length, parents[level], max_length[level])
            np.minimum.at(min_length, parents[level], min_length[level])
        last_letters = [ord(prefix[-1:] or "\0") for prefix in nodes]
        alphabet, letter_ids = np.unique(last_letters, return_inverse=True)
        child_offsets = 1 + ragged.lengths_to_offsets(
            np.bincount(parents[1:], minlength=len(nodes))
        )
        max_width = np.bincount(depths).max()
        return cls(
            alphabet,
            letter_ids,
            child_offsets,
            weight,
            tolerance,
            max_tolerance,
            min_length,
            max_length,
            max_width,
        )

    def match(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and edit distance of the closest term for each word.

        Words are given as ragged rows of code points. Ties go to the term with the highest weight.
        Unmatched words get weight 0 and distance -1.
        """
        lengths = np.diff(offsets)
        max_weights = np.full((_MAX_EDITS + 1, len(lengths)), -np.inf)
        word_ids = np.flatnonzero(lengths <= self.longest[0] + _MAX_EDITS)
        batch_size = max(
            _TRAVERSAL_BATCH_SIZE // max(self.widest_level, len(self.alphabet)), 1
        )
        for start in range(0, len(word_ids), batch_size):
            batch = word_ids[start : start + batch_size]
            max_weights[:, batch] = self._walk(
                *ragged.take_rows(code_points, offsets, batch)
            )
        edits = np.isfinite(max_weights).argmax(axis=0)
        weights = max_weights[edits, np.arange(len(lengths))]
        is_matched = np.isfinite(weights)
        return np.where(is_matched, weights, 0.0), np.where(is_matched, edits, -1)

    def _walk(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the maximum term weight within each edit distance, indexed by ``[edits, word]``.

        Bit ``i`` of ``states[e]`` is set if the current trie prefix is within ``e`` edits of the
        word's first ``i`` letters.
        """
        lengths = np.diff(offsets)
        word_budgets = allowed_edits(lengths)
        accept_masks = 1 << lengths
        letter_masks = self._letter_places(code_points, offsets)
        max_weights = np.full((_MAX_EDITS + 1, len(lengths)), -np.inf)
        words, nodes = np.arange(len(lengths)), np.zeros(len(lengths), dtype=np.int64)
        states = [
            np.full(len(words), 2 ** (edits + 1) - 1) for edits in range(_MAX_EDITS + 1)
        ]
        while len(words):
            fanout = self.child_bounds[nodes + 1] - self.child_bounds[nodes]
            parents = np.repeat(np.arange(len(words)), fanout)
            words, nodes = words[parents], ragged.concat_ranges(
                self.child_bounds[nodes], fanout
            )
            budget = np.minimum(word_budgets[words], self.reach[nodes])
            length = lengths[words]
            in_range = np.flatnonzero(
                (length + budget >= self.shortest[nodes])
                & (length - budget <= self.longest[nodes])
            )
            parents, words, nodes, budget = (
                parents[in_range],
                words[in_range],
                nodes[in_range],
                budget[in_range],
            )
            states = _advance_states(
                [state[parents] for state in states],
                letter_masks[words, self.letter[nodes]],
            )
            active = np.flatnonzero(
                np.choose(budget, states) & (2 * (accept_masks[words] - 1) + 1)
            )
            words, nodes, states = (
                words[active],
                nodes[active],
                [state[active] for state in states],
            )
            max_edits = np.minimum(word_budgets[words], self.tolerance[nodes])
            for edits, state in enumerate(states):
                matches = np.flatnonzero(
                    (max_edits >= edits) & (state & accept_masks[words] != 0)
                )
                np.maximum.at(
                    max_weights[edits], words[matches], self.weight[nodes[matches]]
                )
        return max_weights

    def _letter_places(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return bitmasks of each letter's 1-based positions, indexed by ``[word, letter]``."""
        letter_ids = np.full(
            max(code_points.max(initial=0), self.alphabet[-1]) + 1, len(self.alphabet)
        )
        letter_ids[self.alphabet] = np.arange(len(self.alphabet))
        masks = np.zeros((len(offsets) - 1, len(self.alphabet) + 1), dtype=np.int64)
        flat_indices = (
            ragged.row_indices(offsets) * masks.shape[1] + letter_ids[code_points]
        )
        np.add.at(
            masks.ravel(), flat_indices, 1 << ragged.concat_ranges(1, np.diff(offsets))
        )
        return masks


def _advance_states(states: list[np.ndarray], masks: np.ndarray) -> list[np.ndarray]:
    """Advance the automata by one term letter, whose positions in each word are set in ``masks``."""
    next_states = [states[0] << 1 & masks]
    for fewer_edits, same_edits in zip(states, states[1:]):
        matched = same_edits << 1 & masks
        inserted = fewer_edits
        replaced = fewer_edits << 1
        deleted = next_states[-1] << 1
        next_states.append(matched | inserted | replaced | deleted)
    return next_states
