"""A SentencePiece vocabulary backed by a double-array trie (Aoe, 1989)."""

import os
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from sentencepiece import SentencePieceProcessor

from placemill.llm.ragged import lengths_to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

# Scores are fixed-point integers in this unit (in nats), so that sums and ties are exact.
_SCORE_UNIT = 2.0**-12
# Byte-fallback pieces score this many nats below the lowest-scoring text piece.
_FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A byte-keyed trie stored as ``base`` and ``check`` arrays.

    The transition from ``state`` to ``base[state] + byte`` is valid if ``check`` at that index
    equals ``state``. The root is state 0. ``value`` holds the value of the key ending at each
    state, or -1 for non-terminal states.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, values: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build the trie breadth-first, using first-fit slot allocation for each node's children."""
        capacity = 256 * (sum(map(len, values)) + 2)
        occupied = bytearray(b"\1" * 256 + bytes(capacity))
        base, check, value = {}, {}, {}
        first_free = search_start = 256
        queue = deque([(0, 0, sorted(values))])
        while queue:
            state, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[state] = values[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            first_free = occupied.index(0, first_free)
            min_byte = min(children)
            # Single-child nodes fill the gaps, so nodes with more children need not rescan them.
            slot = first_free if len(children) == 1 else occupied.index(0, search_start)
            while any(occupied[slot - min_byte + byte] for byte in children):
                search_start = slot = occupied.index(0, slot + 1)
            base[state] = slot - min_byte
            for byte, group in children.items():
                child = base[state] + byte
                occupied[child], check[child] = 1, state
                queue.append((child, depth + 1, group))
        n_slots = max(base.values(), default=0) + 256
        return cls(
            _to_dense_array(base, n_slots, 0),
            _to_dense_array(check, n_slots, -1),
            _to_dense_array(value, n_slots, -1),
        )

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one byte; return the valid transitions' indices and next states."""
        next_states = self.base[states] + labels
        valid_indices = np.flatnonzero(self.check[next_states] == states)
        return valid_indices, next_states[valid_indices]


def _to_dense_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default)
    array[list(entries)] = list(entries.values())
    return array


@dataclass(frozen=True)
class Vocabulary:
    """The log ``scores`` and ``surface`` bytes of each piece, indexed by piece id.

    The whitespace marker represents a space. A literal U+2581 in the input therefore matches no
    piece and uses byte fallback, which keeps it distinct from a space. ``adjacent[a, b]`` is true
    if byte ``b`` directly follows byte ``a`` in any piece.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    surface: np.ndarray
    surface_bounds: np.ndarray
    adjacent: np.ndarray

    def __len__(self) -> int:
        return len(self.scores)

    @classmethod
    def of(
        cls, pieces: Sequence[str | int | None], log_scores: Sequence[float]
    ) -> "Vocabulary":
        """Build a vocabulary from pieces and log scores, both indexed by piece id.

        Each piece is its text, an integer byte value for byte fallback, or None for a control token.
        """
        text_pieces = {
            piece_id: piece.replace(SPACE_MARKER, " ").encode()
            for piece_id, piece in enumerate(pieces)
            if isinstance(piece, str)
        }
        byte_pieces = {
            piece_id: bytes([piece])
            for piece_id, piece in enumerate(pieces)
            if isinstance(piece, int)
        }
        if len(set(byte_pieces.values())) < 256:
            raise ValueError(
                "the vocabulary needs a fallback piece for each of the 256 bytes"
            )
        scores = np.array(log_scores, dtype=float)
        scores[list(byte_pieces)] = (
            scores[list(text_pieces)].min(initial=0) - _FALLBACK_PENALTY
        )
        surface_by_id = byte_pieces | text_pieces
        surfaces = [surface_by_id.get(piece_id, b"") for piece_id in range(len(pieces))]
        adjacent = np.zeros((256, 256), dtype=bool)
        for first, second in {
            pair for surface in surfaces for pair in zip(surface, surface[1:])
        }:
            adjacent[first, second] = True
        return cls(
            DoubleArrayTrie.of(
                {surface: piece_id for piece_id, surface in surface_by_id.items()}
            ),
            np.rint(scores / _SCORE_UNIT).astype(np.int64),
            np.frombuffer(b"".join(surfaces), np.uint8),
            lengths_to_offsets(np.array([len(surface) for surface in surfaces])),
            adjacent,
        )

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

        The file only needs to exist on the driver.
        """
        return cls.of(*read_pieces(path))


def read_pieces(path: str | None = None) -> tuple[list[str | int | None], np.ndarray]:
    """Read pieces and log scores from a SentencePiece model file, for use with ``Vocabulary.of``.

    Unigram models store log probabilities. BPE models store integer merge ranks, which are
    converted to log probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )

    def parse_piece(piece_id: int) -> str | int | None:
        if model.is_byte(piece_id):
            return int(model.id_to_piece(piece_id).strip("<>"), 16)
        is_special = (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        )
        return None if is_special else model.id_to_piece(piece_id)

    pieces = [parse_piece(piece_id) for piece_id in range(len(model))]
    scores = np.array(model.get_score(list(range(len(model)))))
    text_piece_ids = np.flatnonzero([isinstance(piece, str) for piece in pieces])
    if (scores[text_piece_ids] % 1 == 0).all():
        zipf_weights = 1 / np.arange(1, len(text_piece_ids) + 1)
        ranked_ids = text_piece_ids[np.argsort(-scores[text_piece_ids], kind="stable")]
        scores[ranked_ids] = np.log(zipf_weights / zipf_weights.sum())
    return pieces, scores
