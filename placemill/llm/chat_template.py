r"""Chat template that formats each turn as ``<turn>role<text>text</turn>``.

Roles and texts are escaped by doubling backslashes and inserting a backslash after the ``<`` of
any marker, so ``</turn>`` becomes ``<\/turn>``. A formatted conversation therefore contains only
the template's own markers. Each marker is a special token whose id follows the vocabulary's ids.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placemill.llm import ragged
from placemill.llm.pieces import Vocabulary
from placemill.llm.unigram import detokenize, tokenize

MARKERS = ("<turn>", "<text>", "</turn>")

_TURN_PATTERN = re.compile("(?s){}(.*?){}(.*?){}".format(*MARKERS))
_ESCAPE_PATTERN = re.compile(r"(?s)\\(.)")


def escape(texts: pa.Array) -> pa.Array:
    """Escape backslashes and template markers in each text."""
    texts = pc.replace_substring(texts, "\\", "\\\\")
    for marker in MARKERS:
        texts = pc.replace_substring(texts, marker, f"<\\{marker[1:]}")
    return texts


def unescape(text: str) -> str:
    """Reverse ``escape`` for a single string."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one (role, text) pair per turn."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


@dataclass(frozen=True)
class ChatTemplate:
    """Encodes and decodes turns. The loss mask covers only the text of ``learned_role`` turns."""

    vocabulary: Vocabulary
    learned_role: str = "assistant"

    def encode(
        self, roles: pa.Array, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize turns and return the flat token ids, the loss mask and the turn offsets."""
        role_ids, role_offsets = tokenize(self.vocabulary, escape(roles))
        text_ids, text_offsets = tokenize(self.vocabulary, escape(texts))
        role_lengths = np.diff(role_offsets)
        text_lengths = np.diff(text_offsets)
        offsets = ragged.lengths_to_offsets(role_lengths + text_lengths + len(MARKERS))
        open_pos = offsets[:-1]
        sep_pos = offsets[:-1] + 1 + role_lengths
        close_pos = offsets[1:] - 1
        ids = np.empty(offsets[-1], dtype=np.int32)
        loss_mask = np.zeros(offsets[-1], dtype=bool)
        for marker_index, positions in enumerate((open_pos, sep_pos, close_pos)):
            ids[positions] = len(self.vocabulary) + marker_index
        ids[ragged.concat_ranges(open_pos + 1, role_lengths)] = role_ids
        text_positions = ragged.concat_ranges(sep_pos + 1, text_lengths)
        ids[text_positions] = text_ids
        is_learned_role = pc.equal(roles, self.learned_role).to_numpy(
            zero_copy_only=False
        )
        loss_mask[text_positions] = np.repeat(is_learned_role, text_lengths)
        return ids, loss_mask, offsets

    def render(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each row into formatted text. Rows must consist of complete turns."""
        is_marker = ids >= len(self.vocabulary)
        marker_pos = np.flatnonzero(is_marker)
        text_offsets = ragged.lengths_to_offsets(
            np.diff(marker_pos, append=len(ids)) - 1
        )
        markers = pa.array(MARKERS).take(ids[marker_pos] - len(self.vocabulary))
        parts = pc.binary_join_element_wise(
            markers, self._texts(ids[~is_marker], text_offsets), ""
        )
        return _concat_rows(parts, np.searchsorted(marker_pos, offsets))

    def masked_text(
        self, ids: np.ndarray, mask: np.ndarray, offsets: np.ndarray
    ) -> list[str]:
        """Return each row's unescaped text where ``mask`` is true, joined without a separator."""
        starts, ends = ragged.find_true_runs(mask, offsets)
        parts = self._texts(ids[mask], ragged.lengths_to_offsets(ends - starts))
        return [
            unescape(text)
            for text in _concat_rows(parts, np.searchsorted(starts, offsets))
        ]

    def _texts(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return detokenize(self.vocabulary, ids, offsets).cast(pa.string())


def _concat_rows(parts: pa.Array, offsets: np.ndarray) -> list[str]:
    return pc.binary_join(ragged.to_lists(parts, offsets), "").to_pylist()
