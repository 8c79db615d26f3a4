"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from placemill.llm import ragged
from placemill.llm.batches import map_batches, map_texts, slices
from placemill.llm.tables import plain_text

UNDETERMINED = "und"
# The model stores 4 * 2**FEATURE_BITS bytes per language, so it is at most 128 MB.
FEATURE_BITS = 16
MAX_LANGUAGES = 512
MAX_NGRAM_LENGTH = 3

_NUM_FEATURES = 2**FEATURE_BITS
# Each language's document count is stored in an extra column after its n-gram counts.
_DOC_COUNT_INDEX = _NUM_FEATURES
_SLICE_BYTES = 2**18


class NgramCounts(NamedTuple):
    """A text-by-feature count matrix in compressed sparse row (CSR) format."""

    features: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


def count_ngrams(texts: pa.Array) -> NgramCounts:
    """Count hashed n-grams of 1 to ``MAX_NGRAM_LENGTH`` characters that contain a letter.

    Texts are lowercased. Non-letters and text boundaries are treated as spaces.
    """
    code_points, offsets = ragged.code_points(pc.utf8_lower(texts))
    padding = MAX_NGRAM_LENGTH - 1
    letters = code_points * ragged.classify_code_points(code_points, np.strings.isalpha)
    letters = np.insert(letters, np.repeat(offsets, padding), 0)
    row_bits = (
        ragged.row_indices(offsets + padding * np.arange(len(offsets)), np.uint32)
        << FEATURE_BITS
    )
    hashes = np.ones(len(row_bits), dtype=np.uint32)
    has_letter = np.zeros(len(row_bits), dtype=bool)
    flat_indices = []
    for position in range(MAX_NGRAM_LENGTH):
        next_chars = letters[position : position + len(row_bits)]
        hashes = (hashes ^ (hashes >> 15) ^ next_chars) * 0x9E3779B1
        has_letter |= next_chars > 0
        flat_indices.append((row_bits | hashes >> (32 - FEATURE_BITS))[has_letter])
    flat_indices = np.sort(np.concatenate(flat_indices))
    run_offsets = ragged.run_offsets(flat_indices)
    flat_indices = flat_indices[run_offsets[:-1]]
    row_starts = np.arange(len(offsets), dtype=np.uint32) << FEATURE_BITS
    features = (flat_indices & (_NUM_FEATURES - 1)).astype(np.intp)
    return NgramCounts(
        features, np.diff(run_offsets), np.searchsorted(flat_indices, row_starts)
    )


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model: sorted languages with their log priors and feature log probabilities."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, smoothing: float = 0.1) -> "LanguageModel":
        """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

        Rows are not deduplicated. Counts are pre-aggregated within each task, so only one partial
        matrix per task is shuffled, regardless of language skew.
        """
        labelled = docs.filter(col("lang").isNotNull()).select("lang", plain_text())
        distinct_langs = (
            labelled.select("lang").distinct().orderBy("lang").limit(MAX_LANGUAGES + 1)
        )
        languages = np.array(
            [row.lang for row in distinct_langs.collect()], dtype=object
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"the column lang has more than {MAX_LANGUAGES} different values"
            )
        language_array = pa.array(languages, pa.string())
        schema = "language int, feature int, count long"
        counts = (
            map_batches(
                labelled,
                lambda batches: _count_features_by_language(batches, language_array),
                schema,
            )
            .groupBy("language", "feature")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        totals = np.zeros((len(languages), _NUM_FEATURES + 1))
        totals[counts["language"].to_numpy(), counts["feature"].to_numpy()] = counts[
            "count"
        ]
        has_docs = totals[:, _DOC_COUNT_INDEX] > 0
        doc_counts = totals[has_docs, _DOC_COUNT_INDEX]
        ngram_counts = totals[has_docs, :_NUM_FEATURES] + smoothing
        return cls(
            tuple(languages[has_docs]),
            np.log(doc_counts / doc_counts.sum()),
            np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True)).astype(
                np.float32
            ),
        )

    def predict(
        self, docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Predict each row's language (``lang_pred``) and its posterior probability (``score``).

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        is empty. Texts are never truncated, and ties go to the language that sorts first. Every row
        gets a prediction, including duplicates and rows with a null id. Only ``text`` and
        ``keep_cols`` are read, and no shuffle is needed.
        """
        return map_texts(
            docs,
            self._classify,
            "lang_pred string, score double",
            keep_cols,
            _SLICE_BYTES,
        )

    def _classify(self, texts: pa.Array) -> Sequence:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        features, counts, offsets = count_ngrams(texts)
        counts = counts.astype(np.float32)
        log_joint = self.log_priors + np.column_stack(
            [
                ragged.row_sums(log_probs[features] * counts, offsets, np.float64)
                for log_probs in self.log_probabilities
            ]
        )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = np.diff(offsets) > 0
        predicted_ids = np.where(
            has_letter, log_joint.argmax(axis=1), len(self.languages)
        )
        return (
            pa.array([*self.languages, UNDETERMINED]).take(predicted_ids),
            posterior * has_letter,
        )


def _count_features_by_language(
    batches: Iterator[pa.RecordBatch], languages: pa.Array
) -> Iterator[Sequence]:
    totals = defaultdict(lambda: np.zeros(_NUM_FEATURES + 1, dtype=np.int64))
    for batch in slices(batches, "text", _SLICE_BYTES):
        lang_ids = pc.index_in(batch["lang"], languages).to_numpy()
        for lang_id in np.unique(lang_ids):
            features, counts, offsets = count_ngrams(
                batch["text"].filter(lang_ids == lang_id)
            )
            np.add.at(totals[lang_id], features, counts)
            totals[lang_id][_DOC_COUNT_INDEX] += np.count_nonzero(np.diff(offsets))
    for lang_id, lang_totals in totals.items():
        features = np.flatnonzero(lang_totals)
        yield np.full(len(features), lang_id), features, lang_totals[features]
