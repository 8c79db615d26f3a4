"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

The lexicon is either supplied or learned from labelled documents. A text's evidence is the sum of
its matched term weights. A weight is reduced for each edit, reduced if the term is quoted or
reported, and increased if it addresses the reader. Logistic regression maps the evidence to a
probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    explode,
    greatest,
    left,
    lit,
    log,
    try_divide,
    xxhash64,
)

from placemill.llm import ragged
from placemill.llm.batches import map_batches, map_texts, slices
from placemill.llm.lexicon import MAX_TERM_LENGTH, Lexicon
from placemill.llm.tables import deduplicate_by_id, plain_text
from placemill.llm.words import shingle_sets
from placemill.operators.joins import lookup_join
from placemill.sources.scratch import materialize, scratch_scope

# Documents scoring at or above this threshold are classified as toxic.
THRESHOLD = 0.3
# The lexicon is broadcast. Above this size, training fails rather than truncating it.
MAX_LEXICON_WORDS = 500_000

# Context cues: double quotation marks, and common English, German, French and Spanish words that
# indicate reported speech, mention a term, or address the reader.
QUOTATION_MARKS = '"“”„«»「」'
REPORTING_WORDS = (
    *("said", "says", "wrote", "called", "quoted", "word", "term", "slur", "insult"),
    *("sagte", "schrieb", "nannte", "wort", "begriff"),
    *("déclaré", "écrit", "traité", "mot", "terme"),
    *("dijo", "escribió", "llamó", "palabra", "término"),
)
ADDRESSING_WORDS = (
    *("you", "your", "yourself"),
    *("bist", "dich", "dein", "euch"),
    *("tu", "toi", "vous"),
    *("tú", "eres", "usted"),
)

# Symbols substituted for letters to evade filters, as in "tr@sh".
_MASKING_CHARS = "@$*"
_SHINGLE_WORDS = 5
_SKETCH_SHINGLES = 16
_STEM_LENGTHS = (4, 5)
_SAFETY_MARGIN_NATS = 1.0


class _Tokens(NamedTuple):
    """Dictionary-encoded lowercase tokens: ``numbers`` indexes the distinct ``spellings``."""

    spellings: np.ndarray
    spelling_bounds: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray
    # The number of tokens in the batch before each quotation mark, and the marks' per-text offsets.
    quotes: np.ndarray
    quote_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        points, offsets = ragged.code_points(pc.utf8_lower(texts))
        is_word_char = ragged.classify_code_points(points, np.strings.isalnum)
        symbol_idx = _find_char_positions(points[1:-1], _MASKING_CHARS)
        is_word_char[
            symbol_idx[is_word_char[symbol_idx] & is_word_char[symbol_idx + 2]] + 1
        ] = True
        starts, ends = ragged.find_true_runs(is_word_char, offsets)
        quote_idx = _find_char_positions(points, QUOTATION_MARKS)
        return cls(
            *ragged.distinct_rows(
                points[is_word_char], ragged.lengths_to_offsets(ends - starts)
            ),
            np.searchsorted(starts, offsets),
            np.searchsorted(starts, quote_idx),
            np.searchsorted(quote_idx, offsets),
        )

    def any_between(
        self, words: Sequence[str], starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return whether any of ``words`` occurs in each range of token positions."""
        value_set = pa.array(
            [word.encode("utf-32-le") for word in words], pa.large_binary()
        )
        is_match = pc.is_in(
            ragged.to_binaries(self.spellings, self.spelling_bounds), value_set
        )
        positions = np.flatnonzero(
            is_match.to_numpy(zero_copy_only=False)[self.numbers]
        )
        return np.searchsorted(positions, ends) > np.searchsorted(positions, starts)


def _find_char_positions(points: np.ndarray, characters: str) -> np.ndarray:
    return np.flatnonzero(
        np.logical_or.reduce([points == ord(char) for char in characters])
    )


@dataclass(frozen=True)
class ContextWeights:
    """Multipliers for a hit's weight, based on the context within ``window`` words of it.

    ``quoted`` applies inside a pair of quotation marks that both lie in the window, ``reported``
    near a reporting word, and ``addressed`` near a second-person word unless the hit is quoted.
    """

    window: int = 6
    quoted: float = 0.2
    reported: float = 0.5
    addressed: float = 2.0

    def factors(
        self, tokens: _Tokens, hits: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        """Return the multiplier for each token position in ``hits``; ``row_idx`` gives its text."""
        starts = np.maximum(hits - self.window, tokens.bounds[row_idx])
        ends = np.minimum(hits + self.window + 1, tokens.bounds[row_idx + 1])
        next_quote = np.searchsorted(tokens.quotes, hits, "right")
        quote_positions = np.append(tokens.quotes, 0)
        is_quoted = (
            ((next_quote - tokens.quote_bounds[row_idx]) % 2 == 1)
            & (next_quote < tokens.quote_bounds[row_idx + 1])
            & (quote_positions[next_quote - 1] >= starts)
            & (quote_positions[next_quote] <= ends)
        )
        addressed_factor = np.where(
            tokens.any_between(ADDRESSING_WORDS, starts, ends), self.addressed, 1.0
        )
        reported_factor = np.where(
            tokens.any_between(REPORTING_WORDS, starts, ends), self.reported, 1.0
        )
        return np.where(is_quoted, self.quoted, addressed_factor) * reported_factor


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with logistic ``coefficients`` for the intercept, evidence and evidence density."""

    lexicon: Lexicon
    coefficients: tuple[float, float, float] = (-4.0, 3.0, 3.0)
    context: ContextWeights = ContextWeights()
    edit_factor: float = 0.5

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 40_000,
        context: ContextWeights = ContextWeights(),
    ) -> "ToxicityModel":
        """Learn the lexicon and the coefficients from ``labels`` (``doc_id``, ``toxic``).

        At most ``max_examples`` labelled documents are sampled by id hash, and every word
        associated with the toxic class is added to the lexicon. Labels containing a null are
        ignored, and a document with multiple labels is toxic if any of them is. Unless both classes
        are present, no terms are learned and every text gets the same score.
        """
        sampled_labels = (
            labels.filter("doc_id is not null and toxic is not null")
            .groupBy("doc_id")
            .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_examples)
        )
        with scratch_scope(docs.sparkSession):
            labelled = docs.select("doc_id", plain_text()).join(
                broadcast(sampled_labels), "doc_id"
            )
            examples = _deduplicate_examples(deduplicate_by_id(materialize(labelled)))
            model = cls(_learn_lexicon(examples), context=context)
            schema = "amount double, density double"
            table = map_texts(examples, model._features, schema, ["toxic"]).toArrow()
        toxic, *features = (column.to_numpy() for column in table.columns)
        return replace(
            model,
            coefficients=_fit_logistic_regression(features, toxic, model.coefficients),
        )

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return each row's ``score`` (0 to 1), ``n_hits``, ``n_misspelt`` and ``n_excused``.

        ``n_excused`` counts hits that are down-weighted by their context. Texts are not truncated,
        and null or empty texts score the same as any text without hits. Every row gets a result,
        including duplicates and rows with a null id. Only ``text`` and the ``keep`` columns are
        read, and no shuffle is needed.
        """
        schema = "score double, n_hits long, n_misspelt long, n_excused long"
        return map_texts(docs, self._scores, schema, keep)

    def _scores(self, texts: pa.Array) -> Sequence:
        amount, density, *counts = self._evidence(texts)
        intercept, amount_coef, density_coef = self.coefficients
        return (
            _sigmoid(intercept + amount_coef * amount + density_coef * density),
            *counts,
        )

    def _features(self, texts: pa.Array) -> Sequence:
        return self._evidence(texts)[:2]

    def _evidence(self, texts: pa.Array) -> Sequence:
        """Return each text's log-scaled evidence amount and density, and its three hit counts."""
        tokens = _Tokens.of(texts)
        weights, edits = self.lexicon.match(tokens.spellings, tokens.spelling_bounds)
        hits = np.flatnonzero((weights > 0)[tokens.numbers])
        row_idx = np.searchsorted(tokens.bounds, hits, "right") - 1
        word_ids = tokens.numbers[hits]
        factors = self.context.factors(tokens, hits, row_idx)
        is_misspelt = edits[word_ids] > 0
        # A fuzzy match may be a harmless name that is repeated, so count it only once per text.
        _, inverse, occurrences = np.unique(
            row_idx * len(weights) + word_ids, return_inverse=True, return_counts=True
        )
        discounts = np.where(
            is_misspelt, self.edit_factor ** edits[word_ids] / occurrences[inverse], 1.0
        )
        evidence = np.bincount(
            row_idx, weights[word_ids] * discounts * factors, len(texts)
        )
        per_hundred_words = 100 * evidence / (np.diff(tokens.bounds) + 100)
        rows_by_hit_type = row_idx, row_idx[is_misspelt], row_idx[factors < 1]
        counts = (
            np.bincount(hit_rows, minlength=len(texts)) for hit_rows in rows_by_hit_type
        )
        return np.log1p(evidence), np.log1p(per_hundred_words), *counts


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates, which would make every word of a widely copied text look toxic.

    An example is kept if, for most shingles in its bottom-k sketch, it has the lowest ``doc_id``
    among the examples with that shingle and the same label.
    """

    def compute_sketches(texts: pa.Array) -> Sequence:
        shingles, offsets = shingle_sets(texts, _SHINGLE_WORDS)
        counts = np.minimum(np.diff(offsets), _SKETCH_SHINGLES)
        sketches = shingles[ragged.concat_ranges(offsets[:-1], counts)].view(np.int64)
        return [ragged.to_lists(sketches, ragged.lengths_to_offsets(counts))]

    canonical_ids = (
        map_texts(examples, compute_sketches, "sketch array<long>", ["doc_id", "toxic"])
        .selectExpr(
            "toxic",
            "explode(sketch) as shingle",
            "(doc_id, size(sketch) as size) holder",
        )
        .groupBy("toxic", "shingle")
        .agg(F.min("holder").alias("first"))
        .groupBy("first.doc_id", "first.size")
        .count()
        .filter("2 * count > size")
    )
    return examples.join(broadcast(materialize(canonical_ids)), "doc_id", "left_semi")


def _learn_lexicon(examples: DataFrame) -> Lexicon:
    """Build a lexicon of toxic terms, with benign words that fuzzy-match them as exceptions."""
    word_counts = materialize(
        map_batches(
            examples, _count_word_usage, "text string, examples long, toxic long"
        )
        .groupBy("text")
        .agg(F.sum("examples").alias("examples"), F.sum("toxic").alias("toxic"))
    )
    base_rate = word_counts.agg(try_divide(F.sum("toxic"), F.sum("examples"))).first()[
        0
    ]
    if base_rate in (None, 0, 1):
        return Lexicon.of({})
    weights = dict(_collect_words(_select_toxic_words(word_counts, base_rate)))
    benign_words = word_counts.filter("examples > 1 and examples > 2 * toxic")
    weighted = map_texts(
        benign_words,
        partial(_lookup_weights, Lexicon.of(weights)),
        "weight double",
        ["text"],
    )
    return Lexicon.of(
        weights, [row.text for row in _collect_words(weighted.filter("weight > 0"))]
    )


def _collect_words(words: DataFrame) -> list[Row]:
    """Collect ``words`` to the driver in sorted order; raise if there are too many to broadcast."""
    rows = words.orderBy("text").limit(MAX_LEXICON_WORDS + 1).collect()
    if len(rows) > MAX_LEXICON_WORDS:
        raise ValueError(
            f"the lexicon has more than {MAX_LEXICON_WORDS} words: use fewer examples"
        )
    return rows


def _select_toxic_words(word_counts: DataFrame, base_rate: float) -> DataFrame:
    """Return the words significantly overrepresented in toxic examples, with their weights.

    Each word is tested alone and pooled with words that share its prefix, so a rare inflection
    benefits from the evidence for its stem. ``significance`` is the negative log of the Chernoff
    bound on the p-value. To correct for multiple testing, it must exceed the log of the number of
    candidates with the same frequency; otherwise some of them would pass by chance.
    """
    stems = (concat(left("text", lit(length)), lit("-")) for length in _STEM_LENGTHS)
    word_units = word_counts.withColumn("unit", explode(array("text", *stems)))
    unit_counts = materialize(
        word_units.groupBy("unit")
        .agg(F.sum("examples").alias("examples"), F.sum("toxic").alias("toxic"))
        .filter("examples > 2")
    )
    n_toxic = col("toxic")
    n_examples = col("examples")
    toxic_rate = n_toxic / n_examples
    clean_rate = greatest(1 - toxic_rate, lit(1e-12))
    significance = n_examples * (
        toxic_rate * log(toxic_rate / base_rate)
        + clean_rate * log(clean_rate / (1 - base_rate))
    )
    weight = ((n_toxic + base_rate) / (n_examples + 1) - base_rate) / (1 - base_rate)
    is_mostly_toxic = toxic_rate >= (1 + base_rate) / 2
    significant_units = (
        lookup_join(
            unit_counts.filter(is_mostly_toxic),
            unit_counts.groupBy("examples").count(),
            "examples",
        )
        .filter(significance >= log("count") + _SAFETY_MARGIN_NATS)
        .select("unit", weight.alias("weight"))
    )
    return (
        lookup_join(
            word_units.filter(is_mostly_toxic), significant_units, "unit", "inner"
        )
        .groupBy("text")
        .agg(F.max("weight").alias("weight"))
    )


def _lookup_weights(lexicon: Lexicon, words: pa.Array) -> Sequence:
    return lexicon.match(*ragged.code_points(words))[:1]


def _count_word_usage(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Yield each batch slice's distinct words with their total and toxic document frequencies."""
    for batch in slices(batches, "text"):
        tokens = _Tokens.of(batch["text"])
        lengths = np.diff(tokens.spelling_bounds)
        pairs = np.sort(
            tokens.numbers * np.int64(len(batch)) + ragged.row_indices(tokens.bounds)
        )
        word_ids, row_idx = np.divmod(pairs[ragged.run_offsets(pairs)[:-1]], len(batch))
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row_idx]
        chars = str(tokens.spellings, "utf-32-le")
        valid_ids = np.flatnonzero(lengths <= MAX_TERM_LENGTH)
        spans = zip(
            tokens.spelling_bounds[valid_ids].tolist(),
            tokens.spelling_bounds[valid_ids + 1].tolist(),
        )
        yield (
            [chars[start:end] for start, end in spans],
            np.bincount(word_ids, minlength=len(lengths))[valid_ids],
            np.bincount(word_ids[is_toxic], minlength=len(lengths))[valid_ids],
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_logistic_regression(
    features: Sequence[np.ndarray], labels: np.ndarray, prior_mean: Sequence[float]
) -> tuple[float, ...]:
    """Fit logistic regression with a unit-variance Gaussian prior, using damped Newton steps."""
    design_matrix = np.column_stack([np.ones(len(labels)), *features])
    coefs = np.array(prior_mean)
    for _ in range(200):
        probs = _sigmoid(design_matrix @ coefs)
        gradient = design_matrix.T @ (probs - labels) + coefs - prior_mean
        hessian = design_matrix.T * (probs * (1 - probs)) @ design_matrix + np.eye(
            len(coefs)
        )
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(np.abs(step).max(), 1.0)
        if np.abs(step).max() < 1e-9:
            break
    return tuple(coefs.round(6).tolist())
