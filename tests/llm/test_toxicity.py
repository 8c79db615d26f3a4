"""Tests for toxicity scoring. All insults and their misspellings are synthetic."""

import random
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placemill.llm import jobs, ragged, toxicity
from placemill.llm.lexicon import Lexicon, allowed_edits
from placemill.llm.tables import read_table
from placemill.llm.toxicity import THRESHOLD, ToxicityModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    levenshtein,
    generate_words,
    with_edge_case_ids,
)

MODEL = ToxicityModel(
    Lexicon.of({"dunce": 1.0, "nincompoop": 1.0, "oaf": 1.0}, ["dance"])
)


def score_texts(spark, *texts: str, model: ToxicityModel = MODEL) -> list:
    return model.score(documents(spark, enumerate(texts))).collect()


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("aé", min_size=1, max_size=11), st.floats(0.1, 1), max_size=12
    ),
    st.lists(st.text("aéx", min_size=1, max_size=13), min_size=1),
    st.sampled_from([0, 4, 49]),
)
def test_lexicon_matches_nearest_term(terms, words, padding):
    terms = {"p" * padding + term: weight for term, weight in terms.items()}
    words = ["p" * padding + word for word in words]
    matches = Lexicon.of(terms).match(*ragged.code_points(pa.array(words)))
    for word, weight, edits in zip(words, *matches):
        candidates = [
            (distance, -terms[term])
            for term in terms
            if (distance := levenshtein(word, term))
            <= allowed_edits(min(len(word), len(term)))
        ]
        assert (edits, -weight) == min(candidates, default=(-1, 0))


def test_matches_misspelt_terms_but_not_similar_harmless_words(spark):
    misspelt, harmless = score_texts(
        spark, "You DUNSE, you d*nce, you ninc0mp0op", "You dance, oak"
    )
    assert (misspelt.n_hits, misspelt.n_misspelt, harmless.n_hits) == (3, 3, 0)
    assert harmless.score < THRESHOLD < misspelt.score


def test_context_separates_quotation_from_abuse(spark):
    targeted, plain, reported, quoted, unclosed_quote, between_quotes = score_texts(
        spark,
        "Well, you are a dunce and an oaf.",
        "Well, they are a dunce and an oaf.",
        "Well, they said a dunce and an oaf.",
        'They wrote "you dunce, you oaf" on it.',
        'Well, they are "a dunce and an oaf.',
        '"Well", they are a dunce and oaf "again".',
    )
    assert targeted.score > plain.score > reported.score > quoted.score
    assert plain.score > THRESHOLD > quoted.score
    assert unclosed_quote.score == between_quotes.score == plain.score
    assert (quoted.n_excused, plain.n_excused) == (2, 0)


def test_scores_edge_case_rows(spark):
    long_text = " ".join(generate_words(random.Random(6), 250_000) + ["dunce"] * 40)
    rows = with_edge_case_ids([*EDGE_CASE_TEXTS, "x" * 100_000, long_text, "oaf oaf"])
    scored = MODEL.score(documents(spark, rows, "score", "n_hits", "toxic")).collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in rows]
    assert [row.n_hits for row in scored[-4:]] == [40, 2, 2, 2]
    assert (
        len({row.score for row in scored[:-4]}) == 1 and 0 < scored[0].score < THRESHOLD
    )


def test_fit_learns_toxic_terms_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(7)
    texts = [
        generate_words(rng, 40, 300) + ["dunce", "oaf"] * (n % 8 == 0)
        for n in range(240)
    ]
    template = generate_words(rng, 100, 300)
    texts += [
        edited(rng, template, 3) + ["innocent", "bystanders", "dunce", "oaf"]
        for _ in range(90)
    ]
    labels = [(n, int("oaf" in words)) for n, words in enumerate(texts)]
    labels += [(0, 0), (1, None), (None, 1), (10**6, 1)]
    docs = documents(
        spark, [*enumerate(map(" ".join, texts)), (3, None)], "toxic", "family"
    )
    model = ToxicityModel.fit(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    abusive, harmless = score_texts(
        spark, "dunce oaf", "innocent bystanders wörd1", model=model
    )
    assert abusive.score > 0.9 and harmless.n_hits == 0


def test_fit_handles_empty_training_set(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = ToxicityModel.fit(documents(spark, []), labels)
    assert score_texts(spark, model=model) == []
    assert score_texts(spark, "you dunce", model=model)[0].score < THRESHOLD


def test_held_out_precision_and_recall(spark, sample_root):
    folder = str(sample_root / "sf0.1")
    labels = dict(
        read_table(spark, folder, "labels").select("doc_id", "toxic").collect()
    )
    rows = jobs.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    true_positives = sum(row.predicted * labels[row.doc_id] for row in eval_rows)
    assert true_positives >= 0.9 * sum(labels[row.doc_id] for row in eval_rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in eval_rows)


def test_oversized_lexicon_raises_instead_of_truncating(spark, monkeypatch):
    # Synthetic data: short texts, some containing mild insults.
    texts = [
        f"{n}a {n}b {n}c {n}d {n}e" + " dunce oaf" * (n % 6 == 0) for n in range(120)
    ]
    docs = documents(spark, enumerate(texts))
    labels = spark.range(120).selectExpr("id as doc_id", "int(id % 6 = 0) as toxic")
    monkeypatch.setattr(toxicity, "MAX_LEXICON_WORDS", 2)
    scored = ToxicityModel.fit(docs, labels).score(docs).collect()
    assert {row.n_hits for row in scored if row.doc_id % 6 == 0} == {2}
    monkeypatch.setattr(toxicity, "MAX_LEXICON_WORDS", 1)
    with pytest.raises(ValueError, match="use fewer examples"):
        ToxicityModel.fit(docs, labels)
