"""Test language identification on held-out documents and against a reference naive Bayes."""

import math
from collections import Counter
from zlib import crc32

import pytest

from placemill.llm import jobs
from placemill.llm.language_id import FEATURE_BITS, LanguageModel
from placemill.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_edge_case_ids


def fit(spark, rows: list[tuple]) -> LanguageModel:
    return LanguageModel.fit(spark.createDataFrame(rows, "lang string, text string"))


def count_ngrams(text: str) -> Counter:
    padded = (
        "  " + "".join(char if char.isalpha() else " " for char in text.lower()) + "  "
    )
    ngrams = (padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1))
    return Counter(ngram for ngram in ngrams if ngram.strip())


def test_held_out_accuracy(spark, corpus):
    labels = dict(
        read_table(spark, corpus, "documents").select("doc_id", "lang").collect()
    )
    rows = jobs.document_languages(spark, corpus).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_posteriors_match_reference_naive_bayes(spark):
    examples = [("aa", "Abba, ab!"), ("aa", "ba"), ("aa", "ba"), ("bb", "cab écé")]
    model = fit(spark, [*examples, (None, "ccc"), ("cc", None), ("cc", "123")])
    texts = ["ab", "c", "Ba cab", "É", "zz"]
    for text, row in zip(
        texts, model.predict(documents(spark, enumerate(texts))).collect()
    ):
        joint = {}
        for lang in ("aa", "bb"):
            example_counts = [
                count_ngrams(example) for label, example in examples if label == lang
            ]
            counts = sum(example_counts, Counter())
            total = counts.total() + 0.1 * 2**FEATURE_BITS
            likelihoods = (
                (counts[ngram] + 0.1) / total for ngram in count_ngrams(text).elements()
            )
            joint[lang] = len(example_counts) * math.prod(likelihoods)
        assert row.lang_pred == max(joint, key=joint.get)
        assert row.score == pytest.approx(
            max(joint.values()) / sum(joint.values()), abs=1e-4
        )


def test_edge_case_rows(spark):
    model = fit(spark, [("zz", "alpha"), ("yy", "alpha"), ("om", "omega")])
    rows = with_edge_case_ids(
        [*EDGE_CASE_TEXTS, "alpha " * 200_000 + "omega " * 300_000, "alpha"]
    )
    predictions = model.predict(
        documents(spark, rows, "score", "lang_pred", "lang")
    ).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(predictions, rows):
        assert (row[1:] == ("und", 0.0)) == (not any(map(str.isalpha, text or "")))
    assert predictions[-4][1:] == ("om", 1.0)
    assert [row[1:] for row in predictions[-3:]] == [("yy", pytest.approx(0.5))] * 3


def test_empty_inputs(spark):
    model = fit(spark, [])
    assert model.predict(documents(spark, [(1, "text")])).collect() == [(1, "und", 0.0)]
    assert model.predict(documents(spark, [])).isEmpty()
