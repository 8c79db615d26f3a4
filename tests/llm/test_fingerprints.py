"""Compare syncmer fingerprints with a reference that evaluates each k-mer independently."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placemill.llm import ragged
from placemill.llm.fingerprints import Syncmers
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_edge_case_ids,
)


def closed_syncmers(syncmers: Syncmers, text: str) -> dict[int, str]:
    kmers_by_position = {}
    for start in range(len(text) - syncmers.k + 1):
        kmer = text[start : start + syncmers.k]
        smer_hashes = syncmers.substring_hashes(ragged.code_points(pa.array([kmer]))[0])
        if smer_hashes.min() in (smer_hashes[0], smer_hashes[-1]):
            kmers_by_position[start] = kmer
    return kmers_by_position or ({0: text} if text else {})


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é🙂", max_size=40), min_size=1, max_size=5))
def test_anchors_are_context_independent(texts):
    syncmers, hash_by_kmer = Syncmers(k=7, s=3), {}
    for text, anchors in zip(texts, syncmers.anchors(pa.array(texts)), strict=True):
        expected = closed_syncmers(syncmers, text)
        assert anchors.positions.tolist() == list(expected)
        assert all(b - a <= 4 for a, b in zip(expected, list(expected)[1:]))
        for kmer, kmer_hash in zip(expected.values(), anchors.hashes):
            assert hash_by_kmer.setdefault(kmer, kmer_hash) == kmer_hash
    assert len(set(hash_by_kmer.values())) == len(hash_by_kmer)


def test_compare_reports_similarity_and_offset(spark):
    rng, syncmers = random.Random(8), Syncmers()
    text = " ".join(generate_words(rng, 100))
    unrelated = " ".join(generate_words(rng, 100))
    pairs = [
        (text, text),
        (text, unrelated[:37] + text[:600]),
        (text, unrelated),
        (None, ""),
    ]
    rows = [
        (doc_id, *pair, "clash") for doc_id, pair in enumerate([*pairs, ("a", None)])
    ]
    df = spark.createDataFrame(rows, ["doc_id", "text", "other", "fingerprint"])
    identical, shifted, disjoint, empty, one_null = syncmers.compare(
        df, ["other"], df.columns
    ).collect()
    left, right = (set(closed_syncmers(syncmers, side).values()) for side in pairs[1])
    assert identical.other == (identical.fingerprint, identical.n_anchors, 1.0, 0, 1.0)
    assert shifted.other[2:] == (
        pytest.approx(len(left & right) / len(left | right)),
        37,
        1.0,
    )
    assert disjoint.other[2:] == one_null.other[2:] == (0.0, None, None)
    assert empty.other == (empty.fingerprint, 0, 1.0, None, None)


def test_edge_case_rows(spark):
    long_text = " ".join(generate_words(random.Random(9), 100_000))
    rows = with_edge_case_ids(
        [
            long_text,
            long_text + " and a few more words at the very end of it",
            *EDGE_CASE_TEXTS,
        ]
    )
    actual = (
        Syncmers()
        .fingerprints(documents(spark, rows, "anchors", "fingerprint"))
        .collect()
    )
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    pairs = {(text or "", row.fingerprint) for row, (_, text) in zip(actual, rows)}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert actual[0].anchors == actual[1].anchors[: len(actual[0].anchors)]
    assert actual[0].anchors[-1].position > len(long_text) - 48


def test_empty_input(spark):
    assert Syncmers().fingerprints(documents(spark, [])).isEmpty()
    assert Syncmers().compare(documents(spark, [], "other"), ["other"]).isEmpty()
