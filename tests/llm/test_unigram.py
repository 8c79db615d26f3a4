"""Tests for encoding, decoding and token counts against SentencePiece and a naive reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placemill.llm import jobs, ragged, unigram
from placemill.llm.pieces import DoubleArrayTrie, Vocabulary, read_pieces
from placemill.llm.tables import read_table
from placemill.llm.token_counts import (
    count_tokens,
    count_tokens_per_pre_token,
    build_trie_levels,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_edge_case_ids,
)

LONG_TEXTS = [
    " ".join(generate_words(random.Random(5), 250_000)),
    "a" * 30_000,
    " " * 700 + "ab" * 128,
]


def tokenize(vocabulary: Vocabulary, texts: list) -> list[list[int]]:
    return ragged.to_lists(
        *unigram.tokenize(vocabulary, pa.array(texts, pa.string()))
    ).to_pylist()


def reference_best_segmentation(scores: dict[bytes, int], data: bytes) -> list[bytes]:
    best = [(0, [])]
    for end in range(1, len(data) + 1):
        candidates = [
            (
                best[start][0] + scores[data[start:end]],
                [*best[start][1], data[start:end]],
            )
            for start in range(max(end - 12, 0), end)
            if data[start:end] in scores
        ]
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1][1]


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4), st.integers(-4, -1), max_size=25
    ),
    st.lists(
        st.builds(str.__mul__, st.text("ab éñ▁"), st.sampled_from([1, 1, 90])),
        max_size=6,
    ),
)
def test_tokens_and_counts_match_reference_including_ties(log_scores, texts):
    vocabulary = Vocabulary.of(
        [*range(256), *log_scores], [0] * 256 + list(log_scores.values())
    )
    piece_bytes = [bytes([n]) for n in range(256)] + [
        p.replace("▁", " ").encode() for p in log_scores
    ]
    scores = dict(zip(piece_bytes, vocabulary.scores))
    expected = [
        reference_best_segmentation(scores, (text and f" {text}").encode())
        for text in texts
    ]
    assert [
        [piece_bytes[n] for n in ids] for ids in tokenize(vocabulary, texts)
    ] == expected
    pre_tokens = unigram.pre_tokenize(vocabulary, pa.array(texts, pa.string()))
    counts = count_tokens_per_pre_token(vocabulary, pre_tokens.data, pre_tokens.bounds)[
        pre_tokens.numbers
    ]
    assert ragged.row_sums(counts, pre_tokens.text_bounds).tolist() == list(
        map(len, expected)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.binary(min_size=1, max_size=4), unique=True),
    st.binary(min_size=1, max_size=4),
)
def test_double_array_trie_contains_exactly_its_keys(keys, probe):
    values = {key: index for index, key in enumerate(keys)}
    trie = DoubleArrayTrie.of(values)
    for key in [*keys, probe, *(key + probe for key in keys)]:
        states = np.zeros(1, dtype=np.int64)
        for byte in key:
            _, states = trie.step(states, np.full(len(states), byte))
        assert max(trie.value[states], default=-1) == values.get(key, -1)


def test_trie_stores_shared_prefixes_once():
    data, bounds = ragged.from_binaries(pa.array(["tea", "team", "ten", "to"]))
    levels = [
        bytes(level.labels.tolist())
        for level in build_trie_levels(data, bounds, np.arange(4))
    ]
    assert levels == [b"t", b"eo", b"an", b"m"]


def test_tokens_match_sentencepiece_unigram_model(spark, corpus, vocabulary):
    sentencepiece = pytest.importorskip("sentencepiece")
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model = model_pb2.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = "UNIGRAM", True
    model.normalizer_spec.remove_extra_whitespaces = False
    for token_id, (piece, score) in enumerate(zip(read_pieces()[0], vocabulary.scores)):
        if piece is None:
            model.pieces.add(
                piece=f"<{token_id}>", type="CONTROL" if token_id else "UNKNOWN"
            )
        elif isinstance(piece, int):
            model.pieces.add(piece=f"<0x{piece:02X}>", type="BYTE")
        else:
            model.pieces.add(piece=piece, score=score)
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )
    # SentencePiece sums scores in single precision, which is exact only for short texts.
    texts = [row.text[:300] for row in read_table(spark, corpus, "documents").collect()]
    texts += [text for text in EDGE_CASE_TEXTS if text and "▁" not in text]
    assert tokenize(vocabulary, texts) == processor.encode(texts)


def test_round_trip_is_lossless_and_token_counts_match(spark, vocabulary):
    rows = with_edge_case_ids(LONG_TEXTS + EDGE_CASE_TEXTS)
    docs = documents(spark, rows, "n_tokens", "token_ids", "c0")
    encoded = unigram.encode(docs, vocabulary, ["doc_id", "n_tokens"]).cache()
    assert unigram.decode(encoded, vocabulary).collect() == [
        (n, text or "") for n, text in rows
    ]
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids)
        for row in encoded.collect()
    )
    assert count_tokens(docs, vocabulary).collect() == [
        (row.doc_id, row.n_tokens, len((text or "").encode()))
        for row, (_, text) in zip(encoded.collect(), rows, strict=True)
    ]


def test_decode_handles_invalid_token_ids(spark, vocabulary):
    lead_byte_id = read_pieces()[0].index(0xC3)
    (valid_ids,) = tokenize(vocabulary, ["ok"])
    rows = [(1, None), (2, [1, None, -5, 10**6, *valid_ids]), (3, [lead_byte_id])]
    df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    assert unigram.decode(df, vocabulary).collect() == [(1, ""), (2, "ok"), (3, "�")]


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    malformed_df = spark.sql("SELECT 1 doc_id, string(X'61FF') text")
    decoded = unigram.decode(unigram.encode(malformed_df, vocabulary), vocabulary)
    assert decoded.collect() == [(1, "a�")]


def test_empty_tables(spark, vocabulary):
    assert unigram.decode(
        unigram.encode(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()


def test_encode_and_count_jobs_agree_on_sample_corpus(spark, corpus):
    encoded = jobs.sentencepiece_tokens(spark, corpus).filter("round_trip")
    counted = jobs.token_counts(spark, corpus)
    encoded_lengths, counts = (
        dict(df.select("doc_id", "n_tokens").collect()) for df in (encoded, counted)
    )
    assert (
        encoded_lengths == counts
        and len(encoded_lengths) == read_table(spark, corpus, "documents").count()
    )
