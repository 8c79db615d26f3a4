"""Compare the positional index with a brute-force sliding-window search."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
import pytest

from placemill.llm import decontamination, jobs
from placemill.llm.decontamination import PositionalIndex, contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_words,
    run_duckdb_statement,
    with_edge_case_ids,
)


def extract_words(text: str | None) -> list[str]:
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def generate_tables() -> tuple[list, list]:
    rng = random.Random(4)
    questions = [generate_words(rng, count) for count in (25, 10, 9, 2, 1)] + [
        ["la"] * 12
    ]
    questions += [generate_words(rng, 11, vocabulary=2) for _ in range(3)]
    items = [(i * 5, " ".join(words)) for i, words in enumerate(questions)]
    items += [
        items[0],
        (7, items[0][1]),
        (0, "Straße"),
        (None, "nul bytes"),
        (8, None),
        (9, "?!"),
    ]
    texts = [generate_words(rng, 20, vocabulary=2) for _ in range(20)]
    for words in questions:
        texts += [
            generate_words(rng, rng.randrange(20))
            + words
            + generate_words(rng, 3)
            + words,
            words[1:],
        ]
    texts += [edited(rng, questions[0], rng.randrange(4)) for _ in range(30)]
    texts = [
        " ".join(words)
        for words in [*texts, generate_words(rng, 50_000) + questions[0][-10:]]
    ]
    texts += [
        "_,\n".join(questions[1]).replace("w", "W"),
        " ".join(questions[1]).upper(),
    ]
    return EDGE_CASE_TEXTS + texts + [items[0][1]], items


TEXTS, ITEMS = generate_tables()


def brute_force_matches(slop: int) -> set[tuple]:
    docs = [extract_words(text) for text in TEXTS]
    word_counts = Counter(word for words in docs for word in words)
    matches = set()

    def get_slop_slice(position: int) -> slice:
        return slice(max(position - slop, 0), max(position + slop + 1, 0))

    for item_id, text in ITEMS:
        item_words = extract_words(text)
        for item_start in range(max(len(item_words) - 9, 1) if item_words else 0):
            window = item_words[item_start : item_start + 10]
            rarest_index = window.index(min(window, key=word_counts.__getitem__))
            for doc_id, words in enumerate(docs):
                for start in (
                    n - rarest_index
                    for n, word in enumerate(words)
                    if word == window[rarest_index]
                ):
                    positions = [
                        [
                            n
                            for n in range(len(words))[get_slop_slice(position)]
                            if words[n] == word
                        ]
                        for position, word in enumerate(window, start)
                    ]
                    if start >= 0 and words[start : start + len(window)] == window:
                        matches.add(
                            (
                                doc_id,
                                item_id,
                                item_start,
                                start,
                                start + len(window),
                                True,
                            )
                        )
                    elif all(positions):
                        span = min(map(min, positions)), max(map(max, positions)) + 1
                        matches.add((doc_id, item_id, item_start, *span, False))
    return matches


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string").selectExpr(
        "*", "1 as terms"
    )


def test_persisted_index_finds_exact_and_proximity_matches(spark, items, tmp_path):
    PositionalIndex.build(documents(spark, enumerate(TEXTS)), str(tmp_path / "index"))
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    assert index.postings.count() == sum(len(extract_words(text)) + 1 for text in TEXTS)
    for slop in (0, 2):
        expected = brute_force_matches(slop)
        assert set(map(tuple, index.matches(items, slop=slop).collect())) == expected
        assert {match[-1] for match in expected} == {True, not slop}


def test_contamination_matches_brute_force_without_broadcasts(spark, items, as_if_huge):
    matches, expected = brute_force_matches(2), []
    for doc_id, text in enumerate(TEXTS):
        doc_matches = [match[1:] for match in matches if match[0] == doc_id]
        hit_positions = {
            n
            for *_, start, end, exact in doc_matches
            if exact
            for n in range(start, end)
        }
        exact_ids = sorted(
            {str(item_id) for item_id, *_, exact in doc_matches if exact} - {"None"}
        )
        num_near_matches = len({item_id for item_id, *_ in doc_matches} - {None}) - len(
            exact_ids
        )
        expected.append(
            (
                doc_id,
                len(extract_words(text)),
                len(hit_positions),
                len(exact_ids),
                exact_ids,
                bool(hit_positions),
                num_near_matches,
            )
        )
    docs = documents(
        spark,
        with_edge_case_ids(TEXTS),
        "term",
        "position",
        "item_id",
        "n_hit",
        "count",
    )
    assert sorted(contamination(docs, items).collect()) == expected


def test_empty_inputs(spark, items):
    assert contamination(documents(spark, []), items).collect() == []
    result = contamination(documents(spark, [(1, "la la")]), items.limit(0))
    assert result.collect() == [(1, 2, 0, 0, [], False, 0)]


def test_job_matches_reference_sql(spark, corpus):
    actual = jobs.benchmark_contamination(spark, corpus).collect()
    assert sorted(actual) == sorted(
        run_duckdb_statement("benchmark_contamination", corpus)
    )
    assert any(row.contaminated for row in actual)


def test_large_partition_is_indexed_in_small_sorted_shards(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 20_000, raising=False)
    rng = random.Random(6)
    docs = documents(
        spark, ((n, " ".join(generate_words(rng, 99))) for n in range(400))
    ).coalesce(1)
    PositionalIndex.build(docs, str(tmp_path / "index"))
    shards = [
        pq.read_table(file)["term"].to_pylist()
        for file in tmp_path.glob("index/part-*")
    ]
    assert sum(map(len, shards)) == 40_000 > 10 * max(map(len, shards))
    assert all(terms == sorted(terms) for terms in shards)
