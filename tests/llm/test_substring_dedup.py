"""Tests for substring deduplication, using synthetic cases and brute-force references."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placemill.llm import bridges, jobs, substring_dedup
from placemill.llm.chaining import Fragment, find_collinear_chains, edit_distance
from placemill.llm.substring_dedup import SubstringDedup
from placemill.llm.tables import read_table
from placemill.operators import joins
from placemill.sources import scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    levenshtein,
    generate_words,
    with_edge_case_ids,
)
from tests.support.costs import measure_shuffle_bytes


def generate_cases() -> dict[str, tuple[list[str], list[str]]]:
    """Map each case name to its input words and the words expected after deduplication."""
    rng, cases = random.Random(2), {}

    def add_case(name: str, *parts: list[str], removed: tuple[int, ...] = ()) -> None:
        kept_parts = [part for index, part in enumerate(parts) if index not in removed]
        cases[name] = sum(parts, []), sum(kept_parts, [])

    def random_words(count: int = 30) -> list[str]:
        return generate_words(rng, count)

    source = random_words(600)
    add_case("source", source)
    add_case(
        "fifty words", random_words(), source[100:150], random_words(), removed=(1,)
    )
    add_case("forty-nine words", random_words(), source[200:249], random_words())
    add_case("at both ends", source[-60:], random_words(), source[:60], removed=(0, 2))
    add_case(
        "twice",
        source[300:355],
        random_words(),
        source[300:355],
        random_words(),
        removed=(0, 2),
    )
    add_case("whole copy", source, removed=(0,))
    add_case(
        "upper case",
        random_words(),
        [word.replace("w", "W") for word in source[40:95]],
        removed=(1,),
    )
    fuzzy = (
        source[400:425]
        + random_words(1)
        + source[426:450]
        + source[452:475]
        + random_words(3)
        + source[475:500]
    )
    add_case("fuzzy", random_words(), fuzzy, random_words(), removed=(1,))
    add_case(
        "two halves far apart", source[500:530], random_words(200), source[530:560]
    )
    repeated = random_words(70)
    add_case("repeats only itself", repeated, random_words(), repeated)
    lines = [random_words(20) for _ in range(5)]
    for i in range(4):
        add_case(
            f"lines {i} and {i + 1}",
            random_words(),
            lines[i],
            lines[i + 1],
            random_words(),
        )
    add_case("first mosaic", random_words(), sum(lines, []), random_words())
    add_case(
        "second mosaic", random_words(), sum(lines, []), random_words(), removed=(1,)
    )
    add_case("first drone", ["la"] * 80, random_words())
    add_case("second drone", random_words(), ["la"] * 3_000, removed=(1,))
    boilerplate = random_words(64)
    for i in range(40):
        add_case(
            f"notice {i}",
            random_words(),
            boilerplate,
            random_words(),
            removed=(1,) if i else (),
        )
    long_doc = random_words(80_000)
    add_case("long", long_doc)
    add_case("end of long", random_words(50_000), long_doc[-55:], removed=(1,))
    joined_lines = sum(lines, [])
    joined_lines[33], joined_lines[66] = random_words(2)
    add_case(
        "edited mosaic", random_words(), joined_lines, random_words(), removed=(1,)
    )
    return cases


CASES = generate_cases()


@pytest.mark.parametrize("size", ["small", "huge"])
def test_removes_only_duplicate_passages(spark, request, size):
    if size == "huge":
        request.getfixturevalue("as_if_huge")
    texts = [" ".join(words) for words, _ in CASES.values()] + 2 * EDGE_CASE_TEXTS
    conflicting_columns = ("passages", "words", "source_id", "n_removed_words", "row")
    docs = documents(spark, with_edge_case_ids(texts), *conflicting_columns)
    rows = sorted(SubstringDedup().remove(docs, keep=conflicting_columns).collect())
    assert [row.doc_id for row in rows] == list(range(len(texts)))
    for row, (name, (words, expected)) in zip(rows, CASES.items()):
        assert (row.text.split(), row.n_removed_words) == (
            expected,
            len(words) - len(expected),
        ), name
    assert [(row.text, row.words) for row in rows[len(CASES) :]] == [
        (text, "clash") for text in 2 * EDGE_CASE_TEXTS
    ]
    assert rows[list(CASES).index("fuzzy")].passages == [(30, 131, 0, 400, 500, 6)]


def assert_sound_and_complete(texts: dict[int, str], rows: list) -> None:
    """Assert that reported alignments are valid and no two documents retain the same 50-gram."""
    words = {doc_id: text.encode().lower().split() for doc_id, text in texts.items()}
    removed_positions = {doc_id: set() for doc_id in texts}
    for row in rows:
        for start, end, source_id, source_start, source_end, edits in row.passages:
            passage = words[row.doc_id][start:end]
            source = words[source_id][source_start:source_end]
            assert source_id < row.doc_id and len(passage) == end - start >= 50
            assert edit_distance(passage, source, edits) <= edits <= 0.2 * len(passage)
            removed_positions[row.doc_id].update(range(start, end))
    doc_id_by_ngram = {}
    for doc_id, doc_words in words.items():
        for start in range(len(doc_words) - 49):
            if not removed_positions[doc_id] or removed_positions[doc_id].isdisjoint(
                range(start, start + 50)
            ):
                assert (
                    doc_id_by_ngram.setdefault(
                        hash(tuple(doc_words[start : start + 50])), doc_id
                    )
                    == doc_id
                )


def test_finds_passages_in_randomly_spliced_texts(spark):
    rng = random.Random(3)
    texts = [generate_words(rng, 100, vocabulary=3) for _ in range(5)]
    for _ in range(300):
        parts = (
            rng.choice(texts)[rng.randrange(20) :][: rng.randrange(15, 70)]
            for _ in range(4)
        )
        texts.append(edited(rng, sum(parts, []), rng.randrange(3)))
    texts = dict(enumerate(map(" ".join, texts)))
    rows = SubstringDedup().passages(documents(spark, texts.items())).collect()
    assert len(rows) > 100
    assert_sound_and_complete(texts, rows)


def replace_words(rng: random.Random, words: list[str], positions) -> list[str]:
    return [
        generate_words(rng, 1)[0] if index in positions else word
        for index, word in enumerate(words)
    ]


def test_finds_passages_with_scattered_edits(spark):
    # Synthetic data: copies with words replaced at regular intervals or at random.
    rng, texts = random.Random(5), []
    for length in (50, 60, 80, 100):
        edit_patterns = [
            range(step - 2, length - 1, step) for step in (5, 6, 8, 10, 20)
        ]
        for percent in 5 * (5, 10, 15, 20):
            edit_patterns.append(
                rng.sample(range(3, length - 3), length * percent // 100)
            )
        for positions in edit_patterns:
            passage = generate_words(rng, length)
            for words in (passage, replace_words(rng, passage, positions)):
                texts.append(generate_words(rng, 30) + words + generate_words(rng, 30))
    texts = dict(enumerate(map(" ".join, texts)))
    rows = SubstringDedup().passages(documents(spark, texts.items())).collect()
    assert sorted(row.doc_id for row in rows) == list(range(1, len(texts), 2))
    assert_sound_and_complete(texts, rows)


def test_removes_near_duplicates_among_many_partial_matches(spark, monkeypatch):
    # Synthetic data: fragments of a passage, followed by the full passage and its edited copies.
    monkeypatch.setattr(joins, "BLOCK_ROWS", 8)
    rng = random.Random(7)
    passage = generate_words(rng, 70)
    retained = [passage[:40], passage[30:]]
    retained += [replace_words(rng, passage, [35])[20:50] for _ in range(20)] + [
        passage
    ]
    duplicates = 2 * [replace_words(rng, passage, [35]) for _ in range(5)]
    duplicates.append(replace_words(rng, passage, range(4, 66, 6)))
    texts = [" ".join(words) for words in retained + duplicates]
    rows = sorted(SubstringDedup().remove(documents(spark, enumerate(texts))).collect())
    assert [row.text for row in rows] == texts[: len(retained)] + [""] * len(duplicates)
    assert_sound_and_complete(dict(enumerate(texts)), rows)


def test_multi_pass_finds_same_passages_with_lower_peak_shuffle(spark, monkeypatch):
    # Synthetic data: long unique texts, plus texts spliced from edited fragments of each other.
    rng = random.Random(11)
    texts = [generate_words(rng, 100) for _ in range(5)]
    for _ in range(100):
        parts = (
            rng.choice(texts)[rng.randrange(20) :][: rng.randrange(15, 70)]
            for _ in range(4)
        )
        texts.append(edited(rng, sum(parts, []), rng.randrange(3)))
    texts += [generate_words(rng, 2_000) for _ in range(400)]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    write_table = scratch.write_table

    def collect_passages_and_peak_shuffle() -> tuple[list, int]:
        shuffle_sizes, tables = [], []

        def write_table_spy(df, path):
            shuffle_sizes.append(
                measure_shuffle_bytes(
                    spark, lambda: tables.append(write_table(df, path))
                )
            )
            return tables[-1]

        monkeypatch.setattr(scratch, "write_table", write_table_spy)
        return sorted(SubstringDedup().passages(docs).collect()), max(shuffle_sizes)

    expected, single_pass_peak = collect_passages_and_peak_shuffle()
    monkeypatch.setattr(substring_dedup, "PASS_SEEDS", 1, raising=False)
    actual, multi_pass_peak = collect_passages_and_peak_shuffle()
    assert actual == expected != []
    assert multi_pass_peak < single_pass_peak / 2


def test_multi_pass_bridges_find_same_passages(spark, monkeypatch):
    # Synthetic data: fragments of each passage, followed by the full passage and an edited copy.
    rng, texts = random.Random(17), []
    for passage in (generate_words(rng, 70) for _ in range(6)):
        texts += [
            passage[:40],
            passage[30:],
            passage,
            replace_words(rng, passage, range(4, 66, 6)),
        ]
    materialize_in_passes = scratch.materialize_in_passes
    monkeypatch.setattr(
        bridges,
        "materialize_in_passes",
        lambda *args: materialize_in_passes(*args[:2], 2),
    )
    rows = (
        SubstringDedup()
        .passages(documents(spark, enumerate(map(" ".join, texts))))
        .collect()
    )
    assert sorted(row.doc_id for row in rows) == list(range(3, len(texts), 4))


def test_documents_that_cannot_match_are_not_paired(spark, monkeypatch):
    # Synthetic data: a run of one repeated word, surrounded by random words.
    monkeypatch.setattr(joins, "BLOCK_ROWS", 8)
    rng = random.Random(13)
    map_batches = bridges.map_batches
    replication_factors = []
    texts = [
        generate_words(rng, 20) + ["la"] * 20 + generate_words(rng, 20)
        for _ in range(30)
    ]
    texts.append(["la"] * 10 + generate_words(rng, 2) + ["la"] * 10)

    def map_batches_spy(df, *args):
        if "low_slice" in df.columns:
            distinct_df = df.select("doc_id", "bridge", "starts", "places").distinct()
            replication_factors.append(df.count() / distinct_df.count())
        return map_batches(df, *args)

    monkeypatch.setattr(bridges, "map_batches", map_batches_spy)
    assert (
        SubstringDedup()
        .passages(documents(spark, enumerate(map(" ".join, texts))))
        .isEmpty()
    )
    assert 1 <= max(replication_factors) < 2


def test_job_deduplicates_sample_corpus(spark, corpus):
    texts = dict(
        read_table(spark, corpus, "documents").select("doc_id", "text").collect()
    )
    rows = jobs.deduplicated_passages(spark, corpus).collect()
    assert len(rows) == len(texts)
    assert all((row.text == texts[row.doc_id]) == (not row.passages) for row in rows)
    assert_sound_and_complete(texts, rows)


def test_empty_input_returns_no_rows(spark):
    assert SubstringDedup().remove(documents(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=12), st.text("abc", max_size=12), st.integers(0, 8))
def test_bounded_edit_distance_matches_levenshtein(left, right, limit):
    assert edit_distance(list(left), list(right), limit) == min(
        levenshtein(left, right), limit + 1
    )


@settings(deadline=None, database=None)
@given(
    st.sets(
        st.builds(Fragment, *[st.integers(3, 60)] * 2, st.integers(3, 12)), min_size=1
    )
)
def test_best_chain_score_matches_brute_force(fragments):
    def gain(prev: Fragment, curr: Fragment) -> float:
        gaps = [curr[side] - prev[side] - prev.length for side in (0, 1)]
        return curr.length - 0.25 * sum(gaps) if min(gaps) >= -2 else float("-inf")

    best_scores = {}
    for curr in sorted(fragments):
        best_scores[curr] = max(
            [
                curr.length,
                *(best_scores[prev] + gain(prev, curr) for prev in best_scores),
            ]
        )
    chains = find_collinear_chains(list(fragments), gap_cost=0.25, overlap=2)
    assert chains[0][0].length + sum(map(gain, chains[0], chains[0][1:])) == max(
        best_scores.values()
    )
    assert sorted(sum(chains, [])) == sorted(fragments)
