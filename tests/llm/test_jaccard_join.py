"""Compare the Jaccard similarity join with a brute-force all-pairs reference."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pytest

from placemill.llm import jobs
from placemill.llm.jaccard_join import JaccardJoin, choose_size_boundary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_words,
    run_duckdb_statement,
    with_edge_case_ids,
)

CONFLICTING_COLUMNS = (
    "family",
    "size",
    "copies",
    "set_id",
    "n_keys",
    "digest",
    "component_id",
    "count",
)


def generate_texts() -> list:
    rng = random.Random(1)
    texts = [
        generate_words(rng, rng.randrange(1, 16), vocabulary=2) for _ in range(250)
    ]
    template = generate_words(rng, 120)
    texts += [edited(rng, template, rng.randrange(5)) for _ in range(90)]
    texts += [
        template[:100] + generate_words(rng, rng.randrange(40)) for _ in range(30)
    ]
    # Variants of shared boilerplate that match directly, only via the boilerplate, or not at all.
    for suffix_length, include_boilerplate in [(2, False), (24, True), (24, False)]:
        boilerplate = generate_words(rng, 100)
        variants = [boilerplate + generate_words(rng, suffix_length) for _ in range(5)]
        texts += variants + variants[:2] + [boilerplate] * include_boilerplate
    revision = generate_words(rng, 90)
    texts += [revision := edited(rng, revision, 2) for _ in range(25)]
    # Sharing 75 of 100 shingles meets the threshold; sharing 74 of 100 does not.
    at_threshold = generate_words(rng, 104)
    below_threshold = generate_words(rng, 104)
    texts += [at_threshold, at_threshold[:79], below_threshold, below_threshold[:78]]
    long_doc = generate_words(rng, 60_000)
    texts += [
        long_doc,
        edited(rng, long_doc, 50),
        long_doc[:30_000] + generate_words(rng, 30_000),
    ]
    texts = [" ".join(words) for words in texts] + 2 * EDGE_CASE_TEXTS
    texts += [
        "SAME words",
        "same\n\twords ",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "a b c d e f",
    ]
    rng.shuffle(texts)
    return texts


TEXTS = generate_texts()


def brute_force_jaccard_join(
    texts: list, percent: int = 75, width: int = 5
) -> list[tuple]:
    lowercase_table = str.maketrans(ascii_uppercase, ascii_lowercase)
    shingle_sets = []
    for text in texts:
        words = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(lowercase_table)
        )
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    neighbors = [
        [
            doc_id
            for doc_id, right in enumerate(shingle_sets)
            if right is not left
            and (overlap := len(left & right))
            and 100 * overlap >= percent * (len(left) + len(right) - overlap)
        ]
        for left in shingle_sets
    ]
    components = {}
    for root in range(len(shingle_sets)):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root
                stack += neighbors[doc_id]
    return [
        (n, len(shingle_sets[n]), components[n], len(neighbors[n]))
        for n in range(len(shingle_sets))
    ]


@pytest.mark.parametrize(
    "boundary", [0, None, 1000], ids=["lists", "by cost", "subsets"]
)
def test_classes_match_brute_force(spark, boundary):
    docs = documents(spark, with_edge_case_ids(TEXTS), *CONFLICTING_COLUMNS)
    assert sorted(
        JaccardJoin(boundary=boundary).classes(docs).collect()
    ) == brute_force_jaccard_join(TEXTS)


def test_custom_parameters_with_many_blocks(spark, as_if_huge):
    classes = JaccardJoin(percent=55, width=3).classes(
        documents(spark, with_edge_case_ids(TEXTS))
    )
    assert sorted(classes.collect()) == brute_force_jaccard_join(
        TEXTS, percent=55, width=3
    )


def test_skew_handling_finds_all_duplicates(spark, as_if_huge):
    actual = JaccardJoin().duplicates(documents(spark, enumerate(TEXTS))).collect()
    assert sorted(actual) == [
        (n, root) for n, _, root, _ in brute_force_jaccard_join(TEXTS) if n != root
    ]


def test_duplicate_ids_resolve_to_max_text(spark):
    docs = documents(
        spark, [(1, "a text"), (2, "b text"), (3, "a text"), (3, "b text"), (3, None)]
    )
    assert JaccardJoin().duplicates(docs).collect() == [(3, 2)]


def test_empty_input_has_no_classes(spark):
    assert JaccardJoin().classes(documents(spark, [])).collect() == []


def test_size_boundary_is_chosen_by_cost(spark):
    sets = spark.createDataFrame(
        [(8, [0] * 4), (400, [0] * 102)], "size long, prefix array<long>"
    )

    def get_boundary(list_length: int) -> int:
        entries = [
            (size, 1, size, True) for size in (8, 400) for _ in range(list_length)
        ]
        schema = "signature long, sets long, size long, indexed boolean"
        return choose_size_boundary(sets, spark.createDataFrame(entries, schema))

    assert [get_boundary(1), get_boundary(10), get_boundary(100)] == [1, 9, 401]


def test_job_matches_reference_sql(spark, corpus):
    classes = jobs.near_duplicate_classes(spark, corpus).collect()
    assert sorted(classes) == sorted(
        run_duckdb_statement("near_duplicate_classes", corpus)
    )
