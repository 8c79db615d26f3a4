"""Test that the deduplication operators return the same rows when tasks fail and are retried."""

import random

import pytest
from pyspark import TaskContext

from placemill.llm.jaccard_join import JaccardJoin
from placemill.llm.substring_dedup import SubstringDedup
from tests.llm.support import documents, edited, generate_words


@pytest.fixture(scope="module")
def texts():
    # Synthetic texts, including an exact duplicate, a near-duplicate and a duplicated passage.
    rng = random.Random(29)
    words = {doc_id: generate_words(rng, 200, 2_000) for doc_id in range(20)}
    words |= {
        20: words[1],
        21: edited(rng, words[2], 2),
        22: words[3][:60] + generate_words(rng, 100),
    }
    return {doc_id: " ".join(doc_words) for doc_id, doc_words in words.items()}


@pytest.fixture
def failing_docs(spark, texts, tmp_path):
    """Yield documents that make every reading task fail its first attempt, after emitting its rows."""
    failure_marker = tmp_path / "failed"

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("this attempt is lost on purpose")

    docs = documents(spark, texts.items())
    yield docs.mapInArrow(fail_once, docs.schema)
    assert failure_marker.exists()


def test_jaccard_join_recovers_from_task_failures(failing_docs, texts):
    classes = (
        JaccardJoin().classes(failing_docs).select("doc_id", "component_id", "n_links")
    )
    canonical_ids = {20: 1, 21: 2}
    expected = [(n, canonical_ids.get(n, n), int(n in (1, 2, 20, 21))) for n in texts]
    assert sorted(classes.collect()) == expected


def test_substring_dedup_recovers_from_task_failures(failing_docs, texts):
    deduplicated_df = (
        SubstringDedup()
        .remove(failing_docs.filter("doc_id != 21"))
        .select("doc_id", "text")
    )
    expected = texts | {20: "", 22: " ".join(texts[22].split()[60:])}
    del expected[21]
    assert sorted(deduplicated_df.collect()) == sorted(expected.items())
