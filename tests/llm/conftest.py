"""Fixtures for the corpus operators."""

import pytest

from placemill.llm import jaccard_join, recurrences, set_blocks
from placemill.llm.pieces import Vocabulary
from placemill.operators import joins


@pytest.fixture(scope="session")
def corpus(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture
def as_if_huge(monkeypatch):
    """Disable broadcast joins and force a small corpus into many chunks, buckets and blocks."""
    monkeypatch.setattr(recurrences, "CHUNK_BYTES", 5_000)
    monkeypatch.setattr(recurrences, "BUCKET_KEYS", 2_000)
    monkeypatch.setattr(set_blocks, "BLOCK_SETS", 8)
    monkeypatch.setattr(jaccard_join, "CROWDED_PARTS", 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "BLOCK_ROWS", 16)
