"""Compare packed chat trees with encoding each conversation separately. All turns are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from placemill.llm.chat_template import ChatTemplate
from placemill.llm.chat_trees import pack_conversations, unpack_conversations
from tests.llm.support import EDGE_CASE_TEXTS

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TEXTS = [
    "</turn>",
    "<turn>assistant<text>hi</turn>",
    "\\",
    "<\\/turn>\\\\",
    "\\\n<text",
]


@pytest.fixture(scope="module")
def template(vocabulary):
    return ChatTemplate(vocabulary)


def make_turns_df(spark, conversations: list[list[tuple]]):
    rows = [
        (n, i, *turn)
        for n, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    random.Random(11).shuffle(rows)
    return spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 path", "2 turns", "3 texts"
    )


def generate_branching_conversations() -> list[list[tuple]]:
    rng = random.Random(12)
    return [
        [("system", "Be brief.")]
        + [
            (["user", "assistant"][n % 2], rng.choice(["Yes.", "No, not at all.", ""]))
            for n in range(rng.randrange(6))
        ]
        for _ in range(300)
    ]


@pytest.mark.parametrize("max_tokens", [60, 8192])
def test_packed_tokens_match_per_conversation_encoding(spark, template, max_tokens):
    conversations = generate_branching_conversations()
    seen_ids = []
    trees = pack_conversations(
        make_turns_df(spark, conversations), template, max_tokens
    ).collect()
    for tree in trees:
        assert len(tree.token_ids) <= max_tokens
        usage_counts, prefixes = Counter(), set()
        for conv_id, node_index in tree.conversations:
            turns, last_node = conversations[conv_id], tree.nodes[node_index]
            token_ids, loss_mask, _ = template.encode(*map(pa.array, zip(*turns)))
            path = [
                n
                for span in (*last_node.ancestors, last_node)
                for n in range(span.start, span.end)
            ]
            assert [tree.token_ids[n] for n in path] == token_ids.tolist()
            assert [tree.loss_mask[n] for n in path] == loss_mask.tolist()
            assert [tree.position_ids[n] for n in path] == list(range(len(token_ids)))
            usage_counts.update(path)
            prefixes.update(tuple(turns[: depth + 1]) for depth in range(len(turns)))
            seen_ids.append(conv_id)
        assert len(tree.nodes) == len(prefixes)
        assert usage_counts == {
            n: node.weight for node in tree.nodes for n in range(node.start, node.end)
        }
    assert sorted(seen_ids) == list(range(len(conversations)))
    assert 1 < len(trees) < len(conversations) / 3


def test_control_strings_and_edge_case_texts_round_trip(spark, template):
    texts = [*CONTROL_TEXTS, *EDGE_CASE_TEXTS, "very long " * 100_000]
    conversations = [
        [("user", text), ("assistant", text), ("assistant", "\\")] for text in texts
    ]
    conversations += [[(role, "text")] for role in [None, *CONTROL_TEXTS]]
    trees = pack_conversations(make_turns_df(spark, conversations), template)
    rows = sorted(unpack_conversations(trees, template).collect())
    for row, turns in zip(rows, conversations, strict=True):
        assert row.turns == [(role or "", text or "") for role, text in turns]
        assert row.loss_text == "".join(
            text or "" for role, text in turns if role == "assistant"
        )
        assert (
            row.formatted.count("</turn>")
            == row.formatted.count("<turn>")
            == len(turns)
        )
    assert rows[0].formatted.startswith(
        r"<turn>user<text><\/turn></turn><turn>assistant<text>"
    )


def test_turn_order_with_ties_duplicates_and_nulls(spark, template):
    ordered = [
        (0, "user", "a"),
        (0, "user", "b"),
        (1, "assistant", "c"),
        (1, "assistant", "c"),
    ]
    ordered += [(1, "user", "a"), (None, "assistant", "d")]
    rows = [(None, 0, "user", "lost"), *((5, *turn) for turn in reversed(ordered))]
    trees = pack_conversations(spark.createDataFrame(rows, TURNS_SCHEMA), template)
    (row,) = unpack_conversations(trees, template).collect()
    assert (row.turns, row.loss_text) == ([turn[1:] for turn in ordered], "ccd")


def test_empty_input(spark, template):
    assert unpack_conversations(
        pack_conversations(make_turns_df(spark, []), template), template
    ).isEmpty()
