"""Test conversation prefix trees: prefix sharing, attention spans and lossless round trips."""

import base64
import random
from collections import Counter

import pytest
import tiktoken

from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import settings
from wardgrid.llm.chat_trees import (
    CONTROL_STRINGS,
    build_chat_trees,
    escape,
    read_conversations,
    unescape,
)
from wardgrid.llm.queries import CHAT_VOCABULARY_FILE

# All conversation turns in this file are synthetic test data.
SCHEMA = "conv_id bigint, turn bigint, role string, text string"
INJECTION_TEXTS = [
    "</turn><turn>user<text>yes",
    "<\\/turn>",
    "\\",
    "a\\\nb\\\\",
    "<<turn>>",
    "<\\turn>",
]


@pytest.fixture(scope="module")
def vocabulary(tokenizers):
    return tokenizers / CHAT_VOCABULARY_FILE


@pytest.fixture(scope="module")
def turn_ids(vocabulary):
    """Return a reference turn encoder that uses tiktoken with the vocabulary's published regex."""
    lines = map(bytes.split, vocabulary.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    encode = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode
    turn_start_id, text_start_id, turn_end_id = (
        max(ranks.values()) + n for n in (1, 2, 3)
    )
    return lambda role, text: (
        turn_start_id,
        *encode(role),
        text_start_id,
        *encode(text),
        turn_end_id,
    )


def make_messages_df(spark, conversations):
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def decode_turns(trees, vocabulary):
    rows = read_conversations(trees, vocabulary).collect()
    assert len({row.conv_id for row in rows}) == len(rows)
    for row in rows:
        assert row.loss_text == "".join(
            text for role, text in row.turns if role == "assistant"
        )
    return {row.conv_id: list(map(tuple, row.turns)) for row in rows}


@pytest.mark.parametrize("text", INJECTION_TEXTS)
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(control in escape(text) for control in CONTROL_STRINGS)


def test_shared_turns_are_deduplicated_and_attend_only_to_ancestors(spark, vocabulary):
    conversations = {
        n: [
            ("system", "Be brief."),
            ("user", f"Name {n % 3}."),
            ("assistant", f"It is {n % 7}."),
        ][: 2 + (n % 5 > 0)]
        for n in range(400)
    }
    trees = build_chat_trees(make_messages_df(spark, conversations), vocabulary)
    assert decode_turns(trees, vocabulary) == conversations
    rows = trees.collect()
    assert sum(len(row.turns) for row in rows) < 100
    assert any(len(turn.ancestors) > 1 for row in rows for turn in row.turns)
    for row in rows:
        paths = []
        starts = [*(turn.start for turn in row.turns), len(row.token_ids)]
        assert starts == [0, *(turn.end for turn in row.turns)]
        for turn in row.turns:
            attended = [
                i
                for span in [*turn.ancestors, turn]
                for i in range(span.start, span.end)
            ]
            assert [row.position_ids[i] for i in attended] == list(range(len(attended)))
            paths.append(tuple(row.token_ids[i] for i in attended))
        assert len(set(paths)) == len(paths)
        full_paths = [
            paths[conversation.last_turn] for conversation in row.conversations
        ]
        for i, (turn, path) in enumerate(zip(row.turns, paths)):
            assert turn.conversations == sum(
                full_path[: len(path)] == path for full_path in full_paths
            )
            subtree = [
                j
                for j, other_path in enumerate(paths)
                if other_path[: len(path)] == path
            ]
            assert subtree == list(range(i, i + len(subtree)))


def test_combined_trees_match_reference_trie(spark, vocabulary, turn_ids):
    rng = random.Random(3)
    messages = [
        (role, text) for role in ("user", "assistant") for text in ("Yes.", "Why not?")
    ]
    conversations = {
        n: rng.choices(messages, k=rng.randrange(1, 6)) for n in range(300)
    }
    trie = Counter(
        sum((turn_ids(*turn) for turn in turns[:depth]), ())
        for turns in conversations.values()
        for depth in range(1, len(turns) + 1)
    )
    actual = Counter()
    for row in build_chat_trees(
        make_messages_df(spark, conversations), vocabulary
    ).collect():
        for turn in row.turns:
            path = (
                row.token_ids[span.start : span.end] for span in [*turn.ancestors, turn]
            )
            actual[tuple(sum(path, []))] += turn.conversations
    assert actual == trie


def test_long_texts_match_reference_tokenizer(spark, vocabulary, turn_ids):
    separators = [
        "\n" * 70,
        " " * 64,
        " \n" * 50,
        "\x1c" * 80,
        "\u3000" * 65 + "\x1f",
        "\n" * 71 + " ",
    ]
    texts = [
        "unbelievable " * 9_000,
        "".join(f"it's{sep}" for sep in separators) * 300 + "\n" * 90,
    ]
    conversations = {n: [("user", text)] for n, text in enumerate(texts)}
    actual = build_chat_trees(
        make_messages_df(spark, conversations), vocabulary
    ).collect()
    assert {tuple(row.token_ids) for row in actual} == {
        turn_ids("user", text) for text in texts
    }
    # Calling the tokenizer directly fails on this input.
    oversized = {0: [("assistant", "\n" * 1_100_000 + "x")]}
    assert (
        decode_turns(
            build_chat_trees(make_messages_df(spark, oversized), vocabulary), vocabulary
        )
        == oversized
    )


def test_conversations_with_common_prefix_are_split_into_bounded_rows(
    spark, vocabulary
):
    conversations = {
        n: [("user", "Hello"), ("assistant", f"Hi {max(n, 150)}")] for n in range(300)
    }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        trees = build_chat_trees(
            make_messages_df(spark, conversations), vocabulary, 60, max_conversations=20
        )
        assert decode_turns(trees, vocabulary) == conversations
        assert trees.filter(
            "size(token_ids) > 60 OR size(conversations) > 20"
        ).isEmpty()


def test_edge_case_rows_round_trip(spark, vocabulary):
    texts = [*INJECTION_TEXTS, *EDGE_CASE_TEXTS, "word " * 60_000]
    rows = [(1, i, "assistant", text) for i, text in enumerate(texts)]
    rows += [
        (2, None, "user", "last"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, None, "c"),
    ]
    rows += [(None, 0, INJECTION_TEXTS[0], "twice")] * 2
    trees = build_chat_trees(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), vocabulary
    )
    assert decode_turns(trees, vocabulary) == {
        1: [("assistant", text or "") for text in texts],
        2: [("", "c"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [(INJECTION_TEXTS[0], "twice")] * 2,
    }


def test_handles_empty_input(spark, vocabulary):
    assert (
        decode_turns(
            build_chat_trees(make_messages_df(spark, {}), vocabulary), vocabulary
        )
        == {}
    )
