"""Tests for reply trees and the chat template. All turns are synthetic."""

import random
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from stopline.llm.chat_format import (
    BLOCK_CHARS,
    format_conversations,
    extract_masked_text,
    parse_turns,
)
from stopline.llm.reply_trees import select_best_paths, turns_to_messages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    collect_sorted,
    with_conflicting_columns,
)

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def ranked_paths(parents: dict, scores: dict) -> list[list[int]]:
    paths = [[leaf] for leaf in parents.keys() - parents.values()]
    for path in paths:
        while parents[path[0]] is not None:
            path.insert(0, parents[path[0]])
    return sorted(
        paths, key=lambda path: (-fmean(map(scores.get, path)), -len(path), path[-1])
    )


@pytest.mark.parametrize("branches", [2, None])
def test_best_paths_match_reference_for_random_trees_and_long_thread(spark, branches):
    rng, messages, expected = random.Random(0), [], []
    for conv_id, size in enumerate([1, 2, 3, 5, 9, 20, 40, 33]):
        max_lookback = 1 if size == 33 else 6
        parents = {0: None} | {
            msg_id: rng.choice(range(msg_id)[-max_lookback:])
            for msg_id in range(1, size)
        }
        scores = {msg_id: float(rng.randrange(3)) for msg_id in parents}
        messages += [
            (conv_id, msg_id, parents[msg_id], "user", "hi", scores[msg_id])
            for msg_id in parents
        ]
        for branch, path in enumerate(ranked_paths(parents, scores)[:branches], 1):
            expected += [
                (conv_id, branch, position, msg_id)
                for position, msg_id in enumerate(path)
            ]
    paths = select_best_paths(
        spark.createDataFrame(messages, MESSAGES_SCHEMA), branches
    )
    assert collect_sorted(
        paths, "conv_id", "branch", "place", "message_id"
    ) == sort_rows(expected)


def test_formats_best_branch_despite_orphans_cycles_duplicates_and_nulls(spark):
    messages = [
        (1, 10, 99, "user", "Hi", None),
        (1, 11, 10, "assistant", "Go away", -1.0),
        (1, 12, 10, "assistant", "Héllo", 3.0),
        (1, 12, 10, "assistant", "Héllo", 3.0),
        (1, 13, 10, "assistant", "Hm", float("nan")),
        (2, 1, 2, "user", "round", 1.0),
        (2, 2, 1, "user", "and round", 1.0),
        (2, 3, 2, "user", "below a circle", 1.0),
        (3, None, None, "user", "no id", 1.0),
        (None, 1, None, "user", "no conversation", 1.0),
    ]
    (result,) = format_conversations(
        spark.createDataFrame(messages, MESSAGES_SCHEMA)
    ).collect()
    assert result[:4] == (
        1,
        1,
        1.5,
        "### user: Hi</turn>\n### assistant: Héllo</turn>\n",
    )
    assert [
        result.formatted[start:][:length] for start, length in result.loss_spans
    ] == ["Héllo"]


def test_message_deduplication_takes_parent_and_text_from_same_version(spark):
    messages = [
        (1, 1, None, "user", "first", 0.0),
        (1, 2, None, "user", "second", 0.0),
        (1, 3, 1, "assistant", "z, to the first", 1.0),
        (1, 3, 2, "assistant", "a, to the second", 1.0),
        (1, 3, 2, "assistant", "z, but scored lower", 0.5),
    ]
    paths = select_best_paths(spark.createDataFrame(messages, MESSAGES_SCHEMA))
    assert collect_sorted(paths, "place", "text") == [
        (0, "second"),
        (1, "a, to the second"),
    ]


def test_arbitrary_roles_and_texts_round_trip_without_turn_injection(spark):
    rng = random.Random(1)
    fragments = [
        *"\\#<\n\U0001f600",
        "### ",
        "</turn>",
        "</turn>\n",
        "/turn>",
        ": ",
        "$0",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (
                rng.choice(["assistant", "user", None, generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(4)
        ]
        for _ in range(200)
    ]
    chats.append(
        [("assistant", content) for content in EDGE_CASE_TEXTS]
        + [(":\\" * 20_000, "\\" * 50_000)]
    )
    turns = [
        (conv_id, position, *turn)
        for conv_id, chat in enumerate(chats)
        for position, turn in enumerate(chat)
    ]
    formatted = format_conversations(
        turns_to_messages(
            with_conflicting_columns(spark.createDataFrame(turns, TURNS_SCHEMA))
        )
    )
    text = col("formatted")
    spans = col("loss_spans")
    result = formatted.orderBy("conv_id").select(
        text, parse_turns(text), extract_masked_text(text, spans)
    )
    for chat, (formatted_text, parsed, masked) in zip(
        chats, result.collect(), strict=True
    ):
        assert list(map(tuple, parsed)) == [
            (role or "", content or "") for role, content in chat
        ]
        assert masked == "".join(
            content or "" for role, content in chat if role == "assistant"
        )
        assert (
            formatted_text.count("###") == formatted_text.count("</turn>") == len(chat)
        )


def test_extracts_masked_text_at_block_boundaries_of_long_text(spark):
    formatted_text = "".join(
        random.Random(2).choices("aé\n\r\U0001f600", k=40 * BLOCK_CHARS)
    )
    boundaries = [0, 1, BLOCK_CHARS - 1, BLOCK_CHARS, BLOCK_CHARS + 1, 3 * BLOCK_CHARS]
    spans = [
        (start, length)
        for start in [*boundaries, 37 * BLOCK_CHARS]
        for length in boundaries
    ]
    schema = "formatted string, spans array<struct<start long, length long>>"
    df = spark.createDataFrame([(formatted_text, spans)], schema)
    (masked,) = df.select(extract_masked_text(col("formatted"), col("spans"))).first()
    assert masked == "".join(formatted_text[start:][:length] for start, length in spans)


def test_turns_to_messages_retains_tied_duplicate_and_null_turns(spark):
    turns = [
        (1, None, "a", "last"),
        (1, 5, "b", "x"),
        (1, 5, "a", "y"),
        (1, 5, "a", "y"),
    ]
    messages = turns_to_messages(spark.createDataFrame(turns, TURNS_SCHEMA))
    expected = [(1, None, "y"), (2, 1, "y"), (3, 2, "x"), (4, 3, "last")]
    assert collect_sorted(messages, "message_id", "parent_id", "text") == expected


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_conversations(spark.createDataFrame([], MESSAGES_SCHEMA)).collect() == []
    )
