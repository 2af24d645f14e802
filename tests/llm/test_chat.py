"""Tests for expanding conversations into prefix-target training examples. All chat turns are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from metricwatch.llm.chat import expand_replies, parse_turns, extract_target_text
from metricwatch.llm.corpus import SCHEMAS
from metricwatch.llm.queries import audit_chat_examples
from tests.llm.support import collect_tuples, with_conflicting_columns
from tests.support import make_df

CONVERSATION_ROWS = [
    (1, 3, "user", "And?"),
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hi"),
    (1, 2, "assistant", "Hé😀"),
]
CONVERSATION_ROWS += [
    (1, 4, "assistant", "###"),
    (1, 5, "user", "Bye"),
    (2, 0, "user", "Anyone?"),
]


def make_conversations_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, SCHEMAS["conversations"])
    ).withColumn("part", F.lit("extra"))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_creates_one_example_per_reply_with_loss_on_that_reply_only(spark):
    first_text = "### system\nBe brief.</turn>\n### user\nHi</turn>\n### assistant\nHé😀</turn>\n"
    second_text = first_text + "### user\nAnd?</turn>\n### assistant\n\\h</turn>\n"
    examples_df = expand_replies(
        make_conversations_df(spark, CONVERSATION_ROWS)
    ).withColumn("trained", extract_target_text())
    assert collect_tuples(
        examples_df, "loss_start", "loss_length", "trained", "text"
    ) == [
        (first_text.index("Hé"), 3, "Hé😀", first_text),
        (second_text.index("\\h"), 2, "###", second_text),
    ]


def test_splitting_long_conversation_preserves_examples(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"text {turn}")
        for turn in range(-3, 38)
    ]

    def reassemble_examples(turns_per_part: int) -> list[tuple[str, str]]:
        examples_df = expand_replies(
            make_conversations_df(spark, rows),
            keep_unanswered=True,
            turns_per_part=turns_per_part,
        )
        reassembled = {}
        for row in (
            examples_df.withColumn("trained", extract_target_text())
            .orderBy("example", "part")
            .collect()
        ):
            assert row.text.count("</turn>") < 2 * turns_per_part
            text, target_text = reassembled.get(row.example, ("", ""))
            reassembled[row.example] = (text + row.text, target_text + row.trained)
        return list(reassembled.values())

    assert reassemble_examples(4) == reassemble_examples(1024)


def test_escaping_prevents_turn_delimiter_injection(spark):
    rng = random.Random(1)
    fragments = [
        "\\",
        "#",
        "###",
        "### user\n",
        "</turn>",
        "</turn",
        ">",
        "\n",
        "b",
        "h",
        "e",
        "n",
    ]
    strings = ["".join(rng.choices(fragments, k=rng.randint(0, 7))) for _ in range(600)]
    turns = [
        {"role": role, "text": text} for role, text in zip(strings[::2], strings[1::2])
    ]
    rows = [(1, index, turn["role"], turn["text"]) for index, turn in enumerate(turns)]
    examples_df = expand_replies(
        make_conversations_df(spark, rows), keep_unanswered=True
    )
    assert collect_tuples(
        examples_df.select("conv_id", parse_turns(F.col("text")))
    ) == [(1, turns)]


def test_conversations_round_trip_with_nulls_ties_and_duplicates(spark):
    long_reply = "é#" * 300_000
    rows = [
        (3, None, "assistant", "last"),
        (3, 1, "user", "b"),
        (3, 1, "user", "a"),
        (3, 0, None, None),
    ]
    rows += [(3, 2, "assistant", "twice")] * 2
    rows += [
        (None, 0, "assistant", long_reply),
        (4, 0, "assistant", None),
        CONVERSATION_ROWS[6],
    ]
    expected_transcript = (
        "\n\nuser\na\nuser\nb\nassistant\ntwice\nassistant\ntwice\nassistant\nlast\n"
    )
    columns = (
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "n_examples",
    )
    assert collect_tuples(
        audit_chat_examples(make_conversations_df(spark, rows)), *columns
    ) == [
        (2, 1, digest("user\nAnyone?\n"), 0, digest(""), 1),
        (3, 6, digest(expected_transcript), 14, digest("twicetwicelast"), 3),
        (4, 1, digest("assistant\n\n"), 0, digest(""), 1),
        (None, 1, digest(f"assistant\n{long_reply}\n"), 600_000, digest(long_reply), 1),
    ]


def test_short_conversations_are_expanded_and_audited_in_one_shuffle(spark):
    plan = (
        audit_chat_examples(make_conversations_df(spark, CONVERSATION_ROWS))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning") == 1


def test_sets_in_parts_flag_only_for_long_conversations(spark):
    rows = [
        (conv_id, turn, "assistant", "ok")
        for conv_id, n_turns in ((1, 4), (2, 5), (None, 9))
        for turn in range(n_turns)
    ]
    examples_df = expand_replies(make_conversations_df(spark, rows), turns_per_part=4)
    assert set(collect_tuples(examples_df, "conv_id", "in_parts")) == {
        (1, False),
        (2, True),
        (None, True),
    }


@pytest.mark.parametrize(
    "rows", [[], CONVERSATION_ROWS[6:]], ids=["no turns", "no reply"]
)
def test_returns_no_examples_without_replies(spark, rows):
    assert collect_tuples(expand_replies(make_conversations_df(spark, rows))) == []
