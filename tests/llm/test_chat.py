"""Tests for expanding conversations into training examples and parsing them back. All turns are synthetic."""

import random
from hashlib import sha256
from itertools import groupby

from pyspark.sql import functions as F

from reelmatch.llm import chat
from tests.llm.support import with_clashing_columns
from tests.support.compare import assert_same_rows, load, collect_rows
from tests.support.rows import table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_examples(rows):
    for conv_id in {row[0] for row in rows}:
        conv_rows = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for cid, turn, role, text in rows
            if cid == conv_id
        )
        turns = [turn[2:] for turn in conv_rows]
        for n_turns, (role, text) in enumerate(turns, start=1):
            has_target = role == "assistant"
            is_last = n_turns == len(turns)
            if has_target or is_last:
                yield conv_id, n_turns, turns[:n_turns], (
                    text if has_target else ""
                ), has_target, is_last


def assert_matches_reference(turns_df, rows):
    examples = chat.expand_conversations(turns_df)
    parsed_cols = chat.parse_turns("text"), chat.loss_text()
    assert_same_rows(
        examples.select("conv_id", "n_turns", *parsed_cols, "has_target", "is_last"),
        reference_examples(rows),
    )


def test_loss_span_covers_only_last_reply_of_each_example(spark):
    rows = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "😀"),
        (1, 2, "assistant", "<|end|>"),
    ]
    first = "<|start|>user<|message|>Hi<|end|><|start|>assistant<|message|>😀<|end|>"
    second = first + r"<|start|>assistant<|message|><\|end|><|end|>"
    examples = chat.expand_conversations(table(spark, TURN_SCHEMA, rows))
    assert sorted(collect_rows(examples)) == [
        (1, 2, first, 62, 63, True, False),
        (1, 3, second, 99, 107, True, True),
    ]
    assert (first[62:63], second[99:107]) == ("😀", r"<\|end|>")


def test_escaping_removes_all_control_strings_and_round_trips(spark):
    rng = random.Random(0)
    parts = [*chat.CONTROL_STRINGS, chat.START, chat.MESSAGE, chat.END, *"\\\\<|>[\n$s"]
    texts = ["".join(rng.choices(parts, k=n % 9)) for n in range(900)]
    escaped_col = chat.escape(F.col("text"))
    rows = [
        (n // 6, n, rng.choice(["assistant", texts[-n]]), text)
        for n, text in enumerate(texts)
    ]
    for text, escaped, restored in collect_rows(
        table(spark, TURN_SCHEMA, rows).select(
            "text", escaped_col, chat.unescape(escaped_col)
        )
    ):
        assert restored == text and not any(
            control in escaped for control in chat.CONTROL_STRINGS
        )
    assert_matches_reference(table(spark, TURN_SCHEMA, rows), rows)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, 0, "assistant", "no conversation"),
        (1, None, "user", "no number"),
        (1, 5, "assistant", None),
        (1, 0, None, "no role"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 1, "assistant", "twice"),
        (2, 1, "assistant", "twice"),
        (3, 0, "user", "never answered"),
        (4, 0, "assistant", "long " * 200_000),
        *(
            (5, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
            for turn in range(151)
        ),
    ]
    turns_df = with_clashing_columns(
        table(spark, TURN_SCHEMA, rows), "turns", "n_turns", "first"
    ).repartition(4)
    assert_matches_reference(turns_df, rows)
    assert_matches_reference(turns_df.limit(0), [])


def test_sample_conversations_round_trip(spark, data_dir):
    rows = [tuple(row.values()) for row in load(data_dir, "conversations")]
    assert_matches_reference(
        spark.read.parquet(f"{data_dir}/conversations.parquet"), rows
    )


def test_audit_hashes_each_turn_and_reply_once(spark, data_dir):
    rows = [tuple(row.values()) for row in load(data_dir, "conversations")]
    rows += [
        (-1, 0, "user", "</s>[INST]"),
        (-1, 1, "assistant", "<|end|>\\"),
        (None, None, None, None),
    ]
    expected = []
    for conv_id, group in groupby(
        reference_examples(rows), key=lambda example: example[0]
    ):
        examples = list(group)
        transcript = "".join(f"{role}\n{text}\n" for role, text in examples[-1][2])
        loss_text = "".join(example[3] for example in examples)
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append(
            (
                conv_id,
                examples[-1][1],
                transcript_digest,
                len(loss_text),
                loss_digest,
                len(examples),
            )
        )
    audit_df = chat.audit_examples(
        chat.expand_conversations(table(spark, TURN_SCHEMA, rows))
    )
    assert_same_rows(audit_df.drop("formatted_chars"), expected)
