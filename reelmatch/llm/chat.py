"""Convert conversations into training examples, one per assistant reply.

A turn is formatted as `<|start|>role<|message|>text<|end|>`. Roles and texts are escaped by doubling
every backslash and inserting a backslash after the first character of every control string. This
prevents marker injection and lets the conversation be parsed back losslessly.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.llm.columns import sanitize_text

START = "<|start|>"
MESSAGE = "<|message|>"
END = "<|end|>"

# The prefix of the markers above, plus the control strings of other common chat templates.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]")

# Conversations with more examples than this are split across multiple tasks.
EXAMPLES_PER_TASK = 32


def escape(text: Column) -> Column:
    """Escape backslashes and control strings in `text`. Reversed by `unescape`."""
    control_pattern = "|".join(
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
    return F.regexp_replace(text, rf"\\|{control_pattern}", r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse `escape` to recover the original text."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def expand_conversations(
    turns_df: DataFrame, target_role: str = "assistant"
) -> DataFrame:
    """Build one example per `target_role` turn, with all preceding turns as context.

    `turns_df` must have `conv_id`, `turn`, `role` and `text`; other columns are ignored. Output columns:

    - `conv_id` and `n_turns`: the example's turn count, which orders it within the conversation;
    - `text`: those turns formatted with the chat template;
    - `loss_start` and `loss_stop`: the 0-based, half-open range of code points to train on.
      It covers exactly the escaped text of the last turn;
    - `has_target`, and `is_last`, which flags the example containing the whole conversation.

    A conversation that does not end with a reply gets one extra example, with no target and an empty
    loss span, so that no turn is lost. Null roles and texts become empty strings, and rows with a null
    `conv_id` form one conversation. Rows are not deduplicated. Turns are ordered by `turn`, nulls
    last, and then by role and text. A conversation must fit in a single column value because its last
    example contains every turn.
    """
    role = sanitize_text("role")
    text = sanitize_text()
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
    )
    grouped_df = turns_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def get_example_end(turn: Column, index: Column) -> Column:
        return F.when(
            (turn["role"] == target_role) | (index == F.size("turns") - 1), index + 1
        )

    def format_turn(turn: Column) -> Column:
        return F.concat(
            F.lit(START),
            escape(turn["role"]),
            F.lit(MESSAGE),
            escape(turn["text"]),
            F.lit(END),
        )

    conversations_df = grouped_df.select(
        "conv_id",
        F.transform("turns", format_turn).alias("written"),
        F.array_compact(F.transform("turns", get_example_end)).alias("ends"),
        (F.element_at("turns", -1)["role"] == target_role).alias("is_answered"),
    )
    batch_start = F.explode(
        F.sequence(F.lit(1), F.size("ends"), F.lit(EXAMPLES_PER_TASK))
    )
    batches_df = conversations_df.withColumn("first", batch_start).repartition(
        "conv_id", "first"
    )
    examples_df = batches_df.withColumn(
        "n_turns", F.explode(F.slice("ends", F.col("first"), EXAMPLES_PER_TASK))
    )
    examples_df = examples_df.withColumn(
        "text", F.array_join(F.slice("written", 1, F.col("n_turns")), "")
    )

    is_last = F.col("n_turns") == F.size("written")
    has_target = F.col("is_answered") | ~is_last
    reply_length = F.length(
        F.substring_index(F.element_at("written", F.col("n_turns")), MESSAGE, -1)
    ) - len(END)
    loss_stop = F.length("text") - len(END)
    return examples_df.select(
        "conv_id",
        "n_turns",
        "text",
        (loss_stop - F.when(has_target, reply_length).otherwise(0)).alias("loss_start"),
        loss_stop.alias("loss_stop"),
        has_target.alias("has_target"),
        is_last.alias("is_last"),
    )


def parse_turns(text: Column | str) -> Column:
    """Parse an example's `text` into an array of structs with `role` and `text` fields."""

    def parse_turn(formatted_turn: Column) -> Column:
        role = F.substr(
            F.substring_index(formatted_turn, MESSAGE, 1), F.lit(len(START) + 1)
        )
        content = F.substring_index(formatted_turn, MESSAGE, -1)
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return F.transform(F.array_remove(F.split(text, re.escape(END)), ""), parse_turn)


def loss_text() -> Column:
    """Return the unescaped text in an example's loss span."""
    return unescape(
        F.substr(
            "text", F.col("loss_start") + 1, F.col("loss_stop") - F.col("loss_start")
        )
    )


def audit_examples(examples_df: DataFrame) -> DataFrame:
    """Compute counts and checksums per `conv_id` from the example texts, for reconciliation with the source.

    `n_turns` and `turns_sha256` cover every role and text, each followed by a newline. `loss_chars`
    and `loss_sha256` cover the text of all loss spans, in order. `formatted_chars` and `n_examples`
    measure the output size.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    parsed_df = examples_df.withColumn(
        "turns", F.when(F.col("is_last"), parse_turns("text"))
    ).select(
        "conv_id",
        F.size("turns").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", serialize_turn), ""), 256).alias(
            "turns_sha256"
        ),
        F.struct("n_turns", loss_text().alias("text")).alias("loss"),
        F.length("text").alias("chars"),
    )
    combined_loss_text = F.array_join(F.sort_array(F.collect_list("loss"))["text"], "")
    return parsed_df.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.length(combined_loss_text).cast("long").alias("loss_chars"),
        F.sha2(combined_loss_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
