"""Synthetic corpora and reference implementations of the operators. No real text is used."""

import math
import random
import re

import duckdb
import numpy as np

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import table

TEXT_SCHEMA = "doc_id long, text string"


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed, count):
    rng = random.Random(seed)
    syllables = [
        "an",
        "th",
        "er",
        "on",
        "ing",
        "re",
        "st",
        "é",
        "ble",
        "ou",
        "sh",
        "ti",
        "ly",
        "en",
        "ed",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(seed, count, words_per_line=25):
    words = random_words(seed, count)
    lines = (
        " ".join(words[start : start + words_per_line])
        for start in range(0, count, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def texts_table(spark, rows, num_partitions=3):
    return table(spark, TEXT_SCHEMA, rows).repartition(num_partitions)


def with_clashing_columns(df, *names):
    """Add a column for each of `names`, plus one with a dotted name. Each holds its own name as a literal."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in (*names, "a.b")))


def edit_distance(left, right):
    """Compute the Levenshtein distance by evaluating the full distance matrix row by row."""
    offsets = prev_row = np.arange(len(right) + 1)
    right_hashes = np.array([hash(item) for item in right])
    for i, item in enumerate(left, start=1):
        without_insertions = np.append(
            i,
            np.minimum(prev_row[:-1] + (right_hashes != hash(item)), prev_row[1:] + 1),
        )
        prev_row = np.minimum.accumulate(without_insertions - offsets) + offsets
    return int(prev_row[-1])


def assert_matches_sql(result_df, sql, data_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "pages", "conversations"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = conn.sql(sql).to_arrow_table()
    assert_same_rows(result_df.select(expected.column_names), collect_rows(expected))


def reference_triples(rows, anchor_stride, rule):
    rows = [
        (vec_id, [math.floor(rule.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    triples = []
    for anchor_id, anchor, anchor_label in (
        row for row in rows if row[0] % anchor_stride == 0
    ):
        scored = [
            (vec_id, sum(x * y for x, y in zip(anchor, vector)), label)
            for vec_id, vector, label in rows
            if len(vector) == len(anchor) and vec_id != anchor_id
        ]
        scored.sort(key=lambda row: (-row[1], row[0]))
        for positive_id, positive_score, _ in [
            row for row in scored if row[2] == anchor_label
        ][: rule.positives]:
            min_score, max_score = (
                rule.least_share * positive_score,
                rule.greatest_share * positive_score,
            )
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label and min_score <= row[1] <= max_score
            ]
            for rank, (negative_id, score, _) in enumerate(
                negatives[: rule.negatives], 1
            ):
                triples.append(
                    (anchor_id, positive_id, rank, negative_id, positive_score, score)
                )
    return triples
