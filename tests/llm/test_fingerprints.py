"""Tests that diffs decoded from fingerprints match the exact differences between paragraph multisets."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from reelmatch.llm import plans
from reelmatch.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digests,
)
from reelmatch.llm.successors import with_next_text
from tests.llm.support import texts_table, with_clashing_columns
from tests.support.compare import assert_same_rows, load, collect_rows
from tests.support.rows import evaluate_column, table

VERSION_SCHEMA = "old string, new string"


def count_paragraphs(text):
    return Counter(
        filter(None, (line.strip(" \t\r") for line in (text or "").split("\n")))
    )


def numbered_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def test_diffs_of_any_size_are_exact(spark):
    rng = random.Random(0)
    pairs = [
        (None, None),
        (None, " \n"),
        ("", "a"),
        ("a\nb", "b \r\n\n a"),
        ("a\n" * 300, "a\n" * 299),
        ("a\n" * 300, "a\n" * 299),
        (
            numbered_paragraphs(range(60_000)),
            numbered_paragraphs(range(20_000, 70_000)),
        ),
        *(
            tuple(
                numbered_paragraphs(rng.choices(range(30), k=n % 50)) for _ in range(2)
            )
            for n in range(400)
        ),
    ]
    columns = (
        compare_versions("old", "new"),
        paragraph_digests("old"),
        paragraph_digests("new"),
        fingerprint("new"),
    )
    result = collect_rows(table(spark, VERSION_SCHEMA, pairs).select(*columns))
    for (old, new), (diff, old_digests, new_digests, new_fingerprint) in zip(
        pairs, result, strict=True
    ):
        old_counts = count_paragraphs(old)
        new_counts = count_paragraphs(new)
        assert diff["removed"] == sorted({*old_digests} - {*new_digests})
        assert diff["added"] == sorted({*new_digests} - {*old_digests})
        assert (len(diff["removed"]), len(diff["added"])) == (
            (old_counts - new_counts).total(),
            (new_counts - old_counts).total(),
        )
        union_size = (old_counts | new_counts).total()
        assert diff["likeness"] == pytest.approx(
            (old_counts & new_counts).total() / union_size if union_size else 1
        )
        assert diff["new_fingerprint"] == new_fingerprint
        assert (diff["old_fingerprint"] == new_fingerprint) == (
            old_counts == new_counts
        )


def test_cell_count_scales_with_diff_size_not_text_size(spark):
    pairs = [
        (
            numbered_paragraphs(range(5000)),
            numbered_paragraphs(range(shift, 5000 + shift)),
        )
        for shift in (1, 100)
    ]
    small_diff, large_diff = evaluate_column(
        spark, VERSION_SCHEMA, pairs, compare_versions("old", "new")
    )
    assert small_diff["cells"] == 18 and 200 < large_diff["cells"] < 1200
    assert (
        len(small_diff["old_fingerprint"]) == len(large_diff["new_fingerprint"]) == 576
    )


def test_stored_fingerprints_decode_small_diffs_or_return_null(spark):
    pairs = [
        (numbered_paragraphs(range(99)), numbered_paragraphs(range(shift, 99 + shift)))
        for shift in (1, 50)
    ]
    fingerprints = collect_rows(
        table(spark, VERSION_SCHEMA, pairs).select(
            fingerprint("old"), fingerprint("new")
        )
    )
    fingerprints += [
        (fingerprints[0][0], None),
        (fingerprints[0][0], "é not a fingerprint"),
    ]
    small_diff, *undecodable = evaluate_column(
        spark, VERSION_SCHEMA, fingerprints, compare_fingerprints("old", "new")
    )
    assert (
        small_diff["likeness"],
        len(small_diff["removed"]),
        len(small_diff["added"]),
    ) == (0.98, 1, 1)
    assert undecodable == [None, None, None]


def test_handles_empty_input_and_column_name_collisions(spark):
    versions_df = with_clashing_columns(
        table(spark, VERSION_SCHEMA, [("a", "a")]), "likeness", "cells"
    )
    result_df = versions_df.select(
        "likeness", compare_versions("old", "new")["likeness"].alias("found")
    )
    assert collect_rows(result_df) == [("likeness", 1.0)]
    assert (
        evaluate_column(spark, VERSION_SCHEMA, [], compare_versions("old", "new")) == []
    )


def test_compare_with_edit_and_next_handles_duplicate_and_null_ids(spark, data_dir):
    def jaccard_similarity(left, right):
        left_counts = count_paragraphs(left)
        right_counts = count_paragraphs(right)
        return (
            (left_counts & right_counts).total() / (left_counts | right_counts).total()
            if left_counts | right_counts
            else 1.0
        )

    rows = [(row["doc_id"], row["text"]) for row in load(data_dir, "documents")]
    rows += [(doc_id, "again") for doc_id, _ in rows[1::2]] + [
        (None, "no id"),
        (None, None),
        rows[0],
    ]
    sorted_rows = sorted(
        ((row_id, text or "") for row_id, text in rows),
        key=lambda row: (row[0] is not None, row[0] or 0, row[1]),
    )
    expected = []
    for (_, next_text), (doc_id, text) in zip(
        [sorted_rows[-1], *sorted_rows], sorted_rows
    ):
        digest = sha256(text[:500].encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(text),
                digest,
                jaccard_similarity(text, text[:500]),
                jaccard_similarity(text, next_text),
            )
        )
    versions_df = with_next_text(texts_table(spark, rows)).selectExpr(
        "*", "left(text, 500) AS edited"
    )
    assert_same_rows(
        plans.compare_with_edit_and_next(versions_df).drop(
            "fingerprint", "edited_fingerprint"
        ),
        expected,
    )
