"""Tests for frequent phrases and collocations against a brute-force count of every phrase."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmatch.llm import collocations, phrase_counts, plans, plans_sql
from reelmatch.llm.collocations import frequent_phrases, mine_collocations
from reelmatch.llm.phrase_counts import Phrases, sum_phrase_counts
from tests.llm.support import assert_matches_sql, with_clashing_columns
from tests.support.compare import assert_same_rows, load, collect_rows
from tests.support.rows import table

TEXT_SCHEMA = "lang string, text string"


def reference_counts(rows, min_count, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for stop in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:stop])
                    ] += 1
    return {key: count for key, count in counts.items() if count >= min_count}


def reference_collocations(rows, limit, min_count, max_words):
    counts = reference_counts(rows, min_count, max_words)
    subsumed = set()
    candidates = []
    for (lang, words), count in counts.items():
        subphrases = (
            words[start:stop] for stop in range(len(words) + 1) for start in range(stop)
        )
        subsumed |= {
            (lang, part)
            for part in subphrases
            if part != words and 100 * count >= 50 * counts[lang, part]
        }
    for (lang, words), freq in counts.items():
        if len(words) > 1 and (lang, words) not in subsumed:
            splits = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            score, _, split = min(
                (10**6 * freq * freq // (split[0] * split[1]), k, split)
                for k, split in enumerate(splits)
            )
            candidates.append((lang, -score, -freq, " ".join(words).encode(), split))
    ranks = Counter()
    for lang, score, freq, phrase, split in sorted(candidates):
        ranks[lang] += 1
        if ranks[lang] <= limit:
            yield lang, ranks[lang], phrase.decode(), -freq, *split, counts[
                lang, ()
            ], -score


def random_corpus(num_docs=150):
    rng = random.Random(3)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "x\xa0y",
        "🎬",
        "￮",
        "new york",
        "one two three",
        *"cdefghij",
    ]
    separators = [" "] * 30 + [*"\t.,;:!?\n\x0b\x0c\r", "  ", " . "]

    def generate_text():
        return "".join(
            rng.choice(words[: rng.randint(1, 18)]) + rng.choice(separators)
            for _ in range(60)
        )

    return [
        (rng.choice(["en", "en", "", "und", None]), generate_text().rstrip())
        for _ in range(num_docs)
    ]


@pytest.mark.parametrize(
    ("sample_share", "max_slots"), [(0, 1000), (0.1, 1000), (0.1, 2), (1, 1000)]
)
def test_counts_are_exact_for_any_sample_fraction_and_filter_size(
    spark, monkeypatch, sample_share, max_slots
):
    monkeypatch.setattr(collocations, "MAX_SLOTS", max_slots)
    monkeypatch.setattr(collocations, "BYTES_PER_BUCKET", 10_000)
    counts = reference_counts(random_corpus(), 4, 4)
    expected = [
        (lang, " ".join(words), count, len(words))
        for (lang, words), count in counts.items()
    ]
    assert_same_rows(
        frequent_phrases(
            table(spark, TEXT_SCHEMA, random_corpus()), 4, 4, sample_share
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("sample_share", "sizes"), [(1, [{0, 1, 2, 3}]), (0, [{0, 1}, {2}, {3}])]
)
def test_only_frequent_negative_border_phrases_trigger_extra_passes(
    spark, monkeypatch, sample_share, sizes
):
    passes, original_count = [], collocations._count

    def spy_count(texts, buckets, accepted, max_words, min_count):
        passes.append(
            dict(
                collect_rows(
                    original_count(texts, buckets, accepted, max_words, 1).select(
                        "phrase", "size"
                    )
                )
            )
        )
        return original_count(texts, buckets, accepted, max_words, min_count)

    monkeypatch.setattr(collocations, "_count", spy_count)
    frequent_phrases(
        table(spark, TEXT_SCHEMA, [("en", "a b c")] * 10 + [("en", "c a b rare")]),
        sample_share=sample_share,
    )
    assert [set(phrase_sizes.values()) for phrase_sizes in passes[1:]] == sizes
    frequent = ["", "a", "b", "c", "a b", "b c", "a b c"]
    negative_border = ["rare", "c a"]
    assert sorted(
        phrase for phrase_sizes in passes[1:] for phrase in phrase_sizes
    ) == sorted(frequent + negative_border)


@pytest.mark.parametrize("bytes_per_bucket", [10**9, 4_000])
def test_chunk_fan_out_does_not_grow_with_bucket_count(
    spark, monkeypatch, bytes_per_bucket
):
    monkeypatch.setattr(collocations, "FAN_OUT", 4)
    monkeypatch.setattr(collocations, "BYTES_PER_BUCKET", bytes_per_bucket)
    passes = []
    original_rebucket = collocations._in_enough_buckets

    def spy_rebucket(partial_counts, buckets):
        passes.append(
            (partial_counts, buckets, original_rebucket(partial_counts, buckets))
        )
        return passes[-1][-1]

    monkeypatch.setattr(collocations, "_in_enough_buckets", spy_rebucket)
    counts = reference_counts(random_corpus(), 4, 3)
    expected = [
        (lang, " ".join(words), count, len(words))
        for (lang, words), count in counts.items()
    ]
    assert_same_rows(
        frequent_phrases(
            table(spark, TEXT_SCHEMA, random_corpus()), 4, 3, sample_share=1
        ),
        expected,
    )
    input_df, required_buckets, rebucketed_df = passes[1]
    assert input_df.select("bucket").distinct().count() == 4
    assert rebucketed_df.select("bucket").distinct().count() >= required_buckets


def test_handles_ties_edge_case_rows_skew_and_column_name_collisions(spark, tiny_tasks):
    rows = (
        random_corpus()
        + random_corpus(20)
        + [("en", None), ("en", ""), (None, " ,. "), ("long", "la " * 300_000)]
    )
    documents = with_clashing_columns(
        table(spark, TEXT_SCHEMA, rows), "phrase", "count", "score"
    )
    assert_same_rows(
        mine_collocations(documents, 90, 3, 4), reference_collocations(rows, 90, 3, 4)
    )


def test_long_phrases_differing_only_in_first_word_do_not_collide():
    words = [f"w{n}" for n in range(256)]
    rows = [("en", " ".join([first_word, *words[:11]])) for first_word in words]
    phrases = Phrases(*map(pa.array, zip(*rows)))
    assert_same_rows(
        sum_phrase_counts([phrases.parcels(phrases.starts(12), 12, 3)]),
        [(*row, 1) for row in rows],
    )


@pytest.mark.parametrize("buckets", [1, 256, 10**8])
def test_partial_counts_sum_incrementally_for_any_bucket_count(monkeypatch, buckets):
    monkeypatch.setattr(phrase_counts, "UNSUMMED_ROWS", 50)
    rows = [row for row in random_corpus(40) if row[0] is not None]
    chunks = [Phrases(*map(pa.array, zip(*rows[offset::5]))) for offset in range(5)]
    partial_counts = (
        chunk.parcels(chunk.starts(size), size, buckets)
        for chunk in chunks
        for size in range(4)
    )
    expected = [
        (lang, " ".join(words), count)
        for (lang, words), count in reference_counts(rows, 1, 3).items()
    ]
    assert_same_rows(sum_phrase_counts(partial_counts), expected)


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    phrase_count = 3 * 10**15
    left_count = 6 * 10**15 + 1
    right_count = 6 * 10**15
    phrases_df = table(
        spark,
        "lang string, phrase string, count long",
        [("en", "x", left_count), ("en", "y", right_count)],
    )
    candidate_df = phrases_df.limit(1).select(
        "lang", F.lit("x y").alias("phrase"), F.lit(phrase_count).alias("a")
    )
    assert_same_rows(
        collocations._with_min_split_score(candidate_df, phrases_df),
        [("en", "x y", phrase_count, left_count, right_count, 249_999)],
    )


def test_empty_input_returns_no_collocations(spark):
    assert mine_collocations(table(spark, TEXT_SCHEMA, [])).count() == 0


def test_rank_collocations_matches_brute_force_reference(spark, data_dir):
    ranked_df = plans.rank_collocations(spark, data_dir)
    rows = [(row["lang"], row["text"]) for row in load(data_dir, "documents")]
    assert_same_rows(ranked_df, reference_collocations(rows, 2_000, 10, 3))
    assert_matches_sql(ranked_df, plans_sql.COLLOCATIONS_SQL, data_dir)
