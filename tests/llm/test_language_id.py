"""Test language identification against reference vectors and on held-out texts. The alphabets are synthetic."""

import math
import random
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelmatch.llm import char_grams, language_id, plans
from reelmatch.llm.char_grams import CharNgramHasher
from reelmatch.llm.language_id import fit_language_centroids, identify_languages
from reelmatch.validation import InputError
from tests.llm.support import texts_table, with_clashing_columns
from tests.support.compare import assert_same_rows, load, collect_rows
from tests.support.rows import table

LABELLED_SCHEMA = "lang string, text string"
EARLY = "abcdefg"
LATE = "tuvwxyz"
CYRILLIC = "абвгдеж"
GREEK = "αβγδεζη"


def random_text(alphabet, seed, num_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(num_words)
    )


TRAINING_ROWS = [
    *(("early", random_text(EARLY, seed, 20 + seed)) for seed in range(60)),
    *(
        ("two scripts", random_text(LATE if seed % 3 else CYRILLIC, seed, 20 + seed))
        for seed in range(60)
    ),
    *(("two scripts", random_text(EARLY, -seed)) for seed in range(100, 106)),
    *[(None, random_text(GREEK, 0)), ("digits", "12 34"), ("nothing", None)] * 2,
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_centroids(
        with_clashing_columns(
            table(spark, LABELLED_SCHEMA, TRAINING_ROWS), "cluster", "size"
        )
    )


def reference_counts(text):
    normalized = re.sub(r"[\x00-\x60\x7b-\x7f]+", " ", f" {text.lower()} ")
    counts = Counter()
    for start in range(len(normalized)):
        hashed = 0
        for size, character in enumerate(normalized[start : start + 4], 1):
            hashed = ((hashed ^ hashed >> 15) + ord(character)) * 0x9E3779B1 % 2**32
            counts[hashed >> 16] += (size, character) != (1, " ")
    return +counts


@given(st.text(st.characters(codec="utf-8"), max_size=30))
def test_ngram_counts_match_reference(text):
    [(buckets, counts)] = CharNgramHasher().counts(pa.array([text]))
    assert dict(zip(buckets.tolist(), counts.tolist())) == reference_counts(text)


def test_score_is_tf_idf_cosine_similarity_to_nearest_centroid(spark, model):
    training_counts = [
        reference_counts(text) for lang, text in TRAINING_ROWS if lang in model.radii
    ]
    doc_freqs = Counter(bucket for counts in training_counts for bucket in counts)
    texts = [
        random_text(alphabet, 900) for alphabet in (EARLY, LATE, CYRILLIC, EARLY + LATE)
    ]
    predictions_df = identify_languages(
        texts_table(spark, list(enumerate(texts))), model
    )
    for text, language, score in collect_rows(
        predictions_df.select("text", "nearest_lang", "score")
    ):
        vector = np.zeros(model.grams.buckets)
        for bucket, count in reference_counts(text).items():
            vector[bucket] = math.sqrt(count) * (
                1 + math.log((1 + len(training_counts)) / (1 + doc_freqs[bucket]))
            )
        cosines = vector @ model.centroids / np.linalg.norm(vector)
        assert (language, score) == (
            model.languages[cosines.argmax()],
            pytest.approx(cosines.max(), abs=1e-5),
        )


def test_multi_script_language_has_separate_centroids_per_script(model):
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-4)
    language_mask = model.languages == "two scripts"
    texts = pa.array(
        [random_text(alphabet, 901, 2_000) for alphabet in (LATE, CYRILLIC)]
    )
    late, cyrillic = (
        model.cosines(*vector)[language_mask]
        for vector in model.grams.vectors(texts, model.idf)
    )
    assert (
        min(late.max(), cyrillic.max()) > 0.75
        and np.minimum(late, cyrillic).max() < 0.2
    )


def test_drops_cluster_dominated_by_another_language(spark, model):
    impure_centroid = model.centroids[:, model.languages == "early"].sum(
        axis=1, keepdims=True
    )
    centroids = np.hstack(
        [model.centroids, impure_centroid / np.linalg.norm(impure_centroid)]
    )
    corrupted = replace(
        model, languages=np.append(model.languages, "two scripts"), centroids=centroids
    )
    pruned = language_id._drop_impure_clusters(
        corrupted, table(spark, LABELLED_SCHEMA, TRAINING_ROWS[:126])
    )
    texts = pa.array([random_text(EARLY, seed) for seed in range(900, 950)])
    error_counts = [
        m.judge(texts).field("nearest_lang").to_pylist().count("two scripts")
        for m in (corrupted, pruned)
    ]
    assert error_counts[0] > 25 and error_counts[1] == 0


def test_handles_edge_case_rows_and_unknown_languages(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 € … ٣"),
        (4, random_text(GREEK, 1)),
        (5, random_text(CYRILLIC, 2, 300_000).upper()),
    ]
    rows += [(None, random_text(EARLY, 902))] * 2 + [
        (6, random_text(EARLY + "hijklmnopqrs", 3))
    ]
    documents_df = with_clashing_columns(
        texts_table(spark, rows), "score", "lang", "_fields"
    )
    predictions_df = identify_languages(documents_df, model)
    expected = [(n, "und", "und", False) for n in (1, 2, 3)] + [
        (None, "early", "early", True)
    ] * 2
    expected += [(5, "two scripts", "two scripts", True), (6, "early", "und", True)]
    known_df = predictions_df.where("doc_id IS DISTINCT FROM 4")
    assert_same_rows(
        known_df.selectExpr("doc_id", "nearest_lang", "language", "score > 0"), expected
    )
    unknown_df = predictions_df.where("doc_id = 4").selectExpr(
        "nearest_lang = 'und'", "rejected", "lang", "_fields", "`a.b`"
    )
    assert_same_rows(unknown_df, [(False, True, "lang", "_fields", "a.b")])


def test_handles_empty_tables_and_ties(spark, model):
    assert identify_languages(texts_table(spark, []), model).count() == 0
    texts_df = texts_table(spark, [(1, "same")])
    for rows, language in ([], "und"), ([("b", "same"), ("a", "same")], "a"):
        fitted = fit_language_centroids(table(spark, LABELLED_SCHEMA, rows), passes=1)
        assert_same_rows(
            identify_languages(texts_df, fitted).select("language"), [(language,)]
        )


def test_minimal_sample_covers_all_languages_and_model_size_is_limited(
    spark, monkeypatch
):
    training_df = table(spark, LABELLED_SCHEMA, TRAINING_ROWS)
    assert set(
        fit_language_centroids(training_df, sample_texts=0, passes=0).languages
    ) == {"early", "two scripts"}
    monkeypatch.setattr(language_id, "MAX_MODEL_VALUES", 4 * CharNgramHasher().buckets)
    with pytest.raises(InputError, match="languages"):
        fit_language_centroids(training_df)


def test_job_accuracy_on_held_out_documents(spark, data_dir):
    languages = {row["doc_id"]: row["lang"] for row in load(data_dir, "documents")}
    rows = collect_rows(plans.predict_languages(spark, data_dir))
    assert sorted(row[:2] for row in rows) == [
        (n, zlib.crc32(b"%d" % n) % 3 == 1) for n in sorted(languages)
    ]
    assert all(0 <= score <= 1 for *_, score, _ in rows)
    held_out = [
        (predicted == languages[doc_id], rejected)
        for doc_id, is_held_out, predicted, _, rejected in rows
        if is_held_out
    ]
    accuracy, rejection_rate = np.mean(held_out, axis=0)
    assert accuracy > 0.97 and rejection_rate < 0.05


@pytest.mark.parametrize("block", [1, 2, 3, 7])
def test_ngrams_are_counted_exactly_once_across_block_boundaries(monkeypatch, block):
    monkeypatch.setattr(char_grams, "BLOCK_CHARACTERS", block)
    texts = [
        "",
        "a",
        *(random_text(EARLY + GREEK + ".1", seed, seed) for seed in range(12)),
    ]
    for text, (buckets, counts) in zip(
        texts, CharNgramHasher().counts(pa.array(texts)), strict=True
    ):
        assert dict(zip(buckets.tolist(), counts.tolist())) == reference_counts(text)


def test_save_load_round_trip_preserves_trained_and_empty_models(
    spark, model, tmp_path
):
    texts = pa.array(
        [
            "",
            *(
                random_text(alphabet, 777)
                for alphabet in (EARLY, LATE, CYRILLIC, GREEK)
            ),
        ]
    )
    for fitted in (
        model,
        fit_language_centroids(
            table(spark, LABELLED_SCHEMA, []), grams=CharNgramHasher(2, 8)
        ),
    ):
        language_id.save_language_centroids(spark, fitted, str(tmp_path))
        loaded = language_id.load_language_centroids(spark, str(tmp_path))
        assert (loaded.grams, loaded.radii, loaded.judge(texts)) == (
            fitted.grams,
            fitted.radii,
            fitted.judge(texts),
        )
