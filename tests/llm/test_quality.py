"""Test the conditional random field (CRF) against brute-force enumeration and the classifier on held-out labels."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from reelmatch.llm import plans
from reelmatch.llm.crf import ChainModel, SequenceBatch
from reelmatch.llm.line_features import extract_line_features
from reelmatch.llm.quality import fit_quality_model, filter_by_quality, score_quality
from tests.llm.support import (
    TEXT_SCHEMA,
    random_prose,
    texts_table,
    with_clashing_columns,
)
from tests.support.compare import load, collect_rows
from tests.support.rows import table

LABEL_SCHEMA = "doc_id long, quality int"


def make_corrupted_text(seed, num_words):
    """Generate synthetic low-quality text by uppercasing each word and appending "!!"."""
    return " ".join(
        f"{word}!!" for word in random_prose(seed, num_words).upper().split()
    )


@pytest.fixture(scope="module")
def model(spark):
    bad_rows = [
        (
            n,
            f"{random_prose(n, 8)}\n{make_corrupted_text(n, 60)}\n{random_prose(-n, 8)}",
        )
        for n in range(0, 120, 2)
    ]
    good_rows = [(n, random_prose(n, 40 + n)) for n in range(1, 120, 2)]
    edge_case_rows = [
        good_rows[0],
        (None, "no id"),
        (200, None),
        (201, ""),
        (202, "no label"),
    ]
    labels = [
        *((n, n % 2) for n in range(120)),
        (0, 1),
        (None, 1),
        (200, 1),
        (201, 0),
        (202, None),
        (999, 0),
    ]
    return fit_quality_model(
        texts_table(spark, [*bad_rows, *good_rows, *edge_case_rows]),
        table(spark, LABEL_SCHEMA, labels),
    )


def make_random_crf():
    sample_normal = np.random.default_rng(0).normal
    return ChainModel(sample_normal(size=11)), SequenceBatch(
        sample_normal(size=(9, 2)), np.array([3, 0, 1, 5])
    )


def test_marginals_match_brute_force_enumeration():
    crf, batch = make_random_crf()
    expected = []
    for emissions in np.split(crf.emissions(batch), [3, 4]):
        paths = np.array(list(product((0, 1), repeat=len(emissions))))
        scores = [
            emissions[:, 1] @ path
            + sum(crf.transitions[step] for step in pairwise(path))
            for path in paths
        ]
        expected.extend(np.exp(scores) @ paths / np.exp(scores).sum())
    assert crf.marginals(batch) == pytest.approx(expected)


def test_long_sequence_marginals_match_local_windows_without_affecting_other_sequences():
    (crf, short_batch), sample_normal = (
        make_random_crf(),
        np.random.default_rng(1).normal,
    )
    features = np.concatenate([sample_normal(size=(300_001, 2)), short_batch.features])
    marginals = crf.marginals(SequenceBatch(features, np.array([300_001, 3, 0, 1, 5])))
    assert marginals[-9:].tolist() == crf.marginals(short_batch).tolist()
    for index in (100, 2**17, 299_900):
        window = SequenceBatch(features[index - 100 : index + 101], np.array([201]))
        assert marginals[index] == pytest.approx(crf.marginals(window)[100])


def test_gradient_matches_finite_differences():
    (crf, batch), labels = make_random_crf(), np.array([1, 0, 0, 1, 1, 1, 0, 1, 0])
    loss, gradient = crf.loss(batch, labels)
    perturbed_losses = [
        ChainModel(crf.parameters + delta).loss(batch, labels)[0]
        for delta in 1e-6 * np.eye(11)
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [random_prose(500, 25), make_corrupted_text(501, 40), random_prose(502, 10)]
    ((_, _, score, line_scores),) = collect_rows(
        score_quality(table(spark, TEXT_SCHEMA, [(1, "\n\n".join(lines))]), model)
    )
    assert [value > 0.5 for value in line_scores] == [True, False, True]
    assert score == pytest.approx(
        np.average(line_scores, weights=[len(line) for line in lines])
    )


def test_handles_edge_case_rows_and_column_collisions(spark, model):
    rows = [
        (None, random_prose(1, 200_000, 10)),
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, make_corrupted_text(2, 50)),
        (4, make_corrupted_text(2, 50)),
    ]
    documents_df = with_clashing_columns(
        table(spark, TEXT_SCHEMA, rows), "score", "_fields"
    )
    scored_df = score_quality(documents_df, model)
    long, null, empty, blank, corrupted, duplicate = (
        score for (score,) in collect_rows(scored_df.select("score"))
    )
    assert (
        long > 0.7 and null == empty == blank == 0 and 0 < corrupted == duplicate < 0.3
    )
    assert scored_df.columns == [*documents_df.columns, "line_scores"]
    filtered_df = filter_by_quality(documents_df, model, 0.3).drop("text")
    assert collect_rows(filtered_df) == [(None, "score", "_fields", "a.b")]


@pytest.mark.parametrize("rows, bounds", [([], {}), ([(1, "a\nb")], {"max_lines": 1})])
def test_score_is_neutral_without_training_examples(spark, rows, bounds):
    model = fit_quality_model(
        table(spark, TEXT_SCHEMA, rows), table(spark, LABEL_SCHEMA, [(1, 0)]), **bounds
    )
    assert score_quality(table(spark, TEXT_SCHEMA, [(1, "a\nb")]), model).first()[
        "score"
    ] == pytest.approx(0.5)
    assert score_quality(table(spark, TEXT_SCHEMA, []), model).count() == 0


def test_held_out_accuracy(spark, large_data_dir):
    label_by_id = {
        row["doc_id"]: row["quality"] for row in load(large_data_dir, "labels")
    }
    rows = collect_rows(plans.classify_quality(spark, large_data_dir))
    assert len(rows) == len(load(large_data_dir, "documents"))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in rows
    )
    for label in (0, 1):
        correct = [
            predicted == label
            for n, is_held_out, _, predicted in rows
            if is_held_out and label_by_id.get(n) == label
        ]
        assert len(correct) > 50 and np.mean(correct) > 0.97


def reference_score(text, model):
    """Score a text with a sequential forward-backward pass, using the features of each line and its neighbours."""
    lines = extract_line_features(pa.array([text]))
    weights = model.labeller.parameters
    features = np.pad((lines.features - model.mean) / model.spread, ((1, 1), (0, 0)))
    emissions = [
        np.exp([0, weights[4] + weights[5:] @ features[n : n + 3].ravel()])
        for n in range(len(lines.chars))
    ]
    transitions = np.exp(weights[:4].reshape(2, 2))
    forward, backward = [emissions[0]], [np.ones(2)]
    for forward_emission, backward_emission in zip(emissions[1:], emissions[::-1]):
        forward.append(forward[-1] @ transitions * forward_emission / forward[-1].sum())
        backward.append(
            transitions @ (backward[-1] * backward_emission) / backward[-1].sum()
        )
    state_weights = np.array(forward) * np.array(backward[::-1])
    return np.average(
        state_weights[:, 1] / state_weights.sum(axis=1), weights=lines.chars
    )


def test_job_scores_match_reference(spark, data_dir):
    model = plans.train_quality_classifier(
        spark, data_dir, plans.read_corpus_table(spark, data_dir, "documents")
    )
    expected = {
        row["doc_id"]: reference_score(row["text"], model)
        for row in load(data_dir, "documents")
    }
    scores = dict(
        collect_rows(plans.classify_quality(spark, data_dir).select("doc_id", "score"))
    )
    assert scores == pytest.approx(expected, abs=1e-9)
