"""Scores document quality as the fraction of text rated good by a line-level conditional random field (CRF)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmatch.llm.arrays import list_array
from reelmatch.llm.chunks import chunked_udf, struct_array
from reelmatch.llm.columns import sanitize_text, expand_struct
from reelmatch.llm.crf import ChainModel, SequenceBatch, minimise
from reelmatch.llm.line_features import FEATURES, LineFeatures, extract_line_features
from reelmatch.scratch import materialize, temporary_tables


@dataclass(frozen=True)
class QualityModel:
    """A line-level CRF, with the `mean` and standard deviation (`spread`) used to standardise its features."""

    mean: np.ndarray
    spread: np.ndarray
    labeller: ChainModel

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's `line_scores` and their length-weighted mean as `score`."""
        lines = extract_line_features(texts)
        batch = SequenceBatch((lines.features - self.mean) / self.spread, lines.counts)
        line_scores = self.labeller.marginals(batch)
        good_chars, total_chars = (
            np.bincount(batch.owners, lines.chars * x, len(texts))
            for x in (line_scores, 1)
        )
        score = np.minimum(good_chars / np.maximum(total_chars, 1), 1.0)
        return struct_array(
            score=score, line_scores=list_array(line_scores, lines.counts)
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 200_000,
) -> QualityModel:
    """Fit a quality model on the documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Executors extract line features, and the driver fits the weights on a bounded, deterministic
    sample: at most `max_documents` whole documents and `max_lines` lines in total. Null ids and other
    label values are ignored, an id with both labels is treated as bad, and repeated rows are
    deduplicated. With no training examples, the model scores every line 0.5.
    """
    lines, document_labels = _training_sample(
        documents, labels, max_documents, max_lines
    )
    mean = np.zeros(len(FEATURES))
    std = np.ones(len(FEATURES))
    if len(lines.chars):
        mean = lines.features.mean(axis=0)
        std = np.maximum(lines.features.std(axis=0), 0.05)
    batch = SequenceBatch((lines.features - mean) / std, lines.counts)
    line_labels = _infer_line_labels(batch, lines.chars, document_labels)
    return QualityModel(mean, std, ChainModel.fit(batch, line_labels))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` and `line_scores` columns, with values from 0 to 1, to `documents` without a shuffle.

    A line's score is the probability that it is good, given all lines in its `text`; blank lines are
    not scored. A document's score is the length-weighted mean of its line scores, or 0 if its text is
    null or blank. Scores depend only on the text, so duplicate texts get the same score.
    """
    score_udf = chunked_udf(model.scores, "score double, line_scores array<double>")
    return expand_struct(documents, score_udf(sanitize_text()))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the unmodified rows of `documents` whose `score_quality` score is at least `threshold`."""
    score_udf = chunked_udf(lambda texts: model.scores(texts).field("score"), "double")
    return documents.where(score_udf(sanitize_text()) >= threshold)


@temporary_tables()
def _training_sample(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> tuple[LineFeatures, np.ndarray]:
    """Sample labelled documents and collect their line features and document labels."""

    def featurise(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        features = list_array(lines.features.ravel(), lines.counts * len(FEATURES))
        return struct_array(
            n_lines=lines.counts,
            chars=list_array(lines.chars, lines.counts),
            features=features,
        )

    hash_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(hash_order)
        .limit(max_documents)
    )
    texts = (
        documents.select("doc_id", sanitize_text().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.max("text").alias("text"))
    )
    features_col = chunked_udf(
        featurise, "n_lines long, chars array<int>, features array<float>"
    )("text")
    examples = materialize(expand_struct(texts, features_col).drop("text"))

    cumulative_lines = F.sum("n_lines").over(Window.orderBy(hash_order))
    line_counts = examples.select("doc_id", "n_lines").where(
        F.col("n_lines") <= max_lines
    )
    within_limit = line_counts.withColumn("total", cumulative_lines).where(
        F.col("total") <= max_lines
    )
    sample = (
        examples.join(F.broadcast(within_limit), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )

    chars, features = (
        sample[name].combine_chunks().flatten().to_numpy()
        for name in ("chars", "features")
    )
    lines = LineFeatures(
        sample["n_lines"].to_numpy(),
        chars,
        features.reshape(-1, len(FEATURES)).astype(float),
    )
    return lines, sample["quality"].to_numpy()


def _infer_line_labels(
    batch: SequenceBatch, line_lengths: np.ndarray, document_labels: np.ndarray
) -> np.ndarray:
    """Infer line-level labels from document-level labels.

    All lines of a good document are labelled good, and the longest line of a bad document is labelled
    bad. Its other lines may be fine (e.g. licence text), so they are classified by a logistic
    regression fitted on the lines with known labels.
    """
    targets = document_labels[batch.owners]
    max_lengths = np.zeros(len(document_labels), line_lengths.dtype)
    np.maximum.at(max_lengths, batch.owners, line_lengths)
    is_known = (targets == 1) | (line_lengths == max_lengths[batch.owners])
    sample_weights = (
        is_known
        * line_lengths
        / np.bincount(batch.owners, is_known * line_lengths)[batch.owners]
    )

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logit = weights[0] + batch.features @ weights[1:]
        log_normaliser = np.logaddexp(0, logit)
        error = sample_weights * (np.exp(logit - log_normaliser) - targets)
        return sample_weights @ (log_normaliser - targets * logit), np.append(
            error.sum(), error @ batch.features
        )

    weights = minimise(compute_loss_and_gradient, 1 + len(FEATURES), penalty=1.0)
    return np.where(is_known, targets, weights[0] + batch.features @ weights[1:] > 0)
