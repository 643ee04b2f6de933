"""Scores documents by their likelihood under a subword unigram model, with a word-level baseline.

Each text is split into ASCII-lowercased words followed by one end token. Pieces never cross word
boundaries, so a document's lattice factorises into per-word lattices, and a repeated word only
needs to be scored once.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.llm.arrays import list_array
from reelmatch.llm.chunks import batch_chunks, chunked_udf, struct_array
from reelmatch.llm.columns import sanitize_text, expand_struct
from reelmatch.llm.lattice import Subwords
from reelmatch.llm.words import Words
from reelmatch.operators.keyed import lookup_join
from reelmatch.scratch import materialize

# The most frequent words are shipped in the task closure. These limits cap that lookup table at 26 MB.
MAX_COMMON_WORDS = 500_000
MAX_COMMON_WORD_BYTES = 32


@dataclass(frozen=True)
class LanguageModel:
    """A unigram model fitted on `documents` texts with `tokens` total tokens and `types` distinct tokens."""

    subwords: Subwords
    end_score: float
    word_counts: DataFrame
    common_words: pa.Table
    documents: int
    tokens: int
    types: int


def fit_language_model(
    documents: DataFrame,
    subwords: Subwords,
    passes: int = 3,
    max_common_words: int = MAX_COMMON_WORDS,
) -> LanguageModel:
    """Count the words in the corpus and re-estimate the scores of `subwords` from those counts.

    The vocabulary is fixed. Runs `passes` expectation-maximisation (EM) iterations over the word
    counts, with the initial scores as a prior; `passes=0` skips re-estimation.
    Duplicate rows are counted. For empty input, the model falls back to the prior.
    """
    texts_df = documents.select(sanitize_text().alias("text"))
    partial_counts_df = texts_df.mapInArrow(_count_words, "word string, count long")
    word_counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )

    frequency_bin = F.floor(F.log(1.25, "count")).alias("level")
    histogram = word_counts_df.groupBy(frequency_bin).agg(
        F.count("*").alias("types"), F.sum("count").alias("tokens")
    )
    histogram = histogram.toArrow().sort_by([("level", "descending")]).to_pydict()
    rare_bins = np.array(histogram["level"])[
        np.cumsum(histogram["types"]) > max_common_words
    ]
    is_common = (frequency_bin > int(rare_bins.max(initial=-1))) & (
        F.octet_length("word") <= MAX_COMMON_WORD_BYTES
    )

    n_documents = texts_df.count()
    n_words = sum(histogram["tokens"])
    prior = len(subwords.scores) * np.exp(subwords.scores)
    n_pieces = n_words + 1
    for _ in range(passes):
        piece_counts = prior + _expected_piece_counts(word_counts_df, subwords)
        subwords, n_pieces = (
            replace(subwords, scores=np.log(piece_counts / piece_counts.sum())),
            piece_counts.sum(),
        )
    end_prob = (n_documents + 1) / (n_documents + 1 + n_pieces)
    subwords = replace(subwords, scores=subwords.scores + math.log1p(-end_prob))

    log_prob_udf = chunked_udf(
        lambda words: pa.array(subwords.log_probabilities(words)), "double"
    )
    return LanguageModel(
        subwords=subwords,
        end_score=math.log(end_prob),
        word_counts=word_counts_df,
        common_words=word_counts_df.where(is_common)
        .withColumn("score", log_prob_udf("word"))
        .toArrow(),
        documents=n_documents,
        tokens=n_words + n_documents,
        types=sum(histogram["types"]) + (n_documents > 0),
    )


def score_likelihood(
    documents: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and the likelihood of `text` for every row, including duplicates.

    - `score`: the log10 probability of the text, summed over all subword segmentations;
    - `base_score`: its log10 probability under a word unigram model with add-one smoothing;
    - `n_tokens`, `n_known`: the number of tokens, and how many of them were seen in training.

    A null or blank text consists of just the end token. Texts are not shuffled: common words use a
    map-side lookup, and only rare words are joined with the word counts table.
    """
    input_df = documents.select(
        F.struct(*keep).alias("kept"), sanitize_text().alias("text")
    )
    sums = chunked_udf(_TextSums(model), _TextSums.SCHEMA)("text")
    sums_df = materialize(
        expand_struct(input_df, sums)
        .drop("text")
        .withColumn("row", F.monotonically_increasing_id())
    )

    rare_words_df = sums_df.select("row", F.explode("rare_words").alias("word"))
    rare_sums_df = (
        lookup_join(rare_words_df, model.word_counts, "word", "inner", spread_by="row")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
        )
    )
    n_tokens = F.col("n_words") + 1
    log_counts = (
        F.col("log_counts")
        + F.zeroifnull("rare_log_counts")
        + math.log10(model.documents + 1)
    )
    metrics = {
        "n_tokens": n_tokens,
        "n_known": F.col("n_common")
        + F.zeroifnull("n_rare")
        + int(model.documents > 0),
        "base_score": log_counts
        - n_tokens * math.log10(model.tokens + model.types + 1),
        "score": (F.col("log_probability") + model.end_score) / math.log(10),
    }
    return sums_df.join(rare_sums_df, "row", "left").select(
        *(F.col("kept")[name].alias(name) for name in keep if name not in metrics),
        *(column.alias(name) for name, column in metrics.items()),
    )


class _TextSums:
    """Computes map-side word aggregates for each text and lists the rare words whose counts need a join."""

    SCHEMA = "n_words long, n_common long, log_counts double, log_probability double, rare_words array<string>"

    def __init__(self, model: LanguageModel):
        self._subwords = model.subwords
        self._common = model.common_words.combine_chunks()

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = Words(pc.ascii_lower(texts))
        indices = pc.index_in(words.distinct, self._common["word"].cast(pa.string()))
        counts = self._common["count"].take(indices).fill_null(0).to_numpy()
        scores = self._common["score"].take(indices).fill_null(0).to_numpy().copy()
        scores[counts == 0] = self._subwords.log_probabilities(
            words.distinct.filter(counts == 0)
        )
        is_rare = (counts == 0)[words.ids]
        n_rare = words.sums(is_rare).astype(np.int64)
        return struct_array(
            n_words=words.counts,
            n_common=words.counts - n_rare,
            log_counts=words.sums(np.log10(counts + 1)[words.ids]),
            log_probability=words.sums(scores[words.ids]),
            rare_words=list_array(words.flat.filter(is_rare), n_rare),
        )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batch_chunks(batches):
        word_counts = Words(pc.ascii_lower(chunk["text"])).flat.value_counts()
        yield pa.record_batch(word_counts.flatten(), ["word", "count"])


def _expected_piece_counts(word_counts_df: DataFrame, subwords: Subwords) -> np.ndarray:
    """Compute each piece's expected corpus count (the E-step). Each task emits at most one row per piece."""

    def count_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(subwords.scores))
        for batch in batches:
            counts += subwords.expected_counts(batch["word"], batch["count"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    totals_df = (
        word_counts_df.mapInArrow(count_pieces, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
    )
    piece_ids, piece_counts = (
        column.to_numpy() for column in totals_df.toArrow().columns
    )
    return np.bincount(piece_ids, piece_counts, len(subwords.scores))
