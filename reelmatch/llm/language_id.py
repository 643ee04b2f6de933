"""Language identification with a nearest-centroid classifier and several centroids per language.

Texts are TF-IDF vectors of character n-grams. Each language's training texts are clustered by
spherical k-means (Dhillon and Modha, 2001), so a language with several scripts or styles gets a
centroid for each. A text that is too far from its nearest centroid is rejected.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmatch.llm.char_grams import CharNgramHasher
from reelmatch.llm.chunks import chunked_udf, struct_array
from reelmatch.llm.columns import UNDETERMINED, sanitize_text, expand_struct
from reelmatch.scratch import materialize, temporary_tables
from reelmatch.session import get_parallelism
from reelmatch.sinks.tables import Table, publish
from reelmatch.validation import InputError

SAMPLE_TEXTS = 2_000

# Number of candidate texts per language from which the initial centroids are selected.
SEED_CANDIDATES = 64

# Cap the model size because the centroids are sent to every executor (256 MB at this limit).
MAX_MODEL_VALUES = 2**26

# Lower bound on the standard deviation of distances, in case training texts are nearly identical.
MIN_SPREAD = 0.03


class DistanceThreshold(NamedTuple):
    """A language's rejection threshold (radius), linear in the log of a text's bucket count.

    A short text contains few of its language's n-grams, so its distance is larger than a long text's.
    """

    intercept: float
    slope: float
    least_size: float
    greatest_size: float

    def at(self, size: float) -> float:
        """Return the threshold for `size`, clamping `size` to the range seen in training."""
        return self.intercept + self.slope * min(
            max(size, self.least_size), self.greatest_size
        )


@dataclass(frozen=True)
class LanguageCentroids:
    """Fitted model: unit-norm `centroids` (one per column), their `languages`, and per-language `radii`."""

    grams: CharNgramHasher
    idf: np.ndarray
    languages: np.ndarray
    centroids: np.ndarray
    radii: dict[str, DistanceThreshold] = field(default_factory=dict)

    def cosines(self, buckets: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the cosine similarity between a sparse text vector and each centroid."""
        return np.einsum("b,bc->c", weights, self.centroids.take(buckets, axis=0))

    def judge(self, texts: pa.Array) -> pa.Array:
        """Classify each text, returning `nearest_lang`, the cosine similarity `score` and a `rejected` flag."""
        nearest = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        for row, (buckets, weights) in enumerate(self.grams.vectors(texts, self.idf)):
            if len(buckets) and len(self.languages):
                cosines = self.cosines(buckets, weights)
                nearest[row], scores[row] = self.languages[cosines.argmax()], min(
                    cosines.max(), 1
                )
                threshold = self.radii[nearest[row]].at(np.log(len(buckets)))
                rejected[row] = 1 - scores[row] >= min(threshold, 1)
        return struct_array(
            nearest_lang=pa.array(nearest, pa.string()), score=scores, rejected=rejected
        )


def identify_languages(documents: DataFrame, model: LanguageCentroids) -> DataFrame:
    """Add the columns `nearest_lang`, `score` (cosine similarity), `rejected` and `language`.

    `language` is the nearest language, or 'und' if the text is rejected by its distance threshold.
    Null texts and texts without letters get 'und' in both columns and score 0, as do all texts if
    the model is empty. Ties are broken by language name. Each row is classified independently from
    its `text` alone, without a shuffle, so duplicate rows get identical results.
    """
    classify_udf = chunked_udf(
        model.judge, "nearest_lang string, score double, rejected boolean"
    )
    scored_df = expand_struct(
        documents, classify_udf(F.when(_has_letter(), sanitize_text()).otherwise(""))
    )
    return scored_df.withColumn(
        "language",
        F.when(F.col("rejected"), UNDETERMINED).otherwise(F.col("nearest_lang")),
    )


@temporary_tables()
def fit_language_centroids(
    documents: DataFrame,
    clusters: int = 4,
    passes: int = 3,
    tolerance: float = 4.0,
    sample_texts: int = SAMPLE_TEXTS,
    grams: CharNgramHasher = CharNgramHasher(),
) -> LanguageCentroids:
    """Fit up to `clusters` centroids per `lang` on `text`, using `passes` k-means iterations.

    Rows with a null `lang` or without letters are ignored. Document frequencies are computed over
    all other rows. Centroids and thresholds are fitted on a hash-based sample of up to roughly
    `sample_texts` distinct texts per language, which is never collected to one task or the driver.
    Each threshold is `tolerance` standard deviations above the expected distance.

    Raises `InputError` if the number of languages would make the model exceed `MAX_MODEL_VALUES`.
    """
    train_df = documents.where(F.col("lang").isNotNull() & _has_letter())
    train_df = train_df.select(
        sanitize_text(F.col("lang").cast("string")).alias("lang"),
        sanitize_text().alias("text"),
    )
    cutoffs = _sample_cutoffs(
        train_df, sample_texts, MAX_MODEL_VALUES // (clusters * grams.buckets)
    )
    if not cutoffs:
        return LanguageCentroids(
            grams,
            np.ones(grams.buckets),
            np.empty(0, object),
            np.empty((grams.buckets, 0)),
        )

    cutoff = F.map_from_arrays(F.lit(list(cutoffs)), F.lit(list(cutoffs.values())))[
        F.col("lang")
    ]
    deduplicated_df = train_df.where(_draw() <= cutoff).distinct()
    sample_df = materialize(
        deduplicated_df.repartition(get_parallelism(documents.sparkSession), "text")
    )
    model = _init_centroids(sample_df, clusters, grams, _idf(train_df, grams))
    for _ in range(passes):
        model = _update_centroids(model, sample_df)
    model = _drop_impure_clusters(model, sample_df)
    return replace(model, radii=_fit_radii(model, sample_df, tolerance))


def save_language_centroids(
    spark: SparkSession, model: LanguageCentroids, path: str
) -> None:
    """Overwrite the table at `path` with `model` so that other jobs can use it without refitting.

    The first row has a null `lang` and stores the IDF weights. Each remaining row stores one centroid.
    """
    langs = [None, *model.languages]
    columns = {
        "place": np.arange(len(langs)),
        "longest": np.full(len(langs), model.grams.longest),
        "lang": pa.array(langs, pa.string()),
        "radius": pa.array(
            [model.radii.get(lang) for lang in langs], pa.list_(pa.float64())
        ),
        "weights": list(
            np.vstack([model.idf, model.centroids.T]).astype(np.float32, order="C")
        ),
    }
    publish(spark.createDataFrame(pa.table(columns)), path)


def load_language_centroids(spark: SparkSession, path: str) -> LanguageCentroids:
    """Load the latest model written to `path` by `save_language_centroids`."""
    table = Table(spark, path).read().toArrow().sort_by("place")
    weights = (
        table["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )
    grams = CharNgramHasher(
        table["longest"][0].as_py(), weights.shape[1].bit_length() - 1
    )
    langs = table["lang"].to_numpy()[1:]
    threshold_params = table["radius"].to_pylist()[1:]
    radii = {
        lang: DistanceThreshold(*params)
        for lang, params in zip(langs, threshold_params)
    }
    return LanguageCentroids(grams, weights[0], langs, weights[1:].T.copy(), radii)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _draw() -> Column:
    """Hash `text` to a uniform value in [0, 1) for deterministic sampling."""
    return F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53


def _sample_cutoffs(
    train_df: DataFrame, sample_texts: int, max_languages: int
) -> dict[str, float]:
    """Return the inclusive `_draw` cutoff per language, sorted by name. Each samples at least one text."""
    cutoff = F.greatest(sample_texts / F.approx_count_distinct("text"), F.min(_draw()))
    cutoff_rows = (
        train_df.groupBy("lang").agg(cutoff).orderBy("lang").take(max_languages + 1)
    )
    if len(cutoff_rows) > max_languages:
        raise InputError(
            f"Over {max_languages} languages need fewer clusters or n-gram buckets"
        )
    return dict(map(tuple, cutoff_rows))


def _idf(train_df: DataFrame, grams: CharNgramHasher) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each bucket."""

    def count_documents(batch: pa.RecordBatch, frequencies: np.ndarray) -> None:
        frequencies[-1] += len(batch)
        for buckets, _ in grams.counts(batch["text"]):
            frequencies[buckets] += 1

    doc_counts = _sum_partition_arrays(
        train_df.select("text"), count_documents, (grams.buckets + 1,)
    )
    return (1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))).astype(np.float32)


def _init_centroids(
    sample_df: DataFrame, clusters: int, grams: CharNgramHasher, idf: np.ndarray
) -> LanguageCentroids:
    """Greedily select seed texts per language, maximising the candidates' similarity to their nearest seed."""

    def select_seeds(candidates: pa.Table) -> pa.Table:
        vectors = np.zeros((candidates.num_rows, grams.buckets), np.float32)
        for vector, (buckets, weights) in zip(
            vectors, grams.vectors(candidates.sort_by("place")["text"], idf)
        ):
            vector[buckets] = weights
        cosines, seeds = vectors @ vectors.T, []
        for _ in range(clusters):
            seeds.append(
                np.maximum(cosines, cosines[seeds].max(axis=0, initial=0))
                .sum(axis=1)
                .argmax()
            )
        return pa.table(
            {"lang": candidates["lang"][:1], "seeds": [vectors[seeds].ravel()]}
        )

    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(_draw()))
    candidates_df = sample_df.withColumn("place", row_number).where(
        F.col("place") <= SEED_CANDIDATES
    )
    seed_table = (
        candidates_df.groupBy("lang")
        .applyInArrow(select_seeds, "lang string, seeds array<float>")
        .toArrow()
        .sort_by("lang")
    )
    centroids = (
        seed_table["seeds"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, grams.buckets)
    )
    return LanguageCentroids(
        grams, idf, seed_table["lang"].to_numpy().repeat(clusters), centroids.T.copy()
    )


def _update_centroids(
    model: LanguageCentroids, sample_df: DataFrame
) -> LanguageCentroids:
    """Run one spherical k-means iteration within each language, dropping empty clusters."""

    def accumulate_vectors(batch: pa.RecordBatch, sums: np.ndarray) -> None:
        vectors = model.grams.vectors(batch["text"], model.idf)
        for lang, (buckets, weights) in zip(batch["lang"].to_pylist(), vectors):
            centroid_ids = np.flatnonzero(model.languages == lang)
            sums[
                centroid_ids[model.cosines(buckets, weights)[centroid_ids].argmax()],
                buckets,
            ] += weights

    totals = _sum_partition_arrays(
        sample_df, accumulate_vectors, model.centroids.shape[::-1]
    )
    norms = np.linalg.norm(totals, axis=1)
    centroids = (totals[norms > 0].T / norms[norms > 0]).astype(np.float32, order="C")
    return replace(model, languages=model.languages[norms > 0], centroids=centroids)


def _sum_partition_arrays(
    rows: DataFrame,
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate each partition into an array of `shape`, updated in place by `accumulate`, and sum the arrays."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            accumulate(batch, sums)
        indices = np.flatnonzero(sums)
        yield from pa.table({"place": indices, "value": sums.flat[indices]}).to_batches(
            2**18
        )

    sparse_sums = (
        rows.mapInArrow(sum_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    dense_sums = np.zeros(shape)
    dense_sums.flat[sparse_sums[0].to_numpy()] = sparse_sums[1].to_numpy()
    return dense_sums


def _with_distances(sample_df: DataFrame, model: LanguageCentroids) -> DataFrame:
    """Add centroid distance columns to each labelled text.

    - `nearest`: the index of the nearest centroid;
    - `is_own`: whether a centroid of the labelled language is nearest, including ties;
    - `distance`: the cosine distance to the nearest centroid of the labelled language;
    - `size`: the log of the text's bucket count.
    """

    def compute_distances(langs: pa.Array, texts: pa.Array) -> pa.Array:
        vectors = model.grams.vectors(texts, model.idf)
        cosines, sizes = map(
            np.array,
            zip(*((model.cosines(*vector), len(vector[0])) for vector in vectors)),
        )
        own_cosine = np.where(
            langs.to_numpy(zero_copy_only=False)[:, None] == model.languages, cosines, 0
        ).max(axis=1)
        nearest = cosines.argmax(axis=1)
        is_own = own_cosine == cosines.max(axis=1)
        return struct_array(
            nearest=nearest, is_own=is_own, distance=1 - own_cosine, size=np.log(sizes)
        )

    distance_udf = chunked_udf(
        compute_distances, "nearest long, is_own boolean, distance float, size double"
    )
    return expand_struct(sample_df, distance_udf("lang", "text"))


def _drop_impure_clusters(
    model: LanguageCentroids, sample_df: DataFrame
) -> LanguageCentroids:
    """Drop clusters with a purity of 0.5 or less, such as those formed by mislabelled texts.

    Every language keeps its purest centroid.
    """
    purity_table = (
        _with_distances(sample_df, model)
        .groupBy("nearest")
        .agg(F.avg(F.col("is_own").cast("int")))
        .toArrow()
    )
    purity = np.zeros(len(model.languages))
    purity[purity_table[0].to_numpy()] = purity_table[1].to_numpy()
    max_purity = [
        purity[model.languages == language].max() for language in model.languages
    ]
    keep_mask = (purity > 0.5) | (purity == max_purity)
    return replace(
        model,
        languages=model.languages[keep_mask],
        centroids=model.centroids.compress(keep_mask, axis=1),
    )


def _fit_radii(
    model: LanguageCentroids, sample_df: DataFrame, tolerance: float
) -> dict[str, DistanceThreshold]:
    slope = F.zeroifnull(F.regr_slope("distance", "size"))
    residual_variance = F.var_pop("distance") - slope * F.covar_pop("distance", "size")
    residual_std = F.sqrt(F.greatest(residual_variance, F.lit(MIN_SPREAD**2)))
    intercept = F.avg("distance") - slope * F.avg("size") + tolerance * residual_std
    params_df = (
        _with_distances(sample_df, model)
        .groupBy("lang")
        .agg(intercept, slope, F.min("size"), F.max("size"))
    )
    return {
        language: DistanceThreshold(*params)
        for language, *params in params_df.take(len(model.languages))
    }
