"""Predefined corpus jobs. Each is a `(spark, data_dir) -> DataFrame` function that processes full tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.llm import bpe
from reelmatch.llm.chunks import use_small_arrow_batches
from reelmatch.llm.collocations import mine_collocations
from reelmatch.llm.columns import normalize_whitespace, sanitize_text
from reelmatch.llm.fingerprints import compare_versions
from reelmatch.llm.hard_negatives import mine_hard_negatives
from reelmatch.llm.language_id import fit_language_centroids, identify_languages
from reelmatch.llm.language_model import fit_language_model, score_likelihood
from reelmatch.llm.lattice import Subwords
from reelmatch.llm.mixing import mix_sources, source_rates
from reelmatch.llm.near_dedup import near_duplicate_classes
from reelmatch.llm.neighbours import nearest_neighbours
from reelmatch.llm.quality import QualityModel, fit_quality_model, score_quality
from reelmatch.llm.substring_dedup import remove_repeated_passages
from reelmatch.llm.url_filter import ALLOW, BLOCK, apply_url_rules, site_rule
from reelmatch.operators.costly import repartition_across_cores
from reelmatch.validation import InputError

URL_RULES = (
    site_rule(ALLOW, "com", "/"),
    site_rule(BLOCK, "example.com", "/en/"),
    site_rule(ALLOW, "www.example.com", "/en/"),
    site_rule(BLOCK, "net", "/es/"),
    site_rule(BLOCK, "net", "/fr/"),
)
QUALITY_THRESHOLD = 0.3
PRUNING_FACTOR = 2.0
BPE_FILE = "word_bpe_49k.json"
SUBWORD_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`, and configure the session to use small Arrow batches for long texts."""
    use_small_arrow_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row's `doc_id` hashes to `fold` out of `n_folds`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def train_quality_classifier(
    spark: SparkSession, data_dir: str, documents: DataFrame
) -> QualityModel:
    """Fit a quality model on the labelled `documents`, holding out one of five folds."""
    return fit_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels").where(~in_fold(0, 5))
    )


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule in `URL_RULES` that matches its URL."""
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, and return word counts and a digest of the remaining text."""
    deduped = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(
        documents, train_quality_classifier(spark, data_dir, documents)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", predicted.alias("predicted")
    )


def score_document_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's likelihood under a language model trained on six of seven folds of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    subwords = Subwords.from_sentencepiece(tokenizer_path(SUBWORD_FILE, tokenizer_dir))
    model = fit_language_model(documents.where(~in_fold(2, 7)), subwords)
    return score_likelihood(documents, model).select(
        "doc_id",
        in_fold(2, 7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % 20 == 0), 20, PRUNING_FACTOR
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = bpe.WordBpe(tokenizer_path(BPE_FILE, tokenizer_dir))
    documents = repartition_across_cores(
        read_corpus_table(spark, data_dir, "documents")
    )
    return documents.select(
        "doc_id", bpe.round_trip("text", tokenizer).alias("tokens")
    ).select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2("tokens.packed", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates into classes, and flag the document to keep in each."""
    classes = near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))
    return classes.withColumn("keep", F.col("doc_id") == F.col("class_id"))


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shuffled, corpus-sized mixture, weighting each source by the square root of its size."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(documents, source_rates(documents))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language by nearest centroid, fitted on two of three folds, and flag outliers."""
    documents = repartition_across_cores(
        read_corpus_table(spark, data_dir, "documents")
    )
    scored = identify_languages(
        documents, fit_language_centroids(documents.where(~in_fold(1, 3)))
    )
    predicted = F.col("nearest_lang").alias("lang_pred")
    return scored.select(
        "doc_id", in_fold(1, 3).alias("held_out"), predicted, "score", "rejected"
    )


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine positives and hard negatives for each embedding whose id is divisible by 100."""
    return mine_hard_negatives(embeddings, is_anchor=F.col("vec_id") % 100 == 0)


def mine_embedding_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `training_triples` on the embeddings table, using its existing labels."""
    return training_triples(read_corpus_table(spark, data_dir, "embeddings"))


def rank_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 most cohesive bigrams and trigrams that occur at least 10 times."""
    return mine_collocations(read_corpus_table(spark, data_dir, "documents"))


def compare_with_edit_and_next(versions: DataFrame) -> DataFrame:
    """Fingerprint each `text` and its `edited` version, and score the similarity of `text` to `edited` and `next`."""
    compared = versions.withColumns(
        {
            "to_edited": compare_versions("text", "edited"),
            "to_next": compare_versions("text", "next"),
        }
    )
    return compared.select(
        "doc_id",
        F.length(sanitize_text()).cast("long").alias("n_chars"),
        F.sha2(sanitize_text("edited"), 256).alias("edited_sha256"),
        F.col("to_edited.old_fingerprint").alias("fingerprint"),
        F.col("to_edited.new_fingerprint").alias("edited_fingerprint"),
        F.col("to_edited.likeness").alias("near_edited"),
        F.col("to_next.likeness").alias("near_next"),
    )
