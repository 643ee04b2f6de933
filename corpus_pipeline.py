"""Corpus pipeline from raw documents to shuffled token ids: filter, deduplicate documents and passages, mix, tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is
the data directory. Every stage except the last returns the same columns as `docs`.

In every stage, empty input produces empty output and long texts are never truncated. Extra columns
pass through unchanged regardless of name; see `encode_as_tokens` for the one exception.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.llm import bpe, plans
from reelmatch.llm.columns import apply_preserving_columns
from reelmatch.llm.mixing import mix_sources, source_rates
from reelmatch.llm.near_dedup import drop_near_duplicates
from reelmatch.llm.quality import filter_by_quality
from reelmatch.llm.substring_dedup import remove_repeated_passages
from reelmatch.operators.naming import unique_column_name
from reelmatch.scratch import keeps_only_result, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text.

    Rows are scored on text only, so duplicates get the same result and nulls in other columns are ignored.
    """
    return filter_by_quality(
        docs,
        plans.train_quality_classifier(spark, sf_dir, docs),
        plans.QUALITY_THRESHOLD,
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Null and blank texts count as duplicates of each other. One row is kept per id, but all rows
    with a null id are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in earlier documents, and drop documents that lose all their words.

    Blank texts are kept and null texts become empty. Rows with the same id are not deduplicated against
    each other, and rows with a null id are excluded from matching. `n_chars` is recomputed.
    """

    def deduplicate_passages(df: DataFrame) -> DataFrame:
        return remove_repeated_passages(df).where(
            "n_removed = 0 OR n_removed < n_words"
        )

    deduplicated_df = apply_preserving_columns(
        docs, deduplicate_passages, "n_words", "n_removed"
    )
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample and downsample documents to weight each source by the square root of its size, then shuffle.

    Copies keep the original id, and duplicate rows get the same number of copies. A null source forms its own group.
    Null text has size 0, and sources with only null or empty texts are dropped.
    """
    return apply_preserving_columns(
        docs, lambda df: mix_sources(df, source_rates(df)), "copy", "shuffle_key"
    )


def encode_as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and a SHA-256 digest of the decoded tokens.

    Null and empty texts produce no tokens, and duplicate rows are kept. An input column whose name
    collides with one of the three output columns is prefixed with `input_`.
    """
    tokenizer = bpe.WordBpe(plans.tokenizer_path(plans.BPE_FILE))
    tokens_col = unique_column_name(docs, "_tokens")
    output_cols = {
        "token_ids": F.col(f"{tokens_col}.ids"),
        "n_tokens": F.size(f"{tokens_col}.ids").cast("long"),
        "decoded_sha256": F.sha2(f"{tokens_col}.decoded", 256),
    }
    renames = {
        name: unique_column_name(docs, f"input_{name}")
        for name in docs.columns
        if name.lower() in output_cols
    }
    encoded_df = docs.withColumnsRenamed(renames).withColumn(
        tokens_col, bpe.round_trip("text", tokenizer)
    )
    return encoded_df.withColumns(output_cols).drop("text", tokens_col)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", encode_as_tokens),
]


@keeps_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table, materializing each intermediate result as Parquet."""
    docs = plans.read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
