"""Text models that store term statistics as DataFrame rows, so the vocabulary needs no size limit.

Input DataFrames have a unique `key` column, a `data_split` and an array of distinct `terms`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.operators.keyed import lookup_join
from reelmatch.scratch import materialize

# Smooth each term's class counts with this many pseudo-observations, distributed by the class priors.
PRIOR_PSEUDOCOUNT = 200

# A term gets weight 0.5 when its mean label is this many standard errors from the global mean.
HALF_WEIGHT_STD_ERRORS = 3.5


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.where(F.col("data_split") == "train")


def with_predicted_class(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the naive Bayes prediction as `output_col`, or null if there are no training `labels`.

    Rows with no terms in the training vocabulary get the majority class.
    """
    examples = filter_training_rows(df).select(
        "terms", F.explode("labels").alias("label")
    )
    class_counts = materialize(
        examples.groupBy("label").agg(F.count("*").alias("size"))
    )
    total, majority_class = class_counts.agg(
        F.sum("size"), F.max_by("label", F.struct("size", "label"))
    ).first()

    term_counts = (
        examples.select("label", F.explode("terms").alias("term"))
        .groupBy("term", "label")
        .count()
    )
    prior = F.col("size") / (total or 1)
    # Relative to the weight of a class the term never occurs in, which is the same for all such classes.
    weight = F.log1p(F.col("count") / (PRIOR_PSEUDOCOUNT * prior))
    weights = lookup_join(
        term_counts,
        class_counts,
        "label",
        "inner",
        spread_by="term",
        sized_like=examples,
    ).select("term", "label", F.log(prior).alias("prior"), weight.alias("weight"))
    predictions = (
        lookup_join(_explode_terms(df, key), weights, "term", "inner", spread_by=key)
        .groupBy(key, "label", "prior")
        .agg(F.bround(F.col("prior") + F.sum("weight"), 9).alias("score"))
        .groupBy(key)
        .agg(F.max_by("label", F.struct("score", "label")).alias(output_col))
    )
    return df.join(predictions, key, "left").withColumn(
        output_col, F.coalesce(output_col, F.lit(majority_class))
    )


def with_term_effects(df: DataFrame, key: str, label_col: str) -> DataFrame:
    """Target-encode each row's terms against the numeric label as `total_effect` and `mean_effect`.

    Most terms are uninformative, so each is weighted by the significance of its effect. Training
    rows use leave-one-out encoding to avoid target leakage, so their features resemble unseen rows'.
    """
    mean, variance = (
        filter_training_rows(df).agg(F.avg(label_col), F.var_pop(label_col)).first()
    )
    residual = F.when(F.col("data_split") == "train", F.col(label_col) - (mean or 0.0))
    occurrences = _explode_terms(df.withColumn("own", residual), key, "own")
    term_stats = occurrences.groupBy("term").agg(
        F.count("own").alias("seen"), F.sum("own").alias("sum")
    )

    num_other_rows = F.nullifzero(F.col("seen") - F.col("own").isNotNull().cast("int"))
    effect = (F.col("sum") - F.zeroifnull("own")) / num_other_rows
    significance = (
        effect * effect * num_other_rows / (variance or 1.0) / HALF_WEIGHT_STD_ERRORS**2
    ) ** 3
    weight = significance / (significance + 1)
    effects = (
        lookup_join(occurrences, term_stats, "term", "inner", spread_by=key)
        .groupBy(key)
        .agg(
            F.sum(weight * effect).alias("total_effect"),
            (F.sum(weight * effect) / (F.sum(weight) + 1)).alias("mean_effect"),
        )
    )
    return materialize(
        df.drop("terms").join(effects, key, "left").fillna(0.0, effects.columns[1:])
    )


def _explode_terms(df: DataFrame, *keep_cols: str) -> DataFrame:
    return df.select(*keep_cols, F.explode("terms").alias("term"))
