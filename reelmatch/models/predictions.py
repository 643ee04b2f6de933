"""Models that predict genres, scores and the probability that a lookup finds no match.

Every result has a `data_split` column: 'unlabelled' for rows without a label, 'test' for a
deterministic 20% holdout, and 'train' for the rest. Predictions are null only if the training set
is empty.

Word and genre weights are kept in DataFrames and applied with joins, so the full vocabulary is used.
"""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.functions.films import MAX_SCORE, known_genres, score_value, status_class
from reelmatch.functions.text import character_ngrams, strip, strip_items, title_key
from reelmatch.models.terms import (
    filter_training_rows,
    with_predicted_class,
    with_term_effects,
)
from reelmatch.operators.cleaning import get_latest_details, with_film_fields
from reelmatch.operators.results import get_latest_films
from reelmatch.schemas import NOT_AVAILABLE
from reelmatch.scratch import materialize

TEST_SPLIT_MODULUS = 5
NUM_CATEGORY_FEATURES = 256


def data_split(key: Column | str, is_labelled: Column) -> Column:
    """Assign each row to a split by hashing its key, independently of the label's value."""
    is_test = F.pmod(F.xxhash64(key), F.lit(TEST_SPLIT_MODULUS)) == 0
    split = F.when(~is_labelled, "unlabelled").when(is_test, "test").otherwise("train")
    return split.alias("data_split")


def predict_genres(details: DataFrame) -> DataFrame:
    """Predict a genre for each valid film with a storyline, using naive Bayes over its words."""
    cleaned = with_film_fields(get_latest_details(details).where("gate_passed"))
    labels = known_genres("genres")
    films = (
        materialize(cleaned.select("detail_url", "storyline", "genres"))
        .where(F.col("storyline") != NOT_AVAILABLE)
        .select(
            "detail_url",
            data_split("detail_url", F.size(labels) > 0),
            labels.alias("labels"),
            _words("storyline").alias("terms"),
        )
    )
    predictions = with_predicted_class(films, "detail_url", "predicted_genre")
    return predictions.select("detail_url", "data_split", "predicted_genre")


def audience_scores(results: DataFrame) -> DataFrame:
    """Predict each collected film's audience score from its critic score, genres and rating."""
    rating_term = F.concat_ws(" ", F.lit("rated"), strip("rating"))
    films = materialize(
        get_latest_films(results).select(
            "title_key",
            data_split("title_key", F.col("audience_value").isNotNull()),
            "audience_value",
            F.zeroifnull("critic_value").alias("critic_value"),
            F.col("critic_value").isNull().alias("lacks_critic_value"),
            F.array_append(known_genres("genres"), rating_term).alias("terms"),
        )
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="categories", numFeatures=NUM_CATEGORY_FEATURES
    )
    assembler = VectorAssembler(
        inputCols=["critic_value", "lacks_critic_value", "categories"],
        outputCol="features",
    )
    films = assembler.transform(hashing_tf.transform(films))
    predictions = _with_predicted_value(films, "audience_value", MAX_SCORE, ridge=0.1)
    return predictions.select(
        "title_key", "data_split", "audience_value", "predicted_value"
    )


def predict_critic_scores(details: DataFrame) -> DataFrame:
    """Predict a critic score from the review text of each valid film that has reviews."""
    reviews = F.concat(strip_items("primary_reviews"), strip_items("fallback_reviews"))
    label = score_value("tomatometer_score")
    films = materialize(
        get_latest_details(details)
        .where(F.col("gate_passed") & (F.array_max(reviews) != ""))
        .select(
            "detail_url",
            data_split("detail_url", label.isNotNull()),
            label.alias("critic_value"),
            _words(F.array_join(reviews, " ")).alias("terms"),
        )
    )
    predictions = _predict_from_terms(films, "detail_url", "critic_value", MAX_SCORE)
    return predictions.select(
        "detail_url", "data_split", "critic_value", "predicted_value"
    )


def predict_no_match_probability(results: DataFrame, requests: DataFrame) -> DataFrame:
    """Predict from spelling the probability that each stored or requested name has no exact match.

    The `missed` label is the outcome of the name's latest lookup that reached title matching.
    """
    status_category = status_class(F.col("status"))
    outcomes = results.select(
        "movie_name",
        F.when(status_category != "other", F.col("id")).alias("id"),
        (status_category == "no_match").alias("missed"),
    )
    names = materialize(
        outcomes.unionByName(requests.select("movie_name"), allowMissingColumns=True)
        .where(F.col("movie_name").isNotNull())
        .groupBy("movie_name")
        .agg(F.max_by("missed", "id").alias("missed"))
        .select(
            "*",
            data_split("movie_name", F.col("missed").isNotNull()),
            F.col("missed").cast("int").alias("label"),
            _spelling_features(F.col("movie_name")).alias("terms"),
        )
    )
    return _predict_from_terms(names, "movie_name", "label", highest=1).select(
        "movie_name",
        "data_split",
        "missed",
        F.col("predicted_value").alias("miss_risk"),
    )


def _words(text: Column | str) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
    )


def _spelling_features(name: Column) -> Column:
    """Build character bigrams to detect typos, and character-class trigrams for years and escapes."""
    text = F.concat(F.lit("^"), title_key(name), F.lit("$"))
    char_classes = F.regexp_replace(F.regexp_replace(text, "[a-z]+", "A"), "[0-9]", "0")
    repeat_feature = F.when(
        text.rlike(r"([^i])\1"), F.array(F.lit("doubled"))
    ).otherwise(F.array())
    return F.array_union(
        F.concat(character_ngrams(text, 2), repeat_feature),
        character_ngrams(char_classes, 3),
    )


def _predict_from_terms(
    df: DataFrame, key: str, label_col: str, highest: float
) -> DataFrame:
    assembler = VectorAssembler(
        inputCols=["total_effect", "mean_effect"], outputCol="features"
    )
    features = assembler.transform(with_term_effects(df, key, label_col))
    return _with_predicted_value(features, label_col, highest, ridge=highest / 1000)


def _with_predicted_value(
    df: DataFrame, label_col: str, highest: float, ridge: float
) -> DataFrame:
    """Fit a ridge regression on `features` and add `predicted_value`, clipped to [0, `highest`]."""
    train_df = filter_training_rows(df)
    min_label, max_label = train_df.agg(F.min(label_col), F.max(label_col)).first()
    if min_label == max_label:
        return df.withColumn("predicted_value", F.lit(min_label).cast("double"))
    model = LinearRegression(labelCol=label_col, regParam=ridge, solver="normal").fit(
        train_df
    )
    clipped = F.greatest(F.lit(0.0), F.least("prediction", F.lit(float(highest))))
    return model.transform(df).withColumn("predicted_value", clipped)
