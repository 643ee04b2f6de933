"""Jobs that predict missing values using models trained on labeled films and names."""

from pyspark.sql import DataFrame, SparkSession

from reelmatch.models import predictions
from reelmatch.sources.tables import read_table


def predict_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for each film from its storyline."""
    return predictions.predict_genres(read_table(spark, data_dir, "film_details"))


def predict_audience_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each film's audience score from its critic score, genres and rating."""
    return predictions.audience_scores(read_table(spark, data_dir, "stored_movies"))


def predict_critic_scores_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each film's critic score from its review text."""
    return predictions.predict_critic_scores(
        read_table(spark, data_dir, "film_details")
    )


def predict_unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each name has no exact match, before any page is fetched."""
    stored_df = read_table(spark, data_dir, "stored_movies")
    return predictions.predict_no_match_probability(
        stored_df, read_table(spark, data_dir, "movie_requests")
    )
