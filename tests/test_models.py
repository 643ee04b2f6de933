"""Test that the models beat simple baselines on held-out rows and handle insufficient data."""

from collections import Counter
from dataclasses import replace

from pyspark.sql import functions as F
from reelmatch.models import predictions as models
from reelmatch.operators import extraction, redesigns
from reelmatch.plans import predictions
from reelmatch.profiles import STORED_SITE
from reelmatch.sources.tables import read_table
from tests.support import slow_lookup
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import (
    make_fetch_row,
    make_film_page_html,
    make_film_detail_row,
    make_request_row,
    table,
)
from tests.support.slow_lookup import STORED_FILM_PREFIX


def split_train_test(predictions_df):
    rows = predictions_df.toPandas()
    train = rows[rows.data_split == "train"]
    test = rows[rows.data_split == "test"]
    assert 0.15 < len(test) / (len(train) + len(test)) < 0.25
    return train, test


def relative_absolute_error(predictions_df, label_col):
    train, test = split_train_test(predictions_df)
    assert test.predicted_value.between(0, 100).all()
    baseline_mae = (test[label_col] - train[label_col].mean()).abs().mean()
    return (test[label_col] - test.predicted_value).abs().mean() / baseline_mae


def test_genre_model_beats_majority_class_baseline(spark, large_data_dir):
    films = slow_lookup.captured_site(large_data_dir).films
    labels = {
        url: {genre.strip() for genre in fields[4].split(",")} - {"", "N/A"}
        for url, fields in films.items()
        if fields[2] != "N/A"
    }
    result = predictions.predict_missing_genres(spark, large_data_dir)
    is_labelled = result.select("detail_url", F.col("data_split") != "unlabelled")
    assert_same_rows(
        is_labelled, [(url, bool(genres)) for url, genres in labels.items()]
    )
    train, test = split_train_test(result)
    [(majority_genre, _)] = Counter(
        genre for url in train.detail_url for genre in labels[url]
    ).most_common(1)
    num_correct = sum(
        genre in labels[url]
        for url, genre in zip(test.detail_url, test.predicted_genre)
    )
    assert (
        num_correct - sum(majority_genre in labels[url] for url in test.detail_url)
    ) / len(test) > 0.3


def test_models_learn_all_genres_and_vocabulary_terms(spark):
    rows = [
        make_film_detail_row(
            n,
            str(n),
            storyline=f"the word{n % 230}",
            genres=[f"Genre {n % 230}"],
            primary_reviews=[f"quite word{n % 230}"],
            critic_score=str(n % 2 * 100),
        )
        for n in range(230 * 25)
    ]
    details = table(spark, "film_details", rows)
    genres = models.predict_genres(details).drop("data_split")
    assert_same_rows(genres, [(row["detail_url"], *row["genres"]) for row in rows])
    assert all(
        abs(label - pred) < 35
        for *_, label, pred in collect_rows(models.predict_critic_scores(details))
    )


def test_audience_score_model_beats_mean_baseline(spark, large_data_dir):
    result = predictions.predict_audience_scores(spark, large_data_dir)
    assert relative_absolute_error(result, "audience_value") < 0.6


def test_critic_score_model_beats_mean_baseline(spark, large_data_dir):
    result = predictions.predict_critic_scores_from_reviews(spark, large_data_dir)
    assert relative_absolute_error(result, "critic_value") < 0.85


def test_no_match_model_exceeds_auc_threshold(spark, large_data_dir):
    _, test = split_train_test(
        predictions.predict_unmatched_names(spark, large_data_dir)
    )
    misses = test.missed.eq(True).sum()
    hits = test.missed.eq(False).sum()
    rank_sum = test.miss_risk.rank()[test.missed.eq(True)].sum()
    assert test.miss_risk.between(0, 1).all()
    assert (rank_sum - misses * (misses + 1) / 2) / (misses * hits) > 0.7


def test_held_out_labels_do_not_leak_into_training(spark, data_dir):
    details = read_table(spark, data_dir, "film_details")
    is_test = models.data_split("detail_url", F.lit(True)) == "test"
    corrupted = details.withColumn(
        "critic_score", F.when(is_test, "0").otherwise(F.col("critic_score"))
    )
    expected, actual = (
        models.predict_critic_scores(df).select(
            "detail_url", F.bround("predicted_value", 3)
        )
        for df in (details, corrupted)
    )
    assert_same_rows(actual, collect_rows(expected))


def test_predictions_are_null_without_training_rows(spark):
    details = table(
        spark,
        "film_details",
        [make_film_detail_row(1, "a", storyline="x", primary_reviews=[None, "y"])],
    )
    stored = table(
        spark, "stored_movies", [{"id": 1, "movie_name": "a", "status": "Success"}]
    )
    requests = table(
        spark, "movie_requests", [make_request_row(1, "a"), make_request_row(2, None)]
    )
    assert_same_rows(models.predict_genres(details), [("a", "unlabelled", None)])
    for result in (
        models.predict_critic_scores(details),
        models.audience_scores(stored),
        models.predict_no_match_probability(stored.limit(0), requests),
    ):
        assert_same_rows(result, [("a", "unlabelled", None, None)])


def test_models_predict_with_single_class_or_empty_vocabulary(spark):
    rows = [
        make_film_detail_row(
            n,
            str(n),
            storyline="?",
            genres=["Drama"],
            primary_reviews=["!"],
            critic_score=str(40 + n),
        )
        for n in range(10)
    ]
    details = table(spark, "film_details", rows)
    assert_same_rows(
        models.predict_genres(details).select("predicted_genre"), [("Drama",)] * 10
    )
    assert all(
        40 < row[-1] < 50 for row in collect_rows(models.predict_critic_scores(details))
    )


def test_suggested_selector_recovers_field_after_redesign(spark):
    def make_old_html(n):
        return make_film_page_html(
            f"{n}0%", f'<rt-text slot="content">Plot {n}</rt-text>'
        )

    def make_new_html(n):
        return f'<p>Welcome</p><x-meter value="{n}1"></x-meter><p class="about"> Plot {n} </p>'

    rows = [
        make_fetch_row(10 * n + hour, f"{STORED_FILM_PREFIX}{n}", make_html(n), hour)
        for n in range(1, 5)
        for hour, make_html in enumerate([make_old_html, make_new_html, make_new_html])
    ]
    fetches = table(spark, "site_pages", rows)
    top_proposals = redesigns.suggest_replacement_selectors(fetches).where(
        "proposal_rank = 1"
    )
    expected = [
        ("storyline", "p.about", 4, 1.0),
        ("tomatometer_score", "x-meter::attr(value)", 4, 1.0),
    ]
    assert_same_rows(
        top_proposals.select("field_name", "selector", "films_recovered", "precision"),
        expected,
    )

    profile = replace(
        STORED_SITE, gate=None, storyline=(*STORED_SITE.storyline, "p.about")
    )
    films = extraction.film_records(extraction.get_latest_pages(fetches), profile)
    assert_same_rows(films.select("storyline"), [(f"Plot {n}",) for n in range(1, 5)])
