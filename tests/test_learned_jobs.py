"""Test ML jobs against held-out posts or closed-form solutions."""

import random
from collections import Counter
from datetime import timedelta, timezone
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    as_dicts,
    assert_same_rows,
    at,
    create_df,
    group_rows,
    make_result_fixture,
)
from trendloom.operators.posts import distinct_posts
from trendloom.operators.word_classifier import WordClassifier
from trendloom.plans import classifiers, forecast, hashtag_network, lexicon


def get_post_labels(dataset):
    """Return labels by post ID for rated posts with non-null text."""
    labelled_rows = dataset.rows(
        "distinct_posts",
        "SELECT post_id, sign(sum(rating))::INT AS label FROM sentiment_labels "
        "JOIN distinct_posts USING (post_id) WHERE text IS NOT NULL AND rating IS NOT NULL "
        "GROUP BY post_id",
    )
    return {row["post_id"]: row["label"] for row in labelled_rows}


@make_result_fixture(classifiers.sentiment_classifier)
def test_sentiment_classifier_beats_majority_class_baseline(dataset, result):
    rows = as_dicts(result)
    labels = get_post_labels(dataset)
    assert sorted(row["post_id"] for row in rows) == sorted(dataset.post_tokens)
    prediction_by_text = {}
    for row in rows:
        post_id = row["post_id"]
        predicted = row["predicted"]
        split = (
            "unlabelled"
            if post_id not in labels
            else "train" if post_id % 5 else "test"
        )
        assert (row["role"], row["label"]) == (split, labels.get(post_id))
        assert (
            prediction_by_text.setdefault(dataset.posts[post_id]["text"], predicted)
            == predicted
        )
        assert predicted in (-1, 0, 1)
    splits = group_rows(rows, "role")
    if len(splits.get("train", [])) >= 500:
        [(majority_label, _)] = Counter(
            row["label"] for row in splits["train"]
        ).most_common(1)
        accuracy = fmean(row["predicted"] == row["label"] for row in splits["test"])
        assert (
            accuracy
            >= fmean(row["label"] == majority_label for row in splits["test"]) + 0.05
        )


def test_held_out_labels_do_not_leak_into_saved_classifier(spark, odd, tmp_path):
    posts_df = odd.tables.posts
    ratings_df = odd.tables.sentiment_labels
    predictions_df, evaluation = classifiers.classify_sentiment(
        posts_df, ratings_df, str(tmp_path / "first")
    )
    is_correct = [
        row["predicted"] == row["label"]
        for row in as_dicts(predictions_df.filter("role = 'test'"))
    ]
    assert (evaluation.n_test, evaluation.score) == (
        len(is_correct),
        pytest.approx(fmean(is_correct)),
    )

    flipped_df = ratings_df.withColumn(
        "rating", F.expr("if(post_id % 5 = 0, -rating, rating)")
    )
    classifiers.classify_sentiment(posts_df, flipped_df, str(tmp_path / "second"))
    saved_model = WordClassifier.load(spark, str(tmp_path / "second"))
    words_df = classifiers.with_sentiment_words(
        distinct_posts(posts_df).filter("text IS NOT NULL")
    )
    rescored_df = saved_model.with_ranking(words_df).selectExpr("post_id", "ranking[0]")
    assert_same_rows(rescored_df, predictions_df.select("post_id", "predicted"))


def test_rare_word_determines_prediction_with_large_vocabulary(spark):
    words_expr = (
        "transform(sequence(0, 999), i -> concat('w', id % 140 * 1000 + i)) AS words"
    )
    common_df = spark.range(560).selectExpr(words_expr, "int(id div 280) AS label")
    rare_df = spark.createDataFrame(
        [(["rare"], 1), (["scarce"], 0)] * 3, common_df.schema
    )
    model = WordClassifier.fit(common_df.union(rare_df), [0, 1])
    assert model.word_costs.count() == 140_002
    input_df = spark.createDataFrame(
        [(["w1", "rare"],), (["w1", "scarce"],), (None,)], ["words"]
    )
    rankings = model.with_ranking(input_df).orderBy("words").collect()
    assert [row.ranking for row in rankings] == [[0, 1], [1, 0], [0, 1]]


@make_result_fixture(classifiers.predict_hashtags)
def test_suggested_hashtags_beat_popularity_baseline(dataset, result):
    suggestions = group_rows(as_dicts(result), "post_id")
    tags = {post_id: dataset.posts[post_id]["tags"] for post_id in dataset.post_tokens}
    train_ids = {post_id for post_id in tags if tags[post_id] and post_id % 5}
    tag_counts = Counter(tag for post_id in train_ids for tag in tags[post_id])
    candidates = sorted(tag_counts, key=lambda tag: (-tag_counts[tag], tag))[:20]
    assert suggestions.keys() == tags.keys() - train_ids
    for post_id, rows in suggestions.items():
        assert sorted(row["place"] for row in rows) == [1, 2, 3]
        assert len(group_rows(rows, "tag").keys() & candidates) == 3
        assert {row["role"] for row in rows} == {
            "test" if tags[post_id] else "untagged"
        }
    if len(train_ids) >= 1000:
        eval_ids = [
            post_id for post_id in suggestions if tags[post_id] & set(candidates)
        ]
        hit_rate = fmean(
            any(row["tag"] in tags[post_id] for row in suggestions[post_id])
            for post_id in eval_ids
        )
        assert (
            hit_rate
            >= fmean(
                not tags[post_id].isdisjoint(candidates[:3]) for post_id in eval_ids
            )
            + 0.1
        )


@make_result_fixture(lexicon.learn_lexicon)
def test_learned_lexicon_has_near_optimal_ridge_loss(dataset, result):
    rows = as_dicts(result)
    labels = get_post_labels(dataset)
    posts = dataset.rows(
        "post_texts, cleaned_texts",
        r"SELECT post_id, regexp_extract_all(lower(cleaned), '\pL+') AS words "
        "FROM distinct_posts JOIN cleaned_texts USING (text)",
    )
    words = {row["post_id"]: set(row["words"]) for row in posts}
    doc_freqs = Counter(word for post_id in labels for word in words[post_id])
    lexicon_polarities = {
        row["term"]: row["polarity"] / 1000
        for row in as_dicts(dataset.sql("FROM lexicon"))
    }
    assert sorted(
        (row["term"], row["n_posts"], row["listed_polarity"]) for row in rows
    ) == sorted(
        (word, count, lexicon_polarities.get(word))
        for word, count in doc_freqs.items()
        if count >= 3
    )
    if rows:
        features = np.array(
            [[row["term"] in words[post_id] for row in rows] for post_id in labels],
            float,
        )
        targets = np.array(list(labels.values()))

        def ridge_loss(weights):
            return np.sum((features @ weights - targets) ** 2) + 10 * np.sum(weights**2)

        optimal_weights = np.linalg.solve(
            features.T @ features + 10 * np.eye(len(rows)), features.T @ targets
        )
        assert ridge_loss(
            np.array([row["weight"] for row in rows])
        ) <= 1.001 * ridge_loss(optimal_weights)


@make_result_fixture(hashtag_network.hashtag_centrality)
def test_centrality_matches_reference_page_rank(dataset, result):
    pairs = dataset.expected(hashtag_network.hashtag_pairs)
    edges = [(row["tag_a"], row["tag_b"], row["n_both"]) for row in pairs]
    edges += [(b, a, weight) for a, b, weight in edges]
    strengths = Counter()
    for tag, _, weight in edges:
        strengths[tag] += weight
    scores = {tag: 1 / len(strengths) for tag in strengths}
    for _ in range(20):
        prev_scores = scores
        scores = {tag: 0.15 / len(strengths) for tag in strengths}
        for tag, neighbour, weight in edges:
            scores[neighbour] += 0.85 * prev_scores[tag] * weight / strengths[tag]
    rows = as_dicts(result)
    assert {row["tag"]: row["strength"] for row in rows} == strengths
    assert {row["tag"]: row["score"] for row in rows} == pytest.approx(scores, rel=1e-9)


def check_similar_hashtags(dataset, result):
    documents = {}
    for post_id, tokens in dataset.post_tokens.items():
        vocab_tokens = [token for token in tokens if token in dataset.vocabulary]
        for tag in dataset.posts[post_id]["tags"] if vocab_tokens else ():
            documents.setdefault(tag, []).append(vocab_tokens)
    unit_vectors = {}
    for tag, token_lists in documents.items():
        if len(token_lists) >= 10:
            counts = Counter(token for tokens in token_lists for token in tokens)
            vector = np.array([counts[token] for token in dataset.vocabulary])
            unit_vectors[tag] = vector / np.linalg.norm(vector)
    rows_by_tag = group_rows(as_dicts(result), "tag")
    assert rows_by_tag.keys() == unit_vectors.keys()
    in_top_k = []
    for tag, rows in rows_by_tag.items():
        cosines = {
            other: unit_vectors[tag] @ vec
            for other, vec in unit_vectors.items()
            if other != tag
        }
        neighbours = sorted(
            group_rows(rows, "neighbour"),
            key=lambda other: (-round(cosines[other], 9), other),
        )
        assert len(neighbours) == min(5, len(cosines))
        assert sorted(
            (row["place"], row["neighbour"], row["similarity"]) for row in rows
        ) == [
            (rank, other, pytest.approx(cosines[other]))
            for rank, other in enumerate(neighbours, 1)
        ]
        top_k_threshold = sorted(cosines.values())[-len(neighbours)]
        in_top_k += [cosines[other] >= top_k_threshold - 1e-9 for other in neighbours]
    assert sum(in_top_k) >= 0.95 * len(in_top_k)


@make_result_fixture(hashtag_network.similar_hashtags)
def test_similar_hashtags_approximate_brute_force(dataset, result):
    check_similar_hashtags(dataset, result)


def test_similar_hashtags_approximate_brute_force_on_large_sample(large_sample):
    check_similar_hashtags(
        large_sample, large_sample.run(hashtag_network.similar_hashtags)
    )


def test_forecast_captures_daily_seasonality_and_dampens_spikes(spark):
    events = [
        (day * 24 + hour, "lunch")
        for day in range(5)
        for hour in (0, 23)
        for _ in range(30)
    ]
    events += [(53, "lunch")] * 600 + [(2, "forgotten")] * 5 + [(3, None)]
    rows = [
        {"post_id": post_id, "posted_at": at(hour * 3600), "hashtags": [tag]}
        for post_id, (hour, tag) in enumerate(events)
    ]
    predictions = as_dicts(
        forecast.forecast_tag_volume(create_df(spark, "posts", rows + rows[:50]))
    )
    assert {row["tag"] for row in predictions} == {"lunch"}
    forecast_by_hour = {row["hour_start"]: row["expected_posts"] for row in predictions}
    assert sorted(forecast_by_hour) == [at(hour * 3600) for hour in range(120, 144)]
    assert forecast_by_hour[at(120 * 3600)] == pytest.approx(30, rel=0.15)
    assert forecast_by_hour[at(130 * 3600)] < 1
    assert forecast_by_hour[at(125 * 3600)] < 600 / 5 / 2


def test_forecast_ignores_outlier_timestamps_and_respects_explicit_start(spark):
    rows = [
        {"post_id": n, "posted_at": at(n * 3600), "hashtags": ["tag"]}
        for n in range(72)
    ]
    outliers = [
        {"post_id": hour, "posted_at": at(hour * 3600)} for hour in (-900, 216, 216)
    ]
    clean_df, noisy_df = (
        create_df(spark, "posts", records) for records in (rows, rows + outliers)
    )
    assert_same_rows(
        forecast.forecast_tag_volume(noisy_df), forecast.forecast_tag_volume(clean_df)
    )
    as_of_df = forecast.forecast_tag_volume(
        noisy_df, at(48 * 3600).replace(tzinfo=timezone.utc)
    )
    assert set(group_rows(as_dicts(as_of_df), "hour_start")) == {
        at(n * 3600) for n in range(48, 72)
    }


@make_result_fixture(forecast.forecast_hashtag_volume)
def test_forecast_covers_next_24_hours(dataset, result):
    rows_by_tag = group_rows(as_dicts(result), "tag")
    assert bool(rows_by_tag) == bool(dataset.posts)
    latest_ts = max(
        (post["posted_at"] for post in dataset.posts.values()), default=None
    )
    for rows in rows_by_tag.values():
        assert len(group_rows(rows, "hour_start")) == len(rows) == 24
        assert all(
            latest_ts < row["hour_start"] <= latest_ts + timedelta(days=1)
            for row in rows
        )
        assert all(row["expected_posts"] > 0 for row in rows)


def test_forecast_beats_seasonal_naive_baseline(sample, empty):
    rows = as_dicts(sample.run(forecast.hashtag_forecast_backtest))
    assert sum(row["model_error"] for row in rows) < 0.9 * sum(
        row["naive_error"] for row in rows
    )
    assert empty.run(forecast.hashtag_forecast_backtest).isEmpty()


def test_weekly_forecast_preserves_seasonality_despite_outage_spike_and_outlier_date(
    spark,
):
    days = [day for day in range(35) if day != 24]
    events = [(day, "steady") for day in days for _ in range(200)]
    events += [
        (day, "weekend") for day in days for _ in range(250 if day % 7 == 5 else 100)
    ]
    events += [(8, "steady")] * 5000 + [(2, "forgotten")] * 5 + [(41, "steady")]
    rows = [
        {"post_id": post_id, "posted_at": at(day * 86400), "hashtags": [tag]}
        for post_id, (day, tag) in enumerate(events)
    ]
    forecast_rows = as_dicts(
        forecast.forecast_tag_week(create_df(spark, "post_history", rows + rows[-900:]))
    )
    expected = {
        (tag, at(day * 86400).date()): n_posts
        for day in range(35, 42)
        for tag, n_posts in (("steady", 200), ("weekend", 250 if day == 40 else 100))
    }
    predicted = {
        (row["tag"], row["day"]): row["expected_posts"] for row in forecast_rows
    }
    assert predicted == pytest.approx(expected, rel=0.2)


@make_result_fixture(forecast.forecast_hashtag_week)
def test_weekly_forecast_covers_seven_days(dataset, result):
    rows_by_tag = group_rows(as_dicts(result), "tag")
    assert bool(rows_by_tag) == bool(dataset.posts)
    for rows in rows_by_tag.values():
        assert len(group_rows(rows, "day")) == len(rows) == 7
        assert all(row["expected_posts"] >= 0 for row in rows)


def test_weekly_forecast_beats_seasonal_naive_baseline(large_sample, empty):
    rows = as_dicts(large_sample.run(forecast.weekly_forecast_backtest))
    assert sum(row["model_error"] for row in rows) < 0.9 * sum(
        row["naive_error"] for row in rows
    )
    assert empty.run(forecast.weekly_forecast_backtest).isEmpty()
