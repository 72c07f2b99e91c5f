"""Test word lists and models that are too large to broadcast. All posts are synthetic."""

import pytest

from tests.support import assert_same_rows, create_df, get_physical_plan
from trendloom.operators.dictionary import MAX_TERMS_SETTING, lookup_entries
from trendloom.plans import classifiers
from trendloom.session import temporary_settings

FORCE_JOIN_CONF = {MAX_TERMS_SETTING: "1"}


@pytest.fixture
def posts(spark):
    texts = ["awful seam", "plain parcel", "great dress", ""]
    rows = [
        {"post_id": n, "text": texts[n % 4], "hashtags": [f"tag{n % 4}"]}
        for n in range(60)
    ]
    return create_df(spark, "posts", rows)


def test_join_lookup_does_not_shuffle_entries_per_occurrence(spark):
    word_lists = [
        ["a", "x", "b", "a"],
        ["a", "x", "b", "a"],
        [],
        None,
        [None, "b"],
        ["x"],
    ]
    words_df = spark.createDataFrame(zip(word_lists), "words array<string>")
    entries = {"a": [1, 2], "b": [3], "c": []}
    entries_df = spark.createDataFrame(
        entries.items(), "term string, entry array<bigint>"
    )
    with temporary_settings(spark, FORCE_JOIN_CONF):
        result_df = lookup_entries(words_df, "words", entries_df, "found")
    expected = [
        (words, words and [entries.get(word) for word in words]) for words in word_lists
    ]
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert "collect_list" not in get_physical_plan(result_df)


def test_sentiment_model_join_fallback_matches_default_and_scores_once(
    spark, posts, tmp_path
):
    ratings = [{"post_id": n, "rating": n % 4 % 3 - 1} for n in range(50)]
    ratings_df = create_df(spark, "sentiment_labels", ratings)
    expected = classifiers.classify_sentiment(
        posts, ratings_df, str(tmp_path / "small")
    )
    with temporary_settings(spark, FORCE_JOIN_CONF):
        actual = classifiers.classify_sentiment(
            posts, ratings_df, str(tmp_path / "large")
        )
    assert_same_rows(actual.rows, expected.rows)
    assert actual.evaluation == expected.evaluation and "Join" not in get_physical_plan(
        actual.rows
    )


def test_hashtag_model_join_fallback_matches_default_and_scores_once(spark, posts):
    expected = classifiers.suggest_hashtags(posts)
    with temporary_settings(spark, FORCE_JOIN_CONF):
        actual = classifiers.suggest_hashtags(posts)
    assert_same_rows(actual.rows, expected.rows)
    assert actual.evaluation == expected.evaluation and "Join" not in get_physical_plan(
        actual.rows
    )
