"""Test that prefiltering rare normalized texts does not change counts. All posts are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import as_tuples, at, create_df, get_physical_plan
from trendloom.plans.wording import amplified_texts, find_amplified_texts
from trendloom.session import temporary_settings

POSTS = [
    *[(5, 1, 1, "RT @shop: Big sale!")] * 3,
    (4, 1, 2, "big SALE #now"),
    (3, 2, 3, "big sale https://t.example/a"),
    (2, 3, 3, "big sale"),
    (1, 9, None, "big sale"),
    *[(i, i, i, "just enough") for i in (10, 11, 12)],
    *[(20, 0, 1, "delivered thrice")] * 3,
    *[(i, 0, 1, "one account") for i in (30, 31, 32)],
    *[(i, 0, None, "no account") for i in (40, 41, 42)],
    *[(i, 0, i, text) for i, text in enumerate([None, "", "#tag 42"] * 3, 50)],
]
EXPECTED_WORDINGS = [
    ("big sale", 5, 3, 1, 4, at(1), at(9)),
    ("delivered thrice", 1, 1, 0, 20, at(0), at(0)),
    ("just enough", 3, 3, 0, 10, at(10), at(12)),
    ("no account", 3, 0, 0, 40, at(0), at(0)),
    ("one account", 3, 1, 0, 30, at(0), at(0)),
]


@pytest.fixture
def posts(spark):
    rows = [
        {"post_id": post_id, "posted_at": at(seconds), "user_id": user_id, "text": text}
        for post_id, seconds, user_id, text in POSTS
    ]
    return create_df(spark, "posts", rows)


@pytest.mark.parametrize("min_authors", [0, 1, 3, 4])
def test_counts_exclude_duplicate_posts_and_null_authors(posts, min_authors):
    expected = [row for row in EXPECTED_WORDINGS if row[2] >= min_authors]
    assert as_tuples(find_amplified_texts(posts, min_authors)) == expected


def test_hash_collisions_do_not_merge_distinct_texts(posts, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(0))
    assert as_tuples(find_amplified_texts(posts)) == [
        EXPECTED_WORDINGS[0],
        EXPECTED_WORDINGS[2],
    ]


def test_shuffles_unfiltered_normalized_text_once_and_never_raw_text(odd):
    plan = get_physical_plan(odd.run(amplified_texts))
    plan_before_filter, semi_join, _ = plan.rpartition("Join type: LeftSemi")
    exchange_pattern = re.compile(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", re.MULTILINE
    )
    assert not any("text#" in columns for columns in exchange_pattern.findall(plan))
    assert semi_join and "Broadcast" not in plan
    assert (
        sum(
            "wording#" in columns
            for columns in exchange_pattern.findall(plan_before_filter)
        )
        == 1
    )


def test_hot_key_triggers_adaptive_skew_join(spark):
    skewed_df = spark.range(5000, numPartitions=4).selectExpr(
        "id AS post_id",
        "timestamp_seconds(id) AS posted_at",
        "id % 3 AS user_id",
        "'sale' AS text",
    )
    skew_settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with temporary_settings(spark, skew_settings):
        amplified_df = find_amplified_texts(skewed_df)
        assert [row[:3] for row in amplified_df.collect()] == [("sale", 5000, 3)]
    assert "skew=true" in get_physical_plan(amplified_df)
