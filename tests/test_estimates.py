"""Test that sketch- and sample-based estimates stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from tests.support import as_dicts, make_result_fixture
from trendloom.plans import hashtags, moods
from trendloom.streaming import frequent_tokens


@pytest.fixture(params=["large_sample", "odd", "empty"])
def dataset(request):
    """Return each dataset, including the large sample since sketches are exact on small inputs."""
    return request.getfixturevalue(request.param)


@make_result_fixture(hashtags.approx_hashtag_reach)
def test_reach_approximates_distinct_author_count(dataset, result):
    authors = {}
    for post in dataset.posts.values():
        for tag in post["tags"] if post["user_id"] is not None else ():
            authors.setdefault((tag, post["posted_at"].date()), []).append(
                post["user_id"]
            )
    rows = as_dicts(result)
    assert {(row["tag"], row["post_date"]): row["n_posts"] for row in rows} == {
        key: len(user_ids) for key, user_ids in authors.items()
    }
    for row in rows:
        for column, n_days in (("authors_day", 1), ("authors_3_days", 3)):
            keys = [
                (row["tag"], row["post_date"] - timedelta(lag)) for lag in range(n_days)
            ]
            exact_count = len(
                {author for key in keys for author in authors.get(key, ())}
            )
            assert row[column] >= 1 and row[column] == pytest.approx(
                exact_count, rel=0.05, abs=1
            )


@make_result_fixture(moods.approx_polarity_quantiles)
def test_quantiles_are_within_rank_error_bound(dataset, result):
    polarities = {}
    for post_id, polarity in dataset.polarities.items():
        for tag in dataset.posts[post_id]["tags"]:
            polarities.setdefault(tag, []).append(polarity)
    rows = as_dicts(result)
    assert sorted(row["tag"] for row in rows) == sorted(polarities)
    for row in rows:
        values = sorted(polarities[row["tag"]])
        tolerance = len(values) / 100 + 1
        assert row["n_posts"] == len(values) and row["p10"] <= row["p50"] <= row["p90"]
        for percentile in (10, 50, 90):
            estimate = row[f"p{percentile}"]
            min_rank = bisect_left(values, estimate - 1e-9) + 1
            max_rank = bisect_right(values, estimate + 1e-9)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= len(values) * percentile / 100
                <= max_rank + tolerance
            )


@make_result_fixture(frequent_tokens.frequent_tokens_stream)
def test_frequent_tokens_are_found_with_bounded_count_error(dataset, result):
    exact_counts = Counter(
        token for tokens in dataset.record_tokens.values() for token in tokens
    )
    total = exact_counts.total()
    rows = as_dicts(result)
    assert {row["token"] for row in rows} >= {
        token for token in exact_counts if exact_counts[token] >= total / 500
    }
    for row in rows:
        assert row["n_total"] == total and exact_counts[row["token"]] >= total / 1000
        assert abs(row["est_count"] - exact_counts[row["token"]]) <= total / 1000


def test_token_summary_does_not_exceed_capacity(spark):
    counts = {f"t{rank}": 1000 // rank for rank in range(1, 300)}
    total = sum(counts.values())
    counts_df = spark.createDataFrame(
        [*counts.items(), (None, total)], frequent_tokens.SUMMARY_SCHEMA
    )
    summary = dict(frequent_tokens.prune_summary(counts_df, 20).collect())
    assert summary.pop(None) == total and len(summary) <= 20
    assert all(
        0 <= counts[token] - summary.get(token, 0) <= total / 21 for token in counts
    )
