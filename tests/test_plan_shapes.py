"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from tests.support import get_physical_plan
from trendloom.catalog import all_queries

QUERIES = all_queries()


def count_operators(plan, pattern):
    return len(re.findall(rf"^\(\d+\) {pattern}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "n_shuffles", "read_columns"),
    [
        ("clean_text", 0, "post_id text"),
        ("parse_messages", 0, "partition_id record_offset record_ts payload"),
        ("latest_sentiment_rows", 0, "row_id hashtag avg_polarity"),
        ("hashtag_drop_rate", 1, "record_ts payload"),
        ("score_sentiment", 1, "post_id text"),
        ("prepare_tokens", 1, "post_id text"),
        ("build_vocabulary", 2, "post_id text"),
        ("polarizing_hashtags", 2, "post_id text hashtags"),
        ("hashtag_profiles", 3, "post_id posted_at user_id hashtags"),
        ("trending_hashtags", 4, "post_id posted_at hashtags"),
        ("emerging_tokens", 4, "post_id posted_at text"),
    ],
)
def test_plan_has_single_pruned_scan_and_expected_shuffle_count(
    odd, name, n_shuffles, read_columns
):
    plan = get_physical_plan(odd.run(QUERIES[name]))
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == read_columns.split()
    assert count_operators(plan, "Exchange") == n_shuffles
    assert not count_operators(
        plan, "(BatchEvalPython|CartesianProduct|BroadcastExchange)"
    )


@pytest.mark.parametrize(
    "name",
    [
        *["token_counts", "build_vocabulary", "emerging_tokens", "trending_hashtags"],
        *[
            "score_sentiment",
            "sentiment_rollup",
            "sentiment_drivers",
            "mentioned_accounts",
        ],
    ],
)
def test_post_deduplication_avoids_sort_aggregate(odd, name):
    assert not count_operators(
        get_physical_plan(odd.run(QUERIES[name])), "SortAggregate"
    )


def test_null_text_filter_is_pushed_down(odd):
    plan = get_physical_plan(odd.run(QUERIES["prepare_tokens"]))
    assert "PushedFilters: [IsNotNull(text)]" in plan


def test_payload_is_parsed_once_across_multiple_filters(odd):
    plan = get_physical_plan(odd.run(QUERIES["full_message_sentiment"]))
    assert plan.count("cast(payload") == 1


def test_scan_is_repartitioned_only_when_parallelism_is_low(sample, odd):
    assert count_operators(get_physical_plan(sample.tables.post_rows), "Exchange") == 1
    assert count_operators(get_physical_plan(odd.tables.post_rows), "Exchange") == 0


def test_repartitioned_posts_are_deduplicated_before_scoring(sample):
    plan = get_physical_plan(sample.run(QUERIES["score_sentiment"]))
    operators = re.findall(
        r"^\(\d+\) \w*(Exchange|Aggregate|Generate)", plan, re.MULTILINE
    )
    assert (
        operators[:2] == ["Exchange", "Aggregate"] and operators.count("Exchange") == 1
    )
