"""Test reports and rankings on small synthetic inputs against hand-computed results."""

import json

import pytest
from pyspark.sql import functions as F

from tests.support import as_tuples, at, create_df
from trendloom.functions.payloads import serialize_message
from trendloom.operators.grouped_lda import assign_tokens_to_first_topic
from trendloom.operators.messages import parse_records
from trendloom.operators.vocabulary import VocabularyRule, choose_vocabulary
from trendloom.plans import (
    accounts,
    hashtags,
    lexicon,
    listed_topics,
    text,
    tuning,
    wording,
)
from trendloom.plans.retention import TieredSentimentStore
from trendloom.sources.word_lists import term_list

HOUR, DAY = 3600, 86_400


def posts(spark, columns: str, *rows: tuple):
    """Create a posts DataFrame with sequential IDs and a duplicate of the first row."""
    records = [
        {"post_id": n, **dict(zip(columns.split(), row))} for n, row in enumerate(rows)
    ]
    return create_df(spark, "posts", [*records, records[0]])


def create_lexicon_df(spark, **polarities: int):
    defaults = {"subjectivity": 500, "intensity": 1000, "neg": 0}
    entries = [
        {"term": term, "polarity": value, **defaults}
        for term, value in polarities.items()
    ]
    return create_df(spark, "lexicon", entries)


def test_mentions_count_once_per_post_and_ignore_email_addresses(spark):
    posts_df = posts(
        spark,
        "user_id text",
        (1, "RT @Ann: good @ann @Bob"),
        (1, "@ann bad"),
        (2, "@ANN good good"),
        (3, "write to me@bob"),
    )
    result_df = accounts.profile_mentions(
        posts_df, create_lexicon_df(spark, good=500, bad=-250)
    )
    assert as_tuples(result_df) == [("@ann", 3, 2, 1, 0.25), ("@bob", 1, 1, 0, 0.5)]


def test_author_counts_as_new_adopter_once_per_tag(spark):
    events = [(0, 1), (0, 1), (0, None), (DAY, 1), (DAY, 2), (3 * DAY, 2)]
    rows = [(at(time), user, ["Fit", "fit"]) for time, user in events]
    result_df = accounts.count_adopters(
        posts(spark, "posted_at user_id hashtags", *rows)
    )
    assert [row[2:] for row in as_tuples(result_df)] == [
        (1, 1, 1),
        (2, 1, 2),
        (1, 0, 2),
    ]


def test_lexicon_usage_counts_matches_and_flags_unmatchable_entries(spark):
    posts_df = posts(spark, "text", ("Good, good @bad",), ("so good",), (None,))
    result_df = lexicon.count_entry_uses(
        posts_df, create_lexicon_df(spark, good=1, bad=1, Good=1, so_good=1)
    )
    assert as_tuples(result_df) == [
        ("Good", False, 0, 0),
        ("bad", True, 0, 0),
        ("good", True, 3, 2),
        ("so_good", False, 0, 0),
    ]


def test_cleaning_metrics_report_removals_per_step(spark):
    posts_df = posts(
        spark,
        "text",
        ("a http://b @cd e!!! 42 f",),
        ("x.y #Sale",),
        ("as was",),
        (None,),
    )
    assert as_tuples(text.measure_cleaning(posts_df)) == [
        ("digits", 3, 1, 2),
        ("handles", 3, 1, 3),
        ("hashtags", 3, 1, 5),
        ("links", 3, 1, 8),
        ("punctuation", 3, 2, 2),
    ]


def test_null_keys_are_not_counted_as_a_hot_key(spark):
    records = [
        (0, b"a", b"123"),
        (0, None, b"4"),
        (0, None, None),
        (0, None, b""),
        (1, None, None),
    ]
    rows = [
        dict(zip(("partition_id", "record_key", "payload"), record))
        for record in records
    ]
    result_df = tuning.measure_partition_load(create_df(spark, "message_log", rows))
    assert as_tuples(result_df) == [(0, 4, 4, 1, 0.25, 0.8), (1, 1, 0, 0, 0.0, 0.2)]


def test_aspect_baseline_includes_all_posts_matching_the_term(spark):
    texts = [
        "velo dresses good",
        "velo dress price price bad",
        "velo good",
        "velo",
        "price good",
    ]
    topic_terms = [{"topic": 1, "term": "Dress"}, {"topic": 2, "term": "prices"}]
    result_df = listed_topics.compare_aspects(
        posts(spark, "text", *zip(texts)),
        term_list(spark, ["velo"]),
        create_lexicon_df(spark, good=500, bad=-500),
        term_list(spark, []),
        create_df(spark, "topic_lists", topic_terms),
    )
    assert as_tuples(result_df) == [
        ("velo", 1, 2, 0.5, 0.0, -0.125),
        ("velo", 2, 1, 0.25, -0.5, -0.625),
    ]


def test_trending_tags_use_24_hour_lookback_and_break_ties_by_name(spark):
    earlier = [(at(-24 * HOUR), ["c"]), (at(-24 * HOUR - 1), ["b"])]
    current = [(at(0), ["a", "b", "c", "d"])] * 2 + [
        (at(HOUR - 1), ["a", "b", "c"]),
        (at(HOUR), ["d"]),
    ]
    result_df = hashtags.rank_trending_tags(
        posts(spark, "posted_at hashtags", *earlier, *current)
    )
    assert [row[1:] for row in as_tuples(result_df)] == [
        (1, "a", 3, 0, 3.0),
        (2, "b", 3, 0, 3.0),
        (3, "c", 3, 1, 2.88),
    ]


def test_rising_tokens_require_three_posts_and_previous_day_data(spark):
    rows = [(at(0), "hat")] * 3 + [(at(0), "")] * 3
    rows += [(at(DAY), "hat cap bag rare")] * 2 + [(at(DAY), "hat cap cap bag")]
    result_df = wording.rank_rising_tokens(
        posts(spark, "posted_at text", *rows), term_list(spark, [])
    )
    assert [row[1:] for row in as_tuples(result_df)] == [
        (1, "bag", 3, 0, 8.0),
        (2, "cap", 3, 0, 8.0),
        (3, "hat", 3, 3, 2.0),
    ]


def test_vocabulary_filters_by_document_frequency_and_ranks_by_term_frequency(spark):
    token_lists = [["b", "a", "c", "c"]] * 3 + [["d"] * 9] * 2
    documents_df = spark.createDataFrame(zip(token_lists), ["tokens"])
    result_df = choose_vocabulary(documents_df, rule=VocabularyRule(size=2))
    assert as_tuples(result_df) == [("a", 1, 3, 3), ("c", 0, 6, 3)]


def test_token_in_multiple_topics_is_assigned_to_lowest_topic_id(spark):
    rows = [("a", 5, 3), ("a", 5, 2), ("b", 4, 3)]
    token_topics_df = spark.createDataFrame(rows, ["token", "token_count", "topic"])
    assert as_tuples(assign_tokens_to_first_topic(token_topics_df, [])) == [
        ("a", 5, 2),
        ("b", 4, 3),
    ]


def test_payload_with_injected_end_marker_is_rejected(spark):
    forged = b'{"text":"a"},{"_end_of_input":true}] junk'
    assert (
        parse_records(create_df(spark, "message_log", [{"payload": forged}]))
        .first()
        .message
        is None
    )


def test_serialization_preserves_empty_hashtag_list(spark):
    posts_df = posts(spark, "hashtags", ([],), (None,))
    payload_col = serialize_message(
        *map(F.col, ("post_id", "created_at", "text", "hashtags"))
    )
    messages = {
        post_id: json.loads(body)
        for post_id, body in posts_df.select("post_id", payload_col).collect()
    }
    assert messages == {
        0: {"id": 0, "extended_tweet": {"entities": {"hashtags": []}}},
        1: {"id": 1},
    }


@pytest.mark.parametrize("hours_kept_at_first", [24, 25])
def test_expiry_is_idempotent_after_partial_failure(
    spark, tmp_path, hours_kept_at_first
):
    cutoff = -24 * HOUR
    columns = ("window_start", "avg_polarity", "n_messages")
    windows = [
        (cutoff - HOUR - 5, None, None),
        (cutoff - 10, 1.0, 9),
        (cutoff - 10, 0.5, 2),
    ]
    windows += [(cutoff - 5, None, 1), (cutoff, 0.25, 4)]
    rows = [
        {
            "row_id": n,
            "stored_at": at(HOUR - 1),
            "hashtag": "a",
            **dict(zip(columns, (at(t), *metrics))),
        }
        for n, (t, *metrics) in enumerate(windows)
    ]
    sentiment_df = create_df(spark, "sentiment_store", rows)
    failing_store = TieredSentimentStore(spark, str(tmp_path))
    original_merge = failing_store.archive.merge

    def merge_and_fail(*args):
        original_merge(*args)
        raise OSError("made-up failure")

    failing_store.archive.merge = merge_and_fail
    with pytest.raises(OSError, match="made-up failure"):
        failing_store.expire(sentiment_df, hours_kept_at_first)
    reopened_store = TieredSentimentStore(spark, str(tmp_path))
    for retention_hours in (25, 24, 24):
        reopened_store.expire(sentiment_df, retention_hours)
    assert as_tuples(reopened_store.read()) == [
        ("hour", at(cutoff - 2 * HOUR), "a", 1, 0, None, None),
        ("hour", at(cutoff - HOUR), "a", 2, 1, 0.5, 3),
        ("window", at(cutoff), "a", 1, 1, 0.25, 4),
    ]
