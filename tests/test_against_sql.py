"""Test every query that has reference SQL against it, on regular, edge-case and empty tables."""

import pytest

from tests.support import assert_same_rows, make_result_fixture
from trendloom.catalog import all_queries, get_reference_sql
from trendloom.operators.dictionary import MAX_TERMS_SETTING
from trendloom.session import temporary_settings
from trendloom.streaming.topic_windows import topic_model_stream

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@make_result_fixture(*QUERIES_WITH_SQL.values())
def test_query_matches_reference_sql(dataset, query, result):
    expected = dataset.sql(get_reference_sql(query))
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reference_sql_returns_rows_on_edge_case_tables(odd, name):
    assert odd.expected(QUERIES_WITH_SQL[name])


@pytest.mark.parametrize(
    "name",
    [
        *["hashtag_sentiment_stream", "track_and_publish", "term_sentiment_stream"],
    ],
)
def test_word_lists_too_large_to_broadcast_fall_back_to_join(odd, spark, name):
    with temporary_settings(spark, {MAX_TERMS_SETTING: "2"}):
        assert_same_rows(
            odd.run(QUERIES_WITH_SQL[name]),
            odd.sql(get_reference_sql(QUERIES_WITH_SQL[name])),
        )


def test_topic_stream_output_is_unchanged_when_stop_words_are_joined(odd, spark):
    def compute_token_counts():
        return odd.run(topic_model_stream).drop("topic")

    with temporary_settings(spark, {MAX_TERMS_SETTING: "2"}):
        joined_df = compute_token_counts()
    assert_same_rows(joined_df, compute_token_counts())
