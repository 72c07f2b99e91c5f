"""Topic model output varies by fit, so these tests check invariants that any good fit satisfies."""

import math
import random
from collections import Counter
from datetime import timezone
from itertools import combinations
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    as_dicts,
    assert_same_rows,
    group_rows,
    make_result_fixture,
    expected_vocabulary,
)
from trendloom.operators import grouped_lda, online_lda
from trendloom.operators.grouped_lda import MAX_TASK_SIZE_SETTING, fit_per_group
from trendloom.operators.lda import TopicModel, TopicSettings
from trendloom.operators.vocabulary import Corpus
from trendloom.plans import learned_topics
from trendloom.session import temporary_settings
from trendloom.streaming import (
    application,
    lasting_topics,
    recovery,
    sentiment,
    topic_windows,
)

THEMES = [[f"{theme}{letter}" for letter in "abcdefghij"] for theme in "xyz"]


def generate_topic_documents(n_documents, themes=THEMES):
    rng = random.Random(0)
    return [rng.choices(rng.choice(themes), k=8) for _ in range(n_documents)]


def get_top_words(rows):
    return sorted(
        sorted(row["token"] for row in group)
        for group in group_rows(rows, "topic").values()
    )


def count_matrix(dataset):
    """Build the document-term matrix, with rows in `post_tokens` order."""
    counts = map(Counter, dataset.post_tokens.values())
    return np.array(
        [[count[token] for token in dataset.vocabulary] for count in counts]
    )


def unigram_log_likelihood(counts):
    """Return the log likelihood of count vectors under a unigram model fitted to them."""
    totals = counts.sum(axis=0)
    return (totals[totals > 0] * np.log(totals[totals > 0] / totals.sum())).sum()


def check_stored_fit(rows, vocabulary):
    sizes = Counter(row["topic"] for row in rows)
    assert set(sizes) <= {1, 2, 3}
    assert max(sizes.values(), default=0) == sizes[1] == min(10, len(vocabulary))
    assert len(group_rows(rows, "token")) == len(rows)
    assert all(row["token_count"] == vocabulary[row["token"]] for row in rows)


def window_vocabularies(dataset):
    entries = dataset.expected(topic_windows.window_vocabularies)
    return {
        window: {row["token"]: row["token_count"] for row in rows}
        for window, rows in group_rows(entries, "window_start", "window_end").items()
    }


def check_stored_windows(dataset, result):
    stored = group_rows(as_dicts(result), "window_start", "window_end")
    vocabularies = window_vocabularies(dataset)
    assert stored.keys() == vocabularies.keys()
    for window, rows in stored.items():
        check_stored_fit(rows, vocabularies[window])


@make_result_fixture(topic_windows.topic_model_stream, recovery.topic_stream_restart)
def test_stores_one_fit_per_window(dataset, result):
    check_stored_windows(dataset, result)


def test_batch_handles_windows_exceeding_max_task_size(spark, odd):
    with temporary_settings(spark, {MAX_TASK_SIZE_SETTING: "600"}):
        check_stored_windows(odd, odd.run(topic_windows.topic_model_stream))


@make_result_fixture(topic_windows.topic_model_backlog)
def test_backlog_uses_single_fit(dataset, result):
    documents = dataset.rows(
        "window_documents, message_texts, text_tokens",
        "SELECT list(token) AS tokens FROM window_documents JOIN text_tokens USING (text) "
        "GROUP BY window_start, text, created_at",
    )
    vocabulary = expected_vocabulary(row["tokens"] for row in documents)
    check_stored_fit(as_dicts(result), vocabulary)


@make_result_fixture(application.run_both_consumers)
def test_each_consumer_writes_its_own_table(dataset, result):
    stores = group_rows(as_dicts(result), "store")
    sentiments = group_rows(
        dataset.expected(sentiment.hashtag_sentiment_stream), "window_start"
    )
    assert {
        row["window_start"]: (row["n_rows"], row["n_uses"])
        for row in stores.get("sentiment", [])
    } == {
        start: (len(group), sum(row["n_messages"] for row in group))
        for start, group in sentiments.items()
    }
    topics = group_rows(stores.get("topics", []), "window_start", "window_end")
    vocabularies = window_vocabularies(dataset)
    assert topics.keys() == vocabularies.keys()
    for window, [row] in topics.items():
        size = len(vocabularies[window])
        assert min(10, size) <= row["n_rows"] <= min(30, size) and row["n_uses"] is None


def test_topic_sheet_shows_latest_stored_rows(odd):
    stored = as_dicts(odd.run(topic_windows.topic_model_stream))
    expected = Counter()
    for row in sorted(stored, key=lambda row: (row["window_end"], row["token"]))[-60:]:
        expected[row["token"], row["topic"]] += row["token_count"]
    sheet = as_dicts(odd.run(application.log_to_topic_sheet))
    cells = {
        (row["token"], topic): row[f"topic_{topic}"]
        for row in sheet
        for topic in (1, 2, 3)
    }
    assert {
        cell: count for cell, count in cells.items() if count is not None
    } == expected


def test_single_task_and_distributed_group_fits_match(spark, monkeypatch):
    monkeypatch.setattr(grouped_lda, "MAX_MODELS_AT_ONCE", 2)
    groups = {
        "themed": generate_topic_documents(300),
        None: generate_topic_documents(60, THEMES[:2]) + [[]],
        "no vocabulary": [[f"rare{number}"] for number in range(80)],
        "small": [["one"]] * 3,
    }
    documents = spark.createDataFrame(
        [
            (key, *document)
            for key, token_lists in groups.items()
            for document in enumerate(token_lists)
        ],
        "key string, id int, tokens array<string>",
    ).withColumn("start", F.timestamp_micros(F.length("key")))
    keys = ["key", "start"]
    single_task_fits = fit_per_group(documents, keys)
    with temporary_settings(spark, {MAX_TASK_SIZE_SETTING: "100"}):
        assert_same_rows(fit_per_group(documents, keys), single_task_fits)
    fits = group_rows(as_dicts(single_task_fits), "key")
    assert fits.keys() == {"themed", None, "small"}
    assert get_top_words(fits["themed"]) == THEMES


def test_each_iteration_reads_entire_large_corpus_on_both_paths(spark, monkeypatch):
    totals = []
    original_gather = online_lda.gather_expected_counts

    def gather_spy(documents, models):
        counts = original_gather(documents, models)
        totals.append(counts[0].sum())
        return counts

    monkeypatch.setattr(online_lda, "gather_expected_counts", gather_spy)
    documents = spark.createDataFrame(
        pa.table({"tokens": generate_topic_documents(70_000)})
    )
    expected = (
        TopicModel.fit(Corpus.of(documents))
        .ranked_tokens(10)
        .drop_columns("term_index")
    )
    ungrouped_fit = fit_per_group(documents, []).drop("token_count")
    assert totals == pytest.approx([560_000] * 20)
    single_task_fit = fit_per_group(documents.withColumn("key", F.lit(1)), ["key"])
    assert_same_rows(ungrouped_fit, expected)
    assert_same_rows(single_task_fit.drop("key", "token_count"), expected)
    assert get_top_words(as_dicts(expected)) == THEMES


@make_result_fixture(recovery.connector_round_trip)
def test_sheets_show_each_batch_once_after_connector_round_trip(dataset, result):
    sheets = group_rows(as_dicts(result), "sheet")
    sentiments = dataset.expected(sentiment.hashtag_sentiment_stream)
    latest = sorted(sentiments, key=lambda row: (row["window_end"], row["hashtag"]))[
        -60:
    ]
    assert {
        row["label"]: (row["n_rows"], row["sum_polarity"], row["n_stored"])
        for row in sheets.get("sentiment", [])
    } == {
        hashtag: (
            len(group),
            pytest.approx(sum(row["avg_polarity"] for row in group)),
            len(sentiments),
        )
        for hashtag, group in group_rows(latest, "hashtag").items()
    }
    vocabularies = {
        end: vocabulary for (_, end), vocabulary in window_vocabularies(dataset).items()
    }
    assert sum(row["n_rows"] for row in sheets.get("topics", [])) == (
        60 if vocabularies else 0
    )
    for row in sheets.get("topics", []):
        ends = [
            end.astimezone(timezone.utc).replace(tzinfo=None)
            for end in row["window_ends"]
        ]
        sheet_total = sum(row[f"topic_{topic}"] or 0 for topic in (1, 2, 3))
        assert ends == sorted(set(ends)) and row["n_stored"] <= 30 * len(vocabularies)
        assert sheet_total == sum(vocabularies[end][row["label"]] for end in ends)


@make_result_fixture(learned_topics.term_topic_models)
def test_fits_one_model_per_term_on_matching_posts(dataset, result):
    fits = group_rows(as_dicts(result), "term", "topic")
    for term, posts in dataset.term_posts.items():
        vocabulary = expected_vocabulary(dataset.post_tokens[post] for post in posts)
        for topic in (1, 2, 3) if vocabulary else ():
            rows = sorted(fits.pop((term, topic)), key=lambda row: row["place"])
            weights = [row["weight"] for row in rows]
            assert (
                len(group_rows(rows, "token"))
                == rows[-1]["place"]
                == min(10, len(vocabulary))
            )
            assert weights == sorted(weights, reverse=True)
            assert weights[-1] > 0 and sum(weights) <= 1 + 1e-9
            assert all(row["token_count"] == vocabulary[row["token"]] for row in rows)
            assert {row["n_posts"] for row in rows} == {len(posts)}
    assert not fits


@make_result_fixture(learned_topics.fit_topic_model)
def test_feed_model_weights_every_token_and_beats_unigram_baseline(dataset, result):
    topics = group_rows(as_dicts(result), "topic")
    assert set(topics) == ({1, 2, 3} if dataset.vocabulary else set())
    for rows in topics.values():
        rows.sort(key=lambda row: (-row["weight"], row["term_index"]))
        assert [row["place"] for row in rows] == list(range(1, len(rows) + 1))
        assert rows[-1]["weight"] > 0 and sum(
            row["weight"] for row in rows
        ) == pytest.approx(1)
        rows.sort(key=lambda row: row["term_index"])
        assert [row["token"] for row in rows] == list(dataset.vocabulary)
    if len(dataset.post_tokens) >= 5000:
        counts = count_matrix(dataset)
        weights = np.array(
            [[row["weight"] for row in rows] for rows in topics.values()]
        )
        topic_log_likelihood = (counts @ np.log(weights).T).max(axis=1).sum()
        assert (
            topic_log_likelihood - unigram_log_likelihood(counts)
        ) / counts.sum() >= 0.1


@make_result_fixture(learned_topics.post_topic_mixtures)
def test_mixtures_sum_to_one_and_main_topics_beat_unigram_baseline(dataset, result):
    rows_by_post = group_rows(as_dicts(result), "post_id")
    assert rows_by_post.keys() == dataset.post_tokens.keys()
    for post_id, tokens in dataset.post_tokens.items():
        [row] = rows_by_post[post_id]
        assert row["n_tokens"] == sum(token in dataset.vocabulary for token in tokens)
        if row["n_tokens"]:
            assert min(row["mixture"]) >= 0 and sum(row["mixture"]) == pytest.approx(1)
            assert row["main_topic"] == np.argmax(row["mixture"]) + 1
        else:
            assert row["mixture"] is row["main_topic"] is None
    if len(rows_by_post) >= 5000:
        counts = count_matrix(dataset)
        labels = np.array(
            [rows_by_post[post_id][0]["main_topic"] for post_id in dataset.post_tokens]
        )
        topic_log_likelihood = sum(
            unigram_log_likelihood(counts[labels == topic]) for topic in (1, 2, 3)
        )
        assert (
            topic_log_likelihood - unigram_log_likelihood(counts)
        ) / counts.sum() >= 0.1


@make_result_fixture(learned_topics.learned_topic_sentiment)
def test_topic_sentiment_rolls_up_to_daily_sentiment(dataset, result):
    days = group_rows(as_dicts(result), "post_date")
    dates = {
        post: dataset.posts[post]["posted_at"].date() for post in dataset.post_tokens
    }
    assert days.keys() == set(dates.values())
    for day, rows in days.items():
        posts = [post for post, date in dates.items() if date == day]
        polarity = pytest.approx(fmean(dataset.polarities[post] for post in posts))
        assert all(
            (row["day_posts"], row["day_polarity"]) == (len(posts), polarity)
            for row in rows
        )
        assert sum(row["n_posts"] for row in rows) == len(posts)
        assert (
            sum(row["n_posts"] * row["avg_polarity"] for row in rows) / len(posts)
            == polarity
        )
        out_of_vocab = [
            dataset.vocabulary.keys().isdisjoint(dataset.post_tokens[post_id])
            for post_id in posts
        ]
        assert sum(row["n_posts"] for row in rows if row["topic"] is None) == sum(
            out_of_vocab
        )
        assert all(
            len(row["top_tokens"] or ()) == (10 if row["topic"] else 0) for row in rows
        )


@make_result_fixture(learned_topics.choose_topic_count)
def test_chooses_topic_count_with_highest_coherence(dataset, result):
    models = group_rows(as_dicts(result), "n_topics")
    assert sorted(models) == ([2, 3, 4, 6, 8] if dataset.vocabulary else [])
    posts_by_token = {token: set() for token in dataset.vocabulary}
    for post, tokens in dataset.post_tokens.items():
        for token in posts_by_token.keys() & tokens:
            posts_by_token[token].add(post)
    means = {
        count: fmean(row["coherence"] for row in rows) for count, rows in models.items()
    }
    for count, rows in models.items():
        assert sorted(row["topic"] for row in rows) == list(range(1, count + 1))
        for row in rows:
            pairs = combinations(
                [posts_by_token[token] for token in row["top_tokens"]], 2
            )
            coherence = fmean(math.log((len(a & b) + 1) / len(a)) for a, b in pairs)
            assert row["coherence"] == pytest.approx(coherence)
            assert row["n_documents"] == len(set().union(*posts_by_token.values()))
            assert row["chosen"] == (count == max(sorted(means), key=means.get))


@make_result_fixture(lasting_topics.score_topics_stream)
def test_streamed_messages_with_same_tokens_get_same_topic(dataset, result):
    scored = as_dicts(result)
    records = group_rows(scored, "partition_id", "record_offset")
    assert records.keys() == dataset.record_tokens.keys()
    topics = {}
    for record, [row] in records.items():
        tokens = dataset.record_tokens[record]
        known_tokens = tuple(
            sorted(token for token in tokens if token in dataset.vocabulary)
        )
        assert (row["n_tokens"], row["n_known"]) == (len(tokens), len(known_tokens))
        assert topics.setdefault(known_tokens, row["topic"]) == row["topic"]
        if known_tokens:
            assert row["topic"] in (1, 2, 3) and 1 / 3 <= row["share"] <= 1
        else:
            assert row["topic"] is row["share"] is None


def test_model_respects_settings_and_round_trips_through_save(spark, odd, tmp_path):
    settings = TopicSettings(n_topics=4, iterations=2, seed=7)
    path = str(tmp_path / "model")
    posts = odd.tables.posts
    stop_words = odd.tables.stop_words
    model = learned_topics.train_topic_model(posts, stop_words, path, settings)
    assert list(model.top_tokens(3)) == [1, 2, 3, 4]
    assert TopicModel.load(spark, path).ranked_tokens() == model.ranked_tokens()


@pytest.mark.parametrize(("repeats", "width"), [(3, 2), (1, 0)])
def test_document_vector_size_matches_vocabulary_size(spark, repeats, width):
    rows = [(["a", "b", "a"],)] * repeats + [([],), (["rare"],)]
    corpus = Corpus.of(spark.createDataFrame(rows, "tokens array<string>"))
    assert [row.features.size for row in corpus.vectors().collect()] == [width] * len(
        rows
    )


def test_model_update_preserves_topic_ids_and_adds_new_words(spark):
    def update(model, themes):
        documents = spark.createDataFrame(
            zip(generate_topic_documents(600, themes)), ["tokens"]
        )
        return lasting_topics.update_model(
            model, Corpus.of(documents), TopicSettings(), 0.5
        )

    def words_by_topic(model, limit):
        topics = group_rows(model.ranked_tokens(limit).to_pylist(), "topic")
        return [sorted(row["token"] for row in topics[topic]) for topic in (1, 2, 3)]

    initial_model = update(None, THEMES)
    assert sorted(words_by_topic(initial_model, 10)) == THEMES
    extended_themes = [
        [*words, f"{words[0][0]}new"] for words in words_by_topic(initial_model, 10)
    ]
    assert (
        words_by_topic(update(initial_model, sorted(extended_themes)), 11)
        == extended_themes
    )


@make_result_fixture(lasting_topics.evolving_topics_stream)
def test_evolving_model_reports_top_tokens_and_drift_per_batch(dataset, result):
    batches = group_rows(as_dicts(result), "batch_id")
    assert (len(batches) > 1) == bool(dataset.record_tokens)
    for batch_id, rows in batches.items():
        assert (
            len(group_rows(rows, "topic", "place"))
            == len(group_rows(rows, "topic", "token"))
            == 30
        )
        if batch_id == min(batches):
            assert {row["drift"] for row in rows} == {None}
        else:
            assert all(0 <= row["drift"] < 0.5 for row in rows)


@make_result_fixture(lasting_topics.topic_drift_stream)
def test_drift_reports_top_words_added_and_removed_between_batches(dataset, result):
    topics = group_rows(as_dicts(result.sort_by("batch_id")), "topic")
    assert len(topics) == (3 if dataset.posts else 0)
    for rows in topics.values():
        assert (rows[0]["drift"], rows[0]["entered"], rows[0]["left"]) == (
            None,
            None,
            None,
        )
        for previous, row in zip(rows, rows[1:]):
            assert set(row["entered"]) == set(row["leading"]) - set(previous["leading"])
            assert set(row["left"]) == set(previous["leading"]) - set(row["leading"])
            assert 0 <= row["drift"] <= 1
