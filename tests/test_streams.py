"""Tests for streaming jobs across batches, restarts and failures. All messages are synthetic."""

import json
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import as_tuples, assert_same_rows, at, create_df, payload
from trendloom.catalog import get_reference_sql
from trendloom.operators.messages import parse_records, text_messages
from trendloom.operators.sentiment import explode_scored_hashtags
from trendloom.operators.windows import TOPIC_WINDOWS, Windows, flatten_window
from trendloom.sinks.batch_table import BatchTable
from trendloom.sources.topics import FolderTopic, open_topic
from trendloom.streaming import (
    alerts,
    lasting_topics,
    listener,
    reposts,
    retraction,
    running_tables,
    sentiment,
    topic_windows,
)
from trendloom.streaming.jobs import StreamJob, run_together
from trendloom.streaming.replay import Replay, bucket_by_time


def crash_after_one_batch(job: StreamJob) -> None:
    """Crash the job after it writes a batch but before it commits the checkpoint."""

    def handle_and_crash(batch_df, batch_id):
        job.handle_batch(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        replace(job, handle_batch=handle_and_crash).run()


def run_with_crash(replay: Replay, job: StreamJob) -> None:
    """Process the first batch and stop, crash on the second, then restart and finish the replay."""
    replay.deliver_next()
    job.run()
    replay.deliver_next()
    crash_after_one_batch(job)
    replay.feed(job)


def send(spark, topic, batch_id, *records):
    rows = [{"record_ts": at(seconds), "payload": body} for seconds, body in records]
    topic.send(create_df(spark, "message_log", rows), "test", batch_id)


@pytest.fixture
def out_of_order(odd):
    return Replay(odd.tables.message_log, F.pmod(F.hash("record_offset"), 3))


def test_archive_handles_crash_and_out_of_order_records(
    spark, odd, out_of_order, tmp_path
):
    table = running_tables.build_archive_table(spark, str(tmp_path))
    run_with_crash(
        out_of_order, running_tables.build_archive_job(out_of_order.topic, table)
    )
    assert_same_rows(
        table.read(), odd.sql(get_reference_sql(running_tables.archive_messages_stream))
    )


def test_running_totals_do_not_double_count_after_crash(
    spark, odd, out_of_order, tmp_path
):
    table = running_tables.build_hashtag_totals_table(spark, str(tmp_path))
    job = running_tables.build_hashtag_totals_job(
        out_of_order.topic, odd.tables.lexicon, table
    )
    run_with_crash(out_of_order, job)
    expected = odd.sql(get_reference_sql(running_tables.running_hashtag_totals_stream))
    assert_same_rows(running_tables.read_hashtag_totals(table), expected)


def test_retractions_handle_crash_and_out_of_order_records(
    spark, odd, out_of_order, tmp_path
):
    table = retraction.RetractableSentimentTable(
        spark, str(tmp_path), id_bits_per_bucket=7
    )
    job = retraction.build_retraction_job(out_of_order.topic, odd.tables.lexicon, table)
    run_with_crash(out_of_order, job)
    assert_same_rows(
        table.read(), odd.sql(get_reference_sql(retraction.retract_deleted_stream))
    )


def test_deleted_message_is_purged_from_disk_despite_crash(
    spark, odd, tmp_path, monkeypatch
):
    def delete_event(message_id) -> bytes:
        return json.dumps({"delete": {"status": {"id": message_id}}}).encode()

    topic = open_topic(spark, str(tmp_path), "t")
    base_id = 2**62
    table = retraction.RetractableSentimentTable(spark, str(tmp_path / "out"))
    job = retraction.build_retraction_job(topic, odd.tables.lexicon, table)
    deleted = payload("awful", ["a", "b"], id=base_id)
    other = payload("good", ["a"], id=base_id + 1)
    send(
        spark,
        topic,
        0,
        (0, deleted),
        (1, other),
        (2, payload("great", ["a"])),
        (3, delete_event(7)),
    )
    job.run()
    late_records = [(4, payload("bad", ["a"], id=7)), (9, deleted)]
    send(
        spark,
        topic,
        1,
        (9, delete_event(base_id)),
        (9, delete_event(str(base_id + 1))),
        *late_records,
    )
    with monkeypatch.context() as crash_between_commits, pytest.raises(
        StreamingQueryException
    ):
        crash_between_commits.setattr(table.records, "rewrite", None)
        job.run()
    job.run()
    assert as_tuples(table.read()) == [(at(0), at(5), "a", pytest.approx(0.8), 2)]
    on_disk_df = spark.read.parquet(
        *map(str, (tmp_path / "out" / "records").rglob("*.parquet"))
    )
    assert {row.text for row in on_disk_df.collect()} == {"good", "great", None}


@pytest.mark.parametrize(("newest", "n_bursts"), [(25.0004, 0), (25.0005, 1)])
def test_burst_closes_with_microsecond_precision(
    spark, odd, tmp_path, newest, n_bursts
):
    topic = open_topic(spark, str(tmp_path), "t")
    table = BatchTable(spark, str(tmp_path / "out"))
    send(
        spark,
        topic,
        0,
        (0.0005, payload("good", ["a"])),
        (newest, payload("good", ["b"])),
    )
    alerts.bursts_job(topic, odd.tables.lexicon, table).run()
    assert table.read().count() == n_bursts


def test_record_count_is_reported_after_every_batch(spark, odd, out_of_order, tmp_path):
    table = running_tables.build_record_counts_table(spark, str(tmp_path))
    totals = []
    job = running_tables.build_record_counts_job(
        out_of_order.topic, table, lambda _, n: totals.append(n)
    )
    run_with_crash(out_of_order, job)
    assert (
        0
        < totals[0]
        < totals[1]
        == totals[2]
        < totals[3]
        == odd.tables.message_log.count()
    )
    expected = odd.sql(get_reference_sql(running_tables.message_tally_stream))
    assert_same_rows(running_tables.read_record_counts(table), expected)


@pytest.mark.parametrize(
    ("job_on", "in_one_batch"),
    [
        (alerts.negative_streaks_job, alerts.negative_streak_alerts_stream),
        (alerts.bursts_job, alerts.hashtag_bursts_stream),
    ],
)
def test_alert_state_persists_across_batches(
    spark, odd, tmp_path, job_on, in_one_batch
):
    log_df = odd.tables.message_log
    table = BatchTable(spark, str(tmp_path))
    replay = Replay(log_df, bucket_by_time(log_df, "record_ts", 7))
    replay.feed(job_on(replay.topic, odd.tables.lexicon, table))
    assert table.read_batches().select("batch_id").distinct().count() > 1
    assert_same_rows(table.read(), odd.sql(get_reference_sql(in_one_batch)))


def test_closed_windows_are_written_once_and_evicted_from_state(spark, odd, tmp_path):
    topic = open_topic(spark, str(tmp_path), "t")
    table = BatchTable(spark, str(tmp_path / "out"))
    valid_payload = payload("good", ["tag"])
    query = sentiment.sentiment_job(topic, odd.tables.lexicon, table).start("0 seconds")
    try:
        for batch_id, times in enumerate([(0, 9.9), (1, 10), (2, 6, 60)]):
            send(
                spark,
                topic,
                batch_id,
                (999, b"junk"),
                *((time, valid_payload) for time in times),
            )
            query.processAllAvailable()
        assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    finally:
        query.stop()
    stored_df = table.read().select("window_start", "n_messages")
    assert dict(as_tuples(stored_df)) == {at(0): 2, at(5): 2, at(10): 1}
    rows_before_restart = table.read_batches().toArrow()
    sentiment.sentiment_job(topic, odd.tables.lexicon, table).run()
    assert_same_rows(table.read_batches(), rows_before_restart)


def test_custom_windows_match_in_streaming_and_batch(spark, odd, tmp_path):
    tables = odd.tables
    table = BatchTable(spark, str(tmp_path), "json")
    windows = Windows(length="30 seconds", slide="7 seconds", watermark="2 minutes")
    sentiment.sentiment_job(tables.log_topic, tables.lexicon, table, windows).run()
    hashtags_df = explode_scored_hashtags(
        parse_records(tables.message_log), tables.lexicon
    )
    expected = flatten_window(
        windows.aggregate(
            hashtags_df, ["hashtag"], *sentiment.build_sentiment_aggregates()
        )
    )
    assert_same_rows(table.read(), expected)


@pytest.mark.parametrize("slide", ["20 seconds", "25 seconds"])
def test_pane_based_windows_match_batch_result_after_crash(spark, odd, tmp_path, slide):
    log_df = odd.tables.message_log
    table = BatchTable(spark, str(tmp_path))
    windows = replace(TOPIC_WINDOWS, slide=slide, in_panes=True)
    replay = Replay(log_df, bucket_by_time(log_df, "record_ts", 3))
    run_with_crash(
        replay, topic_windows.build_distinct_messages_job(replay.topic, table, windows)
    )
    expected = windows.count_copies(text_messages(log_df), ["text", "created_at"])
    assert not expected.isEmpty()
    assert_same_rows(table.read(), flatten_window(expected))


@pytest.mark.parametrize(("in_panes", "n_held"), [(False, 300), (True, 140)])
def test_panes_keep_one_state_row_per_pending_message(
    spark, tmp_path, in_panes, n_held
):
    topic = open_topic(spark, str(tmp_path), "t")
    table = BatchTable(spark, str(tmp_path / "out"))
    # The last 80 messages await the watermark; the previous 40 have 60 state rows in open windows.
    send(
        spark, topic, 0, *((second, payload(f"text {second}")) for second in range(200))
    )
    windows = replace(TOPIC_WINDOWS, in_panes=in_panes)
    query = topic_windows.build_distinct_messages_job(topic, table, windows).start()
    query.awaitTermination()
    assert (
        sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == n_held
    )
    assert table.read().count() == 300


def test_reposts_match_nearest_original_across_time_buckets(spark, tmp_path):
    original_times, delays = [3590, 3640.05], {
        3589: None,
        3590: 0,
        3590.09: 90,
        3600.5: 10_500,
    }
    delays |= {3640.04: 50_040, 3640.06: 10, 3700.05: 60_000, 3700.050001: None}
    records = [(time, payload("x", id=-1)) for time in original_times]
    records += [
        (t, payload("x", id=n, retweeted_status={"id": -1}))
        for n, t in enumerate(delays)
    ]
    topic = open_topic(spark, str(tmp_path), "t")
    table = BatchTable(spark, str(tmp_path / "out"))
    send(spark, topic, 0, *records)
    reposts.reposts_job(topic, table).run()
    expected = [
        (-1, n, delay) for n, delay in enumerate(delays.values()) if delay is not None
    ]
    assert as_tuples(table.read()) == expected


def test_reposts_match_in_either_arrival_order_within_watermark(spark, tmp_path):
    def message(message_id, original=None):
        return payload("x", id=message_id, retweeted_status={"id": original})

    topic = open_topic(spark, str(tmp_path), "t")
    table = BatchTable(spark, str(tmp_path / "out"))
    batches = [
        [(0, message(1)), (30, message(20, original=2))],
        [
            (10, message(2)),
            (60, message(10, original=1)),
            (61, message(11, original=1)),
        ],
        [(30, message(20, original=2)), (900, message(3))],
        [(5, message(12, original=1))],
    ]
    for batch_id, records in enumerate(batches):
        send(spark, topic, batch_id, *records)
        reposts.reposts_job(topic, table).run()
    assert as_tuples(reposts.read_early_reposts(table)) == [
        (1, 1, 60_000),
        (2, 1, 20_000),
    ]


def test_online_topic_model_resumes_from_saved_weights(
    spark, odd, out_of_order, tmp_path
):
    table = BatchTable(spark, str(tmp_path))
    job = lasting_topics.evolving_topics_job(
        out_of_order.topic, odd.tables.stop_words, table
    )
    run_with_crash(out_of_order, job)
    batch_counts_df = (
        table.read_batches().groupBy("batch_id").agg(F.count("*"), F.count("drift"))
    )
    assert as_tuples(batch_counts_df) == [(0, 30, 0), (1, 30, 30), (2, 30, 30)]


def test_listener_reports_failure_then_publishes_exactly_once(spark, odd, tmp_path):
    class UnreachableTopic(FolderTopic):
        def send(self, records, sender, batch_id):
            raise OSError("made-up outage")

    def build_job(target):
        stream_df = odd.tables.post_stream
        terms = odd.tables.track_terms
        return listener.listener_job(
            stream_df, terms, target, str(tmp_path / "progress"), stats
        )

    topic = open_topic(spark, str(tmp_path), "t")
    stats = listener.DeliveryStats()
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        build_job(UnreachableTopic(spark, topic.path)).run()
    crash_after_one_batch(build_job(topic))
    build_job(topic).run()
    n_matching = len(odd.expected(listener.track_and_publish))
    assert stats == listener.DeliveryStats(n_matching, failed_batches=[0])
    assert topic.read().count() == n_matching


def test_job_failure_stops_concurrent_jobs(spark, odd, tmp_path):
    def fail(batch_df, batch_id):
        raise RuntimeError("made-up crash")

    stream_df = odd.tables.log_topic.stream()
    healthy_job = StreamJob(
        "healthy", stream_df, lambda df, _: df.count(), str(tmp_path / "a")
    )
    failing_job = StreamJob("failing", stream_df, fail, str(tmp_path / "b"))
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_together([healthy_job, failing_job], trigger="1 second")
    assert not spark.streams.active
