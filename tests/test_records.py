"""Test payload and timestamp parsing and topic I/O. Payloads are synthetic and mostly malformed."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import as_dicts, as_tuples, assert_same_rows, at, create_df, payload
from trendloom.functions.clock import parse_created_at
from trendloom.operators.messages import parse_records
from trendloom.operators.sentiment import with_sentiment
from trendloom.operators.tokens import with_tokens
from trendloom.plans.records import validate_log
from trendloom.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from trendloom.streaming.listener import to_topic_records

PUBLISHED_COLUMNS = ["record_key", "payload", "record_ts"]


def parse_payloads(spark, payloads, *columns):
    records_df = create_df(
        spark, "message_log", [{"payload": body} for body in payloads]
    )
    return [tuple(row) for row in parse_records(records_df).select(*columns).collect()]


def test_payload_must_be_a_single_valid_json_object(spark):
    malformed_payloads = [
        b'{"text":"cut off","user":{"id":',
        b'{"text":"a"} junk',
        b'{"text":"a"}{"text":"b"}',
        b'{"text":"a"},{"text":"b"}',
        b'{"text":"a"}]',
        b'[{"text":"a"}]',
        b"{'text':'a'}",
        b'{"text":"a",}',
        b'{"text":"a","score":NaN}',
        b'{"text":"raw\nline break"}',
        b"",
        None,
    ]
    assert parse_payloads(spark, malformed_payloads, "message") == [(None,)] * len(
        malformed_payloads
    )


def test_schema_mismatches_in_unused_fields_do_not_affect_parsing(spark):
    invalid_fields = [
        {"id": "seven"},
        {"id": 2**70},
        {"id": 1.5},
        {"entities": "none"},
        {"entities": {"hashtags": [1, "x"]}},
        {"retweeted_status": [1]},
        {"limit": 3, "user": {"text": "nested"}},
    ]
    messages = [json.loads(payload("é\n", ["A"])) for _ in invalid_fields]
    payloads = [
        json.dumps(extra | message).encode()
        for extra, message in zip(invalid_fields, messages)
    ]
    assert parse_payloads(spark, payloads, "text", "hashtags") == [
        ("é\n", ["A"])
    ] * len(invalid_fields)


def test_adversarial_payloads_do_not_crash_consumers(spark, odd):
    payloads = [
        b'{"text":"\xff\xfe good \xc3"}',
        b'{"text":"lone \\ud83d surrogate"}',
        b'{"text":{"nested":1},"created_at":5,"extended_tweet":[7]}',
        b'{"text":"x","extended_tweet":{"entities":{"hashtags":{"text":1}}}}',
        b'{"text":"x","id":' + b"9" * 5000 + b"}",
        b'{"text":"x","' + b"k" * 100_000 + b'":1}',
        b'{"user":' + b"[" * 50_000,
        "{}".encode("utf-16"),
    ]
    messages_df = parse_records(
        create_df(spark, "message_log", [{"payload": body} for body in payloads])
    )
    result_df = with_tokens(
        with_sentiment(messages_df, odd.tables.lexicon), odd.tables.stop_words
    )
    assert len(result_df.collect()) == len(payloads)


def test_hashtags_preserve_order_case_and_duplicates(spark):
    entries = [{"text": "A"}, {}, None, {"text": None}, {"text": "a"}, {"text": "A"}]
    extended_tweet = {"entities": {"hashtags": entries}}
    payloads = [
        payload("x", extended_tweet=extended_tweet),
        b" \r\n" + payload("x", extended_tweet=json.dumps(extended_tweet)) + b"\r\n",
        payload("x", [], entities={"hashtags": [{"text": "outer"}]}),
    ]
    assert parse_payloads(spark, payloads, "hashtags") == [
        (["A", "a", "A"],),
        (["A", "a", "A"],),
        (None,),
    ]


def test_parse_created_at_requires_exact_format(spark):
    expected = {
        "Mon Mar 04 09:15:02 +0000 2024": datetime(2024, 3, 4, 9, 15, 2),
        "Sun Feb 29 00:00:00 +0530 2024": datetime(2024, 2, 28, 18, 30),
        "Mon Mar 04 23:00:00 -0800 2024": datetime(2024, 3, 5, 7),
        "Wed Feb 29 00:00:00 +0000 2023": None,
        "Mon Mar 4 09:15:02 +0000 2024": None,
        "mon mar 04 09:15:02 +0000 2024": None,
        "Mon Mar 04 24:00:00 +0000 2024": None,
        "Mon Mar 04 09:15:02 +0000 2024\n": None,
    }
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(as_tuples(input_df.withColumn("time", parse_created_at(F.col("text")))))
        == expected
    )


def test_every_record_is_either_accepted_or_quarantined(odd, tmp_path):
    log_df = odd.tables.message_log
    accepted_df, quarantined_df = validate_log(log_df, str(tmp_path / "log"))
    keys = ["partition_id", "record_offset"]
    assert_same_rows(
        accepted_df.select(*keys).union(quarantined_df.select(*keys)),
        log_df.select(*keys),
    )
    assert (
        quarantined_df.select(*keys, "payload")
        .exceptAll(log_df.select(*keys, "payload"))
        .isEmpty()
    )
    assert all(row["text"] is not None for row in as_dicts(accepted_df))


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_folder_topic_send_is_idempotent_per_batch(spark, odd, tmp_path, file_format):
    topic = FolderTopic(spark, str(tmp_path / "topic"), file_format).create()
    records_df = to_topic_records(odd.tables.posts)
    assert [topic.send(records_df, "sender", batch_id) for batch_id in (0, 0, 1)] == [
        True,
        False,
        True,
    ]
    stored_df = topic.read()
    assert_same_rows(stored_df.select(*PUBLISHED_COLUMNS), records_df.union(records_df))
    assert (
        stored_df.select("partition_id", "record_offset").distinct().count()
        == stored_df.count()
    )


def test_kafka_round_trip_preserves_event_time(spark, odd):
    records_df = to_topic_records(odd.tables.posts)
    broker_columns = {
        "partition": F.lit(3),
        "offset": F.lit(9),
        "timestamp": F.lit(at(0)),
    }
    kafka_df = to_kafka(records_df).withColumns(broker_columns)
    assert_same_rows(from_kafka(kafka_df).select(*PUBLISHED_COLUMNS), records_df)
    no_headers_df = from_kafka(kafka_df.withColumn("headers", F.slice("headers", 1, 0)))
    assert no_headers_df.filter("NOT record_ts <=> appended_at").isEmpty()


def test_open_topic_selects_kafka_or_folder_from_broker_uri(spark, tmp_path):
    kafka_topic = open_topic(
        spark, "kafka://one:9092,two:9092", "posts", minPartitions="64"
    )
    assert isinstance(kafka_topic, KafkaTopic)
    assert kafka_topic.source_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "posts",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "minPartitions": "64",
    }
    assert open_topic(spark, str(tmp_path), "posts").read().isEmpty()
