"""Tests for the retraction job's reads, stored state and cleanup. All messages are synthetic."""

import json
from pathlib import Path

import pytest

from tests.support import as_tuples, at, create_df, payload
from trendloom.session import temporary_settings
from trendloom.sources.topics import open_topic
from trendloom.sources.workspace import work_area, get_work_folder
from trendloom.streaming.retraction import (
    RetractableSentimentTable,
    build_retraction_job,
)


def notice(message_id) -> bytes:
    return json.dumps({"delete": {"status": {"id": message_id}}}).encode()


@pytest.fixture
def table(spark, tmp_path):
    return RetractableSentimentTable(spark, str(tmp_path / "out"))


@pytest.fixture
def take_in(spark, odd, table, tmp_path):
    """Return a function that runs the retraction job with one micro-batch per payload list."""

    def run(*batches: list[bytes | None]) -> None:
        topic = open_topic(spark, str(tmp_path), "t")
        for batch_id, payloads in enumerate(batches):
            rows = [{"record_ts": at(0), "payload": body} for body in payloads]
            topic.send(create_df(spark, "message_log", rows), "test", batch_id)
            build_retraction_job(topic, odd.tables.lexicon, table).run()

    return run


def test_stored_records_are_read_once_and_then_released(
    spark, table, take_in, monkeypatch
):
    n_read = spark.sparkContext.accumulator(0)
    original_read = table.records.read

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    def read_and_count(buckets):
        stored_df = original_read(buckets)
        return stored_df.mapInArrow(count_rows, stored_df.schema)

    monkeypatch.setattr(table.records, "read", read_and_count)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with work_area(spark):
        take_in(
            [payload("good", ["a"], id=message_id) for message_id in range(10)],
            [notice(3)],
        )
        assert not list(Path(str(get_work_folder(spark))).glob("*"))
    assert n_read.value == 10
    assert table.read().first().n_messages == 9
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_delete_removes_all_duplicates_and_keeps_null_ids(
    spark, table, take_in, broadcast_limit
):
    deleted = payload("bad", ["gone"], id=1)
    retained = payload("good", ["a", "a"], id=2)
    without_id = payload("good", ["b"])
    empty_text = payload("", ["c"], id=3)
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        take_in(
            [deleted, deleted, retained, without_id, empty_text],
            [None, b"", payload(None, ["gone"], id=2), notice(None)],
            [notice(1), notice(1), notice(9), without_id],
            [deleted, retained, notice(9)],
        )
    assert as_tuples(table.read().select("hashtag", "n_messages")) == [
        ("a", 4),
        ("b", 2),
        ("c", 1),
    ]
    stored = as_tuples(table.records.read().select("message_id", "text"))
    assert stored == [
        (1, None),
        *[(2, "good")] * 2,
        (3, ""),
        (9, None),
        *[(None, "good")] * 2,
    ]
