"""End-to-end CLI tests, from feed ingestion to dashboard output."""

from pathlib import Path

import pytest

from tests.support import as_tuples, assert_same_rows, at, create_df, payload
from trendloom.catalog import all_queries, get_reference_sql
from trendloom.cli import main
from trendloom.operators.messages import parse_records
from trendloom.plans.stores import compact_sentiment_store
from trendloom.sources.topics import open_topic
from trendloom.streaming.sentiment import hashtag_sentiment_stream


@pytest.fixture(autouse=True)
def on_the_test_session(spark, monkeypatch):
    monkeypatch.setattr("trendloom.cli.create_session", lambda: spark)


def test_list_prints_all_queries(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(all_queries())


def test_all_queries_are_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in all_queries() if f"`{name}`" not in docs] == []


def test_run_writes_query_result(spark, odd, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "run",
            "compact_sentiment_store",
            "--tables",
            odd.folder,
            "--output",
            output_path,
        ]
    )
    assert_same_rows(
        spark.read.parquet(output_path),
        odd.sql(get_reference_sql(compact_sentiment_store)),
    )


def test_listen_publishes_only_valid_matches_from_raw_feed(spark, tmp_path):
    # Synthetic lines: a match, a non-match, a rate-limit notice and a truncated message.
    match = payload("my velo", ["Tag"], "Mon Mar 11 12:00:07 +0000 2024", id=5)
    lines = [match, payload("other"), b'{"limit":{"track":1}}', match[:-3]]
    (tmp_path / "feed.jsonl").write_bytes(b"\r\n".join(lines))
    feed_args = [
        "--feed",
        f"{tmp_path}/feed.jsonl",
        "--raw",
        "--progress",
        f"{tmp_path}/listener",
    ]
    main(["listen", "posts", "--broker", str(tmp_path), *feed_args, "--terms", "velo"])
    published_df = parse_records(open_topic(spark, str(tmp_path), "posts").read())
    actual = as_tuples(
        published_df.select("message_id", "record_ts", "text", "hashtags")
    )
    assert actual == [(5, at(7), "my velo", ["Tag"])]


@pytest.mark.parametrize("state", [[], ["--topic-panes"]])
def test_listen_consume_and_dashboard_end_to_end(spark, odd, tmp_path, capsys, state):
    posts = [
        {
            "post_id": second,
            "posted_at": at(second),
            "created_at": str(second),
            "text": "good velo dresses" if second % 2 else "bad parcel",
            "hashtags": ["Style"],
        }
        for second in range(60)
    ]
    create_df(spark, "posts", posts).write.json(str(tmp_path / "feed"))
    topic_args = ["posts", "--broker", f"{tmp_path}/broker"]
    feed_args = [
        "--feed",
        f"{tmp_path}/feed",
        "--format",
        "json",
        "--progress",
        f"{tmp_path}/listener",
    ]
    store_args = ["--store", f"{tmp_path}/store", "--n-topics", "2"]
    window_args = ["--topic-windows", "30 seconds", "30 seconds", "1 second", *state]

    main(["dashboard", *store_args])
    assert not capsys.readouterr().out
    main(["listen", *topic_args, *feed_args, "--terms", "Velo", "unused"])
    main(
        [
            "consume",
            *topic_args,
            *store_args,
            *window_args,
            "--lexicon",
            odd.tables.path("lexicon"),
        ]
    )
    main(["dashboard", *store_args])
    output = capsys.readouterr().out.replace(" ", "")
    assert (
        "|Style|10|" in output
        and "|dress|15|NULL|" in output
        and "parcel" not in output
    )


def test_consume_with_source_options_writes_to_connector(spark, odd, tmp_path, capsys):
    topic_args = ["message_log.parquet", "--broker", odd.folder]
    limit_args = ["--broker-option", "maxBytesPerTrigger=50000000000"]
    store_args = ["--store", str(tmp_path), "--connector", "json"]
    store_args += ["--connector-option", f"path={tmp_path}/outside/{{table}}"]
    sentiment_only_args = ["--lexicon", odd.tables.path("lexicon"), "--no-topics"]
    main(["consume", *topic_args, *limit_args, *store_args, *sentiment_only_args])
    written_df = spark.read.json(f"{tmp_path}/outside/sentiment").filter("NOT is_end")
    assert written_df.select("_id").distinct().count() == len(
        odd.expected(hashtag_sentiment_stream)
    )
    main(["dashboard", *store_args, "--rows", "1"])
    latest = written_df.orderBy("window_end", "hashtag", ascending=False).first()
    assert f"|{latest.hashtag}|1|" in capsys.readouterr().out.replace(" ", "")
