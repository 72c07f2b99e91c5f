"""Test that the dashboard picks up new data from stores that are still being written."""

from shutil import copytree

from tests.support import as_tuples, at, create_df, get_physical_plan
from trendloom.plans.dashboard import (
    ConsumerStore,
    Dashboard,
    Store,
    join_sentiment_and_topics,
)
from trendloom.sinks.batch_table import BatchTable
from trendloom.sources.files import SharedPath


def test_views_and_sheets_include_appended_rows(spark, tmp_path):
    def append_rows(*row_ids):
        rows = [
            {"row_id": row_id, "hashtag": "tag", "avg_polarity": row_id}
            for row_id in row_ids
        ]
        create_df(spark, "sentiment_store", rows).write.mode("append").parquet(
            str(tmp_path)
        )

    dashboard = Dashboard(
        spark, Store(str(tmp_path)), Store(str(tmp_path / "none")), n_rows=2
    )
    assert dashboard.schemas == ["default"] and not dashboard.sentiment.is_ready()
    append_rows(5)
    assert as_tuples(dashboard.sentiment_sheet()) == [("tag", 1, 5.0, 5.0)]
    dashboard.sentiment.skip_history()
    append_rows(1, 3)
    assert as_tuples(spark.sql("SELECT row_id FROM latest_sentiment")) == [(3,), (5,)]
    dashboard.sentiment.skip_history()
    append_rows(7)
    assert as_tuples(dashboard.sentiment_sheet()) == [("tag", 2, 6.0, 12.0)]
    assert "GreaterThan(row_id,3)" in get_physical_plan(dashboard.sentiment_sheet())


def test_refresh_cost_does_not_grow_with_batch_count(spark, tmp_path, monkeypatch):
    def append_batch(run_id, batch_id, token):
        row = {"window_end": at(0), "token": token, "token_count": 1, "topic": 2}
        batch_df = create_df(spark, "topic_store", [row]).select(*row)
        BatchTable(spark, str(tmp_path), run_id=run_id).append(batch_df, batch_id)

    def simulate_batches(batch_ids):
        for batch_id in batch_ids:
            copytree(
                tmp_path / "run_id=1/batch_id=0",
                tmp_path / f"run_id=1/batch_id={batch_id}",
            )
            commit_marker = (
                tmp_path
                / f"_batches/1/00/00/00/{batch_id // 100:02d}/{batch_id % 100:02d}"
            )
            commit_marker.parent.mkdir(exist_ok=True)
            commit_marker.touch()

    def measure_refresh_cost():
        listed_paths.clear()
        n_files = len(dashboard.topics.rows().inputFiles())
        return len(listed_paths), n_files

    table = BatchTable(spark, str(tmp_path))
    listed_paths = []
    original_names = SharedPath.names
    monkeypatch.setattr(
        SharedPath,
        "names",
        lambda path: listed_paths.append(path) or original_names(path),
    )
    dashboard = Dashboard(spark, Store("unused"), ConsumerStore(table), n_rows=6)
    assert not dashboard.topics.is_ready()
    table.declare("window_end timestamp, token string, token_count bigint, topic int")
    assert dashboard.topic_sheet().isEmpty()
    append_batch(1, 0, "old")
    simulate_batches(range(1, 30))
    baseline_cost = measure_refresh_cost()
    simulate_batches(range(30, 3000))
    assert measure_refresh_cost() == baseline_cost == (6, 16)
    dashboard.topics.skip_history()
    append_batch(2, 0, "new")
    assert as_tuples(dashboard.topic_sheet()) == [
        ("new", None, 1, None),
        ("old", None, 5, None),
    ]
    assert {row.batch_id for row in dashboard.topics.rows().collect()} == {
        0,
        *range(2995, 3000),
    }


def test_unmatched_windows_are_excluded_by_default(odd):
    joined_df = join_sentiment_and_topics(
        odd.tables.sentiment_store, odd.tables.topic_store
    )
    assert as_tuples(joined_df.select("side").distinct()) == [("both",)]
