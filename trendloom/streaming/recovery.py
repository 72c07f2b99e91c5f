"""Failure recovery scenarios: restart a consumer halfway through a log, or retry its writes.

They show that, on the configured storage, open windows survive a restart and a batch retried
after a crash produces no duplicate rows.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.operators.lda import TopicSettings
from trendloom.plans.dashboard import (
    ConsumerStore,
    Dashboard,
    LiveView,
    polarity_measures,
    topic_measures,
)
from trendloom.sinks.batch_table import BatchTable
from trendloom.sinks.connector import Connector, ConnectorSink
from trendloom.sources.tables import Tables
from trendloom.sources.topics import Topic
from trendloom.sources.workspace import new_work_path
from trendloom.streaming.jobs import StreamJob, cached, run_together
from trendloom.streaming.replay import Replay, bucket_by_time
from trendloom.streaming.sentiment import SENTIMENT_SCHEMA, sentiment_job
from trendloom.streaming.topic_windows import TOPIC_SCHEMA, topic_job


def _with_duplicate_writes(job: StreamJob, table: BatchTable) -> StreamJob:
    """Wrap `job` to repeat each write, simulating a crash just before the checkpoint commit."""

    def write_batch_twice(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            job.handle_batch(batch, batch_id)
            if table.has_batch(batch_id):
                job.handle_batch(batch, batch_id)

    return replace(job, handle_batch=write_batch_twice)


def run_with_restart(
    log: DataFrame, table: BatchTable, job_factory: Callable[[Topic], StreamJob]
) -> None:
    """Run a job on the first half of the log's event-time range, then restart it on the rest."""
    replay = Replay(log, bucket_by_time(log, "record_ts", 2))
    replay.deliver_next()
    job = job_factory(replay.topic)
    _with_duplicate_writes(job, table).run()
    replay.deliver_next()
    job.run()


def sentiment_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment table after a restart. The result matches an uninterrupted run."""
    tables = Tables(spark, data_dir)
    output = BatchTable.new(spark, "sentiment")
    job_factory = partial(sentiment_job, lexicon=tables.lexicon, table=output)
    run_with_restart(tables.message_log, output, job_factory)
    return output.read()


def topic_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic table after a restart. Each window comes from exactly one model fit."""
    tables = Tables(spark, data_dir)
    output = BatchTable.new(spark, "topics")
    job_factory = partial(topic_job, stop_words=tables.stop_words, table=output)
    run_with_restart(tables.message_log, output, job_factory)
    return output.read()


def _with_successor_rewrites(job: StreamJob, retry_job: StreamJob) -> StreamJob:
    """Wrap `job` so `retry_job` rewrites each non-empty batch, simulating crash recovery."""

    def write_and_retry_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if batch.count():
                job.handle_batch(batch, batch_id)
                retry_job.handle_batch(batch, batch_id)

    return replace(job, handle_batch=write_and_retry_batch)


def _summarize_sheet(
    name: str,
    view: LiveView,
    sink: ConnectorSink,
    label_col: str,
    measures: list[Column],
) -> DataFrame:
    window_ends = F.sort_array(F.collect_list("window_end")).alias("window_ends")
    return (
        view.rows()
        .groupBy(F.lit(name).alias("sheet"), F.col(label_col).alias("label"))
        .agg(F.count("*").alias("n_rows"), window_ends, *measures)
        .withColumn("n_stored", F.lit(sink.read().count()).cast("long"))
    )


def connector_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batch twice through a connector, then summarize both dashboard sheets.

    Parquet stands in for the external store. The second topic fit uses a different seed, and only
    its results are visible.
    """
    tables = Tables(spark, data_dir)
    work_dir = new_work_path(spark, "connector")
    connector = Connector(
        "parquet", {"path": f"{work_dir}/store/{{table}}"}, f"{work_dir}/progress"
    )
    sentiment_sink = connector.open(spark, "sentiment", SENTIMENT_SCHEMA)
    topic_sink = connector.open(spark, "topics", TOPIC_SCHEMA)
    scoring_job = sentiment_job(tables.log_topic, tables.lexicon, sentiment_sink)
    fit_job, refit_job = (
        topic_job(
            tables.log_topic,
            tables.stop_words,
            topic_sink,
            settings=TopicSettings(seed=seed),
        )
        for seed in (1, 2)
    )
    run_together(
        [
            _with_successor_rewrites(scoring_job, scoring_job),
            _with_successor_rewrites(fit_job, refit_job),
        ]
    )

    dashboard = Dashboard(
        spark, ConsumerStore(sentiment_sink), ConsumerStore(topic_sink)
    )
    summary = _summarize_sheet(
        "sentiment",
        dashboard.sentiment,
        sentiment_sink,
        "hashtag",
        polarity_measures()[1:],
    )
    summary = summary.unionByName(
        _summarize_sheet(
            "topics", dashboard.topics, topic_sink, "token", topic_measures()
        ),
        allowMissingColumns=True,
    )
    return summary.selectExpr("* EXCEPT (n_stored)", "n_stored")
