"""Job orchestration: both consumers on one topic, and the end-to-end dashboard pipelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.operators.lda import TopicSettings
from trendloom.operators.windows import (
    SENTIMENT_WINDOWS,
    TOPIC_WINDOWS,
    WINDOW_BOUNDS,
    Windows,
)
from trendloom.plans.dashboard import LATEST_ROWS, polarity_measures, pivot_topics
from trendloom.sinks.batch_table import BatchSink, BatchTable
from trendloom.sources.tables import Tables
from trendloom.sources.topics import Topic
from trendloom.streaming.jobs import run_together
from trendloom.streaming.listener import publish_feed
from trendloom.streaming.sentiment import sentiment_job
from trendloom.streaming.topic_windows import topic_job


def run_consumers(
    topic: Topic,
    lexicon: DataFrame,
    stop_words: DataFrame,
    sentiment_table: BatchSink,
    topic_table: BatchSink,
    *,
    sentiment_windows: Windows = SENTIMENT_WINDOWS,
    topic_windows: Windows = TOPIC_WINDOWS,
    topic_settings: TopicSettings = TopicSettings(),
    trigger: str | None = None,
) -> None:
    """Run the sentiment and topic consumers concurrently until both finish or one fails."""
    jobs = [
        sentiment_job(topic, lexicon, sentiment_table, sentiment_windows),
        topic_job(topic, stop_words, topic_table, topic_windows, topic_settings),
    ]
    run_together(jobs, trigger)


def run_both_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both consumers on the stored log and summarize the output by table and window."""
    tables = Tables(spark, data_dir)
    sentiment = BatchTable.new(spark, "sentiment")
    topics = BatchTable.new(spark, "topics")
    run_consumers(
        tables.log_topic, tables.lexicon, tables.stop_words, sentiment, topics
    )
    return (
        sentiment.read()
        .withColumn("store", F.lit("sentiment"))
        .unionByName(
            topics.read().withColumn("store", F.lit("topics")), allowMissingColumns=True
        )
        .groupBy("store", *WINDOW_BOUNDS)
        .agg(F.count("*").alias("n_rows"), F.sum("n_messages").alias("n_uses"))
    )


def serve_sentiment_sheet(table: BatchTable, n_rows: int = LATEST_ROWS) -> DataFrame:
    """Build the sentiment sheet from the latest rows, with message counts and total row count."""
    sentiment_df = table.read()
    return (
        sentiment_df.orderBy(F.desc("window_end"), F.desc("hashtag"))
        .limit(n_rows)
        .groupBy("hashtag")
        .agg(*polarity_measures(), F.sum("n_messages").alias("n_messages"))
        .withColumn("n_stored", sentiment_df.agg(F.count("*")).scalar())
    )


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sentiment pipeline: filter the feed, publish, consume, store and build the sheet."""
    tables = Tables(spark, data_dir)
    sink = BatchTable.new(spark, "sentiment")
    sentiment_job(publish_feed(tables), tables.lexicon, sink).run()
    return serve_sentiment_sheet(sink)


def serve_topic_sheet(
    table: BatchTable, n_rows: int = LATEST_ROWS, n_topics: int = 3
) -> DataFrame:
    """Build the topic sheet from the latest rows of a consumer's output table."""
    latest_df = (
        table.read().orderBy(F.desc("window_end"), F.desc("token")).limit(n_rows)
    )
    return pivot_topics(latest_df, n_topics)


def log_to_topic_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the topic pipeline: consume the log, fit and store topics per window, build the sheet."""
    tables = Tables(spark, data_dir)
    sink = BatchTable.new(spark, "topics")
    topic_job(tables.log_topic, tables.stop_words, sink).run()
    return serve_topic_sheet(sink)
