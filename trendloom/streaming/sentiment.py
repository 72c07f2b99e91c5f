"""The sentiment consumer and its variants, aggregating by hashtag or term in event-time windows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.clock import MINUTE, time_bucket_index
from trendloom.functions.numbers import round_score
from trendloom.operators.frames import top_n_per_group
from trendloom.operators.messages import parse_records, text_messages
from trendloom.operators.sentiment import explode_scored_hashtags, with_sentiment
from trendloom.operators.tracking import keep_tracked
from trendloom.operators.windows import (
    MINUTE_WINDOWS,
    SENTIMENT_WINDOWS,
    TOPIC_WINDOWS,
    WINDOW_BOUNDS,
    Windows,
    flatten_window,
)
from trendloom.sinks.batch_table import BatchSink, BatchTable
from trendloom.sources.tables import Tables
from trendloom.sources.topics import Topic
from trendloom.streaming.jobs import StreamJob, create_append_job
from trendloom.streaming.replay import Replay

# Output schema of the sentiment consumer.
SENTIMENT_SCHEMA = (
    "window_start timestamp, window_end timestamp, hashtag string, avg_polarity double, "
    "n_messages bigint"
)


def build_sentiment_aggregates(*score_cols: str) -> list[Column]:
    """Build aggregates for mean polarity, the mean of each of `score_cols`, and the row count."""
    means = [F.avg(name).alias(f"avg_{name}") for name in ("polarity", *score_cols)]
    return [*means, F.count("*").alias("n_messages")]


def stream_hashtag_uses(topic: Topic, lexicon: DataFrame) -> DataFrame:
    """Stream scored hashtag occurrences from a topic. This step is stateless and shuffle-free."""
    return explode_scored_hashtags(parse_records(topic.stream()), lexicon)


def hashtag_moods(
    topic: Topic, lexicon: DataFrame, windows: Windows, *score_cols: str
) -> DataFrame:
    """Aggregate sentiment into one row per closed `window` and hashtag.

    Partial aggregation means a popular hashtag shuffles only one row per task and window.
    """
    hashtag_uses = stream_hashtag_uses(topic, lexicon)
    return windows.aggregate(
        hashtag_uses, ["hashtag"], *build_sentiment_aggregates(*score_cols)
    )


def sentiment_job(
    topic: Topic,
    lexicon: DataFrame,
    table: BatchSink,
    windows: Windows = SENTIMENT_WINDOWS,
) -> StreamJob:
    """Build the sentiment consumer, which appends mean polarity per closed window and hashtag."""
    return create_append_job(
        table, "sentiment", flatten_window(hashtag_moods(topic, lexicon, windows))
    )


def hashtag_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store mean polarity per hashtag and 5-second window from raw records."""
    tables = Tables(spark, data_dir)
    output = BatchTable.new(spark, "sentiment")
    sentiment_job(tables.log_topic, tables.lexicon, output).run()
    return output.read()


def sentiment_stream_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sentiment consumer on two-minute batches in arrival order, dropping late records."""
    tables = Tables(spark, data_dir)
    output = BatchTable.new(spark, "sentiment")
    replay = Replay(tables.message_log, time_bucket_index("appended_at", 2 * MINUTE))
    replay.feed(sentiment_job(replay.topic, tables.lexicon, output))
    return output.read()


def build_top_hashtags_job(
    topic: Topic,
    lexicon: DataFrame,
    table: BatchSink,
    windows: Windows = SENTIMENT_WINDOWS,
    limit: int = 10,
) -> StreamJob:
    """Build a job that appends each window's top hashtags by mean polarity.

    Ranking per batch is safe because all rows of a window are emitted in the same batch.
    """

    def rank_hashtags(batch: DataFrame) -> DataFrame:
        order_by = [round_score("avg_polarity").desc(), "hashtag"]
        top_hashtags = top_n_per_group(batch, ["window_start"], order_by, limit)
        return top_hashtags.select(
            *WINDOW_BOUNDS, "place", "hashtag", "avg_polarity", "n_messages"
        )

    sentiment = flatten_window(hashtag_moods(topic, lexicon, windows))
    return create_append_job(table, "top hashtags", sentiment, rank_hashtags)


def top_hashtags_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags by mean polarity for each closed sentiment window."""
    tables = Tables(spark, data_dir)
    output = BatchTable.new(spark, "top-hashtags")
    build_top_hashtags_job(tables.log_topic, tables.lexicon, output).run()
    return output.read()


def build_subjectivity_job(
    topic: Topic, lexicon: DataFrame, table: BatchSink, windows: Windows = TOPIC_WINDOWS
) -> StreamJob:
    """Build a job that appends mean polarity and subjectivity per hashtag over sliding windows."""
    sentiment = hashtag_moods(topic, lexicon, windows, "subjectivity")
    return create_append_job(table, "subjectivity", flatten_window(sentiment))


def sliding_subjectivity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return polarity and subjectivity per hashtag in one-minute windows with a 20-second slide."""
    tables = Tables(spark, data_dir)
    output = BatchTable.new(spark, "subjectivity")
    build_subjectivity_job(tables.log_topic, tables.lexicon, output).run()
    return output.read()


def build_term_sentiment_job(
    topic: Topic,
    track_terms: DataFrame,
    lexicon: DataFrame,
    table: BatchSink,
    windows: Windows = MINUTE_WINDOWS,
) -> StreamJob:
    """Build a job that appends sentiment per closed window and tracked term."""
    scored = with_sentiment(
        keep_tracked(text_messages(topic.stream()), track_terms), lexicon
    )
    mentions = scored.withColumn("term", F.explode("terms"))
    sentiment = flatten_window(
        windows.aggregate(mentions, ["term"], *build_sentiment_aggregates())
    )
    columns = (*WINDOW_BOUNDS, "term", "n_messages", "avg_polarity")
    return create_append_job(table, "term sentiment", sentiment.select(*columns))


def term_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment per tracked term and minute, including messages without hashtags."""
    tables = Tables(spark, data_dir)
    output = BatchTable.new(spark, "term-sentiment")
    build_term_sentiment_job(
        tables.log_topic, tables.track_terms, tables.lexicon, output
    ).run()
    return output.read()
