"""Streaming detection of hashtag activity bursts and negative sentiment streaks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.numbers import round_score
from trendloom.operators.windows import Windows
from trendloom.sinks.batch_table import BatchSink, BatchTable
from trendloom.sources.tables import Tables
from trendloom.sources.topics import Topic
from trendloom.streaming.jobs import StreamJob, create_append_job
from trendloom.streaming.sentiment import hashtag_moods, stream_hashtag_uses

# Avoid skew: without this, Spark shuffles every row of a popular hashtag to a single task.
_MERGE_SESSIONS_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
_MAX_CLOCK_MAGNITUDE = 9 * 10**15


def bursts_job(
    topic: Topic,
    lexicon: DataFrame,
    table: BatchSink,
    gap_seconds: int = 20,
    watermark_seconds: int = 5,
) -> StreamJob:
    """Build a job that sessionizes hashtag uses into bursts and appends each one when it closes.

    Consecutive uses in a burst are at most `gap_seconds` apart. Spark's watermark has millisecond
    precision, so event time is scaled by 1000 to preserve microseconds. The scaled time covers the
    years 1685 to 2255; timestamps outside that range are clamped.
    """
    clamped_micros = F.least(
        F.greatest("used_at", F.lit(-_MAX_CLOCK_MAGNITUDE)), F.lit(_MAX_CLOCK_MAGNITUDE)
    )
    bursts_df = (
        stream_hashtag_uses(topic, lexicon)
        .withColumn("used_at", F.unix_micros("record_ts"))
        .withColumn("clock", F.timestamp_millis(clamped_micros))
        .withWatermark("clock", f"{watermark_seconds * 1000} seconds")
        .groupBy("hashtag", F.session_window("clock", f"{gap_seconds * 1000} seconds"))
        .agg(
            F.timestamp_micros(F.min("used_at")).alias("first_seen"),
            F.timestamp_micros(F.max("used_at")).alias("last_seen"),
            F.count("*").alias("n_messages"),
            F.avg("polarity").alias("avg_polarity"),
        )
        .drop("session_window")
    )
    return create_append_job(
        table, "bursts", bursts_df, settings=_MERGE_SESSIONS_BEFORE_SHUFFLE
    )


def hashtag_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's activity bursts with their message count and average polarity."""
    tables = Tables(spark, data_dir)
    sink = BatchTable.new(spark, "bursts")
    bursts_job(tables.log_topic, tables.lexicon, sink).run()
    return sink.read()


def negative_streaks_job(
    topic: Topic,
    lexicon: DataFrame,
    table: BatchSink,
    streak_windows: int = 3,
    window_seconds: int = 5,
    watermark: str = "5 seconds",
) -> StreamJob:
    """Build a job that alerts once when a hashtag is negative for `streak_windows` windows in a row.

    A chained sliding window spans that many windows plus the preceding one. A streak is new if all
    but the first are negative. The sliding window closes with the last window it contains, so the
    alert is not delayed and longer streaks need no additional state.
    """
    duration = f"{window_seconds} seconds"
    sentiment_df = hashtag_moods(topic, lexicon, Windows(duration, duration, watermark))
    sliding_window = F.window(
        "window", f"{(streak_windows + 1) * window_seconds} seconds", duration
    )
    alerts_df = (
        sentiment_df.filter(round_score("avg_polarity") < 0)
        .withColumn("start", F.col("window.start"))
        .groupBy(sliding_window, "hashtag")
        .agg(
            F.count("*").alias("n_negative"),
            F.min("start").alias("streak_start"),
            F.sum("n_messages").alias("uses"),
            F.sum(F.col("avg_polarity") * F.col("n_messages")).alias("total"),
        )
        .filter(f"n_negative = {streak_windows} AND streak_start > window.start")
        .selectExpr(
            "hashtag",
            "streak_start",
            "window.end AS alert_at",
            "uses AS n_messages",
            "total / uses AS avg_polarity",
        )
    )
    return create_append_job(table, "negative streaks", alerts_df)


def negative_streak_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per hashtag streak of at least three consecutive negative windows."""
    tables = Tables(spark, data_dir)
    sink = BatchTable.new(spark, "negative-streaks")
    negative_streaks_job(tables.log_topic, tables.lexicon, sink).run()
    return sink.read()
