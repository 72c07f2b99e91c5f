"""Analyses of a stored message log for tuning window lengths, watermarks and record keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.arrays import append_null, zip_with_next
from trendloom.functions.clock import (
    MINUTE,
    parse_created_at,
    time_bucket_index,
    time_bucket_start,
)
from trendloom.functions.words import split_non_empty
from trendloom.operators.frames import (
    join_skewed,
    with_column_evaluated_once,
    with_preceding_aggregate,
)
from trendloom.operators.lda import TopicSettings
from trendloom.operators.messages import message_digest, text_messages
from trendloom.operators.tokens import with_tokens
from trendloom.sources.tables import Tables
from trendloom.sources.workspace import materialize

_MICROS_PER_SECOND = 1_000_000
# No timestamp is this many seconds from the epoch, so a longer span would contain the same rows.
_MAX_SPAN = 1 << 50


def _count_per_pane(
    messages: DataFrame, pane_seconds: int, span_seconds: int
) -> DataFrame:
    """Count distinct messages per `pane` and `token`, using a null token for the total.

    Counts are also grouped by `next_pane`, the next pane in the same span that contains a
    duplicate of the message.
    """
    joined_tokens = F.array_join(F.array_distinct("tokens"), " ").alias("spaced")
    return (
        messages.select("record_ts", message_digest(), joined_tokens)
        .groupBy(time_bucket_index("record_ts", span_seconds), "digest", "spaced")
        .agg(
            F.sort_array(
                F.collect_set(time_bucket_index("record_ts", pane_seconds))
            ).alias("panes")
        )
        .select(
            "spaced",
            F.inline_outer(zip_with_next(F.col("panes"))).alias("pane", "next_pane"),
        )
        .withColumn(
            "token", F.explode(append_null(split_non_empty(" ", F.col("spaced"))))
        )
        .groupBy("pane", "next_pane", "token")
        .count()
    )


def _count_per_window(messages: DataFrame, window_lengths: Sequence[int]) -> DataFrame:
    """Count distinct messages per `window_seconds`, `window` and `token`.

    Every window consists of whole panes and lies within one span. Window counts are summed from
    pane counts, deduplicating each message by keeping its last occurrence in the window.
    """
    pane_seconds = math.gcd(*window_lengths) or 1
    span_seconds = min(math.lcm(*window_lengths), _MAX_SPAN)

    def pane_to_bucket(pane_col: str, bucket_seconds: Column | int) -> Column:
        return F.floor(F.col(pane_col) * pane_seconds / bucket_seconds)

    next_window = pane_to_bucket("next_pane", F.col("window_seconds"))
    # Rows are exploded after this shuffle, so AQE must not coalesce it by size. Each task holds
    # both the partial and the final aggregates, so use twice the usual number of partitions.
    n_partitions = 2 * int(
        messages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        _count_per_pane(messages, pane_seconds, span_seconds)
        .withColumn("span", pane_to_bucket("pane", span_seconds))
        .repartition(n_partitions, "span", "token")
        .withColumn("window_seconds", F.explode(F.lit(sorted(set(window_lengths)))))
        .withColumn("window", pane_to_bucket("pane", F.col("window_seconds")))
        .filter(next_window.isNull() | (next_window != F.col("window")))
        .groupBy("span", "token", "window_seconds", "window")
        .agg(F.sum("count").alias("count"))
    )


def compare_window_lengths(
    records: DataFrame,
    stop_words: DataFrame,
    window_lengths: Sequence[int] = (1, 5, 20, 60, 300),
    settings: TopicSettings = TopicSettings(),
) -> DataFrame:
    """Compute document count and vocabulary size statistics for each window length in seconds.

    A window is sufficient if its vocabulary is large enough to give every topic distinct top tokens.
    Messages are tokenized, shuffled and counted once, however many lengths are compared.
    """
    messages = with_tokens(text_messages(records), stop_words)
    in_vocabulary = F.col("token").isNotNull() & (
        F.col("count") >= settings.vocabulary.min_documents
    )
    window_stats = (
        _count_per_window(messages, window_lengths)
        .groupBy("window_seconds", "window")
        .agg(
            F.max("count").alias("documents"),
            F.least(F.count_if(in_vocabulary), F.lit(settings.vocabulary.size)).alias(
                "size"
            ),
        )
    )
    return window_stats.groupBy("window_seconds").agg(
        F.count("*").alias("n_windows"),
        F.avg("documents").alias("avg_documents"),
        F.min("size").alias("min_vocabulary"),
        F.avg("size").alias("avg_vocabulary"),
        F.count_if(F.col("size") == 0).alias("n_empty"),
        F.count_if(F.col("size") >= settings.n_topics * settings.top_tokens).alias(
            "n_sufficient"
        ),
    )


def window_length_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare window lengths by whether they yield enough messages for topic modelling."""
    tables = Tables(spark, data_dir)
    return compare_window_lengths(tables.message_log, tables.stop_words)


def compare_watermark_delays(
    records: DataFrame, delays: Sequence[int] = (0, 5, 20, 60, 300)
) -> DataFrame:
    """Count late records per partition for each watermark delay in seconds.

    A record's lateness is how far it lags behind the maximum event time of all earlier arrivals.
    """
    arrivals = with_preceding_aggregate(
        records.groupBy("appended_at").agg(F.max("record_ts").alias("newest")),
        [],
        F.unix_micros("appended_at"),
        F.col("newest"),
        F.max,
        into="newest_before",
        block_sizes=(_MICROS_PER_SECOND, 100_000),
    ).drop("newest")
    lateness = F.unix_micros("newest_before") - F.unix_micros("record_ts")
    late_counts = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.count_if(lateness > delay * _MICROS_PER_SECOND).alias("n_late"),
        )
        for delay in delays
    ]
    return (
        join_skewed(records, arrivals, ["appended_at"])
        .groupBy("partition_id")
        .agg(F.count("*").alias("n_records"), F.array(*late_counts).alias("delays"))
        .select("*", F.inline("delays"))
        .withColumn("late_share", F.col("n_late") / F.col("n_records"))
        .select("partition_id", "delay_seconds", "n_records", "n_late", "late_share")
    )


def watermark_delay_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records each candidate watermark delay could drop, per partition."""
    return compare_watermark_delays(Tables(spark, data_dir).read("message_log"))


def _lag_percentile(percentile: int) -> Column:
    """Build an aggregate expression for the nearest-rank percentile of a minute's lags."""
    cumulative_count = F.coalesce("n_below", F.lit(0)) + F.col("count")
    return F.min(
        F.when(cumulative_count * 100 >= F.col("n_lags") * percentile, F.col("lag_ms"))
    )


def measure_ingest_lag(records: DataFrame) -> DataFrame:
    """Compute exact per-minute percentiles of the lag from message creation to record timestamp.

    Percentiles are derived from a histogram of the lags to avoid sorting each minute's messages.
    """
    lag = F.unix_millis("record_ts") - F.unix_millis(
        parse_created_at(F.col("created_at"))
    )
    histogram = materialize(
        with_column_evaluated_once(text_messages(records), "lag_ms", lag)
        .groupBy(time_bucket_start("record_ts", MINUTE).alias("minute_start"), "lag_ms")
        .count()
    )
    minute_totals = histogram.groupBy("minute_start").agg(
        F.sum("count").alias("n_messages"),
        F.sum(F.when(F.col("lag_ms").isNull(), F.col("count")).otherwise(0)).alias(
            "n_unreadable"
        ),
    )
    cumulative = with_preceding_aggregate(
        histogram.filter(F.col("lag_ms").isNotNull()),
        ["minute_start"],
        F.col("lag_ms"),
        F.col("count"),
        F.sum,
        into="n_below",
        block_sizes=(1 << 22,),
    )
    lag_counts = minute_totals.selectExpr(
        "minute_start", "n_messages - n_unreadable AS n_lags"
    )
    percentiles = (
        join_skewed(cumulative, lag_counts, ["minute_start"])
        .groupBy("minute_start")
        .agg(
            F.min("lag_ms").alias("min_lag_ms"),
            _lag_percentile(50).alias("median_lag_ms"),
            _lag_percentile(99).alias("p99_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
        )
    )
    return minute_totals.join(percentiles, "minute_start", "left")


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far the consumers' event time lags behind message creation time."""
    return measure_ingest_lag(Tables(spark, data_dir).message_log)


def measure_partition_load(records: DataFrame) -> DataFrame:
    """Compute each partition's record, byte and key counts, top key share and share of all records."""
    keyed_record_count = F.when(
        F.col("record_key").isNotNull(), F.col("records")
    ).otherwise(0)
    return (
        records.groupBy("partition_id", "record_key")
        .agg(
            F.count("*").alias("records"),
            F.sum(F.octet_length("payload")).alias("bytes"),
        )
        .groupBy("partition_id")
        .agg(
            F.sum("records").alias("n_records"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("n_bytes"),
            F.count("record_key").alias("n_keys"),
            (F.max(keyed_record_count) / F.sum("records")).alias("top_key_share"),
        )
        .withColumn("share", F.col("n_records") / records.agg(F.count("*")).scalar())
    )


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skew across the topic's partitions and whether a single hot key causes it."""
    return measure_partition_load(Tables(spark, data_dir).read("message_log"))
