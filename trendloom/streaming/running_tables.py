"""Aggregate tables updated incrementally by each batch, with no lateness limit.

Each job reduces a batch to one row per key and merges it into the table with the same aggregation.
The result is therefore independent of arrival order and batch boundaries.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.clock import DAY, MINUTE, time_bucket_start
from trendloom.operators.frames import with_preceding_aggregate
from trendloom.operators.messages import has_text, parse_records
from trendloom.sinks.keyed_table import MergeOnReadTable
from trendloom.sources.tables import Tables
from trendloom.sources.topics import FolderTopic, Topic
from trendloom.sources.workspace import new_work_path
from trendloom.streaming.jobs import StreamJob
from trendloom.streaming.replay import run_in_batches
from trendloom.streaming.sentiment import stream_hashtag_uses

logger = logging.getLogger(__name__)

RECORD_COUNTS_SCHEMA = "minute_start timestamp, n_records bigint, n_bytes bigint"
HASHTAG_TOTALS_SCHEMA = (
    "hashtag string, n_messages bigint, sum_polarity double, "
    "first_seen timestamp, last_seen timestamp"
)
ARCHIVE_SCHEMA = (
    "message_id bigint, partition_id bigint, record_offset bigint, record_ts timestamp, "
    "created_at string, text string, hashtags array<string>, n_copies bigint"
)


def _log_record_count(batch_id: int, n_records: int) -> None:
    logger.info("%d records on the topic after batch %d", n_records, batch_id)


def build_record_counts_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Build a table of record and byte counts per minute."""

    def sum_counts(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n_records", "n_bytes"))
        return df.groupBy("minute_start").agg(*sums)

    return MergeOnReadTable(spark, path, RECORD_COUNTS_SCHEMA, sum_counts)


def build_record_counts_job(
    topic: Topic,
    table: MergeOnReadTable,
    on_batch: Callable[[int, int], None] = _log_record_count,
) -> StreamJob:
    """Build a job that updates record counts and calls `on_batch(batch_id, total)` per batch."""

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(batch, batch_id)
        on_batch(batch_id, table.read().agg(F.sum("n_records")).first()[0] or 0)

    record_sizes = topic.stream().select(
        time_bucket_start("record_ts", MINUTE).alias("minute_start"),
        F.lit(1).alias("n_records"),
        F.coalesce(F.octet_length("payload"), F.lit(0)).alias("n_bytes"),
    )
    return StreamJob("tally", record_sizes, count_batch, table.progress_path)


def read_record_counts(table: MergeOnReadTable) -> DataFrame:
    """Return the per-minute counts with a running total of records."""
    counts = with_preceding_aggregate(
        table.read(),
        [],
        F.unix_seconds("minute_start"),
        F.col("n_records"),
        F.sum,
        into="n_before",
        block_sizes=(DAY,),
    )
    running_total = F.coalesce("n_before", F.lit(0)) + F.col("n_records")
    return counts.withColumn("running_total", running_total).drop("n_before")


def message_tally_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's input rate per minute and its cumulative record count."""
    table = build_record_counts_table(spark, new_work_path(spark, "tally"))
    build_record_counts_job(
        FolderTopic(spark, Tables(spark, data_dir).path("message_log")), table
    ).run()
    return read_record_counts(table)


def build_hashtag_totals_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Build a table of usage count, polarity sum, and first and last event time per hashtag."""

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("hashtag").agg(
            F.sum("n_messages").alias("n_messages"),
            F.sum("sum_polarity").alias("sum_polarity"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    return MergeOnReadTable(spark, path, HASHTAG_TOTALS_SCHEMA, aggregate_totals)


def build_hashtag_totals_job(
    topic: Topic, lexicon: DataFrame, table: MergeOnReadTable
) -> StreamJob:
    """Build a job that updates hashtag totals, writing only the hashtags in each batch."""
    hashtag_uses = stream_hashtag_uses(topic, lexicon).selectExpr(
        "hashtag",
        "1 AS n_messages",
        "polarity AS sum_polarity",
        "record_ts AS first_seen",
        "record_ts AS last_seen",
    )
    return StreamJob("hashtag totals", hashtag_uses, table.add, table.progress_path)


def read_hashtag_totals(table: MergeOnReadTable) -> DataFrame:
    """Return each hashtag's totals with its mean polarity over all occurrences."""
    avg_expr = "sum_polarity / n_messages AS avg_polarity"
    return table.read().selectExpr(
        "hashtag", "n_messages", avg_expr, "first_seen", "last_seen"
    )


def running_hashtag_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's total usage count and sentiment, computed incrementally."""
    tables = Tables(spark, data_dir)
    table = build_hashtag_totals_table(spark, new_work_path(spark, "hashtag-totals"))
    run_in_batches(
        tables.log_topic,
        lambda topic: build_hashtag_totals_job(topic, tables.lexicon, table),
    )
    return read_hashtag_totals(table)


def build_archive_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Build a table with the earliest record and the record count for each message ID."""

    def deduplicate_messages(df: DataFrame) -> DataFrame:
        record = F.struct(
            "record_ts",
            "partition_id",
            "record_offset",
            "created_at",
            "text",
            "hashtags",
        )
        return (
            df.groupBy("message_id")
            .agg(F.min(record).alias("earliest"), F.sum("n_copies").alias("n_copies"))
            .select("message_id", "earliest.*", "n_copies")
        )

    return MergeOnReadTable(spark, path, ARCHIVE_SCHEMA, deduplicate_messages)


def build_archive_job(topic: Topic, table: MergeOnReadTable) -> StreamJob:
    """Build a job that updates the archive table, writing only the messages in each batch."""
    messages = (
        parse_records(topic.stream())
        .filter(has_text() & F.col("message_id").isNotNull())
        .withColumn("n_copies", F.lit(1))
        .select(*table.read().columns)
    )
    return StreamJob("archive", messages, table.add, table.progress_path)


def archive_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw stream and return its messages, deduplicated across redeliveries."""
    table = build_archive_table(spark, new_work_path(spark, "archive"))
    run_in_batches(
        Tables(spark, data_dir).log_topic, lambda topic: build_archive_job(topic, table)
    )
    return table.read()
