"""Detect fast-spreading messages by matching reposts to their originals within the stream.

A stream-stream join on the original's ID would send all reposts of a viral message to one task and
match each with every redelivered duplicate of the original. Only the latest copy before a repost
matters, so this job keeps recent records in a state table and runs an as-of join in each batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.operators.frames import join_skewed, with_preceding_aggregate
from trendloom.operators.messages import text_messages
from trendloom.sinks.batch_table import BatchTable
from trendloom.sinks.keyed_table import KeyedTable
from trendloom.sources.tables import Tables
from trendloom.sources.topics import Topic
from trendloom.streaming.jobs import StreamJob, cached

_MICROS_PER_SECOND = 1_000_000
# Timestamps are sorted within 100 ms blocks, and those blocks within one-hour blocks.
_TIME_BLOCK_SIZES = (100_000, 36_000)
# An event is the original `message_id` if `repost_id` is null, otherwise a repost of it.
_EVENT_SCHEMA = "message_id bigint, repost_id bigint, seen_at bigint"


def _extract_events(records: DataFrame) -> DataFrame:
    original_id = F.col("message.retweeted_status.id")
    return (
        text_messages(records, "retweeted_status")
        .filter(F.col("message_id").isNotNull())
        .select(
            F.coalesce(original_id, "message_id").alias("message_id"),
            F.when(original_id.isNotNull(), F.col("message_id")).alias("repost_id"),
            F.unix_micros("record_ts").alias("seen_at"),
        )
    )


def _match_new_reposts(events: DataFrame, max_delay_micros: int) -> DataFrame:
    """Return each repost's delay since its original's latest record, if either event `is_new`.

    Only distinct timestamps are sorted, in blocks, to avoid skew from viral messages.
    """
    is_original = F.col("repost_id").isNull()
    # Pack an original's timestamp and `is_new` flag into one long, with the flag in the low bit.
    packed_original = F.when(
        is_original, 2 * F.col("seen_at") + F.col("is_new").cast("long")
    )
    event_times = with_preceding_aggregate(
        events.groupBy("message_id", "seen_at").agg(
            F.max(packed_original).alias("own")
        ),
        ["message_id"],
        F.col("seen_at"),
        F.col("own"),
        F.max,
        into="earlier",
        block_sizes=_TIME_BLOCK_SIZES,
    )
    within_delay = (
        event_times.withColumn("latest", F.coalesce("own", "earlier"))
        .withColumn("delay", F.col("seen_at") - F.shiftright("latest", 1))
        .filter(F.col("delay") <= max_delay_micros)
    )
    return (
        join_skewed(
            events.filter(~is_original), within_delay, ["message_id", "seen_at"]
        )
        .filter("is_new OR latest & 1 = 1")
        .selectExpr("message_id", "repost_id", "delay div 1000 AS delay_ms")
    )


def reposts_job(
    topic: Topic,
    table: BatchTable,
    max_delay_seconds: int = 60,
    watermark_seconds: int = 60,
) -> StreamJob:
    """Build a job that appends reposts made within `max_delay_seconds` of their original.

    The two may arrive in either order. A record is evicted from state once it could only match
    records that are more than `watermark_seconds` late.
    """
    table.declare("message_id bigint, repost_id bigint, delay_ms bigint")
    state_table = KeyedTable(
        table.spark, f"{table.progress_path}-recent", _EVENT_SCHEMA
    )
    retention_micros = (max_delay_seconds + watermark_seconds) * _MICROS_PER_SECOND

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        if state_table.has_version(batch_id):
            return
        stored_events = state_table.read().withColumn("is_new", F.lit(False))
        with cached(
            batch.withColumn("is_new", F.lit(True)).unionByName(stored_events)
        ) as events:
            if not events.count():
                return
            table.append(
                _match_new_reposts(events, max_delay_seconds * _MICROS_PER_SECOND),
                batch_id,
            )
            max_event_time = events.agg(F.max("seen_at")).scalar()
            retained_events = events.filter(
                F.col("seen_at") >= max_event_time - retention_micros
            )
            state_table.replace(retained_events.drop("is_new"), batch_id)

    return StreamJob(
        "reposts", _extract_events(topic.stream()), match_batch, table.progress_path
    )


def read_early_reposts(table: BatchTable) -> DataFrame:
    """Return the distinct early repost count and minimum delay for each original message."""
    return (
        table.read()
        .groupBy("message_id")
        .agg(
            F.count_distinct("repost_id").alias("n_reposts"),
            F.min("delay_ms").alias("first_delay_ms"),
        )
    )


def early_reposts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and minimum delay of reposts made within a minute of each original."""
    output = BatchTable.new(spark, "repost-matches")
    reposts_job(Tables(spark, data_dir).log_topic, output).run()
    return read_early_reposts(output)
