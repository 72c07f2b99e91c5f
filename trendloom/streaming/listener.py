"""Listener job that streams the feed and publishes posts matching a tracked term."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.payloads import serialize_message
from trendloom.operators.messages import parse_records
from trendloom.operators.tracking import keep_tracked
from trendloom.sources.tables import Tables
from trendloom.sources.topics import Topic, open_topic
from trendloom.sources.workspace import new_work_path
from trendloom.streaming.jobs import StreamJob

logger = logging.getLogger(__name__)

DEFAULT_TOPIC = "tracked_posts"


@dataclass
class DeliveryStats:
    """Published record count and failed batch IDs since the listener started."""

    n_published: int = 0
    failed_batches: list[int] = field(default_factory=list)


def to_topic_records(posts: DataFrame) -> DataFrame:
    """Serialize posts as topic records, keyed by post ID to avoid partition skew by author."""
    payload = serialize_message(
        *map(F.col, ("post_id", "created_at", "text", "hashtags"))
    )
    return posts.select(
        F.col("post_id").cast("string").cast("binary").alias("record_key"),
        payload.alias("payload"),
        F.col("posted_at").alias("record_ts"),
    )


def listener_job(
    feed: DataFrame,
    track_terms: DataFrame,
    topic: Topic,
    checkpoint_path: str,
    stats: DeliveryStats | None = None,
) -> StreamJob:
    """Build a job that publishes each streaming `feed` row matching a tracked term once.

    A failed delivery is logged and stops the job; a restart resumes from the failed batch.
    """
    stats = stats or DeliveryStats()

    def publish_batch(records: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it identifies the producer across restarts.
        query_id = records.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        metrics = Observation()
        try:
            is_new = topic.send(
                records.observe(metrics, F.count("*").alias("n")), query_id, batch_id
            )
        except Exception:
            stats.failed_batches.append(batch_id)
            logger.exception("batch %d could not be delivered to %s", batch_id, topic)
            raise
        stats.n_published += metrics.get["n"] if is_new else 0
        logger.info(
            "batch %d delivered; %d records published so far",
            batch_id,
            stats.n_published,
        )

    tracked_records = to_topic_records(keep_tracked(feed, track_terms))
    return StreamJob("listener", tracked_records, publish_batch, checkpoint_path)


def publish_feed(tables: Tables, topic_name: str = DEFAULT_TOPIC) -> Topic:
    """Run the listener on a stored feed, publishing to a new topic in the work directory."""
    broker = new_work_path(tables.spark, "broker")
    topic = open_topic(tables.spark, broker, topic_name)
    listener_job(
        tables.post_stream, tables.track_terms, topic, f"{broker}/_listener"
    ).run()
    return topic


def track_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the posts that match a tracked term and read them back from the topic."""
    records = publish_feed(Tables(spark, data_dir)).read()
    return parse_records(records).selectExpr(
        "message_id AS post_id", "record_ts", "created_at", "text", "hashtags"
    )
