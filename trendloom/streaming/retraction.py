"""Apply delete notices by removing messages and retracting them from stored sentiment aggregates.

Records and tombstones share one table, bucketed by ID range. A tombstone therefore lands in the
same bucket as its message regardless of arrival order, and a batch reads only the affected buckets.
Sentiment is stored as exact sums, so a deleted record's contribution can be subtracted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.clock import MINUTE, time_bucket_index, time_bucket_start
from trendloom.functions.payloads import parse_json_object
from trendloom.operators.frames import join_skewed, with_column_evaluated_once
from trendloom.operators.messages import has_text, parse_records
from trendloom.operators.sentiment import with_sentiment
from trendloom.sinks.keyed_table import (
    MergeOnReadTable,
    KeyedTable,
    get_affected_buckets,
)
from trendloom.sources.tables import Tables
from trendloom.sources.topics import Topic
from trendloom.sources.workspace import new_work_path, save_table, scratch_folder
from trendloom.streaming.jobs import StreamJob, cached
from trendloom.streaming.replay import run_in_batches

WINDOW_SECONDS = 5

_DELETE_NOTICE_FIELDS = {"delete": "struct<status:struct<id:bigint>>"}
_DECIMAL_TYPE = "decimal(38,18)"
# A row without text is a tombstone: it marks a deleted message ID that must stay excluded.
_RECORD_SCHEMA = (
    "message_id bigint, record_ts timestamp, created_at string, text string, "
    "hashtags array<string>, polarity double"
)
_SENTIMENT_SCHEMA = f"window_start timestamp, hashtag string, sum_polarity {_DECIMAL_TYPE}, n_messages bigint"


def _parse_records_and_deletions(records: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return complete records with their polarity, plus a tombstone for each delete notice."""
    payload = F.when(
        F.col("message.delete").isNotNull(), F.col("payload").cast("string")
    )
    deleted_id = parse_json_object(payload, _DELETE_NOTICE_FIELDS)["delete"]["status"][
        "id"
    ]
    parsed = with_column_evaluated_once(
        parse_records(records, "delete"), "named", deleted_id
    )
    is_complete = (
        has_text() & F.col("created_at").isNotNull() & F.col("hashtags").isNotNull()
    )
    value_cols = ["record_ts", "created_at", "text", "hashtags", "polarity"]
    tombstone = F.struct(
        F.col("named").alias("message_id"), *(F.lit(None).alias(c) for c in value_cols)
    )
    rows = F.array(
        F.when(is_complete, F.struct("message_id", *value_cols)),
        F.when(F.col("named").isNotNull(), tombstone),
    )
    scored = with_sentiment(parsed, lexicon, F.when(is_complete, F.col("text")))
    return scored.select(F.inline(F.array_compact(rows)))


def _sum_sentiment_deltas(moods: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("sum_polarity", "n_messages"))
    totals = moods.groupBy("window_start", "hashtag").agg(*sums)
    return totals.filter("n_messages != 0 OR sum_polarity != 0")


def _compute_sentiment_deltas(records: DataFrame, sign: Column) -> DataFrame:
    return records.filter(sign != 0).select(
        time_bucket_start("record_ts", WINDOW_SECONDS).alias("window_start"),
        F.explode("hashtags").alias("hashtag"),
        (sign * F.col("polarity")).cast(_DECIMAL_TYPE).alias("sum_polarity"),
        sign.alias("n_messages"),
    )


class RetractableSentimentTable:
    """Stores non-deleted records and their aggregated sentiment per window and hashtag.

    Platform IDs increase over time; the default bucket size covers about one minute of IDs.
    """

    def __init__(self, spark: SparkSession, path: str, id_bits_per_bucket: int = 38):
        self.records = KeyedTable(spark, f"{path}/records", _RECORD_SCHEMA)
        self._moods = MergeOnReadTable(
            spark, f"{path}/moods", _SENTIMENT_SCHEMA, _sum_sentiment_deltas
        )
        id_bucket = F.shiftright("message_id", id_bits_per_bucket)
        self._bucket = F.coalesce(id_bucket, time_bucket_index("record_ts", MINUTE))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch of records and tombstones idempotently.

        The affected buckets are read once. Their deleted IDs are computed once and materialized,
        so Spark has size statistics and only shuffles the records for the join if the set is large.
        """
        if self.records.has_version(batch_id):
            return
        with cached(batch), scratch_folder(batch.sparkSession, "deleted") as temp_dir:
            buckets = get_affected_buckets(batch, self._bucket)
            with cached(
                self.records.read(buckets).withColumn("was_counted", F.lit(1))
            ) as stored:
                combined = stored.unionByName(batch.withColumn("was_counted", F.lit(0)))
                deleted_ids = (
                    combined.filter(~has_text()).select("message_id").distinct()
                )
                self._update(
                    buckets, combined, save_table(deleted_ids, temp_dir), batch_id
                )
        self.records.remove_superseded()

    def _update(
        self,
        buckets: list[int],
        combined: DataFrame,
        deleted_ids: DataFrame,
        batch_id: int,
    ) -> None:
        """Apply sentiment deltas and rewrite the buckets without records matching `deleted_ids`.

        The deltas are committed first because they are derived from the records before the rewrite.
        """
        delete_flags = deleted_ids.withColumn("is_deleted", F.lit(True))
        records = join_skewed(
            combined.filter(has_text()), delete_flags, ["message_id"], "left"
        )
        is_active = F.col("is_deleted").isNull()
        sign = is_active.cast("int") - F.col("was_counted")
        self._moods.add(_compute_sentiment_deltas(records, sign), batch_id)
        active_records = records.filter(is_active).drop("was_counted", "is_deleted")
        bucket_rows = active_records.unionByName(deleted_ids, allowMissingColumns=True)
        self.records.rewrite(buckets, bucket_rows, self._bucket, batch_id)

    def read(self) -> DataFrame:
        """Return sentiment for each window and hashtag with at least one non-deleted message."""
        return self._moods.read().selectExpr(
            "window_start",
            f"timestamp_seconds(unix_seconds(window_start) + {WINDOW_SECONDS}) AS window_end",
            "hashtag",
            "double(sum_polarity) / n_messages AS avg_polarity",
            "n_messages",
        )


def build_retraction_job(
    topic: Topic, lexicon: DataFrame, table: RetractableSentimentTable
) -> StreamJob:
    """Build a job that maintains sentiment excluding deleted messages, with no lateness limit."""
    changes = _parse_records_and_deletions(topic.stream(), lexicon)
    return StreamJob("retraction", changes, table.apply, table.records.progress_path)


def retract_deleted_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment per hashtag and 5-second window, with deleted messages retracted."""
    tables = Tables(spark, data_dir)
    table = RetractableSentimentTable(spark, new_work_path(spark, "retraction"))
    run_in_batches(
        tables.log_topic,
        lambda topic: build_retraction_job(topic, tables.lexicon, table),
    )
    return table.read()
