"""Parsing and validation of the raw log, with reports on data the consumer drops or ignores."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.clock import MINUTE, time_bucket_start
from trendloom.functions.payloads import extract_hashtags, is_blank
from trendloom.operators.frames import with_column_evaluated_once
from trendloom.operators.messages import has_text, parse_records
from trendloom.operators.sentiment import explode_scored_hashtags
from trendloom.sinks.audit import check_row_counts
from trendloom.sources.tables import Tables
from trendloom.sources.workspace import new_work_path

RECORD_COLUMNS = ("partition_id", "record_offset", "record_ts")
MESSAGE_COLUMNS = ("created_at", "text", "hashtags")


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each broker record into event time, `created_at` string, message text and hashtags."""
    messages = parse_records(Tables(spark, data_dir).message_log)
    return messages.select(*RECORD_COLUMNS, *MESSAGE_COLUMNS)


class ValidatedLog(NamedTuple):
    """Output tables of log validation. Each input record appears in exactly one of them."""

    accepted: DataFrame
    quarantined: DataFrame


def validate_log(records: DataFrame, path: str) -> ValidatedLog:
    """Write parsed messages that have text and quarantine all other records with a reason.

    A single pass writes the `status=accepted` and `status=quarantined` partitions under the new
    directory `path`. Quarantined records retain their raw payload.
    """
    is_notice = F.coalesce("message.limit", "message.delete").isNotNull()
    reason = (
        F.when(has_text(), None)
        .when(is_blank(F.col("payload")), "empty")
        .when(F.col("message").isNull(), "malformed")
        .when(is_notice, "notice")
        .otherwise("no_text")
    )
    classified = parse_records(records, "limit", "delete").select(
        *RECORD_COLUMNS,
        *MESSAGE_COLUMNS,
        F.when(~has_text(), F.col("payload")).alias("payload"),
        reason.alias("reason"),
        F.when(has_text(), "accepted").otherwise("quarantined").alias("status"),
    )
    classified.write.partitionBy("status").parquet(path)
    written = records.sparkSession.read.schema(classified.schema).parquet(path)
    check_row_counts(
        records.count(), **dict(written.groupBy("status").count().collect())
    )
    return ValidatedLog(
        written.filter("status = 'accepted'").select(*RECORD_COLUMNS, *MESSAGE_COLUMNS),
        written.filter("status = 'quarantined'").select(
            *RECORD_COLUMNS, "reason", "payload"
        ),
    )


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw records with no usable message and return their reasons and payload sizes."""
    log = validate_log(
        Tables(spark, data_dir).message_log, new_work_path(spark, "validated-log")
    )
    n_bytes = F.octet_length("payload").cast("bigint")
    return log.quarantined.withColumn("n_bytes", n_bytes).drop("payload")


def count_drop_reasons(records: DataFrame) -> DataFrame:
    """Count records per minute by the first missing field that hashtag sentiment requires."""
    outcome = (
        F.when(~has_text(), "no_text")
        .when(F.col("hashtags").isNull(), "no_hashtags")
        .when(F.col("created_at").isNull(), "no_created_at")
        .otherwise("kept")
    )
    counts = [
        F.count_if(F.col("outcome") == name).alias(f"n_{name}")
        for name in ("no_text", "no_hashtags", "no_created_at", "kept")
    ]
    return (
        with_column_evaluated_once(parse_records(records), "outcome", outcome)
        .groupBy(time_bucket_start("record_ts", MINUTE).alias("minute_start"))
        .agg(F.count("*").alias("n_records"), *counts)
        .withColumn(
            "drop_rate", (F.col("n_records") - F.col("n_kept")) / F.col("n_records")
        )
    )


def hashtag_drop_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment consumer's drop rate per minute, with record counts by reason."""
    return count_drop_reasons(Tables(spark, data_dir).message_log)


def compare_parsing_modes(records: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compare hashtag counts and sentiment between the consumer's parsing and full parsing.

    Full parsing prefers the untruncated text and falls back to the top-level hashtags. A record
    that parses identically in both modes is scored only once.
    """
    plain_fields = F.struct("text", "hashtags")
    full_fields = F.struct(
        F.coalesce("extension.full_text", "text").alias("text"),
        F.coalesce("hashtags", extract_hashtags(F.col("message"))).alias("hashtags"),
    )
    messages = with_column_evaluated_once(
        parse_records(records, "entities"),
        "readings",
        F.array(plain_fields, full_fields),
    )
    variants = messages.withColumn(
        "reading", F.explode(F.array_distinct("readings"))
    ).selectExpr(
        "created_at",
        "reading.*",
        "reading = readings[0] AS is_plain",
        "reading = readings[1] AS is_full",
    )
    return (
        explode_scored_hashtags(variants, lexicon)
        .groupBy("hashtag")
        .agg(
            F.count_if("is_plain").alias("n_plain"),
            F.count_if("is_full").alias("n_full"),
            F.avg(F.when(F.col("is_plain"), F.col("polarity"))).alias("avg_plain"),
            F.avg(F.when(F.col("is_full"), F.col("polarity"))).alias("avg_full"),
        )
    )


def full_message_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-hashtag impact of consuming only truncated text and one hashtag list."""
    tables = Tables(spark, data_dir)
    return compare_parsing_modes(tables.message_log, tables.lexicon)
