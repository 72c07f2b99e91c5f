"""Parse raw topic records into messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.clock import parse_created_at
from trendloom.functions.payloads import (
    EXTENSION_FIELDS,
    MESSAGE_FIELDS,
    extract_hashtags,
    parse_json_object,
)
from trendloom.operators.frames import with_column_evaluated_once


def decode_records(records: DataFrame, *extra_fields: str) -> DataFrame:
    """Add each payload's `message_id`, `created_at` and `text`. Malformed payloads never raise.

    The `message` struct also contains `extra_fields`; all other fields are left unparsed.
    All parsed values are null if the payload is not a single well-formed JSON object.
    """
    fields = {
        name: MESSAGE_FIELDS[name]
        for name in ("id", "created_at", "text", *extra_fields)
    }
    message = parse_json_object(F.col("payload").cast("string"), fields)
    return with_column_evaluated_once(records, "message", message).selectExpr(
        "*", "message.id AS message_id", "message.created_at", "message.text"
    )


def parse_records(records: DataFrame, *extra_fields: str) -> DataFrame:
    """Apply `decode_records`, then add the extended message struct `extension` and its `hashtags`."""
    extension = parse_json_object(F.col("message.extended_tweet"), EXTENSION_FIELDS)
    return (
        decode_records(records, "extended_tweet", *extra_fields)
        .withColumn("extension", extension)
        .withColumn("hashtags", extract_hashtags(F.col("extension")))
    )


def has_text() -> Column:
    """Check whether a post or message has non-null text. An empty string counts as text."""
    return F.col("text").isNotNull()


def text_messages(records: DataFrame, *extra_fields: str) -> DataFrame:
    """Decode records and keep those with non-null text."""
    return decode_records(records, *extra_fields).filter(has_text())


def parse_posts(lines: DataFrame) -> DataFrame:
    """Parse posts from the platform's raw feed, in which each line is one JSON `payload`.

    `posted_at` falls back to processing time if the creation time cannot be parsed.
    """
    posted_at = F.coalesce(parse_created_at(F.col("created_at")), F.current_timestamp())
    messages = parse_records(lines).filter(has_text())
    return messages.select(
        F.col("message_id").alias("post_id"),
        posted_at.alias("posted_at"),
        "created_at",
        "text",
        "hashtags",
    )


def filter_complete_messages(messages: DataFrame) -> DataFrame:
    """Keep messages with the creation time, text and hashtags that hashtag sentiment requires."""
    candidates = messages.filter(has_text() & F.col("created_at").isNotNull())
    return with_column_evaluated_once(candidates, "hashtags", F.col("hashtags")).filter(
        F.size("hashtags") > 0
    )


def message_digest() -> Column:
    """Return a SHA-256 `digest` of a message's text and creation time."""
    key_json = F.to_json(F.array("text", "created_at"))
    return F.unhex(F.sha2(key_json, 256)).alias("digest")
