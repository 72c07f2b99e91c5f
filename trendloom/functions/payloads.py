"""Strict parsing and serialization of JSON message payloads."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendloom.functions.arrays import bind_once, null_if_empty

# The payload fields used by the jobs. `extended_tweet` is read as a string and parsed separately,
# because producers send it either as an object or as a JSON-encoded string.
_ENTITIES = "struct<hashtags:array<struct<text:string>>>"
MESSAGE_FIELDS = {
    "id": "bigint",
    "created_at": "string",
    "text": "string",
    "extended_tweet": "string",
    "entities": _ENTITIES,
    "retweeted_status": "struct<id:bigint>",
    "limit": "string",
    "delete": "string",
}
EXTENSION_FIELDS = {"full_text": "string", "entities": _ENTITIES}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomized so a producer cannot inject the sentinel to make the parser ignore trailing content.
_END_SENTINEL = f"_end_{uuid4().hex}"


def parse_json_object(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse `fields` into a struct, or return null unless `text` is one well-formed JSON object.

    `from_json` alone returns the leading fields of a truncated object and ignores content after a
    complete one. To reject both, the text is wrapped in an array with a trailing sentinel, which
    the parser only reaches if the object is well formed.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
    fields_ddl = ",".join(f"{name}:{data_type}" for name, data_type in fields.items())
    parsed = F.from_json(
        wrapped,
        f"array<struct<{fields_ddl},{_END_SENTINEL}:boolean>>",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(pair: Column) -> Column:
        is_valid = (F.size(pair) == 2) & F.get(pair, 1)[_END_SENTINEL]
        return F.when(is_valid, pair[0].dropFields(_END_SENTINEL))

    return bind_once(parsed, unwrap_if_valid)


def extract_hashtags(struct_col: Column) -> Column:
    """Return the hashtags in a struct's `entities` field, in order, or null if there are none."""
    return null_if_empty(F.array_compact(struct_col["entities"]["hashtags"]["text"]))


def is_blank(payload: Column) -> Column:
    """Check whether a payload is null, empty or only JSON whitespace."""
    return payload.isNull() | payload.cast("string").rlike(r"\A[ \t\r\n]*+\z")


def serialize_message(
    post_id: Column, created_at: Column, text: Column, hashtags: Column
) -> Column:
    """Serialize a post to the UTF-8 JSON payload that the consumers read."""
    entries = F.transform(
        F.array_compact(hashtags), lambda tag: F.struct(tag.alias("text"))
    )
    extension = F.struct(F.struct(entries.alias("hashtags")).alias("entities"))
    message = F.struct(
        post_id.alias("id"),
        created_at.alias("created_at"),
        text.alias("text"),
        F.when(hashtags.isNotNull(), extension).alias("extended_tweet"),
    )
    return F.to_json(message, {"ignoreNullFields": "true"}).cast("binary")
