"""Text tokenization for Spark expressions and Python tasks, and utilities for merging spans."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendloom.functions.arrays import bind_once

# A whitespace-delimited token. Spark's regular expressions only recognize ASCII whitespace here.
WHITESPACE_TOKEN_PATTERN = r"\S+"
# A run of ASCII letters, digits and non-ASCII characters. Assumes A-Z are already lowercased.
ALPHANUMERIC_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_NORMALIZATION_TABLE = bytes(
    byte if re.fullmatch(ALPHANUMERIC_TOKEN_PATTERN, chr(byte)) else ord(" ")
    for byte in bytes(range(256)).lower()
)


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 bytes replaced."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def text_bytes() -> Column:
    """Return the `text` column as binary, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_all(text: Column, pattern: str) -> Column:
    """Return all matches of a regular expression, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_on_whitespace(text: bytes) -> list[bytes]:
    """Lowercase A-Z and return the tokens matching `WHITESPACE_TOKEN_PATTERN`."""
    return text.lower().split()


def normalize_text(text: bytes) -> bytes:
    """Lowercase A-Z and replace each byte outside `ALPHANUMERIC_TOKEN_PATTERN` with a space."""
    return text.translate(_NORMALIZATION_TABLE)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval [start, end)."""
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into a sorted array of disjoint spans.

    Starts and ends are sorted independently; a gap occurs wherever a start exceeds the previous
    end. A null array is treated as empty.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    def sort_bounds(span_array: Column) -> Column:
        starts = F.sort_array(span_array["start"])
        ends = F.sort_array(span_array["end"])
        return F.struct(starts.alias("starts"), ends.alias("ends"))

    return F.coalesce(bind_once(bind_once(spans, sort_bounds), merge), F.array())


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of non-overlapping spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )
