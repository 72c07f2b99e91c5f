"""Text tokenizers and hashtag normalization."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendloom.functions import cleaning
from trendloom.functions.arrays import bind_once


def split_non_empty(separator: str, text: Column) -> Column:
    """Split `text` on a regular expression and drop empty tokens, preserving order."""
    return F.array_remove(F.split(text, separator), "")


def escape_regex(text: Column) -> Column:
    """Escape `text` so that it matches literally in a regular expression."""
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def letter_tokens(text: Column) -> Column:
    """Lowercase `text` and split it on every character that is not a Unicode letter."""
    return split_non_empty(r"\P{L}", F.lower(text))


def cleaned_letter_tokens(text: Column, literal_link_mark: bool = False) -> Column:
    """Tokenize for sentiment scoring. Equivalent to `letter_tokens(clean(text))`, in fewer passes.

    Punctuation already ends a token, so replacing it only matters for the one punctuation character
    that is a letter, and next to a capital sigma, whose lowercase form is context-dependent.
    """

    def replace_punctuation_if_needed(col: Column) -> Column:
        needed = col.contains("â") | col.contains("Σ")
        return F.when(needed, cleaning.without_punctuation(col)).otherwise(col)

    stripped = cleaning.without_handles(cleaning.without_links(text, literal_link_mark))
    return letter_tokens(
        cleaning.without_digits(bind_once(stripped, replace_punctuation_if_needed))
    )


def cleaned_words(text: Column) -> Column:
    """Return the whitespace-separated tokens of `clean(text)`, lowercased and with letters only.

    Digits are removed along with other non-letters, and punctuation acts directly as a delimiter.
    """
    delimiters = re.escape(f" {cleaning.PUNCTUATION}")
    stripped = cleaning.without_handles(cleaning.without_links(text))
    letters = F.regexp_replace(stripped, rf"[^\p{{L}}{delimiters}{cleaning.SPACE}]", "")
    words = split_non_empty(r"[\P{L}â]", letters)
    return F.transform(words, lambda word: F.lower(word))


def normalize_hashtags(hashtags: Column) -> Column:
    """Lowercase and deduplicate hashtags, dropping null and empty entries. Never returns null."""
    non_empty = F.filter(hashtags, lambda tag: tag != "")
    tags = F.array_distinct(F.transform(non_empty, lambda tag: F.lower(tag)))
    return F.coalesce(tags, F.array().cast("array<string>"))
