"""Removal of links, user names, punctuation, numbers and hashtags from message text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendloom.functions.arrays import bind_once

# Java regex patterns for the cleaning steps. Whitespace follows the Unicode definition, so a
# non-breaking space ends a link.
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"
WEB_LINK = rf"http{NON_SPACE}+"
SHORT_LINK = rf"bit[^\n]ly/{NON_SPACE}+"
LINK_PLACEHOLDER = "[link]"
HANDLE = "@[A-Za-z][A-Za-z0-9_-]+"
REPOST_PREFIX = rf"RT{SPACE}{HANDLE}"
HASHTAG = "#[A-Za-z][A-Za-z0-9_-]+"
DIGIT = "[0-9]"
# ASCII punctuation except '#' and the backslash, plus 'â' (from UTF-8 mojibake) and the bullet.
PUNCTUATION = "!\"$%&'()*+,-./:;<=>?@[]^_`{|}~â•"


def _remove_matches(text: Column, pattern: str, substring: str) -> Column:
    """Remove all matches. Each must contain `substring`, so most rows can skip the regex."""

    def remove(col: Column) -> Column:
        return F.when(
            col.contains(substring), F.regexp_replace(col, pattern, "")
        ).otherwise(col)

    return bind_once(text, remove)


def without_links(text: Column, literal_link_mark: bool = False) -> Column:
    """Remove web and short links, then strip the link placeholder from both ends.

    By default any character in `[link]` is stripped (`nice look` becomes `ce loo`) to match stored
    results. With `literal_link_mark`, only the exact placeholder is removed, once per end.
    """
    text = _remove_matches(_remove_matches(text, WEB_LINK, "http"), SHORT_LINK, "ly/")
    if literal_link_mark:
        return _remove_matches(
            text,
            rf"\A\Q{LINK_PLACEHOLDER}\E|\Q{LINK_PLACEHOLDER}\E\z",
            LINK_PLACEHOLDER,
        )
    return F.btrim(text, F.lit(LINK_PLACEHOLDER))


def without_handles(text: Column) -> Column:
    """Remove repost prefixes (`RT @name`), then any remaining `@name` mentions."""
    return _remove_matches(_remove_matches(text, REPOST_PREFIX, "RT"), HANDLE, "@")


def without_punctuation(text: Column) -> Column:
    """Replace each run of punctuation and bullets with a single space."""
    # Java matches a class of single Latin-1 characters twice as fast as one with ranges or a bullet.
    latin1_chars = re.escape(PUNCTUATION.replace("•", ""))
    return F.regexp_replace(
        F.replace(text, F.lit("•"), F.lit(".")), f"[{latin1_chars}]+", " "
    )


def without_digits(text: Column) -> Column:
    """Remove ASCII digits, including those inside words."""
    return F.regexp_replace(text, DIGIT, "")


def without_hashtags(text: Column) -> Column:
    """Remove ASCII hashtags of at least two characters."""
    return _remove_matches(text, HASHTAG, "#")


# The steps of `clean`, in order. The last is optional.
CLEANING_STEPS = {
    "links": without_links,
    "handles": without_handles,
    "punctuation": without_punctuation,
    "digits": without_digits,
    "hashtags": without_hashtags,
}


def clean(
    text: Column, *, drop_hashtags: bool = False, literal_link_mark: bool = False
) -> Column:
    """Clean text for sentiment scoring and topic modelling. Nulls are preserved."""
    text = without_handles(without_links(text, literal_link_mark))
    text = without_digits(without_punctuation(text))
    return without_hashtags(text) if drop_hashtags else text
