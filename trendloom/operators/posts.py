"""Deduplicated views of the post feed, used as input by most batch jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.words import normalize_hashtags
from trendloom.operators.messages import has_text
from trendloom.operators.sentiment import with_sentiment
from trendloom.operators.tokens import with_tokens


def distinct_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate posts, keeping `post_id` and `columns`, or all columns if none are given.

    Pass `columns` if a string or array is needed downstream. Rows with the same ID are identical,
    so those columns can be part of a hash aggregation key, whereas Spark would sort all rows twice
    to carry them as values.
    """
    if columns:
        return posts.select("post_id", *columns).distinct()
    return posts.dropDuplicates(["post_id"])


def filter_tagged_posts(posts: DataFrame) -> DataFrame:
    """Filter out posts without hashtags, about half of the feed, before any expensive step."""
    return posts.filter(F.size("hashtags") > 0)


def explode_tags(posts: DataFrame) -> DataFrame:
    """Explode each row's distinct lower-cased hashtags into one row per `tag`."""
    return posts.withColumn("tag", F.explode(normalize_hashtags(F.col("hashtags"))))


def explode_post_tags(posts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per post and `tag`, with `posted_at` and any extra `columns`."""
    return explode_tags(
        distinct_posts(filter_tagged_posts(posts), "posted_at", "hashtags", *columns)
    )


def score_posts(posts: DataFrame, lexicon: DataFrame, *columns: str) -> DataFrame:
    """Add sentiment scores and deduplicate posts. Scoring runs first to avoid shuffling text."""
    return distinct_posts(with_sentiment(posts, lexicon), *columns)


def explode_scored_post_tags(
    posts: DataFrame, lexicon: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per `tag` of each post with text, with `polarity` and any extra `columns`."""
    tagged = filter_tagged_posts(posts).filter(has_text())
    return explode_tags(score_posts(tagged, lexicon, "hashtags", "polarity", *columns))


def tokenize_posts(posts: DataFrame, stop_words: DataFrame, *columns: str) -> DataFrame:
    """Return distinct posts that have `text`, with `words`, `tokens` and any extra `columns`."""
    return with_tokens(
        distinct_posts(posts.filter(has_text()), "text", *columns), stop_words
    )


def derive_post_labels(ratings: DataFrame) -> DataFrame:
    """Compute each rated post's `label` as the sign of the sum of its ratings."""
    rated = ratings.filter(F.col("rating").isNotNull())
    return rated.groupBy("post_id").agg(
        F.signum(F.sum("rating")).cast("int").alias("label")
    )
