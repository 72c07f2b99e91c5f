"""Sentiment analysis of posts, hashtags over time and reply threads."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.functions.arrays import append_null
from trendloom.functions.clock import DAY, HOUR, time_bucket_start
from trendloom.functions.numbers import round_score
from trendloom.functions.words import escape_regex, normalize_hashtags
from trendloom.operators.frames import join_skewed, top_n_per_group
from trendloom.operators.graphs import find_roots
from trendloom.operators.messages import has_text
from trendloom.operators.posts import (
    distinct_posts,
    filter_tagged_posts,
    score_posts,
    explode_scored_post_tags,
)
from trendloom.operators.sentiment import HIT_SCALE, with_sentiment
from trendloom.sources.tables import Tables
from trendloom.sources.workspace import materialize

SEGMENT_DELIMITER = "t_end"


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each post's lexicon polarity and subjectivity, handling negation and intensifiers."""
    tables = Tables(spark, data_dir)
    scored = score_posts(tables.posts, tables.lexicon)
    return scored.select("post_id", "n_hits", "polarity", "subjectivity")


def score_segments(
    posts: DataFrame, lexicon: DataFrame, delimiter: str = SEGMENT_DELIMITER
) -> DataFrame:
    """Split each post's raw text on a literal delimiter and score each segment independently.

    Splitting happens before text cleaning, which would strip any punctuation from the delimiter.
    """
    if not delimiter:
        raise ValueError("the delimiter must not be empty")
    exploded = F.posexplode(F.split("text", escape_regex(F.lit(delimiter))))
    segments = distinct_posts(posts, "text").select(
        "post_id", exploded.alias("position", "segment")
    )
    return with_sentiment(segments, lexicon, F.col("segment")).selectExpr(
        "post_id", "position + 1 AS segment_no", "segment", "polarity", "subjectivity"
    )


def score_delimited_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sentiment per segment for texts that contain multiple messages."""
    tables = Tables(spark, data_dir)
    return score_segments(tables.posts, tables.lexicon)


def roll_up_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Roll up sentiment per tag at hourly, daily and all-time grains.

    Rows with a null tag are totals that count each tagged post once. Posts are pre-aggregated by
    hour, so only the hourly sums are expanded into the three grains.
    """
    tagged = filter_tagged_posts(posts).filter(has_text())
    scored = score_posts(
        tagged, lexicon, "posted_at", "hashtags", "polarity", "subjectivity"
    )
    hourly = (
        scored.withColumn("tags", normalize_hashtags(F.col("hashtags")))
        .filter(F.size("tags") > 0)
        .withColumn("tag", F.explode(append_null("tags")))
        .groupBy("tag", time_bucket_start("posted_at", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("posts"),
            F.sum("polarity").alias("polarity"),
            F.sum("subjectivity").alias("subjectivity"),
        )
        .withColumn("day", time_bucket_start("hour", DAY))
    )
    grains = "stack(3, 'hour', hour, 'day', day, 'all', NULL) AS (grain, period_start)"
    return (
        hourly.selectExpr("*", grains)
        .groupBy("grain", "period_start", "tag")
        .agg(
            F.sum("posts").alias("n_posts"),
            (F.sum("polarity") / F.sum("posts")).alias("avg_polarity"),
            (F.sum("subjectivity") / F.sum("posts")).alias("avg_subjectivity"),
        )
    )


def sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly, daily and all-time hashtag sentiment, with totals across all hashtags."""
    tables = Tables(spark, data_dir)
    return roll_up_sentiment(tables.posts, tables.lexicon)


def detect_sentiment_shifts(
    posts: DataFrame,
    lexicon: DataFrame,
    min_shift: float = 0.25,
    min_posts: int = 3,
    lookback_hours: int = 24,
) -> DataFrame:
    """Find hours where a tag's mean polarity is at least `min_shift` from its trailing average."""
    lookback = (
        Window.partitionBy("tag")
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-lookback_hours * HOUR, -HOUR)
    )
    hourly = (
        explode_scored_post_tags(posts, lexicon, "posted_at")
        .groupBy("tag", time_bucket_start("posted_at", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("n_posts"), F.sum("polarity").alias("total"))
    )
    shifts = hourly.select(
        "tag",
        "hour_start",
        "n_posts",
        (F.col("total") / F.col("n_posts")).alias("avg_polarity"),
        F.sum("n_posts").over(lookback).alias("n_before"),
        (F.sum("total").over(lookback) / F.sum("n_posts").over(lookback)).alias(
            "avg_before"
        ),
    ).withColumn("shift", F.col("avg_polarity") - F.col("avg_before"))
    has_min_posts = (F.col("n_posts") >= min_posts) & (F.col("n_before") >= min_posts)
    return shifts.filter(has_min_posts & (F.abs(round_score("shift")) >= min_shift))


def sentiment_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a hashtag's sentiment deviates from its previous 24 hours."""
    tables = Tables(spark, data_dir)
    return detect_sentiment_shifts(tables.posts, tables.lexicon)


def measure_polarization(
    posts: DataFrame, lexicon: DataFrame, min_posts: int = 3
) -> DataFrame:
    """Count posts per tag by polarity sign. `division` is 1 for a 50/50 positive/negative split."""
    polarity = round_score("polarity")
    stddev = F.when(
        F.min("polarity") < F.max("polarity"), F.stddev_pop("polarity")
    ).otherwise(0.0)
    n_posts = F.col("n_positive") + F.col("n_negative") + F.col("n_neutral")
    return (
        explode_scored_post_tags(posts, lexicon)
        .groupBy("tag")
        .agg(
            F.count_if(polarity > 0).alias("n_positive"),
            F.count_if(polarity < 0).alias("n_negative"),
            F.count_if(polarity == 0).alias("n_neutral"),
            stddev.alias("spread"),
        )
        .filter(n_posts >= min_posts)
        .withColumn("division", 2 * F.least("n_positive", "n_negative") / n_posts)
    )


def polarizing_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish polarized hashtags from neutral ones, as both can have a mean near zero."""
    tables = Tables(spark, data_dir)
    return measure_polarization(tables.posts, tables.lexicon)


def balance_by_author(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute each tag's mean polarity over posts and over authors, and its top author's share."""
    author_stats = (
        explode_scored_post_tags(
            posts.filter(F.col("user_id").isNotNull()), lexicon, "user_id"
        )
        .groupBy("tag", "user_id")
        .agg(F.count("*").alias("posts"), F.sum("polarity").alias("total"))
    )
    return author_stats.groupBy("tag").agg(
        F.sum("posts").alias("n_posts"),
        F.count("*").alias("n_authors"),
        (F.sum("total") / F.sum("posts")).alias("avg_polarity"),
        F.avg(F.col("total") / F.col("posts")).alias("balanced_polarity"),
        F.min(F.struct(-F.col("posts"), "user_id"))["user_id"].alias("top_user_id"),
        (F.max("posts") / F.sum("posts")).alias("top_share"),
    )


def author_balanced_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag sentiment with authors weighted equally, to expose single-account bias."""
    tables = Tables(spark, data_dir)
    return balance_by_author(tables.posts, tables.lexicon)


def rank_term_contributions(
    posts: DataFrame, lexicon: DataFrame, min_posts: int = 3, limit: int = 10
) -> DataFrame:
    """Return the top lexicon terms per tag by absolute contribution to its mean polarity."""
    tag_post_count = F.max(F.when(F.col("term").isNull(), F.col("n_hits")))
    contributions = (
        explode_scored_post_tags(posts, lexicon, "hits")
        .select(
            "tag",
            F.size("hits").alias("post_hits"),
            F.explode(append_null("hits")).alias("hit"),
        )
        .groupBy("tag", "hit.term")
        .agg(
            F.count("*").alias("n_hits"),
            F.sum(F.try_divide("hit.polarity", "post_hits")).alias("parts"),
        )
        # Each tag's window partition has at most one row per lexicon term, regardless of volume.
        .withColumn("n_posts", tag_post_count.over(Window.partitionBy("tag")))
        .filter(F.col("term").isNotNull() & (F.col("n_posts") >= min_posts))
        .withColumn("contribution", F.col("parts") / HIT_SCALE / F.col("n_posts"))
    )
    order = [round_score(F.abs("contribution")).desc(), "term"]
    top_terms = top_n_per_group(contributions, ["tag"], order, limit)
    return top_terms.select("tag", "place", "term", "n_hits", "contribution")


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lexicon terms that contribute most to each hashtag's sentiment."""
    tables = Tables(spark, data_dir)
    return rank_term_contributions(tables.posts, tables.lexicon)


def estimate_polarity_quantiles(
    posts: DataFrame, lexicon: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate polarity quantiles per tag using mergeable sketches (rank error 1 / `accuracy`)."""
    quantiles = F.percentile_approx("polarity", [0.1, 0.5, 0.9], accuracy)
    return (
        explode_scored_post_tags(posts, lexicon)
        .groupBy("tag")
        .agg(F.count("*").alias("n_posts"), quantiles.alias("q"))
        .selectExpr("tag", "n_posts", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90")
    )


def approx_polarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 10th, 50th and 90th polarity percentiles for each hashtag."""
    tables = Tables(spark, data_dir)
    return estimate_polarity_quantiles(tables.posts, tables.lexicon)


def _is_reply_to_earlier_post() -> Column:
    """Check that the parent has a lower ID. IDs increase over time; this also rules out cycles."""
    return F.col("reply_to") < F.col("post_id")


def summarize_threads(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute size, depth and sentiment per thread. Replies with a missing parent become roots."""
    scored = materialize(
        score_posts(posts, lexicon).select("post_id", "reply_to", "user_id", "polarity")
    )
    replies = scored.filter(_is_reply_to_earlier_post()).withColumnsRenamed(
        {"post_id": "node", "reply_to": "parent"}
    )
    existing_ids = scored.select(F.col("post_id").alias("parent"))
    roots = find_roots(join_skewed(replies, existing_ids, ["parent"], "left_semi"))
    threads = (
        roots.join(replies, "node")
        .groupBy(F.col("root").alias("root_id"))
        .agg(
            F.count("*").alias("n_replies"),
            F.max("depth").alias("depth"),
            F.count_distinct("user_id").alias("n_authors"),
            F.avg("polarity").alias("avg_reply_polarity"),
        )
    )
    root_scores = scored.selectExpr("post_id AS root_id", "polarity AS root_polarity")
    return threads.join(root_scores, "root_id").select(
        "root_id",
        "n_replies",
        "depth",
        "n_authors",
        "root_polarity",
        "avg_reply_polarity",
    )


def reply_thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sentiment of each thread's replies with that of its root post."""
    tables = Tables(spark, data_dir)
    return summarize_threads(tables.posts, tables.lexicon)
