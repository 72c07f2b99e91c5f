"""Token counts and sentiment for topics that analysts define as keyword lists."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.functions.arrays import append_null
from trendloom.functions.clock import utc_date
from trendloom.functions.stemming import stem
from trendloom.operators.dictionary import lookup_entries
from trendloom.operators.frames import with_column_evaluated_once
from trendloom.operators.posts import tokenize_posts
from trendloom.operators.sentiment import with_sentiment
from trendloom.operators.tokens import count_tokens
from trendloom.operators.tracking import keep_tracked
from trendloom.sources.tables import Tables


def stem_topic_lists(topic_lists: DataFrame) -> DataFrame:
    """Stem each keyword into a `token` and map it to the lowest `topic` that lists it."""
    return (
        topic_lists.filter("topic IS NOT NULL AND term IS NOT NULL")
        .groupBy(stem(F.lower("term")).alias("token"))
        .agg(F.min("topic").alias("topic"))
    )


def _extract_topic_mentions(
    posts: DataFrame, stop_words: DataFrame, topic_lists: DataFrame, *columns: str
) -> DataFrame:
    """Tokenize posts and add `post_date` and `mentions` (token and topic of each keyword match)."""
    entries = stem_topic_lists(topic_lists).selectExpr(
        "token AS term", "struct(*) AS entry"
    )
    documents = tokenize_posts(posts, stop_words, "posted_at", *columns)
    documents = lookup_entries(documents, "tokens", entries, "mentions")
    dated_documents = documents.withColumn("post_date", utc_date("posted_at"))
    return with_column_evaluated_once(
        dated_documents, "mentions", F.array_compact("mentions")
    )


def count_listed_tokens(
    posts: DataFrame, stop_words: DataFrame, topic_lists: DataFrame
) -> DataFrame:
    """Count daily occurrences and posts per keyword, dropping other tokens before the shuffle."""
    documents = _extract_topic_mentions(posts, stop_words, topic_lists)
    return count_tokens(documents, ["post_date"], "mentions").selectExpr(
        "post_date", "token.*", "token_count", "n_documents AS n_posts"
    )


def listed_topic_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily keyword counts, assigning each keyword to the lowest topic that lists it."""
    tables = Tables(spark, data_dir)
    return count_listed_tokens(tables.posts, tables.stop_words, tables.topic_lists)


def _array_mode(topics: Column) -> Column:
    """Return the most frequent array element (the lowest on ties), or null for an empty array."""

    def sort_key(topic: Column) -> Column:
        return F.struct(
            F.size(F.array_remove(topics, topic)).alias("others"), topic.alias("topic")
        )

    return F.array_min(F.transform(F.array_distinct(topics), sort_key))["topic"]


def summarize_listed_topics(
    posts: DataFrame, lexicon: DataFrame, stop_words: DataFrame, topic_lists: DataFrame
) -> DataFrame:
    """Aggregate daily volume and sentiment by each post's most frequently mentioned topic."""
    documents = with_sentiment(
        _extract_topic_mentions(posts, stop_words, topic_lists), lexicon
    )
    share = F.col("n_posts") / F.sum("n_posts").over(Window.partitionBy("post_date"))
    return (
        documents.groupBy(
            "post_date", _array_mode(F.col("mentions.topic")).alias("topic")
        )
        .agg(F.count("*").alias("n_posts"), F.avg("polarity").alias("avg_polarity"))
        .select("post_date", "topic", "n_posts", share.alias("share"), "avg_polarity")
    )


def listed_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume and sentiment per analyst-defined topic, including untagged posts."""
    tables = Tables(spark, data_dir)
    return summarize_listed_topics(
        tables.posts, tables.lexicon, tables.stop_words, tables.topic_lists
    )


def compare_aspects(
    posts: DataFrame,
    track_terms: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    topic_lists: DataFrame,
) -> DataFrame:
    """Compare volume and sentiment per tracked term and topic with the term's overall values.

    A post counts toward every term it matches and every topic whose keywords it mentions.
    """

    def get_term_baseline(metric: str) -> Column:
        return F.max(F.when(F.col("topic").isNull(), F.col(metric))).over(
            Window.partitionBy("term")
        )

    documents = _extract_topic_mentions(
        keep_tracked(posts, track_terms), stop_words, topic_lists, "terms"
    )
    return (
        with_sentiment(documents, lexicon)
        .withColumn("topic", F.explode(append_null(F.array_distinct("mentions.topic"))))
        .withColumn("term", F.explode("terms"))
        .groupBy("term", "topic")
        .agg(F.count("*").alias("n_posts"), F.avg("polarity").alias("avg_polarity"))
        .select(
            "term",
            "topic",
            "n_posts",
            (F.col("n_posts") / get_term_baseline("n_posts")).alias("share"),
            "avg_polarity",
            (F.col("avg_polarity") - get_term_baseline("avg_polarity")).alias(
                "versus_term"
            ),
        )
        .filter(F.col("topic").isNotNull())
    )


def term_aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aspect-based sentiment per brand, using the analyst-defined topics as aspects."""
    tables = Tables(spark, data_dir)
    return compare_aspects(
        tables.posts,
        tables.track_terms,
        tables.lexicon,
        tables.stop_words,
        tables.topic_lists,
    )
