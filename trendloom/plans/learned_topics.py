"""LDA topic modeling: training, inference, topic count selection and per-term models."""

import math
from collections.abc import Sequence
from itertools import combinations
from statistics import fmean

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.functions.clock import utc_date
from trendloom.operators.cooccurrence import count_document_cooccurrences
from trendloom.operators.grouped_lda import fit_per_group
from trendloom.operators.lda import TopicModel, TopicSettings
from trendloom.operators.posts import tokenize_posts
from trendloom.operators.sentiment import with_sentiment
from trendloom.operators.tracking import keep_tracked
from trendloom.operators.vocabulary import Corpus, token_array
from trendloom.sources.tables import Tables
from trendloom.sources.workspace import materialize, new_work_path


def train_topic_model(
    posts: DataFrame,
    stop_words: DataFrame,
    path: str,
    settings: TopicSettings = TopicSettings(),
) -> TopicModel:
    """Fit a topic model on all posts and save it with its vocabulary to a new directory, `path`."""
    documents = tokenize_posts(posts, stop_words).select("tokens")
    model = TopicModel.fit(Corpus.write(documents, settings.vocabulary), settings)
    model.save(posts.sparkSession, path)
    return model


def fit_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-topic model on all posts and return each vocabulary token's weight per topic."""
    tables = Tables(spark, data_dir)
    model = train_topic_model(
        tables.posts, tables.stop_words, new_work_path(spark, "topic-model")
    )
    weights = spark.createDataFrame(model.ranked_tokens())
    return weights.select("topic", "token", "term_index", "weight", "place")


def infer_mixtures(
    posts: DataFrame, stop_words: DataFrame, settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Fit a topic model on the posts and infer each post's topic distribution."""
    documents = tokenize_posts(posts, stop_words).select("post_id", "tokens")
    corpus = Corpus.write(documents, settings.vocabulary)
    scored = TopicModel.fit(corpus, settings).with_mixtures(corpus.documents)
    return scored.selectExpr("post_id", "n_known AS n_tokens", "mixture", "main_topic")


def post_topic_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic distribution and dominant topic of each post."""
    tables = Tables(spark, data_dir)
    return infer_mixtures(tables.posts, tables.stop_words)


def summarize_learned_topics(
    posts: DataFrame,
    stop_words: DataFrame,
    lexicon: DataFrame,
    settings: TopicSettings = TopicSettings(),
) -> DataFrame:
    """Compute post count and mean polarity per day and dominant topic, and for each day overall."""
    documents = with_sentiment(
        tokenize_posts(posts, stop_words, "posted_at"), lexicon
    ).select(utc_date("posted_at").alias("post_date"), "tokens", "polarity")
    corpus = Corpus.write(documents, settings.vocabulary)
    model = TopicModel.fit(corpus, settings)
    topic_tokens = F.array(
        *map(token_array, model.top_tokens(settings.top_tokens).values())
    )
    day_window = Window.partitionBy("post_date")
    return (
        model.with_mixtures(corpus.documents)
        .groupBy("post_date", F.col("main_topic").alias("topic"))
        .agg(F.count("*").alias("n_posts"), F.sum("polarity").alias("total"))
        .select(
            "post_date",
            "topic",
            F.get(topic_tokens, F.col("topic") - 1)
            .cast("array<string>")
            .alias("top_tokens"),
            "n_posts",
            (F.col("total") / F.col("n_posts")).alias("avg_polarity"),
            F.sum("n_posts").over(day_window).alias("day_posts"),
            (F.sum("total").over(day_window) / F.sum("n_posts").over(day_window)).alias(
                "day_polarity"
            ),
        )
    )


def learned_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily post volume and sentiment for each learned topic, with its top tokens."""
    tables = Tables(spark, data_dir)
    return summarize_learned_topics(tables.posts, tables.stop_words, tables.lexicon)


_TOPIC_COUNT_SCHEMA = pa.schema(
    {
        "n_topics": pa.int32(),
        "topic": pa.int32(),
        "n_documents": pa.int64(),
        "top_tokens": pa.list_(pa.string()),
        "coherence": pa.float64(),
        "chosen": pa.bool_(),
    }
)


def compare_topic_counts(
    posts: DataFrame,
    stop_words: DataFrame,
    topic_counts: Sequence[int] = (2, 3, 4, 6, 8),
    settings: TopicSettings = TopicSettings(),
) -> DataFrame:
    """Fit a model per topic count and choose the one with the highest mean UMass coherence.

    Coherence (Mimno et al., 2011) rewards topics whose top tokens co-occur in posts.
    Co-occurrences for the top tokens of all models are counted in a single pass over the posts.
    """
    spark = posts.sparkSession
    corpus = Corpus.write(
        tokenize_posts(posts, stop_words).select("tokens"), settings.vocabulary
    )
    if len(corpus.vocabulary) < 2:
        return spark.createDataFrame(_TOPIC_COUNT_SCHEMA.empty_table())
    n_documents = corpus.non_empty_vectors().count()
    models = zip(topic_counts, TopicModel.fit_each(corpus, topic_counts, settings))
    topics_by_count = {
        n_topics: model.top_tokens(settings.top_tokens) for n_topics, model in models
    }
    top_tokens = {
        token
        for topics in topics_by_count.values()
        for tokens in topics.values()
        for token in tokens
    }
    cooccurrences = count_document_cooccurrences(corpus.documents, sorted(top_tokens))

    def compute_coherence(tokens: list[str]) -> float:
        pairs = combinations(tokens, 2)
        return fmean(
            math.log((cooccurrences[a, b] + 1) / cooccurrences[a, a]) for a, b in pairs
        )

    best_count = max(
        sorted(topics_by_count),
        key=lambda k: fmean(map(compute_coherence, topics_by_count[k].values())),
    )
    rows = [
        (
            n_topics,
            topic,
            n_documents,
            tokens,
            compute_coherence(tokens),
            n_topics == best_count,
        )
        for n_topics, topics in topics_by_count.items()
        for topic, tokens in topics.items()
    ]
    return spark.createDataFrame(pa.table(list(zip(*rows)), schema=_TOPIC_COUNT_SCHEMA))


def choose_topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate topic counts by topic coherence and flag the best one."""
    tables = Tables(spark, data_dir)
    return compare_topic_counts(tables.posts, tables.stop_words)


def fit_term_topics(
    posts: DataFrame,
    track_terms: DataFrame,
    stop_words: DataFrame,
    settings: TopicSettings = TopicSettings(),
) -> DataFrame:
    """Fit a separate topic model for each tracked term on the posts that match it."""
    tracked_posts = tokenize_posts(
        keep_tracked(posts, track_terms), stop_words, "terms"
    )
    documents = materialize(
        tracked_posts.select(F.explode("terms").alias("term"), "tokens")
    )
    post_counts = documents.groupBy("term").agg(F.count("*").alias("n_posts"))
    return fit_per_group(documents, ["term"], settings).join(post_counts, "term")


def term_topic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-topic model for each tracked brand or term."""
    tables = Tables(spark, data_dir)
    return fit_term_topics(tables.posts, tables.track_terms, tables.stop_words)
