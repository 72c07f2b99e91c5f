"""Topic modeling with stable topic IDs across batches, using a pretrained or incremental model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.operators.frames import coalesce_by_workload
from trendloom.operators.lda import TopicModel, TopicSettings
from trendloom.operators.messages import message_digest, text_messages
from trendloom.operators.online_lda import (
    OCCURRENCES_PER_TASK,
    TopicWeights,
    gather_expected_counts,
)
from trendloom.operators.tokens import with_tokens
from trendloom.operators.vocabulary import Corpus
from trendloom.plans.learned_topics import train_topic_model
from trendloom.sinks.batch_table import BatchTable
from trendloom.sinks.keyed_table import KeyedTable
from trendloom.sources.tables import Tables
from trendloom.sources.topics import Topic
from trendloom.sources.workspace import new_work_path
from trendloom.streaming.jobs import StreamJob, create_append_job, cached
from trendloom.streaming.replay import Replay

# A model warm-started from the previous batch's weights needs only a few iterations.
_UPDATE_ITERATIONS = 2


def topic_scoring_job(
    topic: Topic, stop_words: DataFrame, model_path: str, table: BatchTable
) -> StreamJob:
    """Build a stateless job that appends each message's dominant topic using a saved model."""
    model = TopicModel.load(table.spark, model_path)
    documents_df = with_tokens(text_messages(topic.stream()), stop_words)
    scored_df = model.with_mixtures(documents_df).selectExpr(
        "partition_id",
        "record_offset",
        "bigint(size(tokens)) AS n_tokens",
        "n_known",
        "main_topic AS topic",
        "array_max(mixture) AS share",
    )
    return create_append_job(table, "topic scoring", scored_df)


def score_topics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a topic model on the stored feed and use it to label streaming messages."""
    tables = Tables(spark, data_dir)
    sink = BatchTable.new(spark, "scored-topics")
    model_path = new_work_path(spark, "topic-model")
    train_topic_model(tables.posts, tables.stop_words, model_path)
    topic_scoring_job(tables.log_topic, tables.stop_words, model_path, sink).run()
    return sink.read()


def _align_weights(model: TopicWeights, tokens: list[str]) -> np.ndarray:
    """Reindex the model's weights to `tokens`, using 0 for out-of-vocabulary tokens."""
    token_weights = dict(zip(model.vocabulary, model.weights.T))
    zero_weights = np.zeros(len(model.weights))
    return np.array([token_weights.get(token, zero_weights) for token in tokens]).T


def _compute_drift(model: TopicWeights, prev_model: TopicWeights) -> np.ndarray:
    """Return each topic's total variation distance from its previous token distribution."""
    prev_probs = _align_weights(prev_model, model.vocabulary) / prev_model.weights.sum(
        axis=1, keepdims=True
    )
    return 1 - np.minimum(model.probabilities, prev_probs).sum(axis=1)


def update_model(
    prev_model: TopicWeights | None,
    corpus: Corpus,
    settings: TopicSettings,
    decay_factor: float,
) -> TopicWeights:
    """Update the model with a new batch, or fit an initial model if there is none.

    The previous weights, scaled by `decay_factor`, are added to the batch's counts as a prior. The
    vocabulary is selected by the same sum, so new tokens can be added and stale ones evicted.
    """
    if prev_model is None:
        prior, iterations = 0.0, settings.iterations
        model = TopicWeights.random(corpus.vocabulary, settings.n_topics, settings.seed)
    else:
        mass = dict(
            zip(prev_model.vocabulary, decay_factor * prev_model.weights.sum(axis=0))
        )
        for token, count in zip(corpus.vocabulary, corpus.token_counts):
            mass[token] = mass.get(token, 0.0) + count
        tokens = sorted(mass, key=lambda token: (-mass[token], token))[
            : settings.vocabulary.size
        ]
        prior = decay_factor * _align_weights(prev_model, tokens)
        iterations = _UPDATE_ITERATIONS
        model = TopicWeights(tokens, prior + 1 / settings.n_topics)

    documents_df = coalesce_by_workload(
        corpus.documents, sum(corpus.token_counts), OCCURRENCES_PER_TASK
    )
    documents_df = documents_df.withColumn("model", F.lit(0))
    for iteration in range(iterations):
        [counts] = gather_expected_counts(documents_df, [model])
        model = model.step_towards(prior + counts, iteration)
    return model


def _describe_topics(
    model: TopicWeights, prev_model: TopicWeights | None, limit: int
) -> pa.Table:
    top_tokens = model.ranked_tokens(limit).drop_columns("term_index")
    drift = (
        [None] * len(model.weights)
        if prev_model is None
        else _compute_drift(model, prev_model)
    )
    drift_column = pa.array(drift, pa.float64()).take(
        top_tokens["topic"].to_numpy() - 1
    )
    return top_tokens.append_column("drift", drift_column)


def evolving_topics_job(
    topic: Topic,
    stop_words: DataFrame,
    table: BatchTable,
    settings: TopicSettings = TopicSettings(),
    decay_factor: float = 0.5,
) -> StreamJob:
    """Build a job that updates the model every batch and appends each topic's top tokens and drift.

    Messages are deduplicated within each batch so that duplicates cannot dominate a topic.
    """
    spark = table.spark
    table.declare("topic int, place int, token string, weight double, drift double")
    model_table = KeyedTable(
        spark, f"{table.progress_path}-model", "token string, weights array<double>"
    )

    def load_model() -> TopicWeights | None:
        weights = dict(model_table.read().collect())
        return (
            TopicWeights(list(weights), np.array(list(weights.values())).T)
            if weights
            else None
        )

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if model_table.has_version(batch_id):
            return
        with cached(
            batch_df.dropDuplicates(["digest"]).select("tokens")
        ) as documents_df:
            corpus = Corpus.of(documents_df, settings.vocabulary)
            prev_model = load_model()
            if prev_model is None and not corpus.vocabulary:
                return
            model = update_model(prev_model, corpus, settings, decay_factor)
        topic_summary = _describe_topics(model, prev_model, settings.top_tokens)
        table.append(spark.createDataFrame(topic_summary).coalesce(1), batch_id)
        model_state = pa.table(
            {"token": model.vocabulary, "weights": list(model.weights.T)}
        )
        model_table.replace(spark.createDataFrame(model_state).coalesce(1), batch_id)

    messages_df = with_tokens(text_messages(topic.stream()), stop_words)
    stream_df = messages_df.select(message_digest(), "tokens")
    return StreamJob("evolving topics", stream_df, train_on_batch, table.progress_path)


def replay_evolving_topics(
    log_df: DataFrame, stop_words: DataFrame, n_batches: int
) -> DataFrame:
    """Replay a log through `evolving_topics_job` in equal time intervals and return the output."""
    sink = BatchTable.new(log_df.sparkSession, "evolving-topics")
    replay = Replay.in_arrival_order(log_df, n_batches)
    replay.feed(evolving_topics_job(replay.topic, stop_words, sink))
    return sink.read_batches().select(
        "batch_id", "topic", "place", "token", "weight", "drift"
    )


def evolving_topics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a topic model on the log in four batches and return its top tokens after each.

    `drift` is the fraction of a topic's probability mass that moved to other tokens in that batch.
    """
    tables = Tables(spark, data_dir)
    return replay_evolving_topics(tables.message_log, tables.stop_words, n_batches=4)


def topic_changes(top_tokens_df: DataFrame) -> DataFrame:
    """Compare each topic's top tokens with those of the previous batch.

    Each batch and topic has its `drift`, its top tokens (`leading`), and the tokens added
    (`entered`) or removed (`left`). All but `leading` are null in the first batch, which has no
    predecessor.
    """
    sorted_tokens = F.sort_array(F.collect_list(F.struct("place", "token")))["token"]
    topics_df = top_tokens_df.groupBy("batch_id", "topic", "drift").agg(
        sorted_tokens.alias("leading")
    )
    prev_tokens = F.lag("leading").over(Window.partitionBy("topic").orderBy("batch_id"))
    return topics_df.withColumns(
        {
            "entered": F.array_except("leading", prev_tokens),
            "left": F.array_except(prev_tokens, "leading"),
        }
    )


def topic_drift_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return topic drift and the changes in each topic's top tokens over a multi-hour log."""
    tables = Tables(spark, data_dir)
    log_df = tables.read("long_message_log")
    return topic_changes(replay_evolving_topics(log_df, tables.stop_words, n_batches=8))
