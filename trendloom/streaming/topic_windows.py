"""Topic modeling consumer that deduplicates messages and fits an LDA model per sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.words import split_non_empty
from trendloom.operators.grouped_lda import assign_tokens_to_first_topic, fit_per_group
from trendloom.operators.lda import TopicSettings
from trendloom.operators.messages import message_digest, text_messages
from trendloom.operators.tokens import with_tokens
from trendloom.operators.vocabulary import choose_vocabulary
from trendloom.operators.windows import (
    TOPIC_WINDOWS,
    WINDOW_BOUNDS,
    Windows,
    flatten_window,
)
from trendloom.sinks.batch_table import BatchSink, BatchTable
from trendloom.sources.tables import Tables
from trendloom.sources.topics import Topic
from trendloom.sources.workspace import materialize
from trendloom.streaming.jobs import StreamJob, create_append_job, cached

_TOKEN_COLUMNS = ["token string", "token_count bigint", "topic int"]
# Output schema of the topic modeling consumer.
TOPIC_SCHEMA = ", ".join(
    ["window_start timestamp", "window_end timestamp", *_TOKEN_COLUMNS]
)


def build_distinct_messages_job(
    topic: Topic, table: BatchSink, windows: Windows = TOPIC_WINDOWS
) -> StreamJob:
    """Build a job that appends each closed window's distinct messages with occurrence counts."""
    deduplicated = windows.count_copies(
        text_messages(topic.stream()), ["text", "created_at"]
    )
    return create_append_job(table, "distinct messages", flatten_window(deduplicated))


def sliding_dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages within each sliding one-minute window."""
    output = BatchTable.new(spark, "distinct-messages")
    build_distinct_messages_job(Tables(spark, data_dir).log_topic, output).run()
    return output.read()


def tokenize_messages(records: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Reduce messages to the event time, digest and space-separated tokens needed for window state.

    Tokenizing before windowing processes each message once rather than once per overlapping window.
    """
    messages = with_tokens(text_messages(records), stop_words)
    joined_tokens = F.array_join("tokens", " ").alias("spaced")
    return messages.select("record_ts", message_digest(), joined_tokens)


def window_documents(
    messages: DataFrame, windows: Windows = TOPIC_WINDOWS
) -> DataFrame:
    """Return `digest` and `tokens` per distinct message and closed window (batch or streaming)."""
    deduplicated = flatten_window(windows.count_copies(messages, ["digest", "spaced"]))
    tokens = split_non_empty(" ", F.col("spaced")).alias("tokens")
    return deduplicated.select(*WINDOW_BOUNDS, "digest", tokens)


def window_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary for each closed topic window using only that window's messages."""
    tables = Tables(spark, data_dir)
    messages = materialize(tokenize_messages(tables.message_log, tables.stop_words))
    return choose_vocabulary(window_documents(messages), WINDOW_BOUNDS)


def _build_topic_model_job(
    name: str,
    documents: DataFrame,
    window_cols: list[str],
    table: BatchSink,
    settings: TopicSettings,
) -> StreamJob:
    """Build a job that fits a model per batch and `window_cols` group and appends top tokens."""
    table.declare(
        ", ".join(
            [f"{col_name} timestamp" for col_name in window_cols] + _TOKEN_COLUMNS
        )
    )

    def fit_and_append(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if batch.count():
                models = fit_per_group(batch, window_cols, settings)
                table.append(
                    assign_tokens_to_first_topic(models, window_cols), batch_id
                )

    model_input = documents.select(*window_cols, "tokens")
    return StreamJob(name, model_input, fit_and_append, table.progress_path)


def topic_job(
    topic: Topic,
    stop_words: DataFrame,
    table: BatchSink,
    windows: Windows = TOPIC_WINDOWS,
    settings: TopicSettings = TopicSettings(),
) -> StreamJob:
    """Build a job that fits a topic model to each closed window and appends its top tokens.

    Each window has its own vocabulary and model, so topic IDs are not comparable across windows.
    """
    documents = window_documents(tokenize_messages(topic.stream(), stop_words), windows)
    return _build_topic_model_job("topics", documents, WINDOW_BOUNDS, table, settings)


def topic_model_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three topics per closed one-minute window and return their top tokens with counts."""
    tables = Tables(spark, data_dir)
    output = BatchTable.new(spark, "topics")
    topic_job(tables.log_topic, tables.stop_words, output).run()
    return output.read()


def build_backlog_topic_job(
    topic: Topic,
    stop_words: DataFrame,
    table: BatchSink,
    windows: Windows = TOPIC_WINDOWS,
    settings: TopicSettings = TopicSettings(),
) -> StreamJob:
    """Build a backlog job that fits one topic model across all windows that close in a batch."""
    documents = window_documents(tokenize_messages(topic.stream(), stop_words), windows)
    return _build_topic_model_job("topic backlog", documents, [], table, settings)


def topic_model_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one set of topics for all windows in the backlog at consumer startup."""
    tables = Tables(spark, data_dir)
    output = BatchTable.new(spark, "topic-backlog")
    build_backlog_topic_job(tables.log_topic, tables.stop_words, output).run()
    return output.read()
