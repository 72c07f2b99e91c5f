"""Maintenance of the append-only result stores: compaction, gap detection and backfill."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.clock import DAY, time_bucket_index, time_bucket_start
from trendloom.operators.frames import join_skewed
from trendloom.operators.messages import has_text
from trendloom.operators.posts import filter_tagged_posts, score_posts
from trendloom.operators.windows import WINDOW_BOUNDS, with_previous_window_start
from trendloom.sinks.audit import check_row_counts
from trendloom.sinks.keyed_table import KeyedTable
from trendloom.sources.tables import Tables
from trendloom.sources.workspace import new_work_path, save_table

# Slide interval per store: seconds between consecutive window starts.
WINDOW_SLIDE_SECONDS = {"sentiment": 5, "topics": 20}

SENTIMENT_KEY = ["window_start", "hashtag"]
MERGED_SENTIMENT_SCHEMA = "window_start timestamp, hashtag string, avg_polarity double, n_messages bigint, outcome string"


def _latest_values(*columns: str) -> list[Column]:
    return [F.max_by(column, "row_id").alias(column) for column in columns]


def get_latest_sentiment_rows(store: DataFrame) -> DataFrame:
    """Return the latest row for each window and hashtag, with its version count."""
    value_columns = ("row_id", "run_id", "avg_polarity", "n_messages")
    return (
        store.filter(F.col("hashtag").isNotNull())
        .groupBy(*SENTIMENT_KEY)
        .agg(
            *_latest_values("window_end", *value_columns),
            F.count("*").alias("n_versions"),
        )
        .select("window_start", "window_end", "hashtag", *value_columns, "n_versions")
    )


def write_compacted_sentiment(store: DataFrame, path: str) -> DataFrame:
    """Write the latest rows to a new table and reconcile row counts with the source store."""
    compacted = save_table(get_latest_sentiment_rows(store), path)
    n_input, n_tagged = store.agg(F.count("*"), F.count("hashtag")).first()
    n_kept, n_replaced = compacted.agg(
        F.count("*"), F.sum(F.col("n_versions") - 1)
    ).first()
    check_row_counts(
        n_input, kept=n_kept, replaced=n_replaced or 0, dropped=n_input - n_tagged
    )
    return compacted


def compact_sentiment_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the sentiment store, removing duplicates written by restarts and retries."""
    store = Tables(spark, data_dir).sentiment_store
    return write_compacted_sentiment(store, new_work_path(spark, "compacted-sentiment"))


def get_latest_topic_fits(store: DataFrame) -> DataFrame:
    """Return the latest row per token from each window's most recently written model fit."""
    fit_key = ["window_start", "run_id", "batch_id"]
    latest_fits = store.groupBy("window_start").agg(
        *_latest_values("run_id", "batch_id")
    )
    tokens = (
        store.filter(F.col("token").isNotNull())
        .groupBy(*fit_key, "token")
        .agg(*_latest_values("window_end", "row_id", "token_count", "topic"))
    )
    return join_skewed(tokens, latest_fits, fit_key, "left_semi").select(
        *WINDOW_BOUNDS, "token", "row_id", "run_id", "batch_id", "token_count", "topic"
    )


def compact_topic_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the topic store to one fit per window, so topic IDs from different fits never mix."""
    store = Tables(spark, data_dir).topic_store
    return save_table(
        get_latest_topic_fits(store), new_work_path(spark, "compacted-topics")
    )


def find_gaps(sentiment: DataFrame, topics: DataFrame) -> DataFrame:
    """Find ranges of missing windows between consecutive stored windows of each run."""

    def select_windows(store: DataFrame, name: str) -> DataFrame:
        slide_micros = F.lit(WINDOW_SLIDE_SECONDS[name] * 1_000_000).alias("step")
        return store.select(
            F.lit(name).alias("store"), slide_micros, "run_id", "window_start"
        )

    windows = (
        select_windows(sentiment, "sentiment")
        .unionByName(select_windows(topics, "topics"))
        .distinct()
    )
    return (
        with_previous_window_start(windows, ["store", "run_id"])
        .withColumn(
            "distance", F.unix_micros("window_start") - F.unix_micros("previous_start")
        )
        .filter("distance > step")
        .selectExpr(
            "store",
            "run_id",
            "timestamp_micros(unix_micros(previous_start) + step) AS gap_start",
            "window_start AS gap_end",
            "(distance - 1) div step AS n_missing",
        )
    )


def store_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges in which a consumer run wrote no rows, as backfill candidates."""
    tables = Tables(spark, data_dir)
    return find_gaps(tables.sentiment_store, tables.topic_store)


def recompute_window_sentiment(
    posts: DataFrame,
    lexicon: DataFrame,
    window_seconds: int = WINDOW_SLIDE_SECONDS["sentiment"],
) -> DataFrame:
    """Recompute the sentiment consumer's output as if each post arrived exactly once, on time."""
    valid_posts = filter_tagged_posts(posts).filter(
        has_text() & F.col("created_at").isNotNull()
    )
    return (
        score_posts(valid_posts, lexicon, "posted_at", "hashtags", "polarity")
        .withColumn("hashtag", F.explode(F.array_compact("hashtags")))
        .groupBy(
            time_bucket_start("posted_at", window_seconds).alias("window_start"),
            "hashtag",
        )
        .agg(F.avg("polarity").alias("avg_polarity"), F.count("*").alias("n_messages"))
    )


def _upsert(stored: DataFrame, changes: DataFrame) -> DataFrame:
    values = F.struct("avg_polarity", "n_messages")
    target = stored.select(*SENTIMENT_KEY, values.alias("old"), "outcome")
    source = changes.select(*SENTIMENT_KEY, values.alias("new"))
    outcome = (
        F.when(F.col("new").isNull(), F.col("outcome"))
        .when(F.col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        target.join(source, SENTIMENT_KEY, "full")
        .withColumn("values", F.coalesce("new", "old"))
        .select(*SENTIMENT_KEY, "values.*", outcome.alias("outcome"))
    )


class SentimentTable:
    """Sentiment table keyed by window and hashtag that supports upserting recomputed rows.

    `outcome` records the last operation on a row: 'kept' from the store, 'inserted' or 'updated'.
    A merge rewrites only the affected day buckets.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, MERGED_SENTIMENT_SCHEMA)
        self._day = time_bucket_index("window_start", DAY)

    def start_from(self, store: DataFrame) -> None:
        """Initialize the table from the store's latest rows. No-op if the table already exists."""
        latest_rows = get_latest_sentiment_rows(store).select(
            *SENTIMENT_KEY, "avg_polarity", "n_messages", F.lit("kept").alias("outcome")
        )
        self._table.merge(
            latest_rows, lambda _, initial_rows: initial_rows, self._day, version=0
        )

    def upsert(self, changes: DataFrame) -> None:
        """Update rows with a matching key and insert the rest."""
        self._table.merge(changes, _upsert, self._day)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._table.read()


def sentiment_backfill_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute hashtag sentiment from all posts and upsert it into the stored results."""
    tables = Tables(spark, data_dir)
    target = SentimentTable(spark, new_work_path(spark, "hashtag-moods"))
    target.start_from(tables.sentiment_store)
    target.upsert(recompute_window_sentiment(tables.posts, tables.lexicon))
    return target.read()
