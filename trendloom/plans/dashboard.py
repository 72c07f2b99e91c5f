"""Dashboard views and sheets over the sentiment and topic stores."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.clock import MINUTE, time_bucket_index
from trendloom.operators.frames import top_n_per_group, with_preceding_aggregate
from trendloom.sinks.batch_table import BatchSink
from trendloom.sources.files import SharedPath
from trendloom.sources.tables import Tables

logger = logging.getLogger(__name__)

LATEST_ROWS = 60


def polarity_measures() -> list[Column]:
    """Return the sentiment sheet's per-hashtag aggregates. Stored means are not weighted by usage."""
    return [
        F.count("*").alias("n_rows"),
        F.avg("avg_polarity").alias("avg_polarity"),
        F.sum("avg_polarity").alias("sum_polarity"),
    ]


def topic_measures(n_topics: int = 3) -> list[Column]:
    """Return the topic sheet's per-token aggregates: total count per topic, or null if absent."""
    return [
        F.sum(F.when(F.col("topic") == topic, F.col("token_count"))).alias(
            f"topic_{topic}"
        )
        for topic in range(1, n_topics + 1)
    ]


def pivot_topics(df: DataFrame, n_topics: int = 3) -> DataFrame:
    """Pivot summed token counts to one row per token and one column per topic."""
    return df.groupBy("token").agg(*topic_measures(n_topics))


@dataclass(frozen=True)
class Store:
    """An append-only directory of files, written in the order of its integer `counters` columns."""

    path: str
    file_format: str = "parquet"
    counters: Sequence[str] = ("row_id",)
    ties: Sequence[str] = ()

    def is_ready(self, spark: SparkSession) -> bool:
        """Return whether the store contains data files. Its schema is unknown until it does."""
        return any(
            not name.startswith(("_", "."))
            for name in SharedPath(spark, self.path).names()
        )

    def relation(self, name: str, n_rows: int) -> str:
        """Return a SQL reference to the directory, so each query picks up newly written files."""
        return f"{self.file_format}.`{self.path.replace('`', '``')}`"


@dataclass(frozen=True)
class ConsumerStore:
    """A table or collection populated by one of this library's consumers."""

    table: BatchSink
    counters: Sequence[str] = ("run_id", "batch_id")
    ties: Sequence[str] = ("window_end",)

    def is_ready(self, spark: SparkSession) -> bool:
        """Return whether the store's schema is known."""
        return self.table.is_declared()

    def relation(self, name: str, n_rows: int) -> str:
        """Register a snapshot of the latest batches as a temporary view and return its name."""
        self.table.read_newest(n_rows).createOrReplaceTempView(f"{name}_batches")
        return f"{name}_batches"


class LiveView:
    """A temporary view of a store's latest rows, ordered by its `counters` and then its `ties`."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        store: Store | ConsumerStore,
        columns: Sequence[str],
        n_rows: int,
    ):
        self._spark = spark
        self._name = name
        self._store = store
        self._columns = [*store.counters, *store.ties, *columns]
        self._n_rows = int(n_rows)
        self._is_recent = "true"

    def is_ready(self) -> bool:
        """Return whether the store can be read yet."""
        return self._store.is_ready(self._spark)

    def rows(self) -> DataFrame:
        """Create or refresh the view and return its current rows."""
        relation = self._store.relation(self._name, self._n_rows)
        self._spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {self._name} AS "
            f"SELECT {', '.join(self._columns)} FROM {relation} WHERE {self._is_recent} "
            f"ORDER BY ALL DESC LIMIT {self._n_rows}"
        )
        return self._spark.table(self._name)

    def skip_history(self) -> None:
        """Make later refreshes skip rows older than those currently in the view.

        Older rows can never re-enter the view, so a predicate is pushed down to exclude them.
        """
        counters = self._store.counters
        row_count, lower_bound = (
            self.rows().agg(F.count("*"), F.min(F.struct(*counters))).first()
        )
        if row_count == self._n_rows:
            condition = "true"
            for name, value in reversed(list(zip(counters, lower_bound))):
                condition = f"({name} > {value} OR {name} = {value} AND {condition})"
            self._is_recent = condition


class Dashboard:
    """The `latest_sentiment` and `latest_topics` views, and the two sheets derived from them.

    `schemas` lists the schemas available in the session at connection time.
    """

    def __init__(
        self,
        spark: SparkSession,
        sentiment: Store | ConsumerStore,
        topics: Store | ConsumerStore,
        n_rows: int = LATEST_ROWS,
    ):
        sentiment_cols = ("hashtag", "avg_polarity")
        topic_cols = ("token", "token_count", "topic")
        self.sentiment = LiveView(
            spark, "latest_sentiment", sentiment, sentiment_cols, n_rows
        )
        self.topics = LiveView(spark, "latest_topics", topics, topic_cols, n_rows)
        self.schemas = [row[0] for row in spark.sql("SHOW SCHEMAS").collect()]
        logger.info("dashboard connected; schemas: %s", ", ".join(self.schemas))

    @classmethod
    def over(cls, tables: Tables) -> Dashboard:
        """Create a dashboard over the sentiment and topic stores in `tables`."""
        stores = (
            Store(tables.path(name)) for name in ("sentiment_store", "topic_store")
        )
        return cls(tables.spark, *stores)

    def sentiment_sheet(self) -> DataFrame:
        """Return the mean and sum of polarity per hashtag over the latest rows."""
        return self.sentiment.rows().groupBy("hashtag").agg(*polarity_measures())

    def topic_sheet(self, n_topics: int = 3) -> DataFrame:
        """Return token counts pivoted by topic over the latest rows."""
        return pivot_topics(self.topics.rows(), n_topics)


def latest_sentiment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's sentiment view: the 60 most recently stored rows."""
    return Dashboard.over(Tables(spark, data_dir)).sentiment.rows()


def latest_topic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's topic view: the 60 most recently stored rows."""
    return Dashboard.over(Tables(spark, data_dir)).topics.rows()


def dashboard_hashtag_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment sheet: mean and sum of polarity per hashtag over the latest 60 rows."""
    return Dashboard.over(Tables(spark, data_dir)).sentiment_sheet()


def dashboard_topic_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic sheet: a token-by-topic crosstab of counts over the latest 60 rows."""
    return Dashboard.over(Tables(spark, data_dir)).topic_sheet()


def replay_sentiment_sheet(store: DataFrame, n_rows: int = LATEST_ROWS) -> DataFrame:
    """Reconstruct the sentiment sheet as of the end of each minute with a write to the store.

    Only the latest `n_rows` of each minute can appear in a snapshot. These bounded arrays are merged
    with a running aggregate, which avoids joining each minute to all earlier rows.
    """

    def merge_latest(arrays: Column) -> Column:
        return F.slice(F.sort_array(F.flatten(arrays), asc=False), 1, n_rows)

    bucketed = store.withColumn("minute", time_bucket_index("stored_at", MINUTE))
    latest_per_minute = (
        top_n_per_group(bucketed, ["minute"], [F.desc("row_id")], n_rows)
        .groupBy("minute")
        .agg(
            F.collect_list(F.struct("row_id", "hashtag", "avg_polarity")).alias(
                "written"
            )
        )
    )
    history = with_preceding_aggregate(
        latest_per_minute,
        [],
        F.col("minute"),
        F.col("written"),
        F.collect_list,
        into="shown_before",
        block_sizes=(64, 64),
        finish=merge_latest,
    )
    snapshots = history.select(
        F.timestamp_seconds((F.col("minute") + 1) * MINUTE).alias("as_of"),
        F.inline(merge_latest(F.array("written", "shown_before"))),
    )
    return snapshots.groupBy("as_of", "hashtag").agg(*polarity_measures())


def dashboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the sentiment sheet at the end of every minute with a write."""
    return replay_sentiment_sheet(Tables(spark, data_dir).sentiment_store)


def join_sentiment_and_topics(
    sentiment: DataFrame, topics: DataFrame, keep_unmatched: bool = False
) -> DataFrame:
    """Join mean polarity with the top topic token on `run_id` and `window_end`.

    Both sides are first aggregated to one row per join key to prevent fan-out.
    """
    join_keys = ["run_id", "window_end"]
    sentiment_agg = sentiment.groupBy(*join_keys).agg(
        F.count("*").alias("n_sentiment_rows"),
        F.avg("avg_polarity").alias("avg_polarity"),
    )
    is_valid = F.col("token").isNotNull() & F.col("token_count").isNotNull()
    top_token = F.min(
        F.when(is_valid, F.struct(F.bitwise_not("token_count"), "token", "token_count"))
    )
    topics_agg = topics.groupBy(*join_keys).agg(
        F.count("*").alias("n_topic_rows"),
        top_token["token"].alias("top_token"),
        top_token["token_count"].alias("top_token_count"),
    )
    side = (
        F.when(F.col("n_topic_rows").isNull(), "sentiment")
        .when(F.col("n_sentiment_rows").isNull(), "topics")
        .otherwise("both")
    )
    count_cols = ["n_sentiment_rows", "n_topic_rows"]
    return (
        sentiment_agg.join(topics_agg, join_keys, "full" if keep_unmatched else "inner")
        .select(
            *join_keys,
            side.alias("side"),
            *count_cols,
            "avg_polarity",
            "top_token",
            "top_token_count",
        )
        .fillna(0, count_cols)
    )


def join_stores_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top topic token and mean polarity for each window."""
    tables = Tables(spark, data_dir)
    return join_sentiment_and_topics(
        tables.sentiment_store, tables.topic_store, keep_unmatched=True
    )
