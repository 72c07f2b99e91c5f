"""Input tables and their schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trendloom.sources.files import SharedPath
from trendloom.sources.topics import RECORD_SCHEMA, FolderTopic, stream_files

SCHEMAS = {
    "posts": (
        "post_id bigint, posted_at timestamp, created_at string, user_id bigint, lang string, "
        "text string, hashtags array<string>, reply_to bigint"
    ),
    "post_history": "post_id bigint, posted_at timestamp, hashtags array<string>",
    "message_log": RECORD_SCHEMA,
    "long_message_log": RECORD_SCHEMA,
    "sentiment_store": (
        "row_id bigint, run_id bigint, batch_id bigint, stored_at timestamp, "
        "window_start timestamp, window_end timestamp, "
        "hashtag string, avg_polarity double, n_messages bigint"
    ),
    "topic_store": (
        "row_id bigint, run_id bigint, batch_id bigint, stored_at timestamp, "
        "window_start timestamp, window_end timestamp, token string, token_count bigint, topic int"
    ),
    "sentiment_labels": "post_id bigint, rating int",
    "lexicon": "term string, polarity bigint, subjectivity bigint, intensity bigint, neg int",
    "stop_words": "term string",
    "track_terms": "term string",
    "topic_lists": "topic int, term string",
}

# Spark's minimum file split size. Row groups are never split.
_MIN_SPLIT_BYTES = 4 << 20
# Tables with more files than this are assumed to have enough parallelism without repartitioning.
_FEW_FILES = 4


@dataclass(frozen=True)
class Tables:
    """Reader for tables stored under `folder` as `<name>.parquet` files or directories."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return str(SharedPath(self.spark, str(self.folder)) / f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, without repartitioning."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def _extra_partitions(self, name: str) -> int | None:
        """Return a target partition count if the scan would leave cores idle, otherwise `None`.

        Text processing is CPU-bound, so such scans are worth repartitioning.
        """
        n_cores = self.spark.sparkContext.defaultParallelism
        table_path = SharedPath(self.spark, self.path(name))
        n_splits = table_path.count_parquet_splits(_MIN_SPLIT_BYTES, _FEW_FILES)
        return n_cores if n_splits is not None and n_splits < n_cores else None

    def _spread(self, df: DataFrame, name: str, *partition_cols: str) -> DataFrame:
        n_partitions = self._extra_partitions(name)
        return df.repartition(n_partitions, *partition_cols) if n_partitions else df

    @property
    def post_rows(self) -> DataFrame:
        """All rows of the public feed. Rows with the same `post_id` are duplicates."""
        return self._spread(self.read("posts"), "posts")

    @property
    def posts(self) -> DataFrame:
        """The feed for jobs that deduplicate by post. It may still contain duplicates.

        When repartitioning is needed, using `post_id` as the key saves those jobs a shuffle. It
        also colocates duplicates, so they are dropped before any expensive transformation.
        """
        df = self.read("posts")
        n_partitions = self._extra_partitions("posts")
        if n_partitions:
            return df.repartition(n_partitions, "post_id").dropDuplicates(["post_id"])
        return df

    @property
    def post_stream(self) -> DataFrame:
        """All rows of the public feed as a streaming DataFrame."""
        return self._spread(
            stream_files(self.spark, self.path("posts"), SCHEMAS["posts"]), "posts"
        )

    @property
    def message_log(self) -> DataFrame:
        """The stored records of the broker topic."""
        log_df = self.read("message_log")
        return self._spread(log_df, "message_log", "partition_id", "record_offset")

    @property
    def log_topic(self) -> FolderTopic:
        """The message log as a topic, with all records available to consume."""
        n_partitions = self._extra_partitions("message_log")
        return FolderTopic(
            self.spark, self.path("message_log"), partitions=n_partitions
        )

    @property
    def sentiment_store(self) -> DataFrame:
        """Output of previous sentiment consumer runs."""
        return self.read("sentiment_store")

    @property
    def topic_store(self) -> DataFrame:
        """Output of previous topic consumer runs."""
        return self.read("topic_store")

    @property
    def sentiment_labels(self) -> DataFrame:
        """Human sentiment ratings of posts: -1, 0 or 1."""
        return self.read("sentiment_labels")

    @property
    def lexicon(self) -> DataFrame:
        """The sentiment lexicon, one row per term, with scores scaled by 1000."""
        return self.read("lexicon")

    @property
    def stop_words(self) -> DataFrame:
        """Stop words excluded from topic models."""
        return self.read("stop_words")

    @property
    def track_terms(self) -> DataFrame:
        """Brands and terms tracked by the listener."""
        return self.read("track_terms")

    @property
    def topic_lists(self) -> DataFrame:
        """Keyword lists for analyst-defined topics."""
        return self.read("topic_lists")
