"""Stability and lineage of stored topics across consecutive windows of a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.numbers import exact_fraction
from trendloom.operators.frames import join_skewed, top_n_per_group
from trendloom.operators.graphs import find_roots
from trendloom.operators.windows import with_previous_window_start
from trendloom.sources.tables import Tables
from trendloom.sources.workspace import materialize

_WINDOW_KEY = ["run_id", "window_start"]
_TOPIC_KEY = [*_WINDOW_KEY, "topic"]


def _join_previous_window_tokens(
    tokens: DataFrame, previous_tokens: DataFrame, windows: DataFrame
) -> DataFrame:
    """Join `tokens` to the rows of `previous_tokens` with the same token in the previous window."""
    current = join_skewed(
        tokens, windows.select(*_WINDOW_KEY, "previous_start"), _WINDOW_KEY
    )
    previous = previous_tokens.withColumnRenamed("window_start", "previous_start")
    return current.join(previous, ["run_id", "previous_start", "token"])


def measure_stability(topic_store: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity between the tokens of consecutive windows in each run."""
    tokens = (
        topic_store.filter(F.col("token").isNotNull())
        .select(*_WINDOW_KEY, "token")
        .distinct()
    )
    sizes = tokens.groupBy(*_WINDOW_KEY).agg(F.count("*").alias("n_tokens"))
    windows = materialize(with_previous_window_start(sizes, ["run_id"]))
    shared_counts = (
        _join_previous_window_tokens(tokens, tokens, windows)
        .groupBy(*_WINDOW_KEY)
        .count()
    )
    previous_sizes = windows.selectExpr(
        "run_id", "window_start AS previous_start", "n_tokens AS n_before"
    )
    n_shared = F.when(
        F.col("previous_start").isNotNull(), F.coalesce("count", F.lit(0))
    )
    jaccard = n_shared / (F.col("n_tokens") + F.col("n_before") - n_shared)
    return (
        windows.join(shared_counts, _WINDOW_KEY, "left")
        .join(previous_sizes, ["run_id", "previous_start"], "left")
        .withColumns({"n_shared": n_shared, "overlap": jaccard})
        .select(*_WINDOW_KEY, "previous_start", "n_tokens", "n_shared", "overlap")
    )


def topic_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much the stored topic tokens change between consecutive windows."""
    return measure_stability(Tables(spark, data_dir).topic_store)


def _choose_parents(
    tokens: DataFrame, topics: DataFrame, inverse_threshold: int
) -> DataFrame:
    """Match each topic to the most similar topic in the previous window.

    A match requires a Jaccard similarity of at least `1 / inverse_threshold`.
    """
    windows = with_previous_window_start(
        topics.select(*_WINDOW_KEY).distinct(), ["run_id"]
    )
    parent_key = ["run_id", "previous_start", "parent_topic"]
    n_shared = F.col("count")
    n_union = F.col("size") + F.col("parent_size") - F.col("count")
    candidates = (
        _join_previous_window_tokens(
            tokens, tokens.withColumnRenamed("topic", "parent_topic"), windows
        )
        .groupBy(*_TOPIC_KEY, "previous_start", "parent_topic")
        .count()
        .join(topics, _TOPIC_KEY)
        .join(topics.toDF(*parent_key, "parent_size"), parent_key)
        .filter(n_shared * inverse_threshold >= n_union)
    )
    order_by = [exact_fraction(n_shared, n_union).desc(), "parent_topic"]
    best_matches = top_n_per_group(candidates, _TOPIC_KEY, order_by, 1)
    return best_matches.select(*_TOPIC_KEY, "previous_start", "parent_topic")


def trace_lineage(topic_store: DataFrame, inverse_threshold: int = 3) -> DataFrame:
    """Link each stored topic to its parent by token overlap and resolve its root topic."""
    valid_rows = topic_store.filter("token IS NOT NULL AND topic IS NOT NULL")
    tokens = valid_rows.select(*_TOPIC_KEY, "token").distinct()
    topics = materialize(tokens.groupBy(*_TOPIC_KEY).agg(F.count("*").alias("size")))
    parents = materialize(_choose_parents(tokens, topics, inverse_threshold))
    edges = parents.selectExpr(
        "struct(run_id, window_start, topic) AS node",
        "struct(run_id, previous_start AS window_start, parent_topic AS topic) AS parent",
    )
    roots = find_roots(edges).select("node.*", "root", "depth")
    return (
        topics.join(parents, _TOPIC_KEY, "left")
        .join(roots, _TOPIC_KEY, "left")
        .selectExpr(
            *_TOPIC_KEY,
            "parent_topic",
            "coalesce(root.window_start, window_start) AS origin_start",
            "coalesce(root.topic, topic) AS origin_topic",
            "coalesce(depth, 0) AS age",
        )
    )


def topic_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored topic a stable identifier, since every model fit renumbers its topics."""
    return trace_lineage(Tables(spark, data_dir).topic_store)
