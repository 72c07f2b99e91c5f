"""Track a stream's most frequent tokens (heavy hitters) in bounded memory.

Uses the mergeable Misra-Gries summary (Agarwal et al., 2012): add a batch's counts to the summary,
keep the top `capacity`, and subtract the next largest count from each. Counts are underestimated by
at most the total number of occurrences divided by `capacity + 1`.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.functions.arrays import append_null
from trendloom.operators.frames import top_n_per_group
from trendloom.operators.messages import text_messages
from trendloom.operators.tokens import with_tokens
from trendloom.sinks.keyed_table import KeyedTable
from trendloom.sources.tables import Tables
from trendloom.sources.topics import Topic
from trendloom.sources.workspace import new_work_path
from trendloom.streaming.jobs import StreamJob
from trendloom.streaming.replay import run_in_batches

# A sentinel row with a null token holds the exact total number of occurrences.
SUMMARY_SCHEMA = "token string, est_count bigint"


def prune_summary(counts_df: DataFrame, capacity: int) -> DataFrame:
    """Sum counts by token and prune to at most `capacity` tokens plus the total row."""
    summed_df = counts_df.groupBy("token").agg(F.sum("est_count").alias("count"))
    # The total row ranks first, and the row at the cutoff rank holds the count to subtract.
    cutoff_rank = capacity + 2
    ranked_df = top_n_per_group(summed_df, [], [F.desc("count"), "token"], cutoff_rank)
    cutoff_count = F.max(
        F.when(F.col("place") == cutoff_rank, F.col("count")).otherwise(0)
    )
    decrement = F.when(F.col("token").isNull(), 0).otherwise(
        cutoff_count.over(Window.partitionBy())
    )
    estimate = (F.col("count") - decrement).alias("est_count")
    return ranked_df.select("token", estimate).filter("est_count > 0")


def frequent_tokens_job(
    topic: Topic, stop_words: DataFrame, summary: KeyedTable, capacity: int = 2000
) -> StreamJob:
    """Build a job that maintains the token summary, including late and duplicate messages."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        summary.replace(
            prune_summary(summary.read().unionByName(batch_df), capacity), batch_id
        )

    occurrences_df = (
        with_tokens(text_messages(topic.stream()), stop_words)
        .select(
            F.size("tokens").alias("length"),
            F.explode(append_null("tokens")).alias("token"),
        )
        .selectExpr("token", "if(token IS NULL, length, 1) AS est_count")
    )
    return StreamJob(
        "frequent tokens", occurrences_df, merge_batch, summary.progress_path
    )


def read_frequent_tokens(
    summary: KeyedTable, support_denominator: int = 1000
) -> DataFrame:
    """Return tokens guaranteed to make up at least `1 / support_denominator` of all occurrences."""
    summary_df = summary.read()
    return summary_df.withColumn(
        "n_total", summary_df.agg(F.max("est_count")).scalar()
    ).filter(
        F.col("token").isNotNull()
        & (F.col("est_count") * support_denominator >= F.col("n_total"))
    )


def frequent_tokens_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tokens with approximate counts, for any vocabulary size."""
    tables = Tables(spark, data_dir)
    summary = KeyedTable(spark, new_work_path(spark, "frequent-tokens"), SUMMARY_SCHEMA)
    stop_words = tables.stop_words
    run_in_batches(
        tables.log_topic, lambda topic: frequent_tokens_job(topic, stop_words, summary)
    )
    return read_frequent_tokens(summary)
