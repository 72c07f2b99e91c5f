"""Text trends beyond hashtags: emerging tokens, frequent bigrams and duplicated texts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.functions.arrays import append_null, zip_with_next
from trendloom.functions.cleaning import clean
from trendloom.functions.clock import utc_date
from trendloom.functions.numbers import exact_fraction
from trendloom.functions.words import letter_tokens
from trendloom.operators.frames import (
    join_skewed,
    top_n_per_group,
    with_column_evaluated_once,
)
from trendloom.operators.messages import has_text
from trendloom.operators.posts import distinct_posts, tokenize_posts
from trendloom.operators.tokens import count_tokens, with_words
from trendloom.session import temporary_settings
from trendloom.sources.tables import Tables
from trendloom.sources.workspace import materialize

REPOST_PREFIX = "RT @"


def rank_rising_tokens(
    posts: DataFrame, stop_words: DataFrame, min_posts: int = 3, limit: int = 20
) -> DataFrame:
    """Return each day's top tokens by day-over-day growth in their share of posts.

    Add-one smoothing is applied to both counts so that a new token has finite growth.
    """
    # Append one null token to every post, so the null token's count is the daily post total.
    post_tokens = tokenize_posts(posts, stop_words, "posted_at").select(
        utc_date("posted_at").alias("post_date"),
        F.explode(append_null(F.array_distinct("tokens"))).alias("token"),
    )
    previous_day = (
        Window.partitionBy("token")
        .orderBy(F.unix_date("post_date"))
        .rangeBetween(-1, -1)
    )
    is_total = F.col("token").isNull()
    frequent_tokens = (
        post_tokens.groupBy("post_date", "token")
        .agg(F.count("*").alias("n_posts"))
        .withColumn(
            "n_before", F.coalesce(F.sum("n_posts").over(previous_day), F.lit(0))
        )
        .filter(is_total | (F.col("n_posts") >= min_posts))
    )
    current_count = F.col("n_posts") + 1
    previous_count = F.col("n_before") + 1
    order_by = [
        is_total.desc(),
        exact_fraction(current_count, previous_count).desc(),
        "token",
    ]
    daily_totals = F.max(F.when(is_total, F.struct("n_posts", "n_before")))
    growth = (
        current_count / previous_count * F.col("day.n_before") / F.col("day.n_posts")
    )
    return (
        top_n_per_group(frequent_tokens, ["post_date"], order_by, limit + 1)
        .withColumn("day", daily_totals.over(Window.partitionBy("post_date")))
        .filter(~is_total & (F.col("day.n_before") > 0))
        .withColumn("place", F.col("place") - 1)
        .select(
            "post_date", "place", "token", "n_posts", "n_before", growth.alias("growth")
        )
    )


def emerging_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 fastest-growing tokens per day, whether or not they are used as hashtags."""
    tables = Tables(spark, data_dir)
    return rank_rising_tokens(tables.posts, tables.stop_words)


def count_bigrams(
    posts: DataFrame, stop_words: DataFrame, min_posts: int = 3
) -> DataFrame:
    """Count the bigrams found in at least `min_posts` posts and compute their lift."""
    pairs = F.filter(
        zip_with_next(F.col("words")), lambda pair: pair["following"].isNotNull()
    )
    bigrams = F.transform(
        pairs, lambda pair: F.concat_ws(" ", pair["item"], pair["following"])
    )
    documents = with_words(distinct_posts(posts.filter(has_text()), "text"), stop_words)
    counts = materialize(
        count_tokens(documents.select(bigrams.alias("tokens"))).select(
            F.substring_index("token", " ", 1).alias("word_1"),
            F.substring_index("token", " ", -1).alias("word_2"),
            F.col("token_count").alias("n_uses"),
            F.col("n_documents").alias("n_posts"),
        )
    )
    frequent_bigrams = counts.filter(F.col("n_posts") >= min_posts)
    for word_col, total_col in (("word_1", "as_first"), ("word_2", "as_second")):
        word_totals = counts.groupBy(word_col).agg(F.sum("n_uses").alias(total_col))
        frequent_bigrams = join_skewed(frequent_bigrams, word_totals, [word_col])
    total_count = counts.agg(F.sum("n_uses")).scalar()
    lift = F.col("n_uses") / F.col("as_first") * total_count / F.col("as_second")
    return frequent_bigrams.select(
        "word_1", "word_2", "n_uses", "n_posts", lift.alias("lift")
    )


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's frequent bigrams, which single-token counts do not capture."""
    tables = Tables(spark, data_dir)
    return count_bigrams(tables.posts, tables.stop_words)


def _drop_rare_texts(normalized_posts: DataFrame, min_authors: int) -> DataFrame:
    """Drop texts that have fewer than `min_authors` rows with a non-null author.

    Rows are counted by text hash. Duplicates and hash collisions can let a rare text through, but
    never cause a qualifying text to be dropped.
    """
    text_hash = F.xxhash64("wording")
    hashed_posts = materialize(normalized_posts.withColumn("wording_hash", text_hash))
    counts = hashed_posts.groupBy("wording_hash").agg(
        F.count("user_id").alias("n_authored")
    )
    # Hashes are small in a shuffle but not in memory, so AQE coalescing gives each task too many.
    no_coalesce_settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with temporary_settings(normalized_posts.sparkSession, no_coalesce_settings):
        frequent_hashes = materialize(counts.filter(F.col("n_authored") >= min_authors))
    # With a shuffle hash join, each task holds only its own partition of the frequent hashes.
    # AQE splits partitions skewed by a hot key.
    return hashed_posts.drop("wording_hash").join(
        frequent_hashes.hint("shuffle_hash"),
        text_hash == F.col("wording_hash"),
        "left_semi",
    )


def find_amplified_texts(posts: DataFrame, min_authors: int = 3) -> DataFrame:
    """Find texts posted by at least `min_authors` accounts.

    Links, usernames, hashtags and case are ignored. Counting distinct posts and authors takes
    three shuffles, so rare texts are filtered out first.
    """
    cleaned = clean(F.col("text"), drop_hashtags=True, literal_link_mark=True)
    normalized_text = F.array_join(letter_tokens(cleaned), " ")
    detail_cols = ["wording", "is_repost", "posted_at", "user_id"]
    normalized_posts = (
        with_column_evaluated_once(posts.filter(has_text()), "wording", normalized_text)
        .filter(F.col("wording") != "")
        .withColumn("is_repost", F.col("text").startswith(REPOST_PREFIX))
        .select("post_id", *detail_cols)
    )
    first_post_id = F.min(F.struct("posted_at", "post_id"))["post_id"]
    return (
        distinct_posts(_drop_rare_texts(normalized_posts, min_authors), *detail_cols)
        .groupBy("wording")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_distinct("user_id").alias("n_authors"),
            F.count_if("is_repost").alias("n_reposts"),
            first_post_id.alias("first_post_id"),
            F.min("posted_at").alias("first_seen"),
            F.max("posted_at").alias("last_seen"),
        )
        .filter(F.col("n_authors") >= min_authors)
    )


def amplified_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return texts that many accounts repost or copy, which inflate hashtag and sentiment metrics."""
    return find_amplified_texts(Tables(spark, data_dir).posts)
