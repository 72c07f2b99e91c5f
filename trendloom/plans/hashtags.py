"""Per-hashtag analytics: trends, profiles, keywords and author reach."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.functions.clock import HOUR, time_bucket_start, utc_date
from trendloom.functions.numbers import round_score, exact_fraction
from trendloom.functions.words import normalize_hashtags
from trendloom.operators.cooccurrence import count_associations
from trendloom.operators.frames import top_n_per_group
from trendloom.operators.posts import (
    distinct_posts,
    filter_tagged_posts,
    tokenize_posts,
    explode_post_tags,
)
from trendloom.sources.tables import Tables
from trendloom.sources.workspace import (
    materialize_with_count,
    new_work_path,
    save_table,
)

# An author sketch takes at most 4 KB and has a standard error of about 1.2%.
SKETCH_LG_K = 13


def rank_trending_tags(
    posts: DataFrame, lookback_hours: int = 24, min_posts: int = 3, limit: int = 10
) -> DataFrame:
    """Rank each hour's tags by `score`: post count / (trailing hourly mean + 1)."""
    lookback_window = (
        Window.partitionBy("tag")
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-lookback_hours * HOUR, -HOUR)
    )
    hourly = (
        explode_post_tags(posts)
        .groupBy("tag", time_bucket_start("posted_at", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("n_posts"))
        .withColumn(
            "n_before", F.coalesce(F.sum("n_posts").over(lookback_window), F.lit(0))
        )
        .filter(F.col("n_posts") >= min_posts)
    )
    smoothed_total = F.col("n_before") + lookback_hours
    order_by = [exact_fraction(F.col("n_posts"), smoothed_total).desc(), "tag"]
    score = (lookback_hours * F.col("n_posts") / smoothed_total).alias("score")
    top_tags = top_n_per_group(hourly, ["hour_start"], order_by, limit)
    return top_tags.select("hour_start", "place", "tag", "n_posts", "n_before", score)


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top ten hashtags by volume relative to their recent baseline."""
    return rank_trending_tags(Tables(spark, data_dir).posts)


def _most_frequent_value(facet: str) -> Column:
    """Return the value of `facet` with the most posts, breaking ties by the smallest value."""
    return F.min(F.when(F.col(facet).isNotNull(), F.struct(-F.col("posts"), facet)))[
        facet
    ]


def profile_tags(posts: DataFrame) -> DataFrame:
    """Compute each tag's most common spelling, reach, active period and peak hour.

    Each post is exploded into one row per (tag, author), per (tag, hour) and per spelling. These are
    counted in a single aggregation, so the feed is scanned once and no joins are needed.
    """
    facet_types = {"user_id": "bigint", "hour": "timestamp", "spelled": "string"}

    def build_facet(tag: Column, name: str, value: Column) -> Column:
        fields = {
            key: F.lit(None).cast(dtype) for key, dtype in facet_types.items()
        } | {name: value}
        return F.struct(
            tag.alias("tag"), *(field.alias(key) for key, field in fields.items())
        )

    spellings = F.array_distinct(F.filter("hashtags", lambda hashtag: hashtag != ""))
    facets = F.concat(
        F.transform("tags", lambda tag: build_facet(tag, "user_id", F.col("user_id"))),
        F.transform(
            "tags",
            lambda tag: build_facet(tag, "hour", time_bucket_start("posted_at", HOUR)),
        ),
        F.transform(
            spellings,
            lambda spelling: build_facet(F.lower(spelling), "spelled", spelling),
        ),
    )
    facet_counts = (
        distinct_posts(filter_tagged_posts(posts), "posted_at", "user_id", "hashtags")
        .withColumn("tags", normalize_hashtags(F.col("hashtags")))
        .select("posted_at", F.inline(facets))
        .groupBy("tag", *facet_types)
        .agg(
            F.count("*").alias("posts"),
            F.min("posted_at").alias("first"),
            F.max("posted_at").alias("last"),
        )
    )
    hourly_posts = F.when(F.col("hour").isNotNull(), F.col("posts"))
    return facet_counts.groupBy("tag").agg(
        _most_frequent_value("spelled").alias("spelling"),
        F.count("spelled").alias("n_spellings"),
        F.sum(hourly_posts).alias("n_posts"),
        F.count("user_id").alias("n_authors"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.count("hour").alias("n_active_hours"),
        _most_frequent_value("hour").alias("peak_hour"),
        F.max(hourly_posts).alias("peak_posts"),
    )


def hashtag_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a profile per hashtag: most common spelling, reach, active period and peak hour."""
    return profile_tags(Tables(spark, data_dir).posts)


def rank_tag_keywords(
    posts: DataFrame, stop_words: DataFrame, min_posts: int = 3, limit: int = 10
) -> DataFrame:
    """Rank each tag's tokens by co-occurrence count times log lift."""
    documents, n_documents = materialize_with_count(
        tokenize_posts(posts, stop_words, "hashtags").select(
            normalize_hashtags(F.col("hashtags")).alias("tags"),
            F.array_distinct("tokens").alias("tokens"),
        )
    )
    observed = F.col("n_both") * float(n_documents)
    expected = F.col("n_left").cast("double") * F.col("n_right")
    keywords = (
        count_associations(documents, "tags", "tokens", min_posts)
        .withColumnsRenamed({"left_item": "tag", "right_item": "token"})
        .withColumn("score", F.col("n_both") * F.log(observed / expected))
        .filter(F.col("score") > 0)
    )
    top_keywords = top_n_per_group(
        keywords, ["tag"], [round_score("score").desc(), "token"], limit
    )
    return top_keywords.select("tag", "place", "token", "n_both", "score")


def hashtag_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten tokens most strongly associated with each hashtag."""
    tables = Tables(spark, data_dir)
    return rank_tag_keywords(tables.posts, tables.stop_words)


def sketch_daily_authors(posts: DataFrame) -> DataFrame:
    """Compute the post count and a HyperLogLog sketch of `authors` per tag and date."""
    return (
        explode_post_tags(posts.filter(F.col("user_id").isNotNull()), "user_id")
        .groupBy("tag", utc_date("posted_at").alias("post_date"))
        .agg(
            F.count("*").alias("n_posts"),
            F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("authors"),
        )
    )


def estimate_reach(sketches: DataFrame, days: int = 3) -> DataFrame:
    """Estimate distinct authors per tag from sketches, daily and over the trailing `days` days."""
    trailing_window = (
        Window.partitionBy("tag")
        .orderBy(F.unix_date("post_date"))
        .rangeBetween(1 - days, 0)
    )
    merged_sketch = F.hll_union_agg("authors").over(trailing_window)
    return sketches.select(
        "tag",
        "post_date",
        "n_posts",
        F.hll_sketch_estimate("authors").alias("authors_day"),
        F.hll_sketch_estimate(merged_sketch).alias(f"authors_{days}_days"),
    )


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and three-day distinct authors per hashtag from stored HyperLogLog sketches."""
    sketches = sketch_daily_authors(Tables(spark, data_dir).posts)
    return estimate_reach(save_table(sketches, new_work_path(spark, "author-sketches")))
