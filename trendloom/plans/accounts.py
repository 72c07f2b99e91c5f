"""Account analytics: mention statistics and hashtag adoption by authors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.functions.cleaning import HANDLE
from trendloom.functions.clock import utc_date
from trendloom.operators.posts import filter_tagged_posts, explode_tags, score_posts
from trendloom.sources.tables import Tables

# The lookbehind excludes email addresses, where the @ directly follows a word character.
_MENTION_PATTERN = rf"(?<!\w){HANDLE}"
_REPOST_PATTERN = rf"\ART ({HANDLE})"


def profile_mentions(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute post, author and repost counts and mean polarity per lowercased mentioned handle."""
    handles = F.regexp_extract_all("text", F.lit(_MENTION_PATTERN), 0)
    mention_cols = {
        "accounts": F.array_distinct(
            F.transform(handles, lambda handle: F.lower(handle))
        ),
        "reposted": F.lower(F.regexp_extract("text", _REPOST_PATTERN, 1)),
    }
    mention_posts = posts.filter(F.col("text").contains("@")).withColumns(mention_cols)
    return (
        score_posts(mention_posts, lexicon, "user_id", "polarity", *mention_cols)
        .withColumn("account", F.explode("accounts"))
        .groupBy("account")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_distinct("user_id").alias("n_authors"),
            F.count_if(F.col("account") == F.col("reposted")).alias("n_reposts"),
            F.avg("polarity").alias("avg_polarity"),
        )
    )


def mentioned_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mentioned or reposted accounts, which text cleaning hides, with their sentiment."""
    tables = Tables(spark, data_dir)
    return profile_mentions(tables.posts, tables.lexicon)


def count_adopters(posts: DataFrame) -> DataFrame:
    """Count distinct, first-time and cumulative authors per tag and date."""
    first_date = F.min("post_date").over(Window.partitionBy("tag", "user_id"))
    running_total = F.sum("n_new_authors").over(
        Window.partitionBy("tag").orderBy("post_date")
    )
    return (
        explode_tags(filter_tagged_posts(posts).filter(F.col("user_id").isNotNull()))
        .select("tag", "user_id", utc_date("posted_at").alias("post_date"))
        .distinct()
        .withColumn("is_new", F.col("post_date") == first_date)
        .groupBy("tag", "post_date")
        .agg(
            F.count("*").alias("n_authors"), F.count_if("is_new").alias("n_new_authors")
        )
        .withColumn("n_authors_so_far", running_total)
    )


def hashtag_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily adoption per hashtag, distinguishing new authors from returning ones."""
    return count_adopters(Tables(spark, data_dir).read("posts"))
