"""Hashtag network analysis: co-occurrence, communities, centrality and text similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.arrays import append_null
from trendloom.functions.words import normalize_hashtags
from trendloom.operators.cooccurrence import count_frequent_pairs
from trendloom.operators.frames import join_skewed
from trendloom.operators.graphs import connected_components, page_rank
from trendloom.operators.neighbours import nearest_neighbours
from trendloom.operators.posts import (
    distinct_posts,
    filter_tagged_posts,
    explode_tags,
    tokenize_posts,
)
from trendloom.operators.vocabulary import Corpus
from trendloom.sources.tables import Tables
from trendloom.sources.workspace import materialize, materialize_with_count


def count_tag_pairs(posts: DataFrame, min_posts: int = 3) -> DataFrame:
    """Return tag pairs co-occurring in at least `min_posts` posts, with Jaccard index and lift."""
    tags = normalize_hashtags(F.col("hashtags")).alias("tags")
    tagged, n_tagged = materialize_with_count(
        distinct_posts(filter_tagged_posts(posts), "hashtags")
        .select(tags)
        .filter(F.size("tags") > 0)
    )
    n_both = F.col("n_both")
    n_a = F.col("n_a")
    n_b = F.col("n_b")
    return count_frequent_pairs(tagged, "tags", min_posts).select(
        F.col("a").alias("tag_a"),
        F.col("b").alias("tag_b"),
        n_both,
        n_a,
        n_b,
        (n_both / (n_a + n_b - n_both)).alias("overlap"),
        (n_both / n_a * n_tagged / n_b).alias("lift"),
    )


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring hashtag pairs with their association metrics."""
    return count_tag_pairs(Tables(spark, data_dir).posts)


def group_into_communities(pairs: DataFrame, inverse_threshold: int = 20) -> DataFrame:
    """Find connected components of tags with a Jaccard index of at least 1 / `inverse_threshold`.

    Each community is identified by its lexicographically smallest tag.
    """
    meets_threshold = F.col("n_both") * inverse_threshold >= F.col("n_a") + F.col(
        "n_b"
    ) - F.col("n_both")
    edges = materialize(
        pairs.filter(meets_threshold).selectExpr("tag_a AS a", "tag_b AS b")
    )
    members = materialize(connected_components(edges).toDF("tag", "community"))
    sizes = members.groupBy("community").agg(F.count("*").alias("n_tags"))
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("tag"))
    degrees = endpoints.groupBy("tag").agg(F.count("*").alias("n_links"))
    return join_skewed(members, sizes, ["community"]).join(degrees, "tag")


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hashtags into communities connected by strong co-occurrence."""
    return group_into_communities(hashtag_pairs(spark, data_dir))


def rank_by_centrality(pairs: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each tag's PageRank, using co-occurrence counts as edge weights."""
    edges = pairs.selectExpr("tag_a AS a", "tag_b AS b", "n_both AS weight")
    return page_rank(edges, iterations).withColumnRenamed("node", "tag")


def hashtag_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's centrality in the co-occurrence graph."""
    return rank_by_centrality(hashtag_pairs(spark, data_dir))


def _build_tag_vectors(corpus: Corpus, min_posts: int) -> DataFrame:
    """Sum the count vectors of each tag that has at least `min_posts` non-empty vectors."""
    term_totals = (
        explode_tags(filter_tagged_posts(corpus.non_empty_vectors()))
        .select("tag", F.explode(append_null("entries")).alias("cell"))
        .groupBy("tag", F.col("cell.term_index").alias("index"))
        .agg(
            F.count("*").alias("posts"),
            F.sum("cell.token_count").cast("double").alias("value"),
        )
    )
    entry = F.when(F.col("index").isNotNull(), F.struct("index", "value"))
    return (
        term_totals.groupBy(F.col("tag").alias("item"))
        .agg(
            F.max("posts").alias("posts"),
            F.sort_array(F.collect_list(entry)).alias("vector"),
        )
        .filter(F.col("posts") >= min_posts)
        .drop("posts")
    )


def find_similar_tags(
    posts: DataFrame, stop_words: DataFrame, min_posts: int = 10, limit: int = 5
) -> DataFrame:
    """Find each tag's nearest neighbours by cosine similarity of summed token count vectors."""
    documents = tokenize_posts(posts, stop_words, "hashtags")
    corpus = Corpus.write(documents.select("hashtags", "tokens"))
    tag_vectors = materialize(_build_tag_vectors(corpus, min_posts))
    neighbours = nearest_neighbours(
        tag_vectors, tag_vectors, len(corpus.vocabulary), limit
    )
    return neighbours.withColumnRenamed("item", "tag")


def similar_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's five most similar hashtags by post text, even if they never co-occur."""
    tables = Tables(spark, data_dir)
    return find_similar_tags(tables.posts, tables.stop_words)
