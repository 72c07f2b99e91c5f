"""Item co-occurrence counts within rows, along with each item's marginal count."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.operators.frames import join_skewed, with_column_evaluated_once

# Sets up to this size have few enough pairs to be exploded without repartitioning.
_SMALL_SET_THRESHOLD = 64


def count_items(
    df: DataFrame, items_col: str, item_col: str, count_col: str
) -> DataFrame:
    """Count the rows containing each item of the duplicate-free array `items_col`."""
    return (
        df.select(F.explode(items_col).alias(item_col))
        .groupBy(item_col)
        .agg(F.count("*").alias(count_col))
    )


def count_associations(
    df: DataFrame, left_col: str, right_col: str, min_count: int
) -> DataFrame:
    """Count co-occurrences between two duplicate-free arrays, such as a post's tags and tokens.

    Returns `left_item`, `right_item`, `n_both`, `n_left` and `n_right` for the pairs that occur in
    at least `min_count` rows. `df` is read three times, so it should be materialized.
    """
    pairs = (
        df.select(F.explode(left_col).alias("left_item"), right_col)
        .select("left_item", F.explode(right_col).alias("right_item"))
        .groupBy("left_item", "right_item")
        .agg(F.count("*").alias("n_both"))
        .filter(F.col("n_both") >= min_count)
    )
    for items_col, item_col, count_col in (
        (left_col, "left_item", "n_left"),
        (right_col, "right_item", "n_right"),
    ):
        item_counts = count_items(df, items_col, item_col, count_col).filter(
            F.col(count_col) >= min_count
        )
        pairs = join_skewed(pairs, item_counts, [item_col])
    return pairs


def count_document_cooccurrences(
    documents: DataFrame, tokens: Sequence[str]
) -> Counter[tuple[str, str]]:
    """Count documents per pair from a short token list; `(a, a)` is `a`'s document frequency."""
    matched_tokens = F.array_distinct(
        F.filter("tokens", lambda token: token.isin(*tokens))
    )
    pairs = (
        with_column_evaluated_once(documents, "listed", matched_tokens)
        .select(F.explode("listed").alias("a"), "listed")
        .select("a", F.explode("listed").alias("b"))
    )
    return Counter({(a, b): n for a, b, n in pairs.groupBy("a", "b").count().collect()})


def _with_later_items(itemsets: DataFrame) -> DataFrame:
    """Explode each sorted set into one row per item `a`, with the items after it in `later`."""
    return itemsets.select(
        "items", "copies", F.posexplode("items").alias("position", "a")
    ).selectExpr("a", "slice(items, position + 2, size(items)) AS later", "copies")


def _prune_large_sets(itemsets: DataFrame, frequent_items: DataFrame) -> DataFrame:
    """Merge duplicate sets and remove the items that are too rare to be part of a frequent pair."""
    digest = F.sha2(F.to_json("items"), 256)
    items = (
        itemsets.groupBy("items")
        .agg(F.sum("copies").alias("copies"))
        .select(digest.alias("set"), "copies", F.explode("items").alias("a"))
    )
    return (
        join_skewed(items, frequent_items, ["a"], "left_semi")
        .groupBy("set", "copies")
        .agg(F.sort_array(F.collect_list("a")).alias("items"))
    )


def count_frequent_pairs(df: DataFrame, items_col: str, min_count: int) -> DataFrame:
    """Count the pairs `a < b` from a duplicate-free array that occur in at least `min_count` rows.

    Returns `a`, `b`, `n_both`, `n_a` and `n_b`. Pairs are generated within each row, never across
    rows. Large arrays are first pruned, without changing the result, and the work on each is
    rebalanced across tasks. `df` is read several times, so it should be materialized.
    """
    frequent_items = count_items(df, items_col, "a", "n_a").filter(
        F.col("n_a") >= min_count
    )
    itemsets = df.select(
        F.sort_array(items_col).alias("items"), F.lit(1).cast("bigint").alias("copies")
    )
    small_set_items = _with_later_items(
        itemsets.filter(F.size("items").between(2, _SMALL_SET_THRESHOLD))
    )
    large_set_items = _with_later_items(
        _prune_large_sets(
            itemsets.filter(F.size("items") > _SMALL_SET_THRESHOLD), frequent_items
        )
    )
    pairs = (
        small_set_items.unionByName(large_set_items.hint("rebalance"))
        .select("a", F.explode("later").alias("b"), "copies")
        .groupBy("a", "b")
        .agg(F.sum("copies").alias("n_both"))
        .filter(F.col("n_both") >= min_count)
    )
    pairs = join_skewed(pairs, frequent_items, ["a"])
    return join_skewed(pairs, frequent_items.toDF("b", "n_b"), ["b"])
