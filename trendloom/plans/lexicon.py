"""Sentiment lexicon evaluation and learning of word polarities from reader ratings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.functions.arrays import append_null
from trendloom.functions.numbers import round_score
from trendloom.functions.words import cleaned_letter_tokens
from trendloom.operators.messages import has_text
from trendloom.operators.posts import distinct_posts, derive_post_labels, score_posts
from trendloom.operators.ridge import fit_term_weights
from trendloom.operators.sentiment import LEXICON_SCALE, with_sentiment
from trendloom.operators.tokens import count_tokens
from trendloom.sources.tables import Tables


def measure_coverage(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Measure lexicon coverage of posts, words and distinct terms per language."""
    term_stats = (
        score_posts(
            posts.filter(has_text()), lexicon, "lang", "hits", "n_hits", "n_words"
        )
        .withColumn("term", F.explode(append_null(F.array_distinct("hits.term"))))
        .groupBy("lang", "term")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if(F.col("n_hits") == 0).alias("n_unscored"),
            F.sum("n_words").alias("n_words"),
            F.sum("n_hits").alias("n_hits"),
        )
    )
    language_totals = [
        F.max(F.when(F.col("term").isNull(), F.col(name))).alias(name)
        for name in ("n_posts", "n_unscored", "n_words", "n_hits")
    ]
    return (
        term_stats.groupBy("lang")
        .agg(*language_totals, F.count("term").alias("n_terms"))
        .withColumn("coverage", F.try_divide("n_hits", "n_words"))
    )


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per language how often posts score neutral only because no lexicon term matched."""
    tables = Tables(spark, data_dir)
    return measure_coverage(tables.posts, tables.lexicon)


def count_entry_uses(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count uses of each lexicon entry. Only single lowercase alphabetic words have `can_match`."""
    tokens = cleaned_letter_tokens(F.col("text")).alias("tokens")
    token_counts = count_tokens(
        distinct_posts(posts.filter(has_text()), "text").select(tokens)
    )
    term = F.col("term")
    can_match = (term == F.lower(term)) & term.rlike(r"\A\p{L}+\z")
    return (
        lexicon.select("term", can_match.alias("can_match"))
        .join(token_counts.toDF("term", "n_uses", "n_posts"), "term", "left")
        .fillna(0, ["n_uses", "n_posts"])
    )


def lexicon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage per lexicon entry, including entries that are unused or can never match."""
    tables = Tables(spark, data_dir)
    return count_entry_uses(tables.posts, tables.lexicon)


def _join_post_labels(posts: DataFrame, ratings: DataFrame) -> DataFrame:
    return distinct_posts(posts.filter(has_text()), "text").join(
        derive_post_labels(ratings), "post_id"
    )


def compute_confusion_matrix(
    posts: DataFrame, lexicon: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute the confusion matrix of reader labels against the sign of the lexicon polarity."""
    predictions = with_sentiment(_join_post_labels(posts, ratings), lexicon).select(
        "label",
        F.signum(round_score("polarity")).cast("int").alias("predicted"),
        F.lit(1).alias("posts"),
    )
    all_cells = posts.sparkSession.range(0, 9, 1, 1).selectExpr(
        "int(id div 3 - 1) AS label", "int(id % 3 - 1) AS predicted", "0 AS posts"
    )
    label_total = F.sum("n_posts").over(Window.partitionBy("label"))
    return (
        predictions.unionByName(all_cells)
        .groupBy("label", "predicted")
        .agg(F.sum("posts").alias("n_posts"))
        .withColumn("share", F.try_divide("n_posts", label_total))
    )


def lexicon_against_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 3x3 confusion matrix of lexicon predictions against reader labels."""
    tables = Tables(spark, data_dir)
    return compute_confusion_matrix(
        tables.posts, tables.lexicon, tables.sentiment_labels
    )


def learn_word_polarities(
    posts: DataFrame,
    ratings: DataFrame,
    lexicon: DataFrame,
    min_posts: int = 3,
    penalty: float = 10.0,
) -> DataFrame:
    """Fit word weights by ridge regression and join them to the lexicon's polarities.

    A post's label is modeled as the sum of the weights of its distinct words.
    """
    examples = _join_post_labels(posts, ratings).select(
        F.col("post_id").alias("example"),
        F.array_distinct(cleaned_letter_tokens(F.col("text"))).alias("terms"),
        "label",
    )
    lexicon_scores = lexicon.select(
        "term", (F.col("polarity") / LEXICON_SCALE).alias("listed_polarity")
    )
    weights = fit_term_weights(examples, min_posts, penalty).withColumnRenamed(
        "n_rows", "n_posts"
    )
    return weights.join(lexicon_scores, "term", "left")


def learn_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn word polarities from ratings to find missing slang and incorrect lexicon entries."""
    tables = Tables(spark, data_dir)
    return learn_word_polarities(tables.posts, tables.sentiment_labels, tables.lexicon)
