"""Text preprocessing for posts: cleaning, tokenization, stemming, vocabulary and count vectors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.functions.cleaning import CLEANING_STEPS, clean
from trendloom.functions.stemming import stem
from trendloom.operators.frames import with_column_evaluated_once
from trendloom.operators.messages import has_text
from trendloom.operators.posts import distinct_posts, tokenize_posts
from trendloom.operators.tokens import count_tokens, with_words
from trendloom.operators.vocabulary import (
    Corpus,
    choose_vocabulary,
    token_array,
    with_vector_entries,
)
from trendloom.sources.tables import Tables


def clean_posts(
    posts: DataFrame, *, drop_hashtags: bool = False, literal_link_mark: bool = False
) -> DataFrame:
    """Return the cleaned text of every input row, including duplicates."""
    cleaned = clean(
        F.col("text"), drop_hashtags=drop_hashtags, literal_link_mark=literal_link_mark
    )
    return posts.select("post_id", cleaned.alias("text_cleaned"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove links, usernames, punctuation and numbers from message text, as the consumers do."""
    return clean_posts(Tables(spark, data_dir).post_rows)


def clean_text_without_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean text for display, also removing hashtags but keeping the first and last words intact."""
    post_rows = Tables(spark, data_dir).post_rows
    return clean_posts(post_rows, drop_hashtags=True, literal_link_mark=True)


def measure_cleaning(posts: DataFrame) -> DataFrame:
    """Count the posts changed and characters removed by each cleaning step, applied in order."""
    staged = posts.filter(has_text())
    before = F.col("text")
    step_metrics = []
    for name, step in CLEANING_STEPS.items():
        staged = with_column_evaluated_once(staged, f"_{name}", step(before))
        after = F.col(f"_{name}")
        step_metrics.append(
            F.struct(F.lit(name), before != after, F.length(before) - F.length(after))
        )
        before = after
    return (
        distinct_posts(staged.withColumn("effects", F.array(*step_metrics)), "effects")
        .select(F.inline("effects").alias("step", "changed", "removed"))
        .groupBy("step")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if("changed").alias("n_changed"),
            F.sum("removed").alias("n_characters_removed"),
        )
    )


def cleaning_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much text each cleaning step removes, to help detect data drift in the feed."""
    return measure_cleaning(Tables(spark, data_dir).posts)


def prepare_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's words, excluding stop words, and their stems for topic modelling."""
    tables = Tables(spark, data_dir)
    return tokenize_posts(tables.posts, tables.stop_words).select(
        "post_id", "words", "tokens"
    )


def stem_words(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Map each word to its stem. `is_label` flags the most frequent word for each stem."""
    documents = with_words(distinct_posts(posts.filter(has_text()), "text"), stop_words)
    word_counts = (
        documents.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    stems = word_counts.select(
        "word", stem(F.col("word")).alias("stem"), F.col("count").alias("n_uses")
    )
    frequency_window = Window.partitionBy("stem").orderBy(F.desc("n_uses"), "word")
    return stems.withColumn("is_label", F.row_number().over(frequency_window) == 1)


def stem_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a word-to-stem lookup table with usage counts, for displaying stems as words."""
    tables = Tables(spark, data_dir)
    return stem_words(tables.posts, tables.stop_words)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's total count and document frequency, before vocabulary filtering."""
    tables = Tables(spark, data_dir)
    return count_tokens(tokenize_posts(tables.posts, tables.stop_words))


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model vocabulary: the 500 most frequent tokens found in at least three posts."""
    tables = Tables(spark, data_dir)
    return choose_vocabulary(tokenize_posts(tables.posts, tables.stop_words))


def list_vector_entries(corpus: Corpus) -> DataFrame:
    """Explode the posts' count vectors into one row per non-zero entry."""
    entries = with_vector_entries(corpus.vectors()).select(
        "post_id", F.inline("entries")
    )
    token = token_array(corpus.vocabulary)[F.col("term_index")]
    return entries.select("post_id", "term_index", token.alias("token"), "token_count")


def vectorize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each post as a sparse vector of token counts over the model vocabulary."""
    tables = Tables(spark, data_dir)
    documents = tokenize_posts(tables.posts, tables.stop_words).select(
        "post_id", "tokens"
    )
    return list_vector_entries(Corpus.write(documents))
