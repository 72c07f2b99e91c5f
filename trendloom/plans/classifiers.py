"""Text classifiers trained on the feed: sentiment from ratings, and hashtags from post text."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.cleaning import NON_SPACE
from trendloom.functions.words import cleaned_letter_tokens, normalize_hashtags
from trendloom.operators.messages import has_text
from trendloom.operators.posts import distinct_posts, derive_post_labels
from trendloom.operators.word_classifier import WordClassifier, most_common_labels
from trendloom.sources.tables import Tables
from trendloom.sources.word_lists import NEGATIONS
from trendloom.sources.workspace import materialize, new_work_path

logger = logging.getLogger(__name__)

# Hold out one in N posts from training so that models can be evaluated on unseen data.
HOLD_OUT_ONE_IN = 5


class Evaluation(NamedTuple):
    """Test set accuracy of a model and of a constant-prediction baseline."""

    n_test: int
    score: float | None
    baseline: float | None


class Predictions(NamedTuple):
    """A model's predictions and its test set evaluation."""

    rows: DataFrame
    evaluation: Evaluation


def _assign_split(has_label: Column, unlabelled_split: str) -> Column:
    is_test = F.col("post_id") % HOLD_OUT_ONE_IN == 0
    return F.when(~has_label, unlabelled_split).when(is_test, "test").otherwise("train")


def _words(text: Column) -> Column:
    return cleaned_letter_tokens(text, literal_link_mark=True)


def _evaluate(
    metric: str, test_df: DataFrame, model_hit: Column, baseline_hit: Column
) -> Evaluation:
    hit_rates = (F.avg(hit.cast("int")) for hit in (model_hit, baseline_hit))
    evaluation = Evaluation(*test_df.agg(F.count("*"), *hit_rates).first())
    logger.info("%s on %d test posts: %s, baseline %s", metric, *evaluation)
    return evaluation


def with_sentiment_words(posts: DataFrame) -> DataFrame:
    """Add the sentiment classifier's `words` feature column, prefixing negated words with `not_`."""
    cleaned_text = F.array_join(_words(F.col("text")), " ")
    marked_text = F.regexp_replace(
        cleaned_text, f"(?<![^ ])(?:{'|'.join(NEGATIONS)}) ", "not_"
    )
    return posts.withColumn("words", F.split(marked_text, " "))


def classify_sentiment(
    posts: DataFrame, ratings: DataFrame, model_path: str
) -> Predictions:
    """Fit a sentiment model on the training split, save it, and score every post with text."""
    texts = distinct_posts(posts.filter(has_text()), "text")
    labelled = texts.join(derive_post_labels(ratings), "post_id", "left")
    split = _assign_split(F.col("label").isNotNull(), "unlabelled").alias("role")
    examples = materialize(
        with_sentiment_words(labelled).select("post_id", split, "label", "words")
    )
    training = examples.filter("role = 'train'")
    model = WordClassifier.fit(training, most_common_labels(training, 3) or [0])
    model.save(posts.sparkSession, model_path)
    ranked = model.with_ranking(examples, keep_words=False)
    scored = materialize(
        ranked.selectExpr("post_id", "role", "label", "ranking[0] AS predicted")
    )
    label = F.col("label")
    evaluation = _evaluate(
        "sentiment accuracy",
        scored.filter("role = 'test'"),
        label == F.col("predicted"),
        label == model.labels[0],
    )
    return Predictions(scored, evaluation)


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict post sentiment with a model trained on reader ratings instead of the lexicon."""
    tables = Tables(spark, data_dir)
    model_path = new_work_path(spark, "sentiment-model")
    return classify_sentiment(tables.posts, tables.sentiment_labels, model_path).rows


def suggest_hashtags(
    posts: DataFrame, n_candidates: int = 20, n_suggestions: int = 3
) -> Predictions:
    """Rank the most frequent tags for each untagged or held-out post, using only its text.

    Hashtags are stripped from the text first to prevent label leakage.
    """
    words = _words(F.regexp_replace("text", f"#{NON_SPACE}*", ""))
    examples = materialize(
        distinct_posts(posts.filter(has_text()), "text", "hashtags")
        .select(
            "post_id",
            normalize_hashtags(F.col("hashtags")).alias("tags"),
            words.alias("words"),
        )
        .withColumn("role", _assign_split(F.size("tags") > 0, "untagged"))
    )
    training = examples.filter("role = 'train'").select(
        "words", F.explode("tags").alias("label")
    )
    candidates = most_common_labels(training, n_candidates)
    model = WordClassifier.fit(training, candidates)
    ranked = model.with_ranking(examples.filter("role != 'train'"), keep_words=False)
    top_tags = (
        F.slice("ranking", 1, n_suggestions).cast("array<string>").alias("suggested")
    )
    scored = materialize(ranked.select("post_id", "role", "tags", top_tags))
    suggested = F.col("suggested")

    def has_any_tag(tags: Column) -> Column:
        return F.arrays_overlap("tags", tags.cast("array<string>"))

    evaluation = _evaluate(
        "hashtag hit rate",
        scored.filter(has_any_tag(F.lit(candidates))),
        has_any_tag(suggested),
        has_any_tag(F.lit(candidates[:n_suggestions])),
    )
    exploded = scored.select(
        "post_id", "role", F.posexplode(suggested).alias("position", "tag")
    )
    suggestions = exploded.selectExpr("post_id", "position + 1 AS place", "role", "tag")
    return Predictions(suggestions, evaluation)


def predict_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest hashtags so that untagged posts, half of the feed, can be included in the analysis."""
    return suggest_hashtags(Tables(spark, data_dir).posts).rows
