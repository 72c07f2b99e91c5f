"""Loaders for plain term lists and XML sentiment lexicons."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# English words that negate the following word.
NEGATIONS = ("not", "no", "never", "hardly")

# Score attributes of a word sense, with the defaults used when they are missing.
_NEUTRAL_SCORES = {"polarity": 0.0, "subjectivity": 0.0, "intensity": 1.0}


def term_list(spark: SparkSession, terms: Sequence[str]) -> DataFrame:
    """Create a single-column DataFrame from a list of stop words or tracked terms."""
    return spark.createDataFrame(pa.table({"term": pa.array(terms, pa.string())}))


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words, for use when there is no custom list."""
    return term_list(spark, StopWordsRemover.loadDefaultStopWords("english"))


def read_xml_lexicon(
    spark: SparkSession, path: str, negations: Sequence[str] = NEGATIONS
) -> DataFrame:
    """Read a lexicon from `<word form=... polarity=... subjectivity=... intensity=.../>` elements.

    Common sentiment libraries ship their word scores in this format. Scores are averaged across a
    word's senses. These files do not list negations, so those are passed separately.
    """
    schema = ", ".join(
        ["_form string", *(f"_{score} double" for score in _NEUTRAL_SCORES)]
    )
    senses_df = spark.read.xml(path, rowTag="word", schema=schema).filter(
        "_form IS NOT NULL"
    )
    negations_df = term_list(spark, negations).selectExpr(
        "term AS _form", "true AS negates"
    )
    avg_scores = [
        F.round(1000 * F.coalesce(F.avg(f"_{score}"), F.lit(default)))
        .cast("bigint")
        .alias(score)
        for score, default in _NEUTRAL_SCORES.items()
    ]
    return (
        senses_df.unionByName(negations_df, allowMissingColumns=True)
        .groupBy(F.lower("_form").alias("term"))
        .agg(*avg_scores, (F.count("negates") > 0).cast("int").alias("neg"))
    )
