"""Text tokenisation and token counts for topic models."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.arrays import zip_with_next
from trendloom.functions.stemming import stem_all
from trendloom.functions.words import cleaned_words
from trendloom.operators.dictionary import collect_if_small, lookup_entries
from trendloom.operators.frames import with_column_evaluated_once
from trendloom.sources.word_lists import term_list

# An `IN` list is the fastest membership check, but a long one takes minutes to plan.
_MAX_INLINE_STOP_WORDS = 2000


def with_words(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add `words`: the cleaned `text` as lower-case alphabetic words, with stop words removed."""
    terms = stop_words.filter(F.col("term").isNotNull()).select(
        F.lower("term").alias("term")
    )
    words_df = with_column_evaluated_once(df, "words", cleaned_words(F.col("text")))
    collected_terms = collect_if_small(terms, _MAX_INLINE_STOP_WORDS)
    if collected_terms is not None:
        stop_list = sorted({row.term for row in collected_terms})
        return with_column_evaluated_once(
            words_df, "words", F.filter("words", lambda word: ~word.isin(stop_list))
        )
    entries = terms.distinct().withColumn("entry", F.lit(True))
    flagged_df = lookup_entries(words_df, "words", entries, "_listed")
    filtered_words = F.filter(
        "words", lambda _, position: F.get("_listed", position).isNull()
    )
    return with_column_evaluated_once(flagged_df, "words", filtered_words).drop(
        "_listed"
    )


def with_tokens(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add `words` and their stems, `tokens`. Supports batch and streaming DataFrames."""
    return with_column_evaluated_once(
        with_words(df, stop_words), "tokens", stem_all(F.col("words"))
    )


class MessageTokenizer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Transformer that applies `with_tokens` and can be saved as part of an MLlib `Pipeline`."""

    stop_words = Param(
        Params._dummy(), "stop_words", "words to drop", TypeConverters.toListString
    )

    def __init__(self, stop_words: Sequence[str] = ()):
        super().__init__()
        self.set(self.stop_words, list(stop_words))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stop_words = term_list(dataset.sparkSession, self.getOrDefault(self.stop_words))
        return with_tokens(dataset, stop_words)


def count_tokens(
    documents: DataFrame, keys: Sequence[str] = (), tokens_col: str = "tokens"
) -> DataFrame:
    """Compute `token_count` and the document frequency, `n_documents`, per keys and `token`.

    Sorting a document's tokens makes duplicates adjacent. Only the last of each run counts towards
    document frequency, so both metrics are plain sums that Spark pre-aggregates before the shuffle.
    """
    sorted_df = documents.select(*keys, F.sort_array(tokens_col).alias("ordered"))
    occurrences = sorted_df.select(*keys, F.inline(zip_with_next(F.col("ordered"))))
    return occurrences.groupBy(*keys, F.col("item").alias("token")).agg(
        F.count("*").alias("token_count"),
        F.count_if(~F.col("item").eqNullSafe(F.col("following"))).alias("n_documents"),
    )
