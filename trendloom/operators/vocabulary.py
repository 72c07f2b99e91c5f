"""Vocabulary selection and conversion of documents to count vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.arrays import bind_once
from trendloom.operators.frames import top_n_per_group, with_column_evaluated_once
from trendloom.operators.tokens import count_tokens
from trendloom.sources.workspace import materialize


@dataclass(frozen=True)
class VocabularyRule:
    """Keep the `size` most frequent tokens that occur in at least `min_documents` documents."""

    size: int = 500
    min_documents: int = 3


def choose_vocabulary(
    documents: DataFrame,
    keys: Sequence[str] = (),
    rule: VocabularyRule = VocabularyRule(),
) -> DataFrame:
    """Select one vocabulary per document group, breaking ties by token for determinism."""
    frequent_tokens = count_tokens(documents, keys).filter(
        F.col("n_documents") >= rule.min_documents
    )
    top_tokens = top_n_per_group(
        frequent_tokens, keys, [F.desc("token_count"), "token"], rule.size
    )
    term_index = (F.col("place") - 1).alias("term_index")
    return top_tokens.select(*keys, "token", term_index, "token_count", "n_documents")


def with_vectors(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Add `features`: each document's count vector, with one dimension per vocabulary token."""
    if not vocabulary:
        # MLlib rejects an empty vocabulary.
        return documents.withColumn(
            "features", array_to_vector(F.array().cast("array<double>"))
        )
    model = CountVectorizerModel.from_vocabulary(vocabulary, "tokens", "features")
    return model.transform(
        documents.withColumn("tokens", F.coalesce("tokens", F.array()))
    )


def with_vector_entries(vectorized: DataFrame) -> DataFrame:
    """Add `entries`: the `term_index` and `token_count` of each non-zero element of `features`."""
    zipped = bind_once(
        F.unwrap_udt("features"), lambda v: F.arrays_zip(v["indices"], v["values"])
    )
    entries = zipped.cast("array<struct<term_index:int,token_count:bigint>>")
    return with_column_evaluated_once(
        vectorized, "entries", F.coalesce(entries, F.array())
    )


def token_array(vocabulary: Sequence[str]) -> Column:
    """Return the tokens as a constant array column. Assumes that tokens contain no spaces."""
    return F.array_remove(F.split(F.lit(" ".join(vocabulary)), " "), "")


@dataclass(frozen=True)
class Corpus:
    """Documents with their shared vocabulary, in index order, and each token's total count."""

    documents: DataFrame
    vocabulary: list[str]
    token_counts: list[int]

    @classmethod
    def of(
        cls, documents: DataFrame, rule: VocabularyRule = VocabularyRule()
    ) -> Corpus:
        """Build a corpus from documents that are cheap to reread. Collects `rule.size` tokens."""
        top_tokens = choose_vocabulary(documents, rule=rule).collect()
        top_tokens.sort(key=lambda row: row.term_index)
        return cls(
            documents,
            [row.token for row in top_tokens],
            [row.token_count for row in top_tokens],
        )

    @classmethod
    def write(
        cls, documents: DataFrame, rule: VocabularyRule = VocabularyRule()
    ) -> Corpus:
        """Materialize the documents and build a corpus, so that they are tokenised only once."""
        return cls.of(materialize(documents), rule)

    def vectors(self) -> DataFrame:
        """Return one count vector, `features`, per document, including empty documents."""
        return with_vectors(self.documents, self.vocabulary)

    def non_empty_vectors(self) -> DataFrame:
        """Return the documents that contain a vocabulary token, with `features` and `entries`."""
        return with_vector_entries(self.vectors()).filter(F.size("entries") > 0)
