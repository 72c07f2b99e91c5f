"""Fit a single latent Dirichlet allocation (LDA) topic model to all documents of a corpus."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.operators.frames import coalesce_by_workload, with_column_evaluated_once
from trendloom.operators.online_lda import (
    OCCURRENCES_PER_TASK,
    TopicWeights,
    fit_models,
    packed,
)
from trendloom.operators.vocabulary import Corpus, VocabularyRule
from trendloom.sources.files import SharedPath

_MODEL_FILE = "model.json"


@dataclass(frozen=True)
class TopicSettings:
    """Training parameters for a topic model, and the number of top tokens to report per topic."""

    n_topics: int = 3
    iterations: int = 10
    seed: int = 1
    top_tokens: int = 10
    vocabulary: VocabularyRule = VocabularyRule()

    def __post_init__(self) -> None:
        if self.n_topics < 2 or self.iterations < 1:
            raise ValueError(
                "a topic model needs at least two topics and one iteration"
            )


class TopicModel(TopicWeights):
    """A fitted model with its vocabulary. With an empty vocabulary it has no topics."""

    @classmethod
    def fit(
        cls, corpus: Corpus, settings: TopicSettings = TopicSettings()
    ) -> TopicModel:
        """Fit a model, using every document in every iteration regardless of corpus size."""
        return cls.fit_each(corpus, [settings.n_topics], settings)[0]

    @classmethod
    def fit_each(
        cls, corpus: Corpus, topic_counts: Sequence[int], settings: TopicSettings
    ) -> list[TopicModel]:
        """Fit one model per topic count, sharing the passes over the documents."""
        if not corpus.vocabulary:
            return [cls([], np.empty((0, 0))) for _ in topic_counts]
        initial_models = [
            TopicWeights.random(corpus.vocabulary, n, settings.seed)
            for n in topic_counts
        ]
        total_work = sum(corpus.token_counts) * len(initial_models)
        documents = coalesce_by_workload(
            corpus.documents, total_work, OCCURRENCES_PER_TASK
        )
        model_id = F.explode(F.lit(list(range(len(initial_models)))))
        # The models share their vocabulary, so they can all reuse the same encoded blocks.
        with packed(
            documents.withColumn("model", F.lit(0)), [corpus.vocabulary]
        ) as blocks:
            shared_blocks = blocks.withColumn("model", model_id)
            fitted_models = fit_models(
                shared_blocks, initial_models, settings.iterations
            )
        return [cls(model.vocabulary, model.weights) for model in fitted_models]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        content = {"vocabulary": self.vocabulary, "weights": self.weights.tolist()}
        SharedPath(spark, path).create_file(_MODEL_FILE, json.dumps(content))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        """Read a saved model."""
        content = json.loads((SharedPath(spark, path) / _MODEL_FILE).read_text())
        vocabulary = content["vocabulary"]
        weights = content["weights"]
        return cls(vocabulary, np.reshape(weights, (len(weights), len(vocabulary))))

    def top_tokens(self, limit: int) -> dict[int, list[str]]:
        """Return each topic's top tokens in descending order of weight."""
        tokens_by_topic: dict[int, list[str]] = {}
        for row in self.ranked_tokens(limit).to_pylist():
            tokens_by_topic.setdefault(row["topic"], []).append(row["token"])
        return tokens_by_topic

    def with_mixtures(self, documents: DataFrame) -> DataFrame:
        """Score the documents of a batch or streaming DataFrame.

        Adds the in-vocabulary token count `n_known`, the topic distribution `mixture`, and the
        1-based `main_topic`. The last two are null if no token is in the vocabulary.
        """

        def infer(token_lists: pa.Array) -> pa.Array:
            n_known, distributions = self.mixtures(token_lists)
            mixtures = pa.array(
                list(distributions), pa.list_(pa.float64()), mask=n_known == 0
            )
            return pa.StructArray.from_arrays(
                [n_known, mixtures], ["n_known", "mixture"]
            )

        # Sort the tokens so that identical bags of words get identical floating-point results.
        inferred = F.arrow_udf(infer, "n_known long, mixture array<double>")(
            F.sort_array("tokens")
        )
        main_topic = F.array_position("mixture", F.array_max("mixture")).cast("int")
        scored = with_column_evaluated_once(documents, "_inferred", inferred)
        return scored.select(*documents.columns, "_inferred.*").withColumn(
            "main_topic", main_topic
        )
