"""Naive Bayes text classifier. The model is stored as a table with one row per word."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.operators.dictionary import lookup_entries
from trendloom.sources.files import SharedPath
from trendloom.sources.workspace import materialize

MIN_EXAMPLES_PER_WORD = 3

# Costs are negative log probabilities, scaled to integers so that sums are order-independent.
_COST_SCALE = 1_000_000
_WORD_SCHEMA = "term string, entry array<bigint>"
_LABELS_FILE = "labels.json"


def most_common_labels(examples: DataFrame, limit: int) -> list:
    """Return the `limit` most frequent values of `label`, breaking ties in ascending order."""
    counts = examples.groupBy("label").count().orderBy(F.desc("count"), "label")
    return [row.label for row in counts.limit(limit).collect()]


@dataclass(frozen=True)
class WordClassifier:
    """Ranks `labels` for each row's `words`. Without training data, label order is preserved.

    `word_costs` has one row per vocabulary `term`, with its per-label costs in the `entry` array.
    """

    labels: list
    prior_costs: list[int]
    word_costs: DataFrame

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        labels: list,
        min_examples: int = MIN_EXAMPLES_PER_WORD,
    ) -> WordClassifier:
        """Fit on examples with a label in `labels`, using words seen in at least `min_examples`."""
        if len(labels) < 2:
            empty_word_costs = examples.sparkSession.read.schema(_WORD_SCHEMA).parquet()
            return cls(labels, [0] * len(labels), empty_word_costs)
        training = examples.filter(F.col("label").isin(labels))
        label_counts = F.array(
            *(F.count_if(F.col("label") == label) for label in labels)
        )
        term_counts = materialize(
            training.select("label", F.explode(F.array_distinct("words")).alias("term"))
            .groupBy("term")
            .agg(label_counts.alias("counts"), F.count("*").alias("n_examples"))
            .filter(F.col("n_examples") >= min_examples)
        )
        # Laplace smoothing avoids zero probabilities for unseen word-label pairs.
        smoothed = [F.col("counts")[index] + 1 for index in range(len(labels))]
        totals = term_counts.agg(*map(F.sum, smoothed)).first()
        costs = (
            F.log(F.lit(total) / count) * _COST_SCALE
            for total, count in zip(totals, smoothed)
        )
        word_costs = term_counts.select(
            "term", F.array(*costs).cast("array<bigint>").alias("entry")
        )
        [n_examples] = training.agg(label_counts).first()
        smoothed_total = sum(n_examples) + len(labels)
        prior_costs = [
            int(math.log(smoothed_total / (n + 1)) * _COST_SCALE) for n in n_examples
        ]
        return cls(labels, prior_costs, word_costs)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. The labels file is written last as a commit marker."""
        model_dir = SharedPath(spark, path)
        self.word_costs.write.parquet(str(model_dir / "words"))
        model_dir.create_file(_LABELS_FILE, json.dumps([self.labels, self.prior_costs]))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WordClassifier:
        """Load a saved model."""
        model_dir = SharedPath(spark, path)
        word_costs = spark.read.schema(_WORD_SCHEMA).parquet(str(model_dir / "words"))
        return cls(*json.loads((model_dir / _LABELS_FILE).read_text()), word_costs)

    def with_ranking(self, df: DataFrame, keep_words: bool = True) -> DataFrame:
        """Add a `ranking` column of all labels, most likely first. Supports batch and streaming.

        Set `keep_words=False` to drop `words` and avoid carrying it through a large model's join.
        """
        labels = F.lit(self.labels)
        output_cols = [name for name in df.columns if keep_words or name != "words"]
        if len(self.labels) < 2:
            return df.select(output_cols).withColumn("ranking", labels)

        def add_costs(acc: Column, term_costs: Column) -> Column:
            return F.zip_with(acc, term_costs, lambda a, b: a + b)

        terms = F.array_distinct(F.coalesce("words", F.array()))
        with_terms = df.select(*output_cols, terms.alias("_terms"))
        priors = F.lit(self.prior_costs).cast("array<bigint>")
        costs = F.transform(
            F.aggregate(F.array_compact("_costs"), priors, add_costs),
            lambda cost, index: F.struct(cost, index, labels[index].alias("label")),
        )
        with_costs = lookup_entries(with_terms, "_terms", self.word_costs, "_costs")
        return with_costs.select(
            *output_cols, F.sort_array(costs)["label"].alias("ranking")
        )
