"""Ridge regression on binary bag-of-words features.

The loss is the sum of squared errors plus `penalty` times the sum of squared weights; there is no
intercept. Examples have the columns `example` (unique), `terms` (no duplicates) and `label`.
"""

import math

import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.operators.cooccurrence import count_items
from trendloom.operators.frames import coalesce_by_workload, join_skewed
from trendloom.sources.workspace import (
    IterationCheckpoint,
    materialize,
    materialize_with_count,
)

# MLlib broadcasts the whole weight vector, so it is used only up to this many terms.
MAX_BROADCAST_TERMS = 1 << 20

# The join-based solver stops once its loss is provably within this fraction of the minimum.
_TOLERANCE = 1e-5
_EXAMPLES_PER_TASK = 25_000


def _solve_with_mllib(
    examples: DataFrame, n_terms: int, min_rows: int, penalty: float
) -> DataFrame:
    spark = examples.sparkSession
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", minDF=min_rows, vocabSize=n_terms
    ).fit(examples)
    # MLlib ignores zero-variance features. One empty example gives every feature non-zero variance
    # without changing the loss.
    empty_example = spark.range(0, 1, 1, 1).selectExpr("array() AS terms", "0 AS label")
    padded = examples.select("terms", "label").unionByName(empty_example)
    n_rows, label_variance = padded.agg(F.count("*"), F.var_samp("label")).first()
    # MLlib averages the errors, and divides its penalty by the label's standard deviation.
    regression = LinearRegression(
        regParam=penalty * math.sqrt(label_variance) / n_rows,
        fitIntercept=False,
        standardization=False,
        solver="l-bfgs",
        maxIter=1000,
        tol=1e-6,
    )
    vectors = coalesce_by_workload(
        vectorizer.transform(padded), n_rows, _EXAMPLES_PER_TASK
    )
    weights = regression.fit(vectors).coefficients.toArray()
    return spark.createDataFrame(
        pa.table({"term": vectorizer.vocabulary, "weight": weights})
    )


def _solve_with_joins(
    examples: DataFrame, terms: DataFrame, penalty: float
) -> DataFrame:
    """Solve the normal equations by preconditioned conjugate gradients, with vectors as tables."""
    exploded = examples.select("example", "label", F.explode("terms").alias("term"))
    design_matrix = materialize(join_skewed(exploded, terms, ["term"], "left_semi"))
    label_norm_sq = examples.agg(F.sum(F.pow("label", 2))).first()[0] or 0.0
    checkpoint = IterationCheckpoint()
    state = checkpoint.replace(
        design_matrix.groupBy("term")
        .agg(
            F.sum("label").cast("double").alias("target"),
            (F.count("*") + penalty).alias("scale"),
        )
        .selectExpr("*", "0d AS weight", "target AS residual", "0d AS direction")
    )
    previous_rho = math.inf
    while True:
        rho, residual_norm_sq, loss_reduction = state.selectExpr(
            "coalesce(sum(residual * residual / scale), 0)",
            "coalesce(sum(residual * residual), 0)",
            "coalesce(sum(weight * (target + residual)), 0)",
        ).first()
        # Every eigenvalue is at least the penalty, which bounds the remaining optimality gap.
        gap_bound = residual_norm_sq / penalty
        if gap_bound <= _TOLERANCE * (label_norm_sq - loss_reduction - gap_bound):
            return state.select("term", "weight")
        momentum = rho / previous_rho * F.col("direction")
        state = state.withColumn(
            "direction", F.col("residual") / F.col("scale") + momentum
        )
        predictions = (
            join_skewed(design_matrix, state.select("term", "direction"), ["term"])
            .groupBy("example")
            .agg(
                F.sum("direction").alias("prediction"),
                F.collect_list("term").alias("terms"),
            )
        )
        gram_product = (
            predictions.select("prediction", F.explode("terms").alias("term"))
            .groupBy("term")
            .agg(F.sum("prediction").alias("image"))
        )
        regularized_product = F.col("image") + penalty * F.col("direction")
        state = checkpoint.replace(
            state.join(gram_product, "term").withColumn("image", regularized_product)
        )
        step_size = rho / state.selectExpr("sum(direction * image)").first()[0]
        updates = {
            "weight": F.col("weight") + step_size * F.col("direction"),
            "residual": F.col("residual") - step_size * F.col("image"),
        }
        state = state.withColumns(updates).drop("image")
        previous_rho = rho


def fit_term_weights(
    examples: DataFrame,
    min_rows: int,
    penalty: float,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Return the fitted `weight` and `n_rows` of each `term` in at least `min_rows` examples."""
    examples = materialize(examples)
    counts = count_items(examples, "terms", "term", "n_rows")
    terms, n_terms = materialize_with_count(counts.filter(F.col("n_rows") >= min_rows))
    if 0 < n_terms <= max_broadcast_terms:
        return terms.join(
            _solve_with_mllib(examples, n_terms, min_rows, penalty), "term"
        )
    return terms.join(_solve_with_joins(examples, terms, penalty), "term")
