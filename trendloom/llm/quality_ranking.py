"""A quality classifier that learns to rank documents from preferences (Bradley and Terry, 1952).

A document's *strength* is a linear function of its text features only. The probability that one
document is preferred to another is the logistic function of their difference in strength, so the
weights are fitted by minimizing logistic loss on feature differences. A quantile of the strengths
across the whole corpus then serves as the filtering threshold.
"""

import math
import string
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.hashing import gram_hashes, word_hashes
from trendloom.llm.steps import make_elementwise_udf, store
from trendloom.llm.texts import split_on_whitespace, text_bytes
from trendloom.operators.frames import top_n_per_group

_BYTE_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
]
_BYTE_CLASSES += [string.punctuation, *string.punctuation]
_BYTE_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _BYTE_CLASSES], float
)
_WORD_BUCKETS = 128

_NEWTON_STEPS = 25
# Resolution (bins per unit of strength) and range of the histogram used to estimate quantiles.
_BINS_PER_UNIT, _STRENGTH_LIMIT = 256, 64


def _adjacent_repeat_ratio(hashes: np.ndarray) -> float:
    """Return the fraction of elements equal to their predecessor."""
    return np.count_nonzero(hashes[1:] == hashes[:-1]) / max(len(hashes), 1)


def text_features(text: bytes) -> np.ndarray:
    """Extract character class, repetition, length and hashed word features, roughly in [0, 1]."""
    hashes = word_hashes(split_on_whitespace(text))
    lines = text.split(b"\n")
    n_bytes = max(len(text), 1)
    n_words = max(len(hashes), 1)
    char_ratios = (
        _BYTE_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes
    )
    word_counts = np.bincount(
        (hashes % _WORD_BUCKETS).view(np.int64), minlength=_WORD_BUCKETS
    )
    structural_features = [
        _adjacent_repeat_ratio(hashes),
        *(
            _adjacent_repeat_ratio(np.sort(gram_hashes(hashes, size)))
            for size in (1, 2, 4)
        ),
        1 - len(set(lines)) / len(lines),
        max(1 - len(zlib.compress(text, 1)) / n_bytes, 0),
        math.log(n_words) / 10,
        min(n_bytes / n_words / 20, 1),
    ]
    return np.concatenate(
        [np.sqrt(char_ratios), structural_features, word_counts / n_words],
        dtype=np.float32,
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic(features: np.ndarray, penalty: float) -> np.ndarray:
    """Fit L2-regularized logistic regression by Newton's method, treating every row as positive."""
    weights = np.zeros(features.shape[1])
    ridge = penalty * np.eye(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        residuals = _logistic(-features @ weights)
        hessian = (features.T * (residuals * (1 - residuals))) @ features / len(
            features
        ) + ridge
        step = np.linalg.solve(
            hessian, features.T @ residuals / len(features) - penalty * weights
        )
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model, calibrated to the log-odds that a text is a winner, not a loser."""

    weights: np.ndarray
    offset: float

    def strength(self, text: Column) -> Column:
        """Compute the strength of a binary text column, clipped to a fixed range."""
        raw_score = make_elementwise_udf(
            lambda value: float(text_features(value) @ self.weights), "double"
        )(text)
        limit = F.lit(_STRENGTH_LIMIT)
        return F.least(F.greatest(raw_score + self.offset, -limit), limit)


def preferences_from_labels(
    labels: DataFrame, max_examples: int = 4000, pairs_per_example: int = 4
) -> DataFrame:
    """Build `(winner, loser)` pairs from documents with `quality` labels 1 and 0, respectively.

    At most `max_examples` documents per label are sampled by id hash, and each positive is paired
    with `pairs_per_example` negatives. Null ids and other labels are ignored.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL").select("doc_id", "quality").distinct()
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    positives, negatives = (
        store(
            top_n_per_group(
                valid_labels.filter(F.col("quality") == label),
                [],
                sort_keys,
                max_examples,
            )
        )
        for label in (1, 0)
    )
    pair_index = F.explode(F.sequence(F.lit(1), F.lit(pairs_per_example)))
    negative_rank = (F.col("place") * pairs_per_example + F.col("turn")) % max(
        negatives.count(), 1
    ) + 1
    return (
        positives.withColumn("turn", pair_index)
        .select(F.col("doc_id").alias("winner"), negative_rank.alias("place"))
        .join(F.broadcast(negatives), "place")
        .select("winner", F.col("doc_id").alias("loser"))
    )


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 16_000,
    penalty: float = 1e-4,
) -> Ranker:
    """Fit a ranker on at most `max_pairs` `(winner, loser)` id pairs, sampled by hash.

    Pairs that reference a missing document are ignored, and only one row per id is used. If no
    pairs remain, all texts get the same strength.
    """
    sampled = preferences.select("winner", "loser").dropna()
    sampled = store(
        sampled.orderBy(F.xxhash64("winner", "loser"), "winner", "loser").limit(
            max_pairs
        )
    )
    sampled_ids = sampled.select(F.explode(F.array("winner", "loser")).alias("doc_id"))
    examples = (
        docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        .select(
            "doc_id",
            make_elementwise_udf(text_features, "array<float>")(text_bytes()).alias(
                "features"
            ),
        )
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    features = dict(
        zip(examples["doc_id"].to_pylist(), examples["features"].to_numpy())
    )
    pairs = sorted(
        pair for pair in sampled.collect() if all(doc_id in features for doc_id in pair)
    )
    if not pairs:
        return Ranker(np.zeros(len(text_features(b""))), 0.0)
    winners, losers = (
        np.array([features[doc_id] for doc_id in doc_ids], float)
        for doc_ids in zip(*pairs)
    )
    weights = _fit_logistic(winners - losers, penalty)
    # Pairwise differences leave the intercept undetermined, so put zero between winners and losers.
    calibration_inputs = [
        np.column_stack([matrix @ weights, np.ones(len(pairs))])
        for matrix in (winners, losers)
    ]
    scale, offset = _fit_logistic(
        np.vstack([calibration_inputs[0], -calibration_inputs[1]]), penalty
    )
    return Ranker(weights * scale, float(offset))


def _find_quantile_threshold(strengths: DataFrame, drop_share: float | None) -> float:
    """Find the strength threshold that drops the fraction of documents closest to `drop_share`."""
    binned = strengths.groupBy(F.floor(F.col("strength") * _BINS_PER_UNIT))
    histogram = sorted(binned.count().collect())
    if not histogram:
        return 0.0
    bins, counts = np.array(histogram).T
    if drop_share is None:
        drop_share = np.average(
            _logistic(-(bins + 0.5) / _BINS_PER_UNIT), weights=counts
        )
    # Candidate thresholds lie below all bins, midway between two non-empty bins, or above all bins.
    thresholds = np.concatenate(
        [[bins[0] - 1], (bins[:-1] + 1 + bins[1:]) / 2, [bins[-1] + 2]]
    )
    cdf = np.append(0, np.cumsum(counts)) / counts.sum()
    return float(thresholds[np.abs(cdf - drop_share).argmin()]) / _BINS_PER_UNIT


def rank_documents(
    docs: DataFrame,
    ranker: Ranker,
    drop_share: float | None = None,
    min_score: float = 0.7,
) -> DataFrame:
    """Return `doc_id`, `strength`, a `score` in [0, 1] and a `kept` flag for each input row.

    The bottom `drop_share` of documents score below `min_score` and are not kept. It defaults to
    the ranker's estimate of the low-quality fraction of this corpus. Identical texts get identical
    scores, and ties at the quantile are all kept or all dropped, whichever is closer to
    `drop_share`. Null texts are scored as empty; ids may be null or duplicated.
    """
    strengths = store(
        docs.select("doc_id", ranker.strength(text_bytes()).alias("strength"))
    )
    threshold = _find_quantile_threshold(strengths, drop_share)
    score = 1 / (1 + (1 / min_score - 1) * F.exp(threshold - F.col("strength")))
    return strengths.withColumns({"score": score, "kept": score >= min_score})
