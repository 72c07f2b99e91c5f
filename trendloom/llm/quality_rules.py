"""Quality filtering by fixed rules and a likelihood ratio, using only built-in Spark functions.

Hashed unigrams and bigrams are counted in trusted documents and in the whole corpus, giving two
multinomials (Xie et al., 2023). A document's score is its mean log-likelihood ratio per n-gram.
Text similar to the trusted set scores near or above zero; text dominated by n-grams missing from
that set scores far below zero.
"""

import json
import math
import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.arrays import bind_once, zip_with_next
from trendloom.llm.steps import with_join_hint
from trendloom.llm.texts import (
    WHITESPACE_TOKEN_PATTERN,
    total_span_length,
    find_all,
    merge_spans,
    span,
    sanitized_text,
)
from trendloom.operators.frames import with_column_evaluated_once

SYMBOL_PATTERN = "[#*$%&|<>]"
# Runs of ASCII punctuation are separate tokens, so that "word###" and "other###" share a token.
# The characters are listed individually because Java matches that far faster than multiple ranges.
_TOKEN_PATTERN = (
    rf"[^{re.escape(string.whitespace + string.punctuation)}]+|\p{{Punct}}+"
)
_BINS_PER_UNIT = 1024


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _tokenize(text: Column) -> Column:
    return find_all(F.lower(text), _TOKEN_PATTERN)


def ngram_hashes(text: Column) -> Column:
    """Return the unigram and bigram hashes of the lowercased text."""

    def with_bigrams(unigrams: Column) -> Column:
        next_unigrams = F.slice(unigrams, 2, F.size(unigrams))
        return F.concat(
            unigrams,
            F.transform(next_unigrams, lambda x, i: F.xxhash64(unigrams[i], x)),
        )

    return bind_once(_hash_words(_tokenize(text)), with_bigrams)


def _window_hashes(words: Column, window: int) -> Column:
    """Compute a cheap hash of each `window`-word n-gram, doubling the n-gram length per step."""

    def extend_hashes(hashes: Column, step: int) -> Column:
        def combine(left: Column, right: Column) -> Column:
            return F.shiftleft(left, step).bitwiseXOR(right)

        return bind_once(
            hashes,
            lambda arr: F.zip_with(arr, F.slice(arr, step + 1, F.size(arr)), combine),
        )

    hashes, ngram_length = _hash_words(words), 1
    while ngram_length < window:
        step = min(ngram_length, window - ngram_length)
        hashes, ngram_length = extend_hashes(hashes, step), ngram_length + step
    return F.slice(hashes, 1, F.greatest(F.size(words) - window + 1, F.lit(0)))


def _count_repeated_words(words: Column, window: int) -> Column:
    """Count the words covered by a `window`-word n-gram that occurs more than once in the text."""
    hashes = _window_hashes(words, window)

    def ngram_at(start: Column) -> Column:
        text = F.array_join(F.slice(words, start, window), " ")
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(ngrams, i - 1)["text"], F.get(ngrams, i + 1)["text"]
            )

        starts = F.filter(ngrams, is_duplicate)["start"]
        return total_span_length(
            merge_spans(F.transform(starts, lambda start: span(start, start + window)))
        )

    # Most texts have no duplicate n-gram hashes, so only sort and compare n-grams in those that do.
    may_repeat = bind_once(
        hashes, lambda arr: F.size(F.array_distinct(arr)) < F.size(arr)
    )
    ngrams = F.transform(F.sequence(F.lit(1), F.size(words) - window + 1), ngram_at)
    return F.when(
        may_repeat, bind_once(F.sort_array(ngrams), count_covered_words)
    ).otherwise(0)


def text_statistics(text: Column, repeat_window: int = 8) -> Column:
    """Return a struct of text statistics, splitting words on ASCII whitespace.

    The fields are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines`
    (non-blank lines equal to an earlier line) and `n_repeat_words` (words in repeated n-grams).
    """
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WHITESPACE_TOKEN_PATTERN)
    )

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words, repeat_window),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return bind_once(find_all(text, WHITESPACE_TOKEN_PATTERN), compute_counts)


@dataclass(frozen=True)
class LikelihoodRatio:
    """Hashed n-gram model holding each bucket's log probability ratio of trusted to raw text."""

    log_ratios: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Return the mean log ratio over a text's n-grams, or 0 if it has none.

        No join is needed, so this also works on streaming DataFrames.
        """
        lookup_table = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")

        def add_log_ratio(acc: Column, ngram: Column) -> Column:
            return acc + lookup_table[F.pmod(ngram, len(self.log_ratios)).cast("int")]

        def mean_log_ratio(ngrams: Column) -> Column:
            return F.aggregate(ngrams, F.lit(0.0), add_log_ratio) / F.greatest(
                F.size(ngrams), F.lit(1)
            )

        return bind_once(ngram_hashes(text), mean_log_ratio)


def _fit_from_texts(
    texts: DataFrame, n_buckets: int, smoothing: float
) -> LikelihoodRatio:
    """Fit the model on `(text, is_raw, is_trusted)` rows; a text may be both raw and trusted.

    The hashes match `ngram_hashes`, but are computed on one row per token because Spark generates
    code for row-level expressions while it interprets higher-order array functions.
    """
    tokenized = with_column_evaluated_once(texts, "tokens", _tokenize(sanitized_text()))
    token_pairs = tokenized.select(
        "is_raw", "is_trusted", F.inline(zip_with_next(F.col("tokens")))
    )
    unigram = F.xxhash64("item")
    bigram = F.when(
        F.col("following").isNotNull(), F.xxhash64(unigram, F.xxhash64("following"))
    )
    counts = (
        token_pairs.withColumn("ngram", F.explode(F.array(unigram, bigram)))
        .filter("ngram IS NOT NULL")
        .groupBy(F.pmod("ngram", n_buckets))
        .agg(F.count_if("is_raw"), F.count_if("is_trusted"))
    )
    raw_counts = [0] * n_buckets
    trusted_counts = [0] * n_buckets
    for bucket, n_raw, n_trusted in counts.collect():
        raw_counts[bucket], trusted_counts[bucket] = n_raw, n_trusted
    scale = sum(trusted_counts) / max(sum(raw_counts), 1)
    ratios = (
        (observed + smoothing) / (n * scale + smoothing)
        for observed, n in zip(trusted_counts, raw_counts)
    )
    return LikelihoodRatio(tuple(round(math.log(ratio), 4) for ratio in ratios))


def fit_likelihood_ratio(
    docs: DataFrame,
    trusted: DataFrame,
    n_buckets: int = 1 << 15,
    smoothing: float = 1.0,
) -> LikelihoodRatio:
    """Fit the model on n-gram counts from `docs` and `trusted`, which need not be a subset of them.

    Each bucket's observed count in the trusted texts is divided by the count expected from the
    corpus. `smoothing` is added to both, so sparse buckets get a log ratio near 0, and without any
    trusted text all log ratios are 0. At most `n_buckets` rows are collected to the driver.
    """
    raw = docs.selectExpr("text", "true AS is_raw", "false AS is_trusted")
    return _fit_from_texts(
        raw.union(trusted.selectExpr("text", "false", "true")), n_buckets, smoothing
    )


def _trusted_ids(labels: DataFrame) -> DataFrame:
    trusted_labels = labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
    return with_join_hint(
        trusted_labels.selectExpr("doc_id", "true AS is_trusted").distinct()
    )


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that are labeled high quality and not labeled toxic."""
    return docs.join(_trusted_ids(labels), "doc_id", "left_semi")


def fit_to_labels(
    docs: DataFrame, labels: DataFrame, n_buckets: int = 1 << 15, smoothing: float = 1.0
) -> LikelihoodRatio:
    """Fit the same model as `fit_likelihood_ratio` on `trusted_documents`, reading each text once.

    Duplicate labels count once, and a document with a null id is never trusted.
    """
    texts = docs.selectExpr("doc_id", "text", "true AS is_raw")
    return _fit_from_texts(
        texts.join(_trusted_ids(labels), "doc_id", "left"), n_buckets, smoothing
    )


def calibrate_limit(
    clean_docs: DataFrame, model: LikelihoodRatio, max_loss: float = 0.001
) -> float:
    """Find the strictest `min_log_ratio` rejecting at most a `max_loss` fraction of `clean_docs`.

    Hold `clean_docs` out from the trusted set, which scores higher than unseen text. Every row is
    counted, in a histogram whose size is bounded by the range of the model's log ratios. Ties at
    the threshold pass, null texts are treated as empty, and an empty input gives a threshold that
    rejects nothing.
    """
    if not 0 <= max_loss < 1:
        raise ValueError("max_loss must be at least 0 and below 1")
    bins = clean_docs.select(
        F.floor(model.score(sanitized_text()) * _BINS_PER_UNIT).alias("bin")
    )
    histogram = sorted(bins.groupBy("bin").count().collect())
    rejection_budget = max_loss * sum(n_texts for _, n_texts in histogram)
    for bin_index, n_texts in histogram:
        if (rejection_budget := rejection_budget - n_texts) < 0:
            return bin_index / _BINS_PER_UNIT
    return -math.inf


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds a document must meet. All bounds are inclusive."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.5


def _evaluate_rules(model: LikelihoodRatio, rules: QualityRules) -> Column:
    def apply_thresholds(metrics: Column) -> Column:
        counts = metrics["counts"]
        log_ratio = metrics["log_ratio"]
        is_repetitive = (
            100 * counts["n_repeat_words"]
            > rules.max_repeat_percent * counts["n_words"]
        )
        base_failed = (counts["n_words"] < rules.min_words) | is_repetitive
        return (
            counts.withField("base_failed", base_failed)
            .withField("kept", ~base_failed & (log_ratio >= rules.min_log_ratio))
            .withField("log_ratio", log_ratio)
        )

    def compute_metrics(text: Column) -> Column:
        counts = text_statistics(text, rules.repeat_window)
        return F.struct(counts.alias("counts"), model.score(text).alias("log_ratio"))

    return bind_once(bind_once(sanitized_text(), compute_metrics), apply_thresholds)


def evaluate_quality(
    docs: DataFrame, model: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, `text_statistics`, `base_failed`, `kept` and `log_ratio` for each input row.

    A document fails the base rules if it is too short (including null and empty texts) or too
    repetitive. It is kept if it passes them and scores at least `min_log_ratio`. The result depends
    only on the text, so ids may be null or duplicated, and identical texts get the same result.
    """
    evaluated = with_column_evaluated_once(
        docs.select("doc_id", "text"), "verdict", _evaluate_rules(model, rules)
    )
    return evaluated.select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, model: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter to the rows `evaluate_quality` keeps, preserving all columns, without a shuffle."""
    return docs.filter(_evaluate_rules(model, rules)["kept"])
