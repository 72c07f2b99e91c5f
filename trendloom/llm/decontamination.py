"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., 2003).

In each sliding window of words, the k-gram with the smallest hash is the fingerprint, so a window
shared by a benchmark item and a document gives both the same fingerprint. Fingerprints are joined,
and each hit is expanded to the few surrounding windows, which must match an item's window exactly.
Documents are joined to items only on full windows, so common phrases do not cause a join explosion.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.llm.bloom import BloomFilter
from trendloom.llm.hashing import gram_hashes, window_minima, word_hashes
from trendloom.llm.steps import (
    with_join_hint,
    document_key,
    make_elementwise_udf,
    store,
    unique_column_name,
)
from trendloom.llm.texts import normalize_text, merge_spans, span, text_bytes
from trendloom.operators.frames import join_skewed

# `context` holds the words, from index `start`, that share a window with the fingerprint's k-gram.
_FINGERPRINTS_TYPE = (
    "array<struct<fingerprint: long, window: int, start: long, context: array<binary>>>"
)
_PRINT_KEY = ["fingerprint", "window"]
_WINDOW_KEY = ["fingerprint", "window", "words"]


def _winnow(
    words: list[bytes],
    window_sizes: Sequence[int],
    gram: int,
    bloom: BloomFilter | None = None,
) -> list[tuple]:
    """Compute fingerprints for each window size, with all words that share a window with them."""
    fingerprints, hashes = [], word_hashes(words)
    for window in window_sizes:
        gram_size = min(gram, window)
        grams = gram_hashes(hashes, gram_size)
        min_positions = window_minima(grams, window - gram_size + 1)
        positions = min_positions[np.diff(min_positions, prepend=-1) != 0]
        if bloom is not None:
            positions = positions[bloom.claimed(grams[positions])]
        for fingerprint, pos in zip(
            grams[positions].view(np.int64).tolist(), positions.tolist()
        ):
            start = max(pos + gram_size - window, 0)
            fingerprints.append(
                (fingerprint, window, start, words[start : pos + window])
            )
    return fingerprints


def _winnow_item(text: bytes, window: int, gram: int) -> list[tuple]:
    words = normalize_text(text).split()
    return _winnow(words, [min(window, len(words))], gram) if words else []


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per surrounding window, with its `words` and `span`."""
    shifts = F.sequence(F.lit(0), F.size("context") - F.col("window"))
    words = F.slice("context", F.col("shift") + 1, F.col("window")).cast(
        "array<string>"
    )
    start = F.col("start") + F.col("shift")
    return fingerprints.withColumn("shift", F.explode(shifts)).withColumns(
        {
            "words": F.array_join(words, " "),
            "span": span(start, start + F.col("window")),
        }
    )


def _scan(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's `document` and `n_words`, the candidate windows, and benchmark windows."""
    if window < 1 or gram < 1:
        raise ValueError("window and gram must be at least 1")
    winnow_item = make_elementwise_udf(
        partial(_winnow_item, window=window, gram=gram), _FINGERPRINTS_TYPE
    )
    winnowed = store(
        benchmark.select("item_id", winnow_item(text_bytes()).alias("prints"))
    )
    items = _expand_to_windows(winnowed.select("item_id", F.inline("prints")))
    items = store(items.select(*_WINDOW_KEY, "item_id").distinct())
    item_fingerprints = items.select(*_PRINT_KEY).distinct()
    n_keys, window_sizes = item_fingerprints.agg(
        F.count("*"), F.collect_set("window")
    ).first()
    # A size-capped Bloom filter drops nearly all corpus fingerprints before the join.
    bloom = BloomFilter.build(
        item_fingerprints.select("fingerprint"), n_keys, error_rate=1e-4
    )

    def winnow_document(text: bytes) -> tuple:
        words = normalize_text(text).split()
        return len(words), _winnow(words, window_sizes, gram, bloom)

    scan = make_elementwise_udf(
        winnow_document, f"struct<n_words: long, prints: {_FINGERPRINTS_TYPE}>"
    )(text_bytes())
    scanned = docs.select(document_key().alias("document"), scan.alias("scan"))
    scanned = store(scanned.select("document", "scan.*"))
    doc_fingerprints = scanned.select("document", F.inline("prints"))
    hits = doc_fingerprints.join(
        with_join_hint(item_fingerprints), _PRINT_KEY, "left_semi"
    )
    return scanned.select("document", "n_words"), _expand_to_windows(hits), items


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Find spans that match `window` consecutive words of a benchmark item `(item_id, text)`.

    Returns one row per input row: `doc_id`, `n_words`, the merged zero-based `spans` of matching
    words, and the sorted `item_ids`. ASCII case and punctuation are ignored. Items shorter than
    `window` must match in full, and items with no words never match. Duplicate item ids are listed
    once; items with a null id can match but are not listed. Null texts have no words, and rows with
    null or duplicate ids are each evaluated on their own text. `gram`, the k-gram size in words,
    affects performance but not the result.
    """
    word_counts, hits, items = _scan(docs, benchmark, window, gram)
    matches = (
        hits.join(items, _WINDOW_KEY)
        .groupBy("document")
        .agg(
            F.collect_set("span").alias("spans"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    return join_skewed(word_counts, matches, ["document"], "left").select(
        F.col("document.id").alias("doc_id"),
        "n_words",
        merge_spans(F.col("spans")).alias("spans"),
        F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Drop rows in which `find_contamination` finds a match, preserving all columns."""
    key = unique_column_name(docs, "document")
    _, hits, items = _scan(docs, benchmark, window, gram)
    confirmed = hits.join(items, _WINDOW_KEY, "left_semi")
    contaminated = with_join_hint(
        confirmed.select(F.col("document").alias(key)).distinct()
    )
    return (
        docs.withColumn(key, document_key())
        .join(contaminated, key, "left_anti")
        .drop(key)
    )
