"""Co-occurrence counts for two large vocabularies, stored as one sparse row (stripe) per item.

A fifteen-word post has over two hundred pairs, too many to emit one row per pair. Instead, each
chunk of posts is pre-aggregated in arrays, and only the partial counts are shuffled (Lin, 2008).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.operators.cooccurrence import count_items
from trendloom.operators.lots import apply_to_chunks, locate_words
from trendloom.sources.workspace import materialize

# Approximate number of pairs that a task processes at a time.
PAIRS_AT_A_TIME = 2_000_000

_STRIPE_SCHEMA = (
    "item string, n_item bigint, partners array<bigint>, n_both array<bigint>"
)
# Tasks pack each pair into one integer: the partner index in these low bits, the item index above.
_BITS = 32


def _dictionary_encode(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, pa.Array]:
    distinct = values.unique()
    return pc.index_in(values, distinct).to_numpy().astype(np.int64), distinct


def _build_stripes(
    items: pa.Array,
    n_item: np.ndarray,
    partners: pa.Array,
    pairs: np.ndarray,
    n_both: np.ndarray,
) -> pa.Table:
    """Build a stripe for each item with a non-zero count. `pairs` must be sorted and distinct."""
    present = np.flatnonzero(n_item)
    offsets = np.append(np.searchsorted(pairs, present << _BITS), len(pairs))
    return pa.table(
        {
            "item": items.take(present),
            "n_item": n_item[present].astype(np.int64),
            "partners": pa.ListArray.from_arrays(
                offsets, partners.take(pairs & (1 << _BITS) - 1)
            ),
            "n_both": pa.ListArray.from_arrays(offsets, n_both.astype(np.int64)),
        }
    )


def _count_chunk_pairs(
    chunk: pa.Table, vocabulary: pa.Table, pairs_per_batch: int
) -> pa.Table:
    partner_rows, partner_idx = locate_words(chunk["right"], vocabulary["term"])
    sizes = np.bincount(partner_rows, minlength=chunk.num_rows)
    ends = np.cumsum(sizes)
    partners = vocabulary["partner"].combine_chunks()
    item_idx, items = _dictionary_encode(pc.list_flatten(chunk["left"]))
    order = np.argsort(item_idx)
    item_idx = item_idx[order]
    item_rows = pc.list_parent_indices(chunk["left"]).to_numpy()[order]
    splits = np.flatnonzero(np.diff(np.cumsum(sizes[item_rows]) // pairs_per_batch)) + 1
    stripes = []
    for batch_items, batch_rows in zip(
        np.split(item_idx, splits), np.split(item_rows, splits)
    ):
        n = sizes[batch_rows]
        positions = np.repeat(ends[batch_rows] - np.cumsum(n), n) + np.arange(n.sum())
        pair_counts = np.unique(
            np.repeat(batch_items << _BITS, n) | partner_idx[positions],
            return_counts=True,
        )
        stripes.append(
            _build_stripes(items, np.bincount(batch_items), partners, *pair_counts)
        )
    return pa.concat_tables(stripes)


def _merge_stripes(
    batches: list[pa.RecordBatch], min_rows: int = 1
) -> list[pa.RecordBatch]:
    stripes = pa.Table.from_batches(batches)
    item_idx, items = _dictionary_encode(stripes["item"])
    partner_idx, partners = _dictionary_encode(pc.list_flatten(stripes["partners"]))
    parent_item_idx = item_idx[pc.list_parent_indices(stripes["partners"]).to_numpy()]
    pairs, pair_idx = np.unique(
        parent_item_idx << _BITS | partner_idx, return_inverse=True
    )
    n_both = np.bincount(pair_idx, pc.list_flatten(stripes["n_both"]).to_numpy())
    n_item = np.bincount(item_idx, stripes["n_item"].to_numpy())
    is_frequent = n_both >= min_rows
    return _build_stripes(
        items, n_item, partners, pairs[is_frequent], n_both[is_frequent]
    ).to_batches()


def chunk_by_item(stripes: DataFrame, n_pairs: int | None = None) -> DataFrame:
    """Add a chunk ID, `lot`, by hashing items into chunks of about `PAIRS_AT_A_TIME` pairs.

    The total pair count, `n_pairs`, is computed if not given.
    """
    if n_pairs is None:
        n_pairs = stripes.agg(F.sum(F.size("partners"))).first()[0] or 0
    return stripes.withColumn(
        "lot", F.pmod(F.xxhash64("item"), n_pairs // PAIRS_AT_A_TIME + 1)
    )


def count_stripes(
    chunks: DataFrame, left: str, right: str, min_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Compute `count_associations` as stripes, for two string array columns written in chunks.

    Returns two materialized tables. The first has each `item` of `left`, its row count `n_item`,
    the `partners` it co-occurs with in at least `min_rows` rows, and those counts as `n_both`. The
    second has each `term` of `right` found in at least `min_rows` rows, its ID `partner` and its
    row count `n_partner`.
    """
    pairs_per_batch = PAIRS_AT_A_TIME

    def count_pairs(chunk: pa.Table, vocabulary: pa.Table) -> pa.Table:
        return _count_chunk_pairs(chunk, vocabulary, pairs_per_batch)

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_unmerged = [], 0
        for batch in batches:
            if n_unmerged > pairs_per_batch:
                buffer, n_unmerged = [
                    merged_batch.cast(buffer[0].schema)
                    for merged_batch in _merge_stripes(buffer)
                ], 0
            buffer.append(batch.drop_columns("lot"))
            n_unmerged += len(batch["partners"].flatten())
        yield from _merge_stripes(buffer, min_rows)

    df = chunks.select("lot", left, right).toDF("lot", "left", "right")
    frequent_terms = count_items(df, "right", "term", "n_partner").filter(
        F.col("n_partner") >= min_rows
    )
    partners = materialize(
        frequent_terms.withColumn("partner", F.monotonically_increasing_id())
    )
    [n_pairs] = df.agg(F.sum(F.size("left").cast("long") * F.size("right"))).first()
    partial_stripes = apply_to_chunks(
        df, "right", partners.drop("n_partner"), count_pairs, _STRIPE_SCHEMA
    )
    merged = (
        chunk_by_item(partial_stripes, n_pairs or 0)
        .groupBy("lot")
        .applyInArrow(merge_batches, _STRIPE_SCHEMA)
    )
    return materialize(merged), partners
