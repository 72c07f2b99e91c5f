"""Exact substring deduplication with sparse suffix arrays.

A *window* is any `length` consecutive bytes of a text. Its *anchor* (minimizer) is the n-gram with
the smallest hash, so equal windows have equal anchors at equal offsets. A *segment* is a run of
consecutive windows with the same anchor.

1. Count anchor hashes across the corpus. Only segments with a duplicate anchor are shuffled.
2. Sort each anchor's segments twice: by the suffix at the anchor, and by the corresponding suffix
   of the reversed text. Two windows are equal if their segments have a long enough common prefix
   in both suffix arrays.
3. Salt anchors with too many segments into shards. Later passes find duplicates across shards by
   splitting each shard's distinct segments further and keying them by longer substrings.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from trendloom.functions.arrays import bind_once
from trendloom.llm.hashing import window_minima
from trendloom.llm.steps import (
    DOCUMENT_KEY_TYPE,
    document_key,
    iter_chunks,
    map_small_groups,
    make_elementwise_udf,
    store,
    store_and_count,
)
from trendloom.llm.suffix_sort import PrefixHashes, Suffixes
from trendloom.llm.texts import merge_spans, span, text_bytes
from trendloom.operators.frames import join_skewed, top_n_per_group

# Number of windows hashed per block. Bounds memory usage for very long texts.
_BLOCK_SIZE = 1 << 16
# A row with null `content` is a match, not a segment: the bytes in [start, end) are repeated.
_SEGMENT_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, key long, start long, end long, lead long, content binary"


@dataclass
class _Segment:
    """A segment whose `content` begins at text offset `start`, with the anchor `lead` bytes in.

    `end` is its end offset, extended to cover any consecutive duplicates collapsed into it.
    """

    key: int
    start: int
    end: int
    lead: int
    content: bytes


def _split_block(block: bytes, offset: int, length: int) -> list[_Segment]:
    anchor_size = length // 6 + 1
    hashes = PrefixHashes(np.frombuffer(block, np.uint8))
    ngram_hashes = hashes.of(slice(0, -anchor_size), slice(anchor_size, None))
    window_anchors = window_minima(ngram_hashes, length - anchor_size + 1)
    starts = [
        0,
        *(np.flatnonzero(window_anchors[1:] != window_anchors[:-1]) + 1).tolist(),
    ]
    anchors = window_anchors[starts]
    keys = ngram_hashes[anchors].view(np.int64).tolist()
    segments: list[_Segment] = []
    for key, anchor, start, stop in zip(
        keys, anchors.tolist(), starts, [*starts[1:], len(window_anchors)]
    ):
        end = stop + length - 1
        content = block[start:end]
        # Periodic text yields one segment per period. Two are enough to detect the repeat.
        if (
            len(segments) > 1
            and content == segments[-1].content == segments[-2].content
        ):
            segments[-1].end = offset + end
        else:
            segments.append(
                _Segment(key, offset + start, offset + end, anchor - start, content)
            )
    return segments


def _split_text(text: bytes, length: int) -> Iterator[_Segment]:
    """Yield segments that cover each window of the text exactly once."""
    for offset in range(0, len(text) - length + 1, _BLOCK_SIZE):
        yield from _split_block(
            text[offset : offset + _BLOCK_SIZE + length - 1], offset, length
        )


def _split_into_bands(segment: _Segment, length: int, band: int) -> Iterator[_Segment]:
    """Split a segment into bands of anchor offsets, each keyed by the bytes its windows share."""
    first = 0
    n_windows = len(segment.content) - length + 1
    while first < n_windows:
        min_offset = (segment.lead - first) // band * band
        last = segment.lead - min_offset
        key = (
            xxh3_64_intdigest(
                segment.content[last : last + length - band + 1], min_offset
            )
            >> 1
        )
        content = segment.content[first : last + length]
        start = segment.start + first
        yield _Segment(key, start, start + len(content), segment.lead - first, content)
        first = last + 1


def _to_record_batch(
    documents: pa.Array, doc_indices: list[int], segments: list[_Segment]
) -> pa.RecordBatch:
    batch = pa.RecordBatch.from_pylist([vars(segment) for segment in segments])
    return batch.add_column(0, "document", documents.take(doc_indices))


def _find_repeated_windows(rows: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return each segment's span of windows that also occur in another segment of its group.

    All windows of a segment overlap at the anchor, so the span is contiguous.
    """
    contents = rows["content"].to_pylist()
    data = np.frombuffer(b"".join(contents), np.uint8)
    sizes = np.fromiter(map(len, contents), np.int64, len(contents))
    groups, anchor_offsets, starts, ends = (
        rows[name].to_numpy() for name in ("group", "lead", "start", "end")
    )
    anchors = np.cumsum(sizes) - sizes + anchor_offsets
    reversed_data = data[::-1].copy()
    forward_order, forward_lcp = Suffixes(
        data, anchors, sizes - anchor_offsets, groups
    ).sort()
    backward_order, backward_lcp = Suffixes(
        reversed_data, len(data) - anchors, anchor_offsets, groups
    ).sort()
    forward_rank = np.argsort(forward_order)
    backward_rank = np.argsort(backward_order)

    first = np.full(len(rows), -1)
    last = np.full(len(rows), -1)
    for offset in range(int(anchor_offsets.max()) + 1):
        suffix_ids = np.cumsum(forward_lcp < length - offset)[forward_rank]
        prefix_ids = np.cumsum(backward_lcp < offset)[backward_rank]
        is_repeated = pd.Index(suffix_ids * (len(rows) + 1) + prefix_ids).duplicated(
            keep=False
        )
        np.subtract(anchor_offsets, offset, out=first, where=is_repeated)
        np.maximum(last, first, out=last)
    matches = {
        "document": rows["document"],
        "key": rows["key"],
        "start": starts + first,
        "end": np.where(last + length == sizes, ends, starts + last + length),
        "lead": anchor_offsets,
        "content": pa.nulls(len(rows), pa.binary()),
    }
    return pa.record_batch(matches).filter(last >= 0)


def _compare_segments(
    rows: pa.RecordBatch, length: int, band: int
) -> Iterator[pa.RecordBatch]:
    """Yield the matches within each group, then subsegments of sharded keys for the next pass."""
    yield _find_repeated_windows(rows, length)
    sharded_rows = rows.filter(rows["n_shares"].to_numpy() > 1)
    seen, doc_indices, subsegments = set(), [], []
    for doc_index, row in enumerate(
        sharded_rows.drop_columns(["document", "n_shares"]).to_pylist()
    ):
        group = row.pop("group")
        for subsegment in _split_into_bands(_Segment(**row), length, band):
            # Duplicates within a shard are already matched, so keep one representative.
            if (group, subsegment.content) not in seen:
                seen.add((group, subsegment.content))
                doc_indices.append(doc_index)
                subsegments.append(subsegment)
    if subsegments:
        yield _to_record_batch(sharded_rows["document"], doc_indices, subsegments)


def _filter_duplicate_keys(rows: DataFrame, max_group: int) -> DataFrame:
    """Keep rows whose `key` occurs more than once, adding its shard count as `n_shares`."""
    key_counts = rows.groupBy("key").count().where("count > 1")
    shard_counts = key_counts.select(
        "key", F.ceil(F.col("count") / max_group).alias("n_shares")
    )
    return join_skewed(rows, shard_counts, ["key"])


def _extract_candidate_segments(
    batch: pa.RecordBatch, length: int
) -> Iterator[tuple[int, _Segment, int]]:
    for doc_index, (text, entries) in enumerate(zip(batch["text"], batch["shares"])):
        shard_counts = dict(
            zip(*(field.to_pylist() for field in entries.values.flatten()))
        )
        for segment in _split_text(text.as_py(), length):
            if segment.key in shard_counts:
                yield doc_index, segment, shard_counts[segment.key]


def _find_candidate_segments(
    texts: DataFrame, length: int, max_group: int
) -> DataFrame:
    """Return segments with a duplicate anchor. Hashes are counted first, as they are far smaller."""
    anchor_keys_udf = make_elementwise_udf(
        lambda text: [segment.key for segment in _split_text(text, length)],
        "array<long>",
    )
    keys_df = store(texts.select("document", anchor_keys_udf("text").alias("keys")))
    duplicate_keys_df = _filter_duplicate_keys(
        keys_df.select("document", F.explode("keys").alias("key")), max_group
    )
    shard_counts = F.collect_set(F.struct("key", "n_shares")).alias("shares")
    candidates_df = store(duplicate_keys_df.groupBy("document").agg(shard_counts))

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(_extract_candidate_segments(batch, length)):
                doc_indices, segments, n_shards = map(list, zip(*chunk))
                segment_batch = _to_record_batch(
                    batch["document"], doc_indices, segments
                )
                yield segment_batch.append_column("n_shares", pa.array(n_shards))

    # Duplicate rows share their matches, and two copies are enough to detect the duplication.
    capped_df = top_n_per_group(texts, ["document"], ["document"], 2).drop("place")
    return capped_df.join(candidates_df, "document").mapInArrow(
        extract_segments, f"{_SEGMENT_SCHEMA}, n_shares long"
    )


def _find_repeats(texts: DataFrame, length: int, max_group: int) -> DataFrame:
    """Return the merged repeated `spans` of each `document` that contains repeats."""
    salt = F.pmod(
        F.xxhash64("document", F.expr(f"start div {_BLOCK_SIZE}")), F.col("n_shares")
    )
    is_segment = F.col("content").isNotNull()
    segments_df = _find_candidate_segments(texts, length, max_group)
    band = math.isqrt(length)
    results_df = None
    while True:
        salted_df = segments_df.withColumn("group", F.xxhash64("key", salt))
        compare = partial(_compare_segments, length=length, band=band)
        compared_df = map_small_groups(salted_df, ["group"], compare, _SEGMENT_SCHEMA)
        stored_df, n_pending = store_and_count(compared_df, is_segment)
        results_df = (
            stored_df if results_df is None else results_df.unionByName(stored_df)
        )
        if not n_pending:
            break
        segments_df = _filter_duplicate_keys(stored_df.where(is_segment), max_group)
        band = 1
    spans = merge_spans(F.collect_list(span(F.col("start"), F.col("end"))))
    return results_df.where(~is_segment).groupBy("document").agg(spans.alias("spans"))


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(text).cast("long"))

    def extract_gaps(full_text: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: full_text.substr(start + 1, end - start).cast("string"),
        )

    return F.array_join(bind_once(text, extract_gaps), "").cast("binary")


def remove_repeated_spans(
    docs: DataFrame, length: int = 200, max_group: int = 1024
) -> DataFrame:
    """Remove every `length`-byte substring that occurs more than once in the corpus.

    Returns one row per input row: `doc_id`, `n_bytes`, the removed `spans` as byte offsets into the
    UTF-8 text, and the `kept` bytes. Removal can split a multibyte character; use `make_valid_utf8`
    to repair the result.

    All occurrences are removed, whether across documents or overlapping within one, and all are
    detected on the original input. Null texts are treated as empty, and texts shorter than `length`
    are unchanged. Every row counts as a document, even with a null or duplicate id, so duplicate
    rows match each other. `max_group` is the approximate maximum number of segments sorted
    together; it does not affect the result.
    """
    if length < 1 or max_group < 2:
        raise ValueError("length must be at least 1 and max_group at least 2")
    texts = docs.select(document_key().alias("document"), text_bytes().alias("text"))
    repeats_df = _find_repeats(texts, length, max_group)
    joined_df = join_skewed(texts, repeats_df, ["document"], "left")
    return joined_df.withColumn("spans", F.coalesce("spans", F.array())).select(
        F.col("document.id").alias("doc_id"),
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(F.col("text"), F.col("spans")).alias("kept"),
    )
