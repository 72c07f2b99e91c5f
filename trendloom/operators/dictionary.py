"""Look up every word of a message in a word list, such as the lexicon or the tracked terms.

A list within the size limits is embedded in the query plan as a literal, so the lookup needs no
shuffle. A larger list is joined: per chunk of rows in batch, and per word in streaming. All three
strategies are stateless.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from trendloom.operators.frames import with_column_evaluated_once
from trendloom.operators.lots import apply_to_chunks, write_chunks
from trendloom.sources.workspace import materialize

MAX_TERMS_SETTING = "spark.trendloom.wordList.maxTerms"
# Planning a larger literal, which is repeated in every micro-batch, takes longer than a join.
MAX_TERMS = 20_000
MAX_TOTAL_CHARACTERS = 2 << 20

# The joined words of a micro-batch are reassembled in this many chunks per shuffle partition.
_CHUNKS_PER_PARTITION = 16


def collect_if_small(
    word_list: DataFrame, max_rows: int | None = None
) -> list[Row] | None:
    """Collect a word list, or return `None` if it is too large to send to every task."""
    limit = int(word_list.sparkSession.conf.get(MAX_TERMS_SETTING, str(MAX_TERMS)))
    limit = min(limit, max_rows or limit)
    rows = word_list.limit(limit + 1).collect()
    n_characters = sum(
        len(value) for row in rows for value in row if isinstance(value, str)
    )
    return rows if len(rows) <= limit and n_characters <= MAX_TOTAL_CHARACTERS else None


def lookup_entries(
    rows: DataFrame, words: str, entries: DataFrame, into: str
) -> DataFrame:
    """Add the array column `into` with the entry for each word of `words`, or null if unmatched.

    `entries` has the columns `term`, unique and non-null, and `entry`, of any JSON type.
    """
    collected_entries = collect_if_small(
        entries.selectExpr("hash(term)", "to_json(map(term, entry))")
    )
    if collected_entries is None:
        join = _lookup_with_stream_join if rows.isStreaming else _lookup_with_batch_join
        return join(rows, words, entries, into)

    # Spark scans a map literal linearly, so split the list into small buckets by the hash of the
    # term.
    buckets = [[] for _ in range(len(collected_entries) + 1)]
    for term_hash, entry_json in collected_entries:
        buckets[term_hash % len(buckets)].append(entry_json[1:-1])
    buckets_json = ",".join(
        f"{{{','.join(bucket)}}}" if bucket else "null" for bucket in buckets
    )
    bucket_type = f"map<string,{entries.schema['entry'].dataType.simpleString()}>"
    hash_table = F.from_json(
        F.lit(f"[{buckets_json}]"), f"array<{bucket_type}>", {"mode": "FAILFAST"}
    )
    matches = F.transform(
        words, lambda word: hash_table[F.pmod(F.hash(word), len(buckets))][word]
    )
    return rows.withColumn(into, matches)


def _lookup_with_batch_join(
    rows: DataFrame, words: str, entries: DataFrame, into: str
) -> DataFrame:
    """Batch `lookup_entries` for a list of any size. Entries are attached only after the shuffle."""
    entry_type = entries.schema["entry"].dataType
    schema = (
        StructType()
        .add("row", rows.schema)
        .add("entries", ArrayType(entry_type))
        .toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def lookup_chunk(chunk: pa.Table, chunk_entries: pa.Table) -> pa.Table:
        word_arrays = pc.struct_field(chunk["row"], words)
        sizes = pc.list_value_length(word_arrays).fill_null(0).to_numpy()
        matches = chunk_entries["entry"].take(
            pc.index_in(pc.list_flatten(word_arrays), chunk_entries["term"])
        )
        entry_arrays = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(sizes)), matches.combine_chunks()
        )
        return pa.table({"row": chunk["row"], "entries": entry_arrays}).cast(
            arrow_schema
        )

    chunks = write_chunks(
        rows.select(F.struct(*rows.columns).alias("row")), f"row.{words}"
    )
    return apply_to_chunks(
        chunks, f"row.{words}", entries, lookup_chunk, schema
    ).select(
        "row.*", F.when(F.col("row")[words].isNotNull(), F.col("entries")).alias(into)
    )


def _reassemble_rows(exploded: pa.Table) -> pa.Table:
    """Combine each `row`, stored at position 0, with the entries at its subsequent positions."""
    row_ids = (
        exploded["owner"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    positions = exploded["position"].to_numpy()
    row_indices = np.flatnonzero(positions == 0)
    word_indices = np.flatnonzero(positions)
    # Identical rows share a row ID, so deduplicate on (row ID, position).
    packed_keys, first_indices = np.unique(
        (row_ids << 32 | positions)[word_indices], return_index=True
    )
    offsets = np.searchsorted(packed_keys >> 32, np.arange(row_ids.max() + 2))
    entry_arrays = pa.ListArray.from_arrays(
        offsets, exploded["entry"].take(word_indices[first_indices]).combine_chunks()
    )
    return pa.table(
        {
            "row": exploded["row"].take(row_indices),
            "entries": entry_arrays.take(row_ids[row_indices]),
        }
    )


def _lookup_with_stream_join(
    rows: DataFrame, words: str, entries: DataFrame, into: str
) -> DataFrame:
    """Join entries to a stream without an aggregation, which would keep state and delay output.

    Each row and its words are joined as separate records, then reassembled in the same micro-batch.
    """
    row = F.struct(*rows.columns)
    padded_words = F.array_prepend(F.coalesce(words, F.array()), F.col("_owner"))
    exploded = (
        with_column_evaluated_once(
            rows, "_owner", F.sha2(F.concat(F.xxhash64(row), F.to_json(row)), 256)
        )
        .select("*", F.posexplode(padded_words).alias("_position", "_term"))
        .select("_owner", "_position", "_term", F.when(F.col("_position") == 0, row))
        .toDF("owner", "position", "term", "row")
    )
    n_chunks = _CHUNKS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    entry_type = entries.schema["entry"].dataType
    schema = (
        StructType()
        .add("row", rows.schema)
        .add("entries", ArrayType(entry_type))
        .toNullable()
    )
    arrow_schema = to_arrow_schema(schema)
    return (
        exploded.join(materialize(entries), "term", "left")
        .withColumn("lot", F.pmod(F.xxhash64("owner"), n_chunks))
        .groupBy("lot")
        .applyInArrow(lambda chunk: _reassemble_rows(chunk).cast(arrow_schema), schema)
        .select(
            "row.*",
            F.when(F.col("row")[words].isNotNull(), F.col("entries")).alias(into),
        )
    )
