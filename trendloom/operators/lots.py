"""Join arrays of words to a large lookup table, one chunk of rows at a time.

A per-word join copies an entry for every occurrence of its word and shuffles all copies back to
their rows. Here an entry is sent once to each chunk that needs it and looked up within the task.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendloom.sources.workspace import materialize

# Rows are bucketed by length: up to this many words, up to eight times as many, and so on.
_SHORT_ROW_WORDS = 64


def write_chunks(df: DataFrame, words_col: str, max_words: int = 1 << 20) -> DataFrame:
    """Materialize `df` with a chunk ID in `lot`. A chunk has at most `max_words` words or one row.

    A chunk consists of nearby rows of similar length, so its words are deduplicated map-side.
    """
    size_bucket = F.ceil(
        F.log2(
            F.greatest(F.size(words_col), F.lit(_SHORT_ROW_WORDS)) / _SHORT_ROW_WORDS
        )
        / 3
    )
    rows_per_chunk = F.greatest(
        F.floor(max_words / _SHORT_ROW_WORDS / F.pow(8, size_bucket)), F.lit(1)
    )
    chunk_index = F.call_function(
        "div", F.monotonically_increasing_id(), rows_per_chunk
    )
    return materialize(df.withColumn("lot", F.shiftleft(chunk_index, 4) + size_bucket))


def apply_to_chunks(
    df: DataFrame,
    words_col: str,
    entries: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Call `func` with each chunk (keyed by `lot`) and the entries whose `term` is among its words.

    `df` is read twice, so it should be materialized.
    """
    chunk_entries = (
        df.select("lot", F.explode(words_col).alias("term"))
        .distinct()
        .join(entries, "term")
    )
    # Re-alias the columns to avoid self-join ambiguity: `chunk_entries` also derives from `df`.
    chunks = df.toDF(*df.columns).groupBy("lot")
    return chunks.cogroup(chunk_entries.groupBy("lot")).applyInArrow(func, schema)


def locate_words(
    word_arrays: pa.ChunkedArray, terms: pa.Array | pa.ChunkedArray
) -> list[np.ndarray]:
    """Return the row indices and term indices of the words found in `terms`, in input order."""
    term_indices = pc.index_in(pc.list_flatten(word_arrays), terms)
    row_indices = pc.list_parent_indices(word_arrays).filter(term_indices.is_valid())
    return [row_indices.to_numpy(), term_indices.drop_null().to_numpy()]
