"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from trendloom.session import temporary_settings
from trendloom.sources.files import OwnedFolder, SharedPath
from trendloom.sources.workspace import (
    materialize,
    materialize_with_count,
    save_table,
    work_area,
)

# Broadcast threshold for narrow tables with a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000
DOCUMENT_KEY_TYPE = "struct<id: long, tag: long>"

_STEP_SETTINGS = {
    # Delete shuffle files after materializing; otherwise they remain until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each task holds several off-heap copies of a text batch, in the JVM and in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_UDF_CHUNK_SIZE = 128


def store_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df` in the shared work folder; count all rows, or those matching `condition`."""
    with temporary_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize_with_count(df, condition)


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` like `store_and_count`, without the row count."""
    with temporary_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df)


def load_or_compute(folder: SharedPath, compute: Callable[[], DataFrame]) -> DataFrame:
    """Load the table checkpointed in `folder`, computing it first if no run has completed it.

    Each attempt writes to its own folder and is committed on completion, so nothing is overwritten
    and partial output from a crash is never read. The attempt's intermediate tables are removed.
    """
    commit_marker = folder / "_finished"
    if commit_marker.exists():
        return folder.spark.read.parquet(str(folder / commit_marker.read_text()))
    attempt_folder = OwnedFolder.under(folder, "attempt")
    with work_area(folder.spark):
        result_df = save_table(compute(), str(attempt_folder))
    folder.create_file(commit_marker.name, attempt_folder.name)
    return result_df


def with_join_hint(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow table to join to full documents: broadcast if small, else shuffled."""
    stored_df, n_rows = store_and_count(df)
    return F.broadcast(stored_df) if n_rows <= max_rows else stored_df


def document_key() -> Column:
    """Build a document key that handles null or duplicate ids. Only exact duplicates share it."""
    # Match the stored type so that joins need no cast, which would cause an extra shuffle.
    return F.struct("doc_id", F.xxhash64("text")).cast(DOCUMENT_KEY_TYPE)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def make_elementwise_udf(
    func: Callable, return_type_ddl: str
) -> Callable[[Column], Column]:
    """Wrap `func` in an Arrow UDF that converts only a few values to Python objects at a time."""
    return_type = DataType.fromDDL(return_type_ddl)
    arrow_type = to_arrow_type(return_type)
    chunk_size = _UDF_CHUNK_SIZE

    def apply(values: pa.Array) -> pa.Array:
        chunks = (
            values.slice(start, chunk_size).to_pylist()
            for start in range(0, len(values) + 1, chunk_size)
        )
        return pa.concat_arrays(
            [pa.array(list(map(func, chunk)), arrow_type) for chunk in chunks]
        )

    return F.arrow_udf(apply, return_type)


def iter_chunks(items: Iterator, size: int = 10_000) -> Iterator[list]:
    """Yield lists of at most `size` items."""
    while chunk := list(islice(items, size)):
        yield chunk


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        pending = [combined.slice(last_group_start)]
        if last_group_start:
            yield combined.slice(0, last_group_start)
    yield from pending


def map_small_groups(
    df: DataFrame,
    sort_columns: list[str],
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to sorted batches of complete groups, keyed by the integer `sort_columns[0]`.

    Batching avoids per-group call overhead, which dominates when most groups have two rows. The
    caller must split large groups beforehand.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, sort_columns[0]):
            yield from func(batch)

    return (
        df.repartition(sort_columns[0])
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(apply, schema)
    )
