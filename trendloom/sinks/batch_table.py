"""An append-only result table in which every micro-batch appears exactly once."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.clock import MICROSECOND_TIMESTAMP_OPTIONS
from trendloom.sinks.numbered_files import NumberedFiles
from trendloom.sources.files import SharedPath
from trendloom.sources.workspace import new_work_path

_SCHEMA_FILE = "_schema.ddl"
# Contains an empty marker file for each non-empty batch, grouped by run.
_INDEX_FOLDER = "_batches"


class BatchSink(Protocol):
    """A sink to which a streaming job appends its micro-batches."""

    @property
    def progress_path(self) -> str:
        """The checkpoint location for the job's offsets and open window state."""

    def declare(self, schema: str) -> None:
        """Declare the schema before the job starts."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch. The same batch may be replayed after a failure."""

    def is_declared(self) -> bool:
        """Return whether the schema is known, which is required for reading."""

    def read_newest(self, n_rows: int) -> DataFrame:
        """Read at least the latest `n_rows` rows, if available, with `run_id` and `batch_id`."""


@dataclass(frozen=True)
class BatchTable:
    """A plain table in any of Spark's file formats, partitioned by `run_id` and `batch_id`.

    A run is one streaming job and its checkpoint, which is stored inside the table directory to
    keep the two in sync. Starting with the same `run_id` resumes that run. A new `run_id` reads
    the topic from the beginning and leaves the rows of other runs unchanged.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    run_id: int = 1

    @classmethod
    def new(cls, spark: SparkSession, purpose: str) -> "BatchTable":
        """Create an empty table in the work directory."""
        return cls(spark, new_work_path(spark, purpose))

    @property
    def progress_path(self) -> str:
        """The checkpoint location for this run's offsets and open window state."""
        return f"{self.path}/_progress/run-{self.run_id}"

    def declare(self, schema: str) -> None:
        """Store the schema so the table can be read before its first row is written."""
        table_dir = SharedPath(self.spark, self.path)
        if not (table_dir / _SCHEMA_FILE).exists():
            table_dir.create_file(_SCHEMA_FILE, schema)
        elif (table_dir / _SCHEMA_FILE).read_text() != schema:
            raise ValueError(f"{self.path} already holds a table with other columns")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, overwriting its partition if this run has already written it."""
        partition_cols = {"run_id": F.lit(self.run_id), "batch_id": F.lit(batch_id)}
        (
            df.withColumns(partition_cols)
            .write.format(self.file_format)
            .options(partitionOverwriteMode="dynamic", **MICROSECOND_TIMESTAMP_OPTIONS)
            .partitionBy(*partition_cols)
            .mode("overwrite")
            .save(self.path)
        )
        index = self._index(self.run_id)
        if self.has_batch(batch_id) and not index.has(batch_id):
            index.add(batch_id)

    def _index(self, run_id: int) -> NumberedFiles:
        return NumberedFiles(
            SharedPath(self.spark, self.path) / _INDEX_FOLDER / str(run_id)
        )

    def _folder(self, run_id: int, batch_id: int) -> SharedPath:
        return (
            SharedPath(self.spark, self.path)
            / f"run_id={run_id}"
            / f"batch_id={batch_id}"
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this run has stored rows for the batch."""
        return self._folder(self.run_id, batch_id).exists()

    def _load(self, paths: list[str]) -> DataFrame:
        schema = (SharedPath(self.spark, self.path) / _SCHEMA_FILE).read_text()
        reader = self.spark.read.format(self.file_format).options(
            basePath=self.path, **MICROSECOND_TIMESTAMP_OPTIONS
        )
        return reader.schema(f"{schema}, run_id bigint, batch_id bigint").load(paths)

    def _newest_folders(self) -> Iterator[str]:
        run_ids = (SharedPath(self.spark, self.path) / _INDEX_FOLDER).names()
        for run_id in sorted(map(int, run_ids), reverse=True):
            for batch_id in self._index(run_id).newest_first():
                yield str(self._folder(run_id, batch_id))

    def is_declared(self) -> bool:
        """Return whether a job has declared the schema, which is required for reading."""
        return (SharedPath(self.spark, self.path) / _SCHEMA_FILE).exists()

    def read_newest(self, n_rows: int) -> DataFrame:
        """Read enough of the latest batches to cover `n_rows`, without listing older partitions."""
        remaining_paths = self._newest_folders()
        paths = list(islice(remaining_paths, 4))
        while (df := self._load(paths)).limit(n_rows).count() < n_rows:
            if not (next_paths := list(islice(remaining_paths, 3 * len(paths)))):
                return self.read_batches()
            paths += next_paths
        return df

    def read_batches(self) -> DataFrame:
        """Read all rows with their `run_id` and `batch_id`."""
        return self._load([self.path])

    def read(self) -> DataFrame:
        """Read all rows without the partition columns."""
        return self.read_batches().drop("run_id", "batch_id")
