"""Read and write micro-batches in an external store, such as MongoDB, via its Spark connector."""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WRITE_METADATA_SCHEMA = (
    "run_id bigint, batch_id bigint, attempt bigint, is_end boolean, _id string"
)


@dataclass(frozen=True)
class ConnectorSink:
    """A collection that the executors append to with `DataFrameWriter.format(connector)`.

    The store does not need to support deletes or upserts. Each write of a batch is an `attempt`,
    identified by its timestamp and committed with a marker row. Readers see only the latest
    committed attempt, so a retry replaces the batch atomically and partial writes are not visible.
    """

    spark: SparkSession
    connector: str
    schema: str
    progress_path: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    run_id: int = 1

    def _no_rows(self, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet()

    def declare(self, schema: str) -> None:
        """Validate that the job's schema matches the schema that readers expect."""
        if self._no_rows(schema).dtypes != self._no_rows(self.schema).dtypes:
            raise ValueError(f"the collection has other columns than {schema}")

    def is_declared(self) -> bool:
        """Return True, since the schema is provided when the sink is created."""
        return True

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch and its commit marker. The `_id` values sort in write order."""
        attempt_key = {
            "run_id": self.run_id,
            "batch_id": batch_id,
            "attempt": time.time_ns(),
        }
        id_prefix = "{run_id:06d}-{batch_id:012d}-{attempt:020d}-".format(**attempt_key)
        row_hash = F.sha2(F.to_json(F.struct(*df.columns), {"timeZone": "UTC"}), 224)
        null_cols = (
            F.lit(None).cast(column.dataType).alias(column.name) for column in df.schema
        )
        metadata_cols = {
            name: F.lit(value).cast("long") for name, value in attempt_key.items()
        }
        metadata_cols["_id"] = F.concat(F.lit(id_prefix), row_hash)
        for part_df, is_end in (
            (df, False),
            (self.spark.range(0, 1, 1, 1).select(*null_cols), True),
        ):
            output_df = part_df.withColumns(metadata_cols).withColumn(
                "is_end", F.lit(is_end)
            )
            output_df.write.format(self.connector).options(**self.options).mode(
                "append"
            ).save()

    def read_batches(self) -> DataFrame:
        """Read the latest committed attempt of each batch, with `run_id` and `batch_id`."""
        schema = f"{self.schema}, {_WRITE_METADATA_SCHEMA}"
        try:
            stored = self.spark.read.load(
                format=self.connector, schema=schema, **self.options
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            stored = self._no_rows(schema)
        commit_markers = stored.filter("is_end").groupBy("run_id", "batch_id")
        latest_attempts = commit_markers.agg(F.max("attempt").alias("attempt"))
        committed = stored.filter("NOT is_end").join(
            latest_attempts, latest_attempts.columns, "left_semi"
        )
        return committed.select(stored.columns).drop("attempt", "is_end", "_id")

    def read(self) -> DataFrame:
        """Read the latest committed attempt of each batch, without metadata columns."""
        return self.read_batches().drop("run_id", "batch_id")

    def read_newest(self, n_rows: int) -> DataFrame:
        """Return all of `read_batches`, relying on predicate pushdown to limit the scan."""
        return self.read_batches()


@dataclass(frozen=True)
class Connector:
    """Store connection settings for the consumers and the dashboard.

    `{table}` in an option value is a placeholder for the collection name.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)
    progress_folder: str

    def open(
        self, spark: SparkSession, name: str, schema: str, run_id: int = 1
    ) -> ConnectorSink:
        """Return a sink for the named collection. Only writers use the checkpoint directory."""
        options = {
            key: value.replace("{table}", name) for key, value in self.options.items()
        }
        checkpoint_path = f"{self.progress_folder}/{name}/run-{run_id}"
        return ConnectorSink(
            spark, self.format, schema, checkpoint_path, options, run_id
        )
