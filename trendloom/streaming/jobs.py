"""Utilities for starting streaming jobs and awaiting their termination."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendloom.session import is_local, temporary_settings
from trendloom.sinks.batch_table import BatchSink
from trendloom.sources.files import SharedPath

logger = logging.getLogger(__name__)

_POLL_SECONDS = 0.05
# No-data micro-batches let windows close without waiting for new records.
_JOB_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}
# On a cluster, keep window state off-heap in RocksDB and checkpoint only the changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local disk, Spark's default checkpoint file manager spawns several processes per rename.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}
# Starting a job temporarily changes the session config, so starts are serialized across threads.
_START_LOCK = Lock()


def _default_settings(spark: SparkSession, checkpoint_path: str) -> dict[str, str]:
    """Return environment-specific config defaults, omitting keys already set on the session."""
    if is_local(spark):
        defaults = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
    else:
        defaults = dict(LARGE_STATE_SETTINGS)
    if SharedPath(spark, checkpoint_path).is_local():
        defaults |= _LOCAL_DISK_SETTINGS
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and checkpoint location.

    Spark replays the last batch after a failure, so `handle_batch` must be idempotent.
    """

    name: str
    rows: DataFrame
    handle_batch: Callable[[DataFrame, int], None]
    progress_path: str
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, trigger: str | None = None) -> StreamingQuery:
        """Start the job or resume it from its checkpoint.

        `trigger` is a processing-time interval, such as '5 seconds'. Without one, the job processes
        all available records and then stops.
        """
        trigger_kwargs = (
            {"processingTime": trigger} if trigger else {"availableNow": True}
        )
        writer = (
            self.rows.writeStream.queryName(f"{self.name} ({self.progress_path})")
            .option("checkpointLocation", self.progress_path)
            .outputMode("append")
            .trigger(**trigger_kwargs)
            .foreachBatch(self.handle_batch)
        )
        spark = self.rows.sparkSession
        with _START_LOCK:
            defaults = _default_settings(spark, self.progress_path)
            with temporary_settings(
                spark, {**defaults, **_JOB_SETTINGS, **self.settings}
            ):
                return writer.start()

    def run(self, trigger: str | None = None) -> None:
        """Start the job and block until it terminates."""
        run_together([self], trigger)


def create_append_job(
    table: BatchSink,
    name: str,
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    settings: Mapping[str, str] | None = None,
) -> StreamJob:
    """Build a job that applies `transform` to each micro-batch and appends the result to `table`.

    Use `transform` for operations that streaming DataFrames do not support.
    """
    empty_df = stream_df.sparkSession.read.schema(stream_df.schema).parquet()
    table.declare(transform(empty_df).schema.toNullable().toDDL())
    return StreamJob(
        name,
        stream_df,
        lambda batch, batch_id: table.append(transform(batch), batch_id),
        table.progress_path,
        settings or {},
    )


def run_together(jobs: Sequence[StreamJob], trigger: str | None = None) -> None:
    """Run jobs concurrently until all finish. If one fails, stop the others and raise its error."""
    with ExitStack() as stack:
        running = []
        for job in jobs:
            running.append(job.start(trigger))
            stack.callback(running[-1].stop)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    logger.info("finished: %s", ", ".join(job.name for job in jobs))


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse and unpersist it on exit.

    Cached blocks are recomputed after executor loss. If the batch is already cached, the caller
    remains responsible for unpersisting it.
    """
    if batch.is_cached:
        yield batch
        return
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
