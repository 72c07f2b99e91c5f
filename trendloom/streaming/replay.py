"""Replay a stored log into a new topic in several deliveries to simulate a live broker."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.sources.files import SharedPath
from trendloom.sources.topics import FolderTopic, Topic
from trendloom.sources.workspace import new_work_path
from trendloom.streaming.jobs import StreamJob

_DELIVERY_PREFIX = "delivery="
# A log in arrival order yields few files per delivery. Small row groups allow parallel reads.
_SPLITTABLE_PARQUET_OPTIONS = {"parquet.block.size": str(2 << 20)}


def bucket_by_time(log: DataFrame, time_col: str, n_buckets: int) -> Column:
    """Return a zero-based index into equal-width, right-inclusive buckets of `time_col`."""
    micros = F.unix_micros(time_col)
    min_ts, max_ts = (
        bound or 0 for bound in log.agg(F.min(micros), F.max(micros)).first()
    )
    upper_bounds = [
        min_ts + (max_ts - min_ts) * i // n_buckets for i in range(1, n_buckets)
    ]
    return sum(((micros > bound).cast("int") for bound in upper_bounds), F.lit(0))


class Replay:
    """Stages a log partitioned by `delivery_id` and publishes the partitions to `topic` in order.

    A delivery may contain any number of files. It is published with a single rename, so a job
    reads all of it in one micro-batch.
    """

    def __init__(self, log: DataFrame, delivery_id: Column):
        spark = log.sparkSession
        work_dir = SharedPath(spark, new_work_path(spark, "replay"))
        self._waiting = work_dir / "waiting"
        self._delivered = work_dir / "topic"
        deliveries = log.withColumn("delivery", delivery_id)
        deliveries.write.options(**_SPLITTABLE_PARQUET_OPTIONS).partitionBy(
            "delivery"
        ).parquet(str(self._waiting))
        partition_dirs = [
            name for name in self._waiting.names() if name.startswith(_DELIVERY_PREFIX)
        ]
        self._pending = sorted(
            partition_dirs, key=lambda name: int(name.removeprefix(_DELIVERY_PREFIX))
        )
        self.topic = FolderTopic(spark, str(self._delivered)).create()

    @classmethod
    def in_arrival_order(cls, log: DataFrame, n_deliveries: int = 3) -> "Replay":
        """Create a replay that splits the log into equal intervals of arrival time."""
        return cls(log, bucket_by_time(log, "appended_at", n_deliveries))

    def deliver_next(self) -> bool:
        """Publish the next delivery to the topic. Return False if none remain."""
        if not self._pending:
            return False
        partition_dir = self._pending.pop(0)
        (self._waiting / partition_dir).publish_as(self._delivered / partition_dir)
        return True

    def feed(self, job: StreamJob) -> None:
        """Run a job on the remaining deliveries, finishing each before publishing the next."""
        query = job.start(trigger="0 seconds")
        try:
            while self.deliver_next():
                query.processAllAvailable()
        finally:
            query.stop()

    def feed_in_runs(self, job: StreamJob) -> None:
        """Simulate one scheduled run per remaining delivery, each resuming from the checkpoint."""
        while self.deliver_next():
            job.run()


def run_in_batches(
    log_topic: FolderTopic,
    job_factory: Callable[[Topic], StreamJob],
    n_batches: int = 3,
) -> None:
    """Process a stored log in several batches, for jobs that do not depend on batch order.

    The log is read in place, and is only copied first if it has fewer files than batches.
    """
    records = log_topic.read()
    if files_per_batch := len(records.inputFiles()) // n_batches:
        options = {**log_topic.options, "maxFilesPerTrigger": str(files_per_batch)}
        job_factory(replace(log_topic, options=options)).run()
    else:
        replay = Replay.in_arrival_order(records, n_batches)
        replay.feed_in_runs(
            job_factory(replace(replay.topic, partitions=log_topic.partitions))
        )
