"""Message topics that the listener publishes to and the consumers read from.

A topic is backed by Kafka or by a directory of record files. Both expose the same schema, so jobs
are independent of the backend.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.clock import MICROSECOND_TIMESTAMP_OPTIONS
from trendloom.sources.files import OwnedFolder, SharedPath

RECORD_SCHEMA = (
    "partition_id bigint, record_offset bigint, record_ts timestamp, appended_at timestamp, "
    "record_key binary, payload binary"
)

_KAFKA_SCHEME = "kafka://"
_EVENT_TIME_HEADER = "record_ts"
# Number of low bits that `monotonically_increasing_id` uses for the row number within a partition.
_ROW_NUMBER_BITS = 33


class Topic(Protocol):
    """A log of records that conform to `RECORD_SCHEMA`."""

    def stream(self) -> DataFrame:
        """Stream all records, starting from the earliest offset."""

    def read(self) -> DataFrame:
        """Read the currently available records as a batch."""

    def send(self, records: DataFrame, producer_id: str, batch_id: int) -> bool:
        """Append a batch of `record_key`, `payload` and `record_ts` rows.

        Return False if the batch was skipped because it had already been sent.
        """


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a directory or a single file as a streaming DataFrame."""
    if SharedPath(spark, path).is_file():
        # The file source only accepts directories and globs, so convert the file name to a glob.
        path = re.sub(r"[^/]+\Z", r"{\g<0>}", path)
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(recursiveFileLookup="true", **options).load(path)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet, ORC or JSON files under one path.

    `options`, such as `maxBytesPerTrigger`, are passed to Spark's file source. Set `partitions` to
    repartition the stream when micro-batches have too few files for good parallelism.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int | None = None

    def create(self) -> "FolderTopic":
        """Create the directory so that consumers can start before the first record is sent."""
        topic_dir = SharedPath(self.spark, self.path)
        if not topic_dir.exists():
            topic_dir.make_folder()
        return self

    def stream(self) -> DataFrame:
        options = {**MICROSECOND_TIMESTAMP_OPTIONS, **self.options}
        records = stream_files(
            self.spark, self.path, RECORD_SCHEMA, self.file_format, **options
        )
        if self.partitions:
            return records.repartition(self.partitions, "partition_id", "record_offset")
        return records

    def read(self) -> DataFrame:
        reader = self.spark.read.format(self.file_format).schema(RECORD_SCHEMA)
        return reader.options(
            recursiveFileLookup="true", **MICROSECOND_TIMESTAMP_OPTIONS
        ).load(self.path)

    def send(self, records: DataFrame, producer_id: str, batch_id: int) -> bool:
        """Append a batch atomically and idempotently."""
        topic_dir = SharedPath(self.spark, self.path)
        batch_dir = topic_dir / f"{producer_id}-{batch_id:012d}"
        if batch_dir.exists():
            return False
        row_number = F.monotonically_increasing_id().bitwiseAND(
            (1 << _ROW_NUMBER_BITS) - 1
        )
        output_df = records.select(
            F.spark_partition_id().cast("bigint").alias("partition_id"),
            (row_number + (batch_id << _ROW_NUMBER_BITS)).alias("record_offset"),
            "record_ts",
            F.current_timestamp().alias("appended_at"),
            "record_key",
            "payload",
        )
        # Spark's readers skip names that begin with an underscore.
        staging_dir = OwnedFolder.under(topic_dir, "_sending")
        output_df.write.format(self.file_format).options(
            **MICROSECOND_TIMESTAMP_OPTIONS
        ).save(str(staging_dir))
        staging_dir.publish_as(batch_dir)
        return True


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the `spark-sql-kafka-0-10` package."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka")
        return from_kafka(reader.options(**self.source_options()).load())

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.source_options()).load()
        )

    def send(self, records: DataFrame, producer_id: str, batch_id: int) -> bool:
        """Append a batch with at-least-once delivery.

        Spark's Kafka sink is not transactional, so a partially written batch is resent in full.
        """
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        to_kafka(records).write.format("kafka").options(**options).save()
        return True


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema.

    The sink cannot set a timestamp, so the event time is stored in a header.
    """
    event_time_header = F.struct(
        F.lit(_EVENT_TIME_HEADER).alias("key"),
        F.unix_micros("record_ts").cast("string").cast("binary").alias("value"),
    )
    return records.select(
        F.col("record_key").alias("key"),
        F.col("payload").alias("value"),
        F.array(event_time_header).alias("headers"),
    )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to `RECORD_SCHEMA`.

    The event time falls back to the Kafka timestamp if its header is missing.
    """
    header = F.get(
        F.filter("headers", lambda entry: entry["key"] == _EVENT_TIME_HEADER), 0
    )
    event_time = F.timestamp_micros(header["value"].cast("string").try_cast("bigint"))
    return kafka_df.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.coalesce(event_time, "timestamp").alias("record_ts"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").alias("record_key"),
        F.col("value").alias("payload"),
    )


def open_topic(spark: SparkSession, broker: str, name: str, **options: str) -> Topic:
    """Open topic `name` on `broker`, which is `kafka://host:port[,host:port]` or a directory."""
    if broker.startswith(_KAFKA_SCHEME):
        return KafkaTopic(spark, broker.removeprefix(_KAFKA_SCHEME), name, options)
    return FolderTopic(
        spark, str(SharedPath(spark, broker) / name), options=options
    ).create()
