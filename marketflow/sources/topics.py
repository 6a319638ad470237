"""JSON message topics backed by a Kafka cluster or by a directory that emulates one."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from marketflow.endpoints import ENDPOINTS, TOPIC_PREFIX, Endpoint
from marketflow.operators.keyed import get_max_id, with_surrogate_ids
from marketflow.schemas import MESSAGE_POSITION, to_ddl
from marketflow.sources.files import HadoopFileSystem, stream_files

PARTITIONS_PER_TOPIC = 3
MESSAGE_COLUMNS = {
    "topic": "string",
    **MESSAGE_POSITION,
    "produced_at": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
}
MESSAGE_ORIGIN = {"run_id": "bigint", "record_no": "bigint"}

# Kafka producer delivery settings.
DELIVERY_OPTIONS = {
    "kafka.linger.ms": "50",
    # This client measures batch size in bytes: 500 messages of 1 KB each.
    "kafka.batch.size": str(500 * 1024),
    "kafka.compression.type": "lz4",
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.retry.backoff.ms": "500",
}


@dataclass(frozen=True)
class FlushLimits:
    """Batch size limits and flush interval for a consumer.

    Kafka batches are limited by `records`. File-backed topics are read in whole files, up to `bytes`
    per batch; the connector also flushes whenever the accumulated files hold `records` messages.
    """

    records: int | None = 10_000
    seconds: float = 120
    bytes: int | None = 100 * 1024 * 1024


# Large enough to saturate a cluster on a backlog, while bounding reprocessing after a failure.
BULK_LIMITS = FlushLimits(records=200_000_000, bytes=16 << 30)


@dataclass(frozen=True)
class TopicFolder:
    """Topics stored as Parquet under `path`, with one subdirectory per topic and batch."""

    spark: SparkSession
    path: str
    prefix: str = TOPIC_PREFIX
    partitions: int = PARTITIONS_PER_TOPIC

    def read(self, origin: bool = False) -> DataFrame:
        """Read all messages, including the source run ID and record number if `origin` is set."""
        columns = MESSAGE_COLUMNS | MESSAGE_ORIGIN if origin else MESSAGE_COLUMNS
        return self.spark.read.schema(to_ddl(columns)).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(
        self, endpoints: Sequence[Endpoint], limits: FlushLimits = BULK_LIMITS
    ) -> DataFrame:
        """Stream the endpoints' messages with their source `file`.

        Size-limited batches are not guaranteed to arrive in offset order.
        """
        reader = self.spark.readStream.format("parquet").schema(to_ddl(MESSAGE_COLUMNS))
        reader = reader.option("recursiveFileLookup", True)
        if limits.bytes:
            reader = reader.option("maxBytesPerTrigger", limits.bytes)
        stream_df = stream_files(self.spark, reader, self.path)
        messages_df = stream_df.selectExpr("*", "_metadata.file_path AS file")
        return messages_df.filter(
            messages_df["topic"].isin([e.topic(self.prefix) for e in endpoints])
        )

    def send(
        self, endpoint: Endpoint, messages_df: DataFrame, batch_token: str
    ) -> None:
        """Append messages to a topic with increasing offsets; idempotent per `batch_token`.

        The batch is written to a hidden staging directory, then renamed to include its last offset,
        so that it becomes visible to consumers atomically.
        """
        fs = HadoopFileSystem(self.spark, self.path)
        topic_dir = f"{self.path}/{endpoint.topic(self.prefix)}"
        batches = fs.children(topic_dir)
        if any(name.endswith(f"-{batch_token}") for name in batches):
            return
        last_offset = int(batches[-1].split("-")[0]) if batches else 0
        with_offsets_df = with_surrogate_ids(
            messages_df.orderBy(*MESSAGE_ORIGIN), "offset_no", after=last_offset
        )
        staging_dir = f"{topic_dir}/_{uuid.uuid4().hex}"
        timestamped_df = with_offsets_df.selectExpr(
            "*", "current_timestamp() AS produced_at"
        )
        timestamped_df.selectExpr(*MESSAGE_COLUMNS, *MESSAGE_ORIGIN).write.parquet(
            staging_dir
        )
        written_df = self.spark.read.schema(to_ddl(MESSAGE_POSITION)).parquet(
            staging_dir
        )
        last_offset = max(last_offset, get_max_id(written_df, "offset_no"))
        fs.rename(staging_dir, f"{topic_dir}/{last_offset:019d}-{batch_token}")


@dataclass(frozen=True)
class KafkaTopics:
    """Topics in a Kafka cluster. Requires the spark-sql-kafka package on the classpath."""

    spark: SparkSession
    servers: str
    prefix: str = TOPIC_PREFIX
    partitions: int = PARTITIONS_PER_TOPIC

    def read(self) -> DataFrame:
        """Read all retained messages from the five topics."""
        options = self.consumer_options(ENDPOINTS)
        return from_kafka_rows(
            self.spark.read.format("kafka").options(**options).load()
        )

    def stream(
        self, endpoints: Sequence[Endpoint], limits: FlushLimits = BULK_LIMITS
    ) -> DataFrame:
        """Stream the endpoints' messages, in offset order within each partition."""
        options = self.consumer_options(endpoints, limits)
        return from_kafka_rows(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def send(
        self, endpoint: Endpoint, messages_df: DataFrame, batch_token: str
    ) -> None:
        """Send messages at least once, with `batch_token` in a header for duplicate detection."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": endpoint.topic(self.prefix),
        }
        to_kafka_rows(messages_df, batch_token).write.format("kafka").save(
            **options, **DELIVERY_OPTIONS
        )

    def consumer_options(
        self, endpoints: Sequence[Endpoint], limits: FlushLimits = BULK_LIMITS
    ) -> dict[str, str]:
        """Build the Spark Kafka source options for the endpoints' topics."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(
                endpoint.topic(self.prefix) for endpoint in endpoints
            ),
            "startingOffsets": "earliest",
        }
        if limits.records:
            options["maxOffsetsPerTrigger"] = str(limits.records)
        return options


Topics = TopicFolder | KafkaTopics


def get_topic_folder(
    spark: SparkSession, data_dir: str, prefix: str = TOPIC_PREFIX
) -> TopicFolder:
    """Return the file-backed topics at their default path, alongside the warehouse tables."""
    return TopicFolder(spark, f"{data_dir}/topic_records.parquet", prefix)


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    return kafka_df.select(
        "topic", "partition", "offset", "timestamp", "key", "value"
    ).toDF(*MESSAGE_COLUMNS)


def to_kafka_rows(messages_df: DataFrame, batch_token: str) -> DataFrame:
    """Convert messages to rows for Spark's Kafka sink.

    Kafka only preserves ordering per producer, and the last message for a key must be its latest.
    All messages for a key are therefore sent by one task, in source order. Messages with a null or
    empty key need no ordering and are distributed across tasks.
    """
    return (
        messages_df.repartition(expr("if(length(msg_key) > 0, msg_key, msg_value)"))
        .sortWithinPartitions(*MESSAGE_ORIGIN)
        .selectExpr(
            "partition_no AS partition",
            "msg_key AS key",
            "msg_value AS value",
            f"array(named_struct('key', 'batch', 'value', binary('{batch_token}'))) AS headers",
        )
    )
