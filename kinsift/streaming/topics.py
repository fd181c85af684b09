"""File-backed and Kafka topics for passing binary `key`/`value` messages between streaming queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from kinsift.streaming.inputs import watch_folder
from kinsift.streaming.runner import Pace

MESSAGE_SCHEMA = "key binary, value binary"

_KAFKA_PREFIX = "kafka://"


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, with exactly-once delivery."""

    path: str

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes `messages` to the topic."""
        return messages.writeStream.format("parquet").option("path", self.path)

    def subscribe(self, spark: SparkSession, pace: Pace) -> DataFrame:
        """Stream all messages from the beginning of the topic."""
        return watch_folder(spark, self.path, "parquet", MESSAGE_SCHEMA, pace)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages published so far as a static DataFrame."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which is at-least-once and may republish a batch on failure."""

    servers: str
    name: str

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes `messages` to the topic."""
        return messages.writeStream.format("kafka").options(**self._options("topic"))

    def subscribe(self, spark: SparkSession, pace: Pace) -> DataFrame:
        """Stream all messages from the earliest offset."""
        reader = spark.readStream.format("kafka").options(
            **self._options("subscribe"), startingOffsets="earliest"
        )
        return (
            reader.option("maxOffsetsPerTrigger", pace.messages_per_batch)
            .load()
            .select("key", "value")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages published so far as a static DataFrame."""
        return (
            spark.read.format("kafka")
            .options(**self._options("subscribe"))
            .load()
            .select("key", "value")
        )

    def _options(self, topic_option: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, topic_option: self.name}


Topic = FolderTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]/name`, or a `FolderTopic` for any other address."""
    if not address.startswith(_KAFKA_PREFIX):
        return FolderTopic(address)
    servers, _, name = address.removeprefix(_KAFKA_PREFIX).partition("/")
    if not (servers and name):
        raise ValueError(f"{address!r} does not name both servers and a topic")
    return KafkaTopic(servers, name)
