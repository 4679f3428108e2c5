"""Topic sources that read from a Kafka broker or a Parquet archive using a common message schema."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.sources.files import HadoopFileSystem

# `topic` comes last to match Spark's column order when an archive is partitioned by topic.
MESSAGE_SCHEMA = "msg_key binary, msg_value binary, msg_partition int, msg_offset bigint, msg_time timestamp, topic string"
MESSAGE_COLUMNS = (
    "msg_key",
    "msg_value",
    "msg_partition",
    "msg_offset",
    "msg_time",
    "topic",
)
POSITION_COLUMNS = ("msg_partition", "msg_offset")


class Topics(Protocol):
    """A source of messages in `MESSAGE_SCHEMA`. Reads all topics if none are specified."""

    spark: SparkSession

    def read(self, *topics: str) -> DataFrame:
        """Read the currently available messages as a batch DataFrame."""

    def stream(self, *topics: str) -> DataFrame:
        """Stream messages, starting from the earliest offsets."""


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if HadoopFileSystem(spark).is_file(path):
        # The file source treats a literal path as a directory, but accepts a glob that matches a file.
        directory, separator, filename = re.sub(
            r"([\\{}\[\]*?,])", r"\\\1", path
        ).rpartition("/")
        path = f"{directory}{separator}{{{filename}}}"
    return spark.readStream.schema(schema).options(**(options or {})).parquet(path)


@dataclass(frozen=True)
class ArchivedTopics:
    """A topic source backed by Parquet. `options`, such as `maxBytesPerTrigger`, are passed to the file source."""

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, *topics: str) -> DataFrame:
        return self._select(
            self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path), topics
        )

    def stream(self, *topics: str) -> DataFrame:
        return self._select(
            parquet_stream(self.spark, self.path, MESSAGE_SCHEMA, self.options), topics
        )

    @staticmethod
    def _select(messages_df: DataFrame, topics: tuple[str, ...]) -> DataFrame:
        filtered_df = (
            messages_df.where(F.col("topic").isin(*topics)) if topics else messages_df
        )
        return filtered_df.select(*MESSAGE_COLUMNS)


@dataclass(frozen=True)
class KafkaTopicSource:
    """A topic source backed by a Kafka cluster. Requires Spark's `spark-sql-kafka-0-10` package.

    `options`, such as credentials or `maxOffsetsPerTrigger`, are passed to the connector. Set the
    `minPartitions` option to split a partition skewed by a hot key across several tasks.
    """

    spark: SparkSession
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, *topics: str) -> DataFrame:
        return from_kafka_columns(
            self.spark.read.load(format="kafka", **self.subscription(*topics))
        )

    def stream(self, *topics: str) -> DataFrame:
        return from_kafka_columns(
            self.spark.readStream.load(format="kafka", **self.subscription(*topics))
        )

    def subscription(self, *topics: str) -> dict[str, str]:
        """Build the connector options for reading `topics`, from the earliest offsets by default."""
        subscribe_option = (
            {"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}
        )
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "startingOffsets": "earliest",
            **subscribe_option,
            **self.options,
        }


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match `MESSAGE_SCHEMA`."""
    return kafka_df.select(
        "key", "value", "partition", "offset", "timestamp", "topic"
    ).toDF(*MESSAGE_COLUMNS)
