"""Message topics backed by Kafka or by a Parquet directory with the ``traffic_messages`` schema."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
)

from roadcast.runtime import get_partition_count
from roadcast.sources import files
from roadcast.sources.commits import BatchId, CommitLog
from roadcast.sources.inputs import read_table, stream_table

KAFKA_SCHEME = "kafka://"
DEFAULT_TOPIC = "traffic"
# A message_id packs the Kafka offset into its low bits and the partition into its high bits.
OFFSET_BITS = 48
# monotonically_increasing_id() stores the row number within a partition in its low 33 bits.
ROWS_PER_PARTITION = 2**33


@dataclass
class FolderTopic:
    """A file-backed topic. ``options``, such as ``maxFilesPerTrigger``, are passed to the file stream source."""

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._sent = CommitLog(self.spark, f"{self.path}/_commits")
        self._lowest_id: int | None = None

    def publish(
        self, encoded_readings: DataFrame, batch: BatchId | None = None
    ) -> None:
        """Append encoded readings as records with unique IDs. Each micro-batch is published exactly once.

        Roadside units assign IDs upwards from 0, so these IDs count down from below the topic's minimum ID.
        Files are staged in a hidden directory, committed, then moved into place. A restart completes pending moves.
        """
        version, last_metadata = self._sent.latest()
        self._release(last_metadata)
        if batch and last_metadata.get("batch") == list(batch):
            return
        if self._lowest_id is None:
            min_stored_id = (
                self.read().agg(F.min("message_id")).first()[0]
                if files.exists(self.spark, self.path)
                else None
            )
            self._lowest_id = min(min_stored_id or 0, 0)
        lowest_id = min(self._lowest_id, last_metadata.get("lowest_id", 0))
        n_tasks = get_partition_count(self.spark)

        id_offset = (
            monotonically_increasing_id() % ROWS_PER_PARTITION * n_tasks
            + spark_partition_id()
        )
        records = encoded_readings.coalesce(n_tasks).select(
            (lowest_id - 1 - id_offset).alias("message_id"),
            lit(None).cast("bigint").alias("producer_id"),
            "sent_at",
            current_timestamp().alias("arrived_at"),
            "payload",
            "reading_id",
        )
        outbox = f"_outbox/{uuid.uuid4().hex}"
        observation = Observation()
        records.observe(
            observation, F.min("message_id").alias("lowest_id")
        ).write.parquet(f"{self.path}/{outbox}")
        metadata = {
            "batch": batch,
            "outbox": outbox,
            "lowest_id": observation.get["lowest_id"] or lowest_id,
        }
        self._sent.commit(version + 1, metadata)
        self._release(metadata)
        files.remove(self.spark, f"{self.path}/{outbox}")

    def _release(self, metadata: dict) -> None:
        for file in (
            files.glob_paths(self.spark, f"{self.path}/{metadata['outbox']}/*.parquet")
            if metadata
            else ()
        ):
            files.rename(self.spark, file, f"{self.path}/{posixpath.basename(file)}")

    def read(self) -> DataFrame:
        return read_table(self.spark, "traffic_messages", self.path)

    def published_readings(self) -> DataFrame:
        """Return the records written by ``publish``, identified by a ``reading_id`` column that consumers ignore."""
        records = self.spark.read.schema(
            "reading_id bigint, sent_at timestamp, payload string"
        ).parquet(self.path)
        return records.filter(col("reading_id").isNotNull())

    def stream(self) -> DataFrame:
        """Stream the topic. A null ``arrived_at`` defaults to the file modification time, which is stable on replay."""
        records = stream_table(
            self.spark, "traffic_messages", self.path, **self.options
        )
        return records.withColumn(
            "arrived_at", coalesce("arrived_at", "_metadata.file_modification_time")
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which receives ``options`` such as ``kafka.acks``."""

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(
        self, encoded_readings: DataFrame, batch: BatchId | None = None
    ) -> None:
        """Publish readings with at-least-once delivery. The broker assigns offsets and cannot detect a replayed batch."""
        to_kafka_records(encoded_readings).write.format("kafka").options(
            **self._options(topic=self.name)
        ).save()

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self._reading_options()).load()
        )

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**self._reading_options())
            .load()
        )

    def _reading_options(self) -> dict[str, str]:
        return self._options(
            subscribe=self.name, includeHeaders="true", startingOffsets="earliest"
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Return a ``KafkaTopic`` for a ``kafka://<servers>/<name>`` location, otherwise a ``FolderTopic``."""
    if not location.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, location, options or {})
    servers, _, name = location.removeprefix(KAFKA_SCHEME).partition("/")
    return KafkaTopic(spark, servers, name or DEFAULT_TOPIC, options or {})


def to_kafka_records(encoded_readings: DataFrame) -> DataFrame:
    """Build Kafka records with a ``sent_at`` header. Records are unkeyed to avoid partition skew from busy monitors."""
    sent_at = unix_micros("sent_at").cast("string").cast("binary")
    headers = array(struct(lit("sent_at").alias("key"), sent_at.alias("value")))
    return encoded_readings.select(
        col("payload").alias("value"), headers.alias("headers")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, dropping the key and using the record timestamp as ``arrived_at``."""

    def parse_bigint_header(name: str) -> Column:
        header = get(F.filter("headers", lambda candidate: candidate["key"] == name), 0)
        return header["value"].cast("string").try_cast("bigint")

    return records.select(
        (shiftleft(col("partition").cast("bigint"), OFFSET_BITS) + col("offset")).alias(
            "message_id"
        ),
        parse_bigint_header("producer_id").alias("producer_id"),
        timestamp_micros(parse_bigint_header("sent_at")).alias("sent_at"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("payload"),
    )
