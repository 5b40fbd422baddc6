"""Publishing, decoding and profiling messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcast.jobs.publish import publish_uploads
from roadcast.operators import messages
from roadcast.runtime import new_output_path
from roadcast.sources.inputs import Inputs
from roadcast.sources.tables import SnapshotTable
from roadcast.sources.topic import FolderTopic


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readings that monitors buffered while offline, and return the messages as stored in the topic."""
    output_dir = new_output_path(spark, "publish")
    topic = FolderTopic(spark, f"{output_dir}/topic")
    publish_uploads(
        Inputs(spark, data_dir).table("vehicle_readings"),
        topic,
        SnapshotTable(spark, f"{output_dir}/rejects"),
    )
    return topic.published_readings()


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic into typed vehicle readings, keeping messages with an ID and an unsigned integer speed."""
    return Inputs(spark, data_dir).readings


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that cannot be decoded, with the rejection reason, so that their producers can be fixed."""
    quarantine = SnapshotTable(spark, new_output_path(spark, "quarantine"))
    return quarantine.replace(
        messages.rejected(Inputs(spark, data_dir).table("traffic_messages"))
    )
