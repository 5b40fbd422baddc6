"""Batch and streaming jobs that publish vehicle readings to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadcast.operators import messages
from roadcast.sources.commits import BatchId
from roadcast.sources.inputs import SCHEMAS
from roadcast.sources.tables import SnapshotTable, Table
from roadcast.sources.topic import Topic
from roadcast.streaming.schedule import Schedule, cached


class RejectedUploads(Table):
    """Dead-letter table for readings without a known monitor or speed."""

    schema = f"{SCHEMAS['vehicle_readings']}, reason string"


def publish_uploads(
    uploads: DataFrame, topic: Topic, rejects_table: SnapshotTable
) -> None:
    """Publish uploaded readings as messages, writing those without a known monitor or speed to ``rejects_table``.

    Publishing runs last because it is the only step that is not idempotent.
    """
    rejects_table.replace(messages.rejected_uploads(uploads))
    topic.publish(messages.encode(uploads))


def start_publishing(
    uploads: DataFrame, topic: Topic, rejects_table: RejectedUploads, schedule: Schedule
) -> StreamingQuery:
    """Start publishing a stream of readings. Delivery is exactly-once for a file sink and at-least-once for Kafka."""

    def publish_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            rejects_table.append(messages.rejected_uploads(batch_df), batch_id)
            topic.publish(messages.encode(batch_df), batch_id)

    return schedule.for_each_batch("publish", uploads, publish_batch)
