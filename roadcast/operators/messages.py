"""Encode readings as messages and decode them. All transforms are stateless, so they support batch and streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from roadcast.functions import wire


def _upload_reject_reason() -> Column:
    monitor_no = col("monitor_no")
    speed = col("speed")
    return (
        when(monitor_no.isNull(), "missing_monitor")
        .when(monitor_no < 0, "negative_monitor")
        .when(speed.isNull(), "missing_speed")
        .when(speed < 0, "negative_speed")
    )


def accepted_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploaded readings that are valid to publish, zero-padding ``monitor_no`` into ``monitor_id``."""
    valid_uploads = uploads.filter((col("monitor_no") >= 0) & (col("speed") >= 0))
    return valid_uploads.withColumn(
        "monitor_id", wire.zero_pad(col("monitor_no"), wire.MONITOR_DIGITS)
    )


def rejected_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploaded readings that fail validation, with a rejection ``reason``."""
    return uploads.withColumn("reason", _upload_reject_reason()).filter(
        col("reason").isNotNull()
    )


def encode(uploads: DataFrame) -> DataFrame:
    """Encode each accepted upload as a message with ``reading_id``, ``sent_at`` and ``payload``."""
    payload = wire.encode_payload(col("monitor_id"), col("speed"))
    return accepted_uploads(uploads).select(
        "reading_id", col("passed_at").alias("sent_at"), payload.alias("payload")
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed ``monitor_id`` and ``speed``, a ``valid`` flag, and a ``reason`` for invalid messages."""
    payload = col("payload")
    monitor_id = col("members.monitor_id")
    speed_text = col("members.speed")
    speed = wire.parse_speed(speed_text)
    has_id = monitor_id.isNotNull() & (monitor_id != "")
    is_valid = has_id & speed.isNotNull()
    reason = (
        when(is_valid, None)
        .when(col("members").isNull(), "malformed")
        .when(~has_id, "missing_id")
        .when(speed_text.isNull(), "missing_speed")
        .otherwise("bad_speed")
    )
    parsed = messages.withColumn("members", wire.parse_reading_fields(payload))
    # The explode blocks predicate pushdown, which would otherwise make each filter parse the payload again.
    parsed = parsed.withColumn("members", explode(array("members")))
    cleaned = parsed.withColumn(
        "members", when(col("members.malformed").isNull(), col("members"))
    )
    output_columns = {
        "monitor_id": monitor_id,
        "speed": speed,
        "valid": is_valid,
        "reason": reason,
    }
    return cleaned.withColumns(output_columns).drop("members")


def decode(messages: DataFrame) -> DataFrame:
    """Decode valid messages into readings, replacing ``payload`` with ``monitor_id`` and ``speed``."""
    return (
        validate_messages(messages).filter("valid").drop("payload", "valid", "reason")
    )


def rejected(messages: DataFrame) -> DataFrame:
    """Return the messages that ``decode`` filters out, with their original payload and a rejection ``reason``."""
    non_canonical = messages.filter(
        col("payload").isNull() | ~col("payload").rlike(wire.CANONICAL_PAYLOAD_PATTERN)
    )
    invalid = validate_messages(non_canonical).filter(~col("valid"))
    return invalid.select(
        "message_id", "producer_id", "arrived_at", "payload", "reason"
    )


def members(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per top-level JSON field, replacing ``payload`` with ``member`` and ``value``."""
    entries = explode(wire.parse_payload_fields(col("payload"))).alias(
        "member", "value"
    )
    return messages.select("*", entries).drop("payload")
