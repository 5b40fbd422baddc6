"""A file-based commit log that makes multi-file writes atomic and tracks streaming progress."""

from __future__ import annotations

import json
import uuid
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import SparkSession

from roadcast.sources import files


class BatchId(NamedTuple):
    """Identifies a stream's micro-batch. After a restart, Spark may replay the last batch with the same ID."""

    stream: str
    number: int


class CommitLog:
    """A log of small, immutable JSON files numbered consecutively from 1. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._seen = 0
        self.note = lru_cache(maxsize=256)(self._read)

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its metadata, or ``(0, {})``. Uses exponential search to avoid listing files."""
        version, step = self._seen, 1
        while step:
            exists = files.exists(self.spark, self._file(version + step))
            version, step = (
                (version + step, 2 * step) if exists else (version, step // 2)
            )
        self._seen = version
        return version, self.note(version)

    def commit(self, version: int, metadata: dict) -> None:
        """Commit the metadata for the next version. Fails if another writer has already committed that version."""
        temp_path = f"{self.folder}/draft-{uuid.uuid4().hex}"
        files.write_text(self.spark, temp_path, json.dumps(metadata))
        files.rename(self.spark, temp_path, self._file(version))

    def _read(self, version: int) -> dict:
        return (
            json.loads(files.read_text(self.spark, self._file(version)))
            if version
            else {}
        )

    def _file(self, version: int) -> str:
        return f"{self.folder}/{version:012d}.json"
