"""Output tables backed by plain Parquet files.

Each write goes to its own folder and becomes visible only once a commit references it. Writes are therefore atomic,
and an interrupted job cannot corrupt a table. Each table supports only one writer at a time.
"""

from __future__ import annotations

import time
import uuid
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    lit,
    max_by,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from roadcast.functions import clock
from roadcast.operators.spans import ALL_TIME, Span, in_any_span
from roadcast.runtime import repartition_by_input_size
from roadcast.sources import files
from roadcast.sources.commits import BatchId, CommitLog


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty, so joins with it are optimized away."""
    return spark.range(0).limit(0).to(StructType.fromDDL(schema))


class SnapshotTable:
    """A table that is fully overwritten on every run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.log = CommitLog(spark, f"{path}/_commits")
        self._opened: tuple[int, DataFrame | None] = (0, None)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write a new snapshot, then read it back and return it."""
        version = self.log.latest()[0] + 1
        folder = _unique_folder_name("snapshot", version)
        df.write.parquet(f"{self.path}/{folder}")
        self.log.commit(version, {"folder": folder, "schema": df.schema.jsonValue()})
        return self.read()

    def read(self) -> DataFrame | None:
        """Return the latest snapshot, or ``None`` if there is none. The same object is reused until the next commit."""
        version, metadata = self.log.latest()
        if version != self._opened[0]:
            reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
            self._opened = version, reader.parquet(f"{self.path}/{metadata['folder']}")
        return self._opened[1]


class PartitionFolder(NamedTuple):
    """A folder in the partition beginning at ``start`` (epoch seconds), with ``n_writes`` writes up to ``write_seq``."""

    start: int
    write_seq: int
    n_writes: int
    folder: str


class Table:
    """An append-only table. Subclasses define the schema and partitioning.

    Each commit records the folders of the days it modified and maps every other day to the last commit that modified
    it. This avoids listing the table directory, so the cost of reading or writing a time range is independent of the
    rest of the table.

    Attributes:
        schema: The table schema as a DDL string.
        time: The timestamp column to partition by, if any. Nulls go to the epoch partition.
        fan_in: The auto-compaction threshold. A write compacts a partition's newest folders once this many hold the
            same number of writes, and all of its folders once it has had no writes for this many commits.
        grace_seconds: How long folders replaced by compaction are retained for in-flight readers. After that, those
            written by this instance are deleted. Folders from earlier runs must be cleaned up manually.
    """

    schema: str
    time: str | None = None
    partition_seconds = clock.HOUR
    fan_in = 12
    grace_seconds = clock.HOUR

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.log = CommitLog(spark, f"{path}/_commits")
        self.fields = StructType.fromDDL(self.schema)
        self._own_folders: dict[str, set[str]] = {}
        self._merged_at: deque[tuple[float, str]] = deque()

    def append(self, df: DataFrame, batch: BatchId | None = None) -> int:
        """Append rows and return the write sequence number. Missing columns are set to null. Idempotent per batch."""
        version, metadata = self.log.latest()
        stream = batch and batch.stream
        last_batch_number, last_write_seq = metadata.get("batches", {}).get(
            stream, (None, None)
        )
        if batch and batch.number == last_batch_number:
            return last_write_seq
        audit_columns = {
            "origin": lit(stream).cast("string"),
            "write_seq": lit(version + 1).cast("bigint"),
        }
        if new_folders := self._write(
            df.to(self.fields).withColumns(audit_columns), version + 1
        ):
            parts = [
                PartitionFolder(start, version + 1, 1, folder)
                for start, folder in new_folders.items()
            ]
            self._commit(
                version,
                parts,
                [],
                {stream: (batch.number, version + 1)} if batch else {},
            )
            self.compact(everything=False)
        return version + 1

    def read(
        self, *spans: Span, narrow: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current rows in ``spans`` (default: all). ``narrow`` may filter out entire keys before the shuffle."""
        parts = self.parts(*spans)
        df = narrow(self._scan(parts, spans)) if narrow else self._scan(parts, spans)
        needs_dedup = len(parts) > len({part.start for part in parts})
        return (self._resolve(df) if needs_dedup else df).select(*self.fields.names)

    def writes(self, *spans: Span) -> DataFrame:
        """Return stored rows without deduplication, including ``write_seq`` and ``origin`` (source stream, if any)."""
        return self._scan(self.parts(*spans), spans)

    def written_since(self, write_seq: int) -> DataFrame:
        """Return the stored rows written at or after ``write_seq``."""
        metadata = self.log.latest()[1]
        days = [
            day
            for day, last_commit in metadata.get("days", {}).items()
            if last_commit >= write_seq
        ]
        parts = [
            part
            for part in self._parts_of(metadata, days)
            if part.write_seq >= write_seq
        ]
        return (
            self._scan(parts, ())
            .filter(col("write_seq") >= write_seq)
            .select(*self.fields.names)
        )

    def newest(self, df: DataFrame) -> DataFrame:
        """Drop rows superseded by other rows in ``df``. This is a no-op for append-only tables."""
        return df

    def days(self) -> list[Span]:
        """Return the UTC days that contain rows, in ascending order."""
        return [
            Span.of_period(day, clock.DAY)
            for day in sorted(map(int, self.log.latest()[1].get("days", ())))
        ]

    def parts(self, *spans: Span) -> list[PartitionFolder]:
        """Return the partition folders that overlap ``spans`` (default: all)."""

        def overlaps_spans(start: int, seconds: int) -> bool:
            return any(
                span.meets(Span.of_period(start, seconds))
                for span in spans or [ALL_TIME]
            )

        metadata = self.log.latest()[1]
        days = [
            day
            for day in metadata.get("days", ())
            if overlaps_spans(int(day), clock.DAY)
        ]
        return [
            part
            for part in self._parts_of(metadata, days)
            if overlaps_spans(part.start, self.partition_seconds)
        ]

    def compact(self, everything: bool = True) -> None:
        """Compact all partitions, or only those that are due if ``everything`` is false, dropping superseded rows."""
        version, metadata = self.log.latest()
        to_compact = {}
        for start, parts in _group_by_partition(
            self._parts_of(metadata, metadata.get("unmerged_days", ()))
        ).items():
            same_tier = [part for part in parts if part.n_writes == parts[-1].n_writes]
            if len(parts) > 1 and (
                everything or parts[-1].write_seq <= version - self.fan_in
            ):
                to_compact[start] = parts
            elif len(same_tier) >= self.fan_in:
                to_compact[start] = same_tier
        if to_compact:
            old_parts = [part for parts in to_compact.values() for part in parts]
            new_parts = [
                PartitionFolder(
                    start,
                    to_compact[start][-1].write_seq,
                    sum(part.n_writes for part in to_compact[start]),
                    folder,
                )
                for start, folder in self._write(
                    self._resolve(self._scan(old_parts, ())), version + 1
                ).items()
            ]
            self._commit(version, new_parts, old_parts, {})
            self._merged_at.extend(
                (time.monotonic(), part.folder) for part in old_parts
            )
            self.compact(everything=False)
        self._remove_own_merged_folders()

    def _resolve(self, df: DataFrame) -> DataFrame:
        """Apply ``newest`` to rows read from this table."""
        return self.newest(df)

    def _write(self, df: DataFrame, version: int) -> dict[int, str]:
        """Write rows and return each partition's new folder. Rebalancing coalesces small partitions and splits large ones."""
        partition_ts = (
            coalesce(self.time, clock.timestamp_literal(clock.EPOCH))
            if self.time
            else clock.timestamp_literal(clock.EPOCH)
        )
        start = unix_seconds(clock.period_start(partition_ts, self.partition_seconds))
        write_dir = _unique_folder_name("write", version)
        partition_columns = {"day": clock.utc_date(partition_ts), "from": start}
        df.withColumns(partition_columns).hint(
            "rebalance", *partition_columns
        ).write.partitionBy(*partition_columns).parquet(f"{self.path}/{write_dir}")
        partition_paths = files.glob_paths(
            self.spark, f"{self.path}/{write_dir}/day=*/from=*"
        )
        new_folders = {
            int(path.rpartition("=")[2]): path[path.rindex(write_dir) :]
            for path in partition_paths
        }
        if new_folders:
            self._own_folders[write_dir] = set(new_folders.values())
        else:
            files.remove(self.spark, f"{self.path}/{write_dir}")
        return new_folders

    def _commit(
        self,
        base_version: int,
        added: list[PartitionFolder],
        removed: list[PartitionFolder],
        batches: dict,
    ) -> None:
        metadata = self.log.note(base_version)
        modified_days = {_day_key(part) for part in added + removed}
        parts = sorted(
            {*self._parts_of(metadata, modified_days), *added} - set(removed)
        )
        unmerged_days = {
            _day_key(group[0])
            for group in _group_by_partition(parts).values()
            if len(group) > 1
        }
        new_metadata = {
            "parts": parts,
            "days": metadata.get("days", {})
            | dict.fromkeys(modified_days, base_version + 1),
            "unmerged_days": sorted(
                set(metadata.get("unmerged_days", ())) - modified_days | unmerged_days
            ),
            "batches": metadata.get("batches", {}) | batches,
        }
        self.log.commit(base_version + 1, new_metadata)

    def _parts_of(self, metadata: dict, days: Iterable[str]) -> list[PartitionFolder]:
        version_by_day = {
            day: metadata["days"][day]
            for day in days
            if day in metadata.get("days", ())
        }
        versioned_parts = (
            (version, PartitionFolder(*part))
            for version in set(version_by_day.values())
            for part in self.log.note(version)["parts"]
        )
        return sorted(
            part
            for version, part in versioned_parts
            if version_by_day.get(_day_key(part)) == version
        )

    def _scan(
        self, parts: Sequence[PartitionFolder], spans: Sequence[Span]
    ) -> DataFrame:
        schema = f"{self.schema}, origin string, write_seq bigint"
        if not parts:
            return empty_dataframe(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{part.folder}" for part in parts)
        )
        return (
            df.filter(in_any_span(spans, self.time) | col(self.time).isNull())
            if spans
            else df
        )

    def _remove_own_merged_folders(self) -> None:
        while (
            self._merged_at
            and self._merged_at[0][0] <= time.monotonic() - self.grace_seconds
        ):
            folder = self._merged_at.popleft()[1]
            write_dir = folder.partition("/")[0]
            if self._own_folders.get(write_dir) == {folder}:
                del self._own_folders[write_dir]
                files.remove(self.spark, f"{self.path}/{write_dir}")
            elif folder in self._own_folders.get(write_dir, ()):
                self._own_folders[write_dir].remove(folder)
                files.remove(self.spark, f"{self.path}/{folder}")


class KeyedTable(Table):
    """A table with upsert semantics: writing an existing key replaces its row.

    Attributes:
        key: The primary key columns. They must determine the value of the ``time`` column.
        newest_by: The ordering columns for deduplication. The row with the highest values is kept.
    """

    key: Sequence[str]
    newest_by: Sequence[str] = ["write_seq"]

    def upsert(self, df: DataFrame, batch: BatchId | None = None) -> int:
        """Insert or replace rows by key. ``df`` must have at most one row per key."""
        return self.append(df, batch)

    def merge(self, df: DataFrame) -> DataFrame:
        """Upsert rows and return the table with the ``action`` taken on each key: inserted, replaced or kept."""
        existing_df = self.writes()
        write_seq = self.upsert(df)
        upserted_df = self.written_since(write_seq).withColumn(
            "write_seq", lit(write_seq)
        )
        is_new = col("write_seq") == write_seq
        action = (
            when(bool_and(is_new), "inserted")
            .when(bool_or(is_new), "replaced")
            .otherwise("kept")
        )
        merged_df = self._resolve(
            existing_df.unionByName(upserted_df, allowMissingColumns=True),
            action.alias("action"),
        )
        return merged_df.select(*self.fields.names, "action")

    def newest(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        order_key = (
            struct(*self.newest_by) if len(self.newest_by) > 1 else self.newest_by[0]
        )
        latest_values = [
            max_by(name, order_key).alias(name)
            for name in df.columns
            if name not in self.key
        ]
        return df.groupBy(*self.key).agg(*latest_values, *extra_aggs)

    def _resolve(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Repartition by key, then deduplicate. Keys are unique per folder, so map-side aggregation would waste memory."""
        return self.newest(repartition_by_input_size(df, *self.key), *extra_aggs)


def _unique_folder_name(prefix: str, version: int) -> str:
    """Build a folder name with a random suffix, since a failed write may have used the same version."""
    return f"{prefix}={version:012d}-{uuid.uuid4().hex[:12]}"


def _day_key(part: PartitionFolder) -> str:
    return str(part.start // clock.DAY * clock.DAY)


def _group_by_partition(
    parts: Iterable[PartitionFolder],
) -> dict[int, list[PartitionFolder]]:
    partitions = defaultdict(list)
    for part in parts:
        partitions[part.start].append(part)
    return partitions
