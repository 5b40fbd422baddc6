"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadcast.sources.commits import BatchId, CommitLog


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a streaming job.

    Attributes:
        checkpoint: Checkpoint directory on shared storage. A job restarted with it resumes where it stopped.
        catch_up: Process all available data and terminate, instead of running until stopped.
        trigger_seconds: Micro-batch trigger interval for a job that runs until stopped.
    """

    checkpoint: str
    catch_up: bool = False
    trigger_seconds: int = 5

    def append(self, name: str, rows: DataFrame, path: str) -> StreamingQuery:
        """Append a stream to a Parquet table with exactly-once semantics."""
        return self._start(
            name, rows.writeStream.format("parquet").option("path", path)
        )

    def for_each_batch(
        self, name: str, rows: DataFrame, handler: Callable[[DataFrame, BatchId], None]
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its ID. It must be idempotent, as batches can be replayed."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(
                batch_df, BatchId(query_id or f"{self.checkpoint}/{name}", batch_number)
            )

        return self._start(name, rows.writeStream.foreachBatch(process_batch))

    def follow(
        self, name: str, progress_log: CommitLog, step: Callable[[dict], dict]
    ) -> StreamingQuery:
        """On every trigger, call ``step`` with the state it last returned and commit the result if it changed.

        This lets a job poll a roadcast table by commit number. A file stream source would list the table's full history.
        """

        def on_tick(_batch_df: DataFrame, _batch_id: BatchId) -> None:
            commit_number, previous_state = progress_log.latest()
            if (new_state := step(previous_state)) != previous_state:
                progress_log.commit(commit_number + 1, new_state)

        ticks = (
            progress_log.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return self.for_each_batch(name, ticks, on_tick)

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if self.catch_up
            else {"processingTime": f"{self.trigger_seconds} seconds"}
        )
        return (
            writer.option("checkpointLocation", f"{self.checkpoint}/{name}")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the ``with`` block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
