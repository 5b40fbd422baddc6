"""Streaming aggregation that never drops late data.

A watermark bounds Spark's state by dropping late rows, and one skewed clock can make all other rows appear late. This
module uses the output table as the state instead: each micro-batch is aggregated, merged with the stored totals of the
affected hours, and committed together with its batch ID, so that it is counted exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from roadcast.operators.spans import Span, get_covering_spans
from roadcast.sources.commits import BatchId
from roadcast.sources.tables import KeyedTable, Table
from roadcast.streaming.schedule import Schedule, cached

# Called with the totals updated by a batch and the time spans that cover them.
BatchCallback = Callable[[DataFrame, list[Span]], None]


def start_running_totals(
    events: DataFrame,
    agg_exprs: Sequence[Column],
    table: KeyedTable,
    schedule: Schedule,
    then: BatchCallback | None = None,
    quarantine: Table | None = None,
) -> StreamingQuery:
    """Aggregate a stream by the table's key and upsert every total that changes.

    Only totals written by this stream are merged. Any other row with the same key is overwritten, so replaying a topic
    from a new checkpoint does not double count.

    Args:
        agg_exprs: Aggregate expressions. They also merge partial totals, so they must preserve their column names.
        then: Callback invoked after each upsert, and again if the batch is replayed.
        quarantine: Table for events that are not ``valid``. They pass through the same aggregation, each as its own
            group, so that the source is read only once.
    """
    rejected_struct = (
        when(~col("valid"), struct(*quarantine.fields.names))
        if quarantine
        else lit(None).cast("int")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        aggregated = batch_df.groupBy(
            *table.key, rejected_struct.alias("rejected")
        ).agg(*agg_exprs, count("*").alias("n_events"))
        with cached(aggregated):
            if quarantine:
                duplicate_index = explode(sequence(lit(1), "n_events"))
                quarantine.append(
                    aggregated.filter("rejected IS NOT NULL").select(
                        "rejected.*", duplicate_index
                    ),
                    batch_id,
                )
            totals = aggregated.filter("rejected IS NULL").select(*table.fields.names)
            if not (spans := get_covering_spans(totals, table.time)):
                return
            write_seq = table.upsert(
                (
                    merge_stored_totals(totals, spans, batch_id)
                    if table.parts(*spans)
                    else totals
                ),
                batch_id,
            )
        if then:
            then(table.written_since(write_seq), spans)

    def merge_stored_totals(
        totals: DataFrame, spans: list[Span], batch_id: BatchId
    ) -> DataFrame:
        stored_totals = table.newest(
            table.writes(*spans).filter(col("origin") == batch_id.stream)
        )
        combined = totals.withColumn("changed", lit(True)).union(
            stored_totals.select(*totals.columns, lit(False))
        )
        return (
            combined.groupBy(*table.key)
            .agg(*agg_exprs, bool_or("changed").alias("changed"))
            .filter("changed")
        )

    return schedule.for_each_batch("totals", events, upsert_batch)
