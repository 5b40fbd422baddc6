"""Distributed ranking within groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id

from roadcast.runtime import checkpointed, get_partition_count


def add_group_rank(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based rank per group as ``place``. ``group_col`` must be non-null and ``order_by`` must have no ties.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned, numbered within each
    partition, and offset by the group's row count in preceding partitions. Sampling the range boundaries scans ``df``
    an extra time, so checkpoint expensive inputs first.
    """
    partitioned = df.repartitionByRange(
        get_partition_count(df.sparkSession), group_col, *order_by
    )
    with_range_id = checkpointed(
        partitioned.withColumn("range_id", spark_partition_id())
    )

    cumulative_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("range_id")
    )
    range_counts = with_range_id.groupBy(group_col, "range_id").count()
    offsets = range_counts.select(
        group_col, "range_id", (cumulative_count - col("count")).alias("offset")
    )

    local_rank = row_number().over(
        Window.partitionBy(group_col, "range_id").orderBy(*order_by)
    )
    group_rank = (col("offset") + local_rank).alias("place")
    return with_range_id.join(offsets, [group_col, "range_id"]).select(
        *df.columns, group_rank
    )
