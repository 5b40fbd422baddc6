"""Helpers for converting and aggregating the array columns used by NumPy tasks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, posexplode, sort_array, struct


def as_matrix(table: pa.Table, column: str) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per table row."""
    return table[column].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def build_group_row(group: pa.Table, keys: Sequence[str], **values: object) -> pa.Table:
    """Build a single-row table from the group's keys and the given values."""
    return pa.table(
        {
            **{key: group[key][:1] for key in keys},
            **{name: [value] for name, value in values.items()},
        }
    )


def sum_arrays(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Sum arrays element-wise per group. Spark partially aggregates before the shuffle, so groups can be any size."""
    elements = df.select(*keys, posexplode(column).alias("i", "element"))
    totals = elements.groupBy(*keys, "i").agg(F.sum("element").alias("element"))
    return totals.groupBy(*keys).agg(
        sort_array(collect_list(struct("i", "element")))["element"].alias(column)
    )
