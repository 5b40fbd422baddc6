"""Helpers for processing Arrow batches in size-bounded chunks within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

CHUNK_SIZE = 2**20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def chunk_slices(
    values: pa.Array, size: int = CHUNK_SIZE, per_row: int = 64
) -> list[slice]:
    """Return slices that split a string or list array into chunks of about ``size`` bytes or elements.

    Each row adds an overhead of ``per_row``. A row larger than ``size`` gets its own chunk.
    """
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    row_sizes = lengths.fill_null(0).to_numpy().astype(np.int64) + per_row
    boundaries = {
        *find_run_boundaries(np.cumsum(row_sizes) // size),
        *(np.flatnonzero(row_sizes > size) + 1).tolist(),
    }
    return [slice(*bounds) for bounds in pairwise(sorted(boundaries))]


def find_run_boundaries(keys: np.ndarray) -> list[int]:
    """Return the start index of each run of equal keys, followed by the end index of the last run."""
    return (
        [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if len(keys)
        else []
    )


def make_arrow_udf(
    func: Callable[..., object], return_type: pa.DataType, **chunk_limits: int
) -> Callable[..., Column]:
    """Wrap an array function that returns one result per row as an Arrow UDF, chunked by its first argument's size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for chunk in chunk_slices(arrays[0], **chunk_limits):
                results = func(*(array[chunk] for array in arrays))
                yield (
                    results
                    if isinstance(results, pa.Array)
                    else pa.array(results, return_type)
                )

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, from_arrow_type(return_type))


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[list]], schema: pa.Schema
) -> DataFrame:
    """Flat-map ``func`` over chunks sized by the ``text`` column. It yields each output batch as a list of columns."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                for columns in func(batch[chunk]):
                    yield pa.record_batch(columns, schema=schema)

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply, from_arrow_schema(schema))


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[list]],
    schema: pa.Schema,
    rows_per_chunk: int,
) -> DataFrame:
    """Repartition by an integer key and apply ``func`` to chunks of whole groups, about ``rows_per_chunk`` rows each.

    Unlike ``applyInArrow``, this has low per-group overhead. The caller must bound the size of each group.
    """

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            start = 0
            for boundary in find_run_boundaries(batch[key].to_numpy())[:-1]:
                if boundary - start >= rows_per_chunk:
                    yield batch[start:boundary]
                    start = boundary
            pending = [batch[start:]]
        yield from filter(len, pending)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for columns in func(chunk):
                yield pa.record_batch(columns, schema=schema)

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(apply, from_arrow_schema(schema))
    )


def pack_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(
        np.int64
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB unless configured. At Spark's 64 MB default, each worker uses several times that."""
    spark.conf.set(
        _MAX_BATCH_BYTES_CONF,
        spark.conf.get(_MAX_BATCH_BYTES_CONF, str(4 * CHUNK_SIZE)),
    )
