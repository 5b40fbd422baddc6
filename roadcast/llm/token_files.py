"""Count tokens per document in flat, unindexed token files."""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from roadcast.llm.tables import stage
from roadcast.runtime import repartition_for_parallelism


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file`` path and ``n_bytes`` of each file in a directory or glob, without reading its contents."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path AS file", "length AS n_bytes")
    )


def resolve_file_system(file: str) -> tuple[FileSystem, str]:
    """Resolve a Spark file path to an Arrow file system and path. Arrow is needed as Spark has no byte-range reader."""
    is_uri = re.match(r"\w+:/", file)
    return FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", file), safe=":/@") if is_uri else file
    )


def count_tokens(
    files: DataFrame, end_id: int, dtype: str = "<u2", block_tokens: int = 2**23
) -> DataFrame:
    """Count the tokens of each document in files of raw token ids, where ``end_id`` terminates a document.

    Files are split into blocks that tasks scan independently, so one huge file is as fast as many small ones, and a
    document may span any number of blocks. A prefix scan over one summary row per block then gives each block the
    number of preceding documents and the start offset of the document that continues into it.

    Two consecutive end ids produce a one-token document. Tokens after a file's last end id form a document that is not
    ``terminated``, and the bytes of a truncated final id are ignored. Duplicate file entries are read once. Empty
    files, rows with a null path or size, and empty input produce no rows. Extra columns are ignored.

    Args:
        files: DataFrame with ``file`` and ``n_bytes``, as returned by ``list_token_files``.
        dtype: NumPy dtype string giving the width and byte order of a token id.

    Returns:
        One row per document: ``file``, ``doc_no`` and ``first_token`` (both zero-based within the file), ``n_tokens``
        (including the end id), and ``terminated``.
    """
    bytes_per_token = np.dtype(dtype).itemsize
    file_sizes = files.groupBy("file").agg(
        expr(f"max(n_bytes) div {bytes_per_token}").alias("file_tokens")
    )
    block_offsets = sequence(
        lit(0).cast("long"), col("file_tokens") - 1, lit(block_tokens)
    )
    blocks = file_sizes.filter("file IS NOT NULL AND file_tokens > 0").withColumn(
        "block", explode(block_offsets)
    )

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.to_pylist()):
                fs, path = resolve_file_system(row["file"])
                n_tokens = min(block_tokens, row["file_tokens"] - row["block"])
                with fs.open_input_file(path) as source:
                    ids = np.frombuffer(
                        source.read_at(
                            n_tokens * bytes_per_token, row["block"] * bytes_per_token
                        ),
                        dtype,
                        n_tokens,
                    )
                end_offsets = row["block"] + 1 + np.flatnonzero(ids == end_id)
                yield batch.slice(i, 1).append_column(
                    "ends", pa.ListArray.from_arrays([0, len(end_offsets)], end_offsets)
                )

    schema = "file string, file_tokens long, block long, ends array<long>"
    scanned_blocks = stage(
        repartition_for_parallelism(blocks, "file", "block").mapInArrow(
            find_document_ends, schema
        )
    )

    summaries = scanned_blocks.select(
        "file",
        "block",
        size("ends").alias("n_ends"),
        array_max("ends").alias("last_end"),
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = summaries.select(
        "file",
        "block",
        coalesce(F.sum("n_ends").over(preceding_window), lit(0)).alias("docs_before"),
        coalesce(F.max("last_end").over(preceding_window), lit(0)).alias("open_since"),
    )

    file_end = when(
        col("block") + block_tokens >= col("file_tokens"), col("file_tokens")
    )
    bounds = arrays_zip(
        array_prepend("ends", col("open_since")).alias("start"),
        array_append("ends", file_end).alias("end"),
    )
    blocks_with_stats = scanned_blocks.join(prefix_stats, ["file", "block"]).withColumn(
        "n_ends", size("ends")
    )
    documents = blocks_with_stats.select(
        "file", "docs_before", "n_ends", posexplode(bounds).alias("place", "span")
    )
    return documents.filter("span.end > span.start").select(
        "file",
        (col("docs_before") + col("place")).alias("doc_no"),
        col("span.start").alias("first_token"),
        (col("span.end") - col("span.start")).alias("n_tokens"),
        (col("place") < col("n_ends")).alias("terminated"),
    )
