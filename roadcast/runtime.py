"""Cluster utilities for shared storage, lineage truncation that survives executor loss, and partition sizing."""

from __future__ import annotations

import math
import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

# Pickle the few functions that run in Python tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# A minute bucket takes about six bytes in Parquet, but over a hundred in each sort or hash table.
INPUT_BYTES_PER_TASK = 2 << 20
# Beyond this, scheduling overhead outweighs the benefit of smaller tasks, especially after a selective filter.
MAX_TASKS = 10_000


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session without one gets a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="roadcast-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """A new path for the tables of a named query: under ``spark.roadcast.output.dir`` if they are to be kept."""
    output_dir = spark.conf.get("spark.roadcast.output.dir", None)
    return (
        f"{output_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        if output_dir
        else new_scratch_path(spark, prefix)
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that plans can reuse it without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet table and read it back.

    Use this to truncate lineage in loops. A checkpoint would inherit the upstream plan's size estimate, which
    multiplies with every join, whereas a table gives the optimizer its actual size.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def staged_with_count(df: DataFrame, path: str | None = None) -> tuple[DataFrame, int]:
    """Like ``staged``, but also return the number of rows written."""
    observation = Observation()
    table = staged(df.observe(observation, count("*").alias("n")), path)
    return table, observation.get["n"]


def get_partition_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame, which would get too few tasks based on size alone."""
    return df.repartition(get_partition_count(df.sparkSession), *keys)


def repartition_by_input_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to one task per few MB of input files, ahead of a sort or high-cardinality aggregation.

    Spark sizes tasks by compressed bytes, which puts millions of narrow rows in one task. Here larger input produces
    more tasks instead of larger ones. A DataFrame that fits in one task or is not file-backed is returned unchanged.
    """
    spark = df.sparkSession
    bytes_per_task = int(
        spark.conf.get("spark.roadcast.task.inputBytes", str(INPUT_BYTES_PER_TASK))
    )
    n_partitions = min(
        math.ceil(_input_bytes(df) / bytes_per_task),
        max(MAX_TASKS, get_partition_count(spark)),
    )
    return (
        df.repartition(max(n_partitions, spark.sparkContext.defaultParallelism), *keys)
        if n_partitions > 1
        else df
    )


def _input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's source files. This uses Spark's existing listing, so no data is read."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    relations = (
        source.relation()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    return sum(
        relation.sizeInBytes()
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    )
