"""Fault injection helpers that simulate executor loss by repeatedly dropping shuffle output during a query."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tests.compare import assert_tables_equal


def lose_shuffle_output(spark: SparkSession) -> None:
    """Unregister all shuffle output on a local session's only executor, forcing stages to be recomputed."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def assert_recovers_from_shuffle_loss(
    spark: SparkSession, query: Callable[[SparkSession, str], DataFrame], data_dir: str
) -> None:
    """Assert that the query result is unchanged when all shuffle output is dropped after each job starts."""
    expected = query(spark, data_dir).toArrow()
    finished = Event()

    def inject_shuffle_loss() -> int:
        tracker = spark.sparkContext.statusTracker()
        seen_job_ids = set()
        while not finished.wait(0.005):
            if new_job_ids := set(tracker.getActiveJobsIds()) - seen_job_ids:
                lose_shuffle_output(spark)
                seen_job_ids |= new_job_ids
        return len(seen_job_ids)

    with ThreadPoolExecutor(1) as pool:
        job_count_future = pool.submit(inject_shuffle_loss)
        try:
            actual = query(spark, data_dir).toArrow()
        finally:
            finished.set()
    assert job_count_future.result() > 1 and len(expected)
    assert_tables_equal(actual, expected)
