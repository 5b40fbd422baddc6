"""Named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``. To set output paths yourself, call the
jobs in ``roadcast.jobs`` and ``roadcast.streaming``.
"""
