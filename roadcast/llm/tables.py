"""DataFrame helpers shared by the corpus operators: document keys, staging, and skew-resistant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    getbit,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from roadcast.runtime import staged

KEY = ["doc", "version"]
N_SALTS = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> list[Column]:
    """Return the ``KEY`` columns used to identify and order documents.

    Documents are ordered by ``doc_id``. A null id sorts with the largest possible id but remains distinct from it.
    Different texts with the same id are separate documents, ordered by hash. Rows with the same id and text share a key.
    """
    doc = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return [
        doc.alias("doc"),
        xxhash64("text", when(isnull("doc_id"), True)).alias("version"),
    ]


def valid_text(column: str = "text") -> Column:
    """Make a text column safe to decode in Python by replacing invalid UTF-8 and converting nulls to empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def text_bytes() -> Column:
    return coalesce(col("text"), lit("")).cast("binary").alias("text")


def filter_without_pushdown(condition: Column, value: Column | str) -> Column:
    """Return a column that yields ``value`` where ``condition`` is true and drops all other rows.

    A plain filter would be pushed down below the projection it depends on, evaluating the Python UDF twice.
    """
    return explode(when(condition, array(value)))


def join_on_document_key(
    docs: DataFrame, results: DataFrame, how: str = "left", once: bool = True
) -> DataFrame:
    """Join ``docs`` to ``results``, which has at most one row per ``KEY``. If ``once`` is set, deduplicate by key."""
    result_columns = [name for name in results.columns if name not in KEY]
    keyed = docs.drop(*result_columns).select(*document_key(), struct("*").alias("row"))
    return (
        (keyed.dropDuplicates(KEY) if once else keyed)
        .join(results, KEY, how)
        .select("row.*", *result_columns)
    )


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to shared storage and clean up its shuffle files so they do not accumulate during a job."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return staged(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def find_rows_with_duplicate_keys(
    df: DataFrame, key: str, salt_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return rows with a duplicate key, adding the key's row count (``n_sharing``) and ``aggregates``.

    Aggregates are computed first, then joined back on key and salt. A bit mask tracks the salts used by each key, so
    only hot keys are heavily replicated. ``df`` is read twice.
    """
    salted = df.withColumn("salt", pmod(F.hash(*salt_by), lit(N_SALTS)))
    key_stats = salted.groupBy(key).agg(
        count("*").alias("n_sharing"),
        expr("bit_or(shiftleft(1L, salt))").alias("salts"),
        *aggregates,
    )
    salts = F.filter(
        sequence(lit(0), lit(N_SALTS - 1)), lambda salt: getbit("salts", salt) == 1
    )
    duplicate_keys = (
        key_stats.filter("n_sharing > 1")
        .withColumn("salt", explode(salts))
        .drop("salts")
    )
    return salted.join(duplicate_keys, [key, "salt"]).drop("salt")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting the join key to handle arbitrary skew."""
    salted = df.withColumn("salt", pmod(F.hash(*salt_by), lit(N_SALTS**2)))
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"], how).drop("salt")
