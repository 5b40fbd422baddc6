"""Test document keys and skew handling in joins."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from roadcast.llm.tables import (
    join_on_document_key,
    document_key,
    salted_join,
    find_rows_with_duplicate_keys,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_df

N_ROWS = 30_000


def skewed(spark):
    """Return a skewed DataFrame where half the rows have key -1 and all other keys are unique."""
    return spark.range(N_ROWS).selectExpr("id", "if(id % 2 = 0, -1, id) AS key")


def max_partition_size(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


def test_document_key_matches_on_both_id_and_text(spark):
    distinct_rows = [
        (doc_id, text)
        for doc_id in (None, 2**63 - 1, -(2**63))
        for text in (None, "", "same")
    ]
    docs_df = make_df(spark, distinct_rows * 2)
    assert_rows_equal(
        join_on_document_key(
            docs_df, docs_df.select(*document_key()).distinct()
        ).select("doc_id", "text"),
        distinct_rows,
    )


def test_duplicate_key_search_spreads_hot_key_across_partitions(spark, shuffled_joins):
    duplicates_df = find_rows_with_duplicate_keys(
        skewed(spark), "key", ["id"], F.max("id").alias("last")
    )
    assert_rows_equal(
        duplicates_df.groupBy("key", "n_sharing", "last").count(),
        [(-1, N_ROWS // 2, N_ROWS - 2, N_ROWS // 2)],
    )
    assert max_partition_size(duplicates_df) < N_ROWS / 6


def test_salted_join_spreads_hot_key_across_partitions(spark, shuffled_joins):
    lookup_df = spark.createDataFrame(
        [(-1, "hot"), (1, "single"), (2, "unused")], "key long, name string"
    )
    joined_df = salted_join(skewed(spark), lookup_df, "key", ["id"], "left")
    assert_rows_equal(
        joined_df.groupBy("name").count(),
        [("hot", N_ROWS // 2), ("single", 1), (None, N_ROWS // 2 - 1)],
    )
    assert max_partition_size(joined_df) < N_ROWS / 6
