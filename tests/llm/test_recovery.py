"""Test that operators that shuffle return the same results when stages are recomputed."""

import pytest

from roadcast.llm import queries
from tests.losses import assert_recovers_from_shuffle_loss


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.repeated_lines,
        queries.repeated_passages,
        queries.similar_documents,
        queries.similar_embeddings,
    ],
)
def test_operators_recover_from_shuffle_loss(spark, sample_tables, query):
    assert_recovers_from_shuffle_loss(spark, query, sample_tables)
