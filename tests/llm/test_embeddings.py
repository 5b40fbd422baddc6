"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from roadcast.llm import queries
from roadcast.llm.embeddings import find_near_duplicate_vectors
from roadcast.llm.quantiser import Quantiser
from tests.compare import assert_rows_equal, collect_tuples
from tests.llm.corpus import make_df, min_component_ids, read_parquet_rows

VECTOR_SCHEMA = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(rng, vectors, cosines):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]


def brute_force(rows):
    ids = [vec_id for vec_id, _ in rows]
    vectors = l2_normalize(np.array([vector for _, vector in rows], np.float64))
    adjacency = vectors @ vectors.T >= 0.95
    component_ids = min_component_ids(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    return [
        (vec_id, int(count) - 1, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, count in zip(ids, adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize("tile_size", [64, 1024])
def test_duplicate_counts_are_exact_in_dense_clusters(spark, tile_size):
    rng = np.random.default_rng(8)
    base_vectors = l2_normalize(rng.normal(size=(500, 30)))
    cluster = rotate_vectors(rng, base_vectors[[0] * 300], np.full(300, 0.9999))
    vectors = np.concatenate(
        [
            base_vectors,
            cluster,
            cluster[:20],
            base_vectors[[1] * 100],
            3 * base_vectors[:50],
        ]
    )
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist()))
    assert_rows_equal(
        find_near_duplicate_vectors(
            make_df(spark, rows, **VECTOR_SCHEMA), tile_size=tile_size
        ),
        brute_force(rows),
    )


def test_dense_cluster_skips_internal_comparisons_and_keeps_border_matches(spark):
    rng = np.random.default_rng(10)
    base_vectors = l2_normalize(rng.normal(size=(400, 30)))
    cluster, border = (
        rotate_vectors(rng, base_vectors[[0] * 200], rng.uniform(*bounds, 200))
        for bounds in [(0.995, 1), (0.93, 0.99)]
    )
    vectors = np.concatenate([base_vectors, cluster, border])
    assigned_cells, _, _, probes = Quantiser(
        rng.permutation(vectors), len(vectors), 0.95, 0.995
    ).encode(cluster)
    assert not probes[:, assigned_cells].any()
    rows = list(enumerate(vectors.tolist()))
    assert_rows_equal(
        find_near_duplicate_vectors(
            make_df(spark, rows, **VECTOR_SCHEMA), tile_size=64
        ),
        brute_force(rows),
    )


def test_recall_near_threshold_with_sampled_index(spark):
    rng = np.random.default_rng(9)
    base_vectors = l2_normalize(rng.normal(size=(3000, 64)))
    rows = list(
        enumerate(
            np.concatenate(
                [
                    base_vectors,
                    rotate_vectors(rng, base_vectors, rng.uniform(0.948, 0.954, 3000)),
                ]
            ).tolist()
        )
    )
    actual = sorted(
        collect_tuples(
            find_near_duplicate_vectors(
                make_df(spark, rows, **VECTOR_SCHEMA), sample_size=2000
            )
        )
    )
    expected = brute_force(rows)
    assert all(
        actual_row[1] <= expected_row[1]
        for actual_row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.98 * sum(row[1] for row in expected)


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.nan],
        [np.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (10, [0.0, 1.0]),
        (None, [1e-200, 0.0]),
    ]
    rows += [
        (11, [1e200, 1e198]),
        (12, [1.0]),
        (13, [2.0]),
        (14, [-1.0]),
        (None, [1.0, 0.0, 0.0]),
    ]
    expected = [
        (vec_id, 0, vec_id, True)
        for vec_id in [*range(len(invalid_vectors)), 10, 14, None]
    ]
    expected += [
        (10, 2, 10, True),
        (None, 2, 10, False),
        (11, 2, 10, False),
        (12, 1, 12, True),
        (13, 1, 12, False),
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(make_df(spark, rows, **VECTOR_SCHEMA)), expected
    )
    assert find_near_duplicate_vectors(make_df(spark, [], **VECTOR_SCHEMA)).count() == 0


def test_similar_embeddings_query_matches_brute_force(spark, sample_tables):
    expected = brute_force(
        read_parquet_rows(sample_tables, "embeddings", "vec_id", "embedding")
    )
    assert_rows_equal(queries.similar_embeddings(spark, sample_tables), expected)
