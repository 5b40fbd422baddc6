"""Approximate nearest neighbor search without an all-pairs comparison.

Points are sorted by their nearest random pivots, which places similar points close together (Esuli's permutation
prefix index). Each ordering is split into equal-sized blocks, regardless of local density, and each block is searched
for its points' nearest neighbors. Orderings with new pivots and larger blocks are added until the recall, measured
exactly on a fixed-size sample of query points, reaches the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, dense_rank, floor, greatest, lit, xxhash64

from roadcast.operators.arrays import as_matrix
from roadcast.operators.ranking import add_group_rank
from roadcast.runtime import checkpointed, repartition_for_parallelism

BLOCK_SIZE = 512
MAX_BLOCK_SIZE = 2048
ORDERINGS_PER_PASS = 6
MAX_PASSES = 64
# A point's code has one byte for each of its nearest pivots.
PIVOTS_PER_ORDERING = 256
CODE_LENGTH = 7
RECALL_SAMPLE_SIZE = 400

PAIR_SCHEMA = "id string, other_id string, distance double"


def find_nearest_neighbors(
    points: DataFrame, k: int, min_recall: float = 0.9, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find ``k`` approximate nearest neighbors for each ``id`` and ``vector``.

    Returns each neighbor's ``other_id``, Euclidean ``distance`` and 1-based rank (``place``). Raises ``RuntimeError``
    if ``min_recall`` is not reached within ``MAX_PASSES``.
    """
    if block_size < 2 * (k + 1):
        raise ValueError("block_size is too small to give every point k partners")
    points = checkpointed(points.select("id", "vector"))
    n_points = points.count()
    if n_points < 2:
        return _top_k_neighbors(
            points.selectExpr("id", "id AS other_id", "0D AS distance"), k
        )

    ground_truth = checkpointed(_exact_kth_distances(points, k))
    neighbors = None
    for attempt in range(MAX_PASSES):
        pairs = _search_blocks(_assign_blocks(points, n_points, block_size, attempt), k)
        neighbors = checkpointed(
            _top_k_neighbors(
                pairs if neighbors is None else pairs.union(neighbors.drop("place")), k
            )
        )
        recall = (
            neighbors.join(ground_truth, "id")
            .agg(avg((col("distance") <= col("reach")).cast("double")))
            .first()[0]
        )
        if recall >= min_recall:
            return neighbors
        block_size = max(block_size, min(2 * block_size, MAX_BLOCK_SIZE))
    raise RuntimeError(
        f"nearest neighbours reached a recall of only {recall:.2f}; try a larger block_size"
    )


def _sample_points(points: DataFrame, size: int, seed: int) -> pa.Table:
    """Return a reproducible random sample of at most ``size`` points."""
    return points.orderBy(xxhash64("id", lit(seed))).limit(size).toArrow()


def _assign_blocks(
    points: DataFrame, n_points: int, block_size: int, seed: int
) -> DataFrame:
    """Assign each point to one ``block`` per ordering."""
    pivot_pool = as_matrix(
        _sample_points(points, PIVOTS_PER_ORDERING * ORDERINGS_PER_PASS, seed), "vector"
    )
    n_blocks = math.ceil(n_points / block_size)
    pivot_sets = [
        pivots[: 16 * n_blocks]
        for pivots in np.array_split(
            pivot_pool, min(ORDERINGS_PER_PASS, len(pivot_pool))
        )
    ]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(pa.table(batch), "vector")
            for ordering_id, pivots in enumerate(pivot_sets):
                nearest_pivots = np.argsort(
                    _shifted_squared_distances(vectors, pivots), axis=1
                )[:, :CODE_LENGTH]
                code = (
                    nearest_pivots
                    @ PIVOTS_PER_ORDERING ** np.arange(nearest_pivots.shape[1])[::-1]
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "order": np.full(len(batch), ordering_id),
                        "code": code,
                    }
                )

    codes = checkpointed(
        points.mapInArrow(encode, "id string, order bigint, code bigint")
    )
    ranked = add_group_rank(
        codes, "order", ["code", xxhash64("id", "order", lit(seed)), "id"]
    )
    # Spread the remainder over the first blocks, one extra point each, to avoid an undersized block.
    base_size, remainder = divmod(n_points, n_blocks)
    index = col("place") - 1
    block = greatest(
        floor(index / (base_size + 1)), floor((index - remainder) / base_size)
    )
    return ranked.select("id", (col("order") * n_blocks + block).alias("block")).join(
        points, "id"
    )


def _search_blocks(blocked_points: DataFrame, k: int) -> DataFrame:
    def search(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        return _brute_force_knn(block, block, k)

    return (
        repartition_for_parallelism(blocked_points, "block")
        .groupBy("block")
        .applyInArrow(search, PAIR_SCHEMA)
    )


def _exact_kth_distances(points: DataFrame, k: int) -> DataFrame:
    """Compute the exact distance from each sampled query point to its k-th neighbor in one scan of all points."""
    queries = _sample_points(points, RECALL_SAMPLE_SIZE, seed=-1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _brute_force_knn(queries, pa.table(batch), k).to_batches()

    return (
        _top_k_neighbors(points.mapInArrow(search, PAIR_SCHEMA), k)
        .groupBy("id")
        .agg(F.max("distance").alias("reach"))
    )


def _top_k_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    """Return each point's ``k`` nearest distinct neighbors, excluding itself."""
    rank = dense_rank().over(Window.partitionBy("id").orderBy("distance", "other_id"))
    ranked = pairs.filter(col("id") != col("other_id")).withColumn("place", rank)
    return ranked.filter(col("place") <= k).distinct()


def _shifted_squared_distances(
    queries: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Compute squared distances minus each query's squared norm, which preserves the ordering within each row."""
    return (candidates**2).sum(axis=1) - 2 * queries @ candidates.T


def _brute_force_knn(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k + 1`` nearest candidates; the extra one allows for a self-match."""
    query_vectors = as_matrix(queries, "vector")
    candidate_vectors = as_matrix(candidates, "vector")
    n_neighbors = min(k + 1, len(candidates))
    neighbor_idx = np.argpartition(
        _shifted_squared_distances(query_vectors, candidate_vectors),
        n_neighbors - 1,
        axis=1,
    )[:, :n_neighbors].ravel()
    query_idx = np.repeat(np.arange(len(queries)), n_neighbors)
    distance = np.linalg.norm(
        query_vectors[query_idx] - candidate_vectors[neighbor_idx], axis=1
    )
    return pa.table(
        {
            "id": queries["id"].take(query_idx),
            "other_id": candidates["id"].take(neighbor_idx),
            "distance": distance,
        }
    )
