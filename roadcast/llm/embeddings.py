"""Find near-duplicate embeddings with a cosine similarity self-join, using a product-quantised index and exact reranking."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    exists,
    explode,
    first,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from roadcast.llm.batches import make_arrow_udf, pack_texts
from roadcast.llm.quantiser import Quantiser
from roadcast.llm.tables import salted_join, find_rows_with_duplicate_keys, stage
from roadcast.operators.graph import connected_components, union_find

_INDEX_ENTRY_TYPE = pa.struct(
    {
        "home": pa.int32(),
        "code": pa.binary(),
        "error": pa.float32(),
        "probes": pa.list_(pa.int32()),
    }
)
_LINK_COUNTS_SCHEMA = "node long, n_links long, leader long"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.995,
    sample_size: int = 32_768,
    tile_size: int = 1024,
) -> DataFrame:
    """Link rows of ``vec_id`` and ``embedding`` whose double-precision cosine similarity is at least ``min_cosine``.

    Identical vectors are deduplicated, then every vector is indexed and queried. Pairs below the threshold are never
    linked. Tasks emit a count and one edge per linked vector instead of all pairs. A large cluster of near-duplicates
    gets its own centroid in the index and is then processed in linear time.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Vectors of different
    dimensions are not compared. Rows with the same ID and vector are returned once, while different vectors sharing an
    ID remain separate. A null ID is never a component's minimum, so it is kept only if the component has no other ID.
    Other columns are ignored, and empty input produces empty output.

    Args:
        recall: Target probe recall for pairs exactly at the threshold. Recall is higher for more similar pairs.
        sample_size: Maximum number of vectors used to train the index. There is at most one inverted list per 16
            samples, so for tables above four million vectors, raise this towards 16 * sqrt(number of vectors).
        tile_size: Approximate maximum number of list members, and of queries, compared at a time.

    Returns:
        ``vec_id``, ``n_links`` to other vectors, ``component_id`` (the smallest reachable ID) and ``kept`` (true for that ID).
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_usable = coalesce(
        is_finite & exists("embedding", lambda value: value != 0), lit(False)
    )
    digest = struct(
        is_usable.alias("is_usable"),
        xxhash64("embedding"),
        xxhash64(lit(1), "embedding"),
    )
    hashed_vectors = vectors.select(
        col("vec_id").cast("long"), digest.alias("digest"), "embedding"
    )
    unique_vectors = (
        hashed_vectors.filter("digest.is_usable")
        .groupBy("digest")
        .agg(
            first("embedding").alias("embedding"),
            count_distinct(struct("vec_id")).alias("n_copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    points = stage(
        unique_vectors.withColumns(
            {"node": monotonically_increasing_id(), "length": size("embedding")}
        )
    )

    search_results = [
        vectors.sparkSession.range(0).selectExpr(
            "id AS node", "id AS n_links", "id AS leader"
        )
    ]
    for dim, n_points in points.groupBy("length").count().filter("count > 1").collect():
        same_dim_points = points.filter(col("length") == dim)
        quantiser = Quantiser(
            _sample_unit_vectors(same_dim_points, n_points, sample_size),
            n_points,
            min_cosine,
            recall,
        )
        search_results.append(
            _search_neighbors(same_dim_points, quantiser, min_cosine, tile_size)
        )
    links = stage(reduce(DataFrame.union, search_results))

    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(
        links.selectExpr("node AS src", "leader AS dst").distinct()
    )
    members = points.select("node", "first_id").join(components, "node")
    min_ids = find_rows_with_duplicate_keys(
        members, "component", ["node"], F.min("first_id").alias("least_id")
    ).select("node", "least_id")
    results_by_digest = points.join(
        link_counts.join(min_ids, "node"), "node", "left"
    ).select(
        "digest",
        (coalesce("n_links", lit(0)) + col("n_copies") - 1).alias("n_links"),
        coalesce("least_id", "first_id").alias("least_id"),
    )
    component_id = coalesce("least_id", "vec_id")
    return salted_join(
        hashed_vectors.select("vec_id", "digest").distinct(),
        results_by_digest,
        "digest",
        ["vec_id"],
        "left",
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _sample_unit_vectors(
    points: DataFrame, n_points: int, sample_size: int
) -> np.ndarray:
    sample_key = xxhash64("digest") / 2.0**64 + 0.5
    sample = (
        points.filter(sample_key <= 1.1 * sample_size / n_points)
        .orderBy(sample_key)
        .limit(sample_size)
    )
    return _l2_normalize(
        _to_scaled_matrix(
            sample.select("embedding").toArrow()["embedding"].combine_chunks()
        )
    )


def _search_neighbors(
    points: DataFrame, quantiser: Quantiser, min_cosine: float, tile_size: int
) -> DataFrame:
    """Return partial link counts, each with an edge to a ``leader``. A list's core vectors link without pairwise comparison."""

    def encode(embeddings: pa.Array) -> list[tuple]:
        entries = zip(*quantiser.encode(_l2_normalize(_to_scaled_matrix(embeddings))))
        return [
            (list_id, code.tobytes(), error, np.flatnonzero(probes))
            for list_id, code, error, probes in entries
        ]

    entry = make_arrow_udf(encode, _INDEX_ENTRY_TYPE, per_row=len(quantiser.centres))(
        "embedding"
    ).alias("entry")
    entries = (
        stage(points.select("node", "n_copies", "embedding", entry))
        .select("*", "entry.*")
        .drop("entry")
    )
    core_aggs = F.sum("n_copies").alias("n_in_core"), F.min("node").alias("leader")
    core_points = find_rows_with_duplicate_keys(
        entries.filter(~array_contains("probes", col("home"))),
        "home",
        ["node"],
        *core_aggs,
    )
    tiles = _assign_tiles(entries, tile_size).groupBy("list", "tile")
    tile_links = tiles.applyInArrow(
        lambda tile: _compare_tile(quantiser, min_cosine, tile), _LINK_COUNTS_SCHEMA
    )
    return tile_links.union(
        core_points.selectExpr("node", "n_in_core - n_copies", "leader")
    )


def _assign_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Group each inverted list with the queries that probe it, splitting large lists into a member-by-query tile grid."""
    list_entries = entries.withColumn(
        "list", explode(array_union("probes", array("home")))
    )
    is_member = col("list") == col("home")
    is_probed = array_contains("probes", col("list"))
    # Small enough to broadcast: one row per list, and there are fewer lists than sampled vectors.
    grid_sizes = list_entries.groupBy("list").agg(
        ceil(count_if(is_member) / tile_size).alias("n_rows"),
        ceil(count_if(is_probed) / tile_size).alias("n_columns"),
    )

    # Replicate each query to every tile in its grid column, and each list member to every tile in its grid row.
    row = pmod(xxhash64("node"), "n_rows")
    column = pmod(F.hash("node"), "n_columns")
    grid_entries = list_entries.join(
        broadcast(grid_sizes.filter("n_rows > 0 AND n_columns > 0")), "list"
    ).withColumns({"row": when(is_member, row), "column": when(is_probed, column)})
    width = col("n_columns")
    query_tiles = coalesce(
        sequence("column", col("n_rows") * width - 1, width), array()
    )
    member_tiles = coalesce(
        sequence(col("row") * width, (col("row") + 1) * width - 1), array()
    )
    return grid_entries.withColumn(
        "tile", explode(array_union(query_tiles, member_tiles))
    ).select(
        "list",
        "tile",
        (col("tile") % width).eqNullSafe(col("column")).alias("asks"),
        floor(col("tile") / width).eqNullSafe(col("row")).alias("is_member"),
        *entries.columns,
    )


def _compare_tile(quantiser: Quantiser, min_cosine: float, table: pa.Table) -> pa.Table:
    (tile,) = table.combine_chunks().to_batches()
    nodes = tile["node"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    pairs = _find_tile_links(quantiser, min_cosine, tile)
    n_links = np.bincount(
        pairs.ravel(), n_copies[pairs[::-1]].ravel(), len(tile)
    ).astype(np.int64)
    roots = nodes[union_find(*pairs, len(tile))]
    return pa.table({"node": nodes, "n_links": n_links, "leader": roots}).filter(
        n_links > 0
    )


def _find_tile_links(
    quantiser: Quantiser, min_cosine: float, tile: pa.RecordBatch
) -> np.ndarray:
    """Return the member and query row indices of the links counted by this tile."""
    members, queries = (
        np.flatnonzero(tile[flag].to_numpy(zero_copy_only=False))
        for flag in ("is_member", "asks")
    )
    if not len(members) or not len(queries):
        return np.empty((2, 0), np.int64)
    vectors = _to_scaled_matrix(tile["embedding"])
    nodes = tile["node"].to_numpy()
    list_ids = tile["home"].to_numpy()
    codes = pack_texts(tile["code"])[0].reshape(len(tile), -1)
    errors = tile["error"].to_numpy()
    is_candidate = quantiser.candidates(
        _l2_normalize(vectors[queries]),
        list_ids[members[0]],
        codes[members],
        errors[members],
    )

    # When two vectors probe each other's lists, count the pair only once, with the lower node ID as the query.
    probes = tile["probes"].take(members)
    is_probed = np.zeros((len(members), len(quantiser.centres)), bool)
    is_probed[
        pc.list_parent_indices(probes).to_numpy(), probes.flatten().to_numpy()
    ] = True
    is_candidate &= ~is_probed[:, list_ids[queries]] | (
        nodes[queries] < nodes[members, None]
    )

    row_mask = is_candidate.any(axis=1)
    column_mask = is_candidate.any(axis=0)
    members = members[row_mask]
    queries = queries[column_mask]
    norms = np.linalg.norm(vectors, axis=1)
    cosines = (
        vectors[members] @ vectors[queries].T / np.outer(norms[members], norms[queries])
    )
    member_idx, query_idx = np.nonzero(
        is_candidate[row_mask][:, column_mask] & (cosines >= min_cosine)
    )
    return np.stack([members[member_idx], queries[query_idx]])


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert to float64, scaling each row by a power of two so squares avoid overflow and underflow. Preserves cosines."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
