"""Graph algorithms on edge tables. Each iteration is staged to shared storage, so executor loss costs one iteration."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from roadcast.runtime import new_scratch_path, staged, staged_with_count

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the undirected ``src``-``dst`` graph with its ``component``, identified by a member node.

    Each iteration partitions the edges into subgraphs of bounded size and contracts each local component to a
    randomly chosen leader. Leaders that share a node are connected by an edge in the next iteration, until the
    remaining edges fit in one partition. Random leaders keep the iteration count low even on long chains, and the
    edges of high-degree nodes are spread across partitions like any others.
    """
    edges, n_edges = staged_with_count(edges.select("src", "dst"))
    contractions = []
    while n_edges > edges_per_task:
        partitioned = edges.repartitionByRange(
            math.ceil(n_edges / edges_per_task), "src", "dst"
        )
        local_leaders = staged(
            _find_local_leaders(partitioned, edges_per_task, seed=len(contractions))
        )
        assignments = local_leaders.groupBy("node").agg(
            F.min("leader").alias("component")
        )
        conflicts = local_leaders.join(assignments, "node").where(
            col("leader") != col("component")
        )
        edges, n_edges = staged_with_count(
            conflicts.selectExpr("component AS src", "leader AS dst").distinct()
        )
        contractions.append(assignments)

    final_leaders = _find_local_leaders(
        edges.coalesce(1), edges_per_task, seed=len(contractions)
    )
    components = staged(final_leaders.withColumnRenamed("leader", "component"))
    for assignments in reversed(contractions):
        component_mapping = components.selectExpr(
            "node AS component", "component AS merged_into"
        )
        components = assignments.join(component_mapping, "component", "left").select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return components


def find_nearest_seeds(
    seeds: DataFrame, links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Find the nearest ``seed`` and its distance in ``hops`` for each reachable ``node``. Ties go to the lowest seed.

    ``links`` must contain each edge in both directions. Edges are split into partitions of bounded size that colocate
    connected components. Each iteration searches every partition exhaustively, so further iterations are needed only
    where a shortest path crosses a partition boundary.
    """
    links, n_links = staged_with_count(links)
    labeled_links = links.join(
        connected_components(links, edges_per_task).withColumnRenamed("node", "src"),
        "src",
    )
    partitioned = labeled_links.repartitionByRange(
        math.ceil(n_links / edges_per_task) or 1, "component", "src", "dst"
    )
    subgraphs = staged(
        partitioned.select(spark_partition_id().alias("piece"), "src", "dst")
    )
    subgraph_nodes = subgraphs.select("piece", col("src").alias("node")).distinct()

    nearest = staged(
        seeds.selectExpr("node", "0 AS hops", "node AS seed", "true AS is_new")
    )
    while not (frontier := nearest.where("is_new")).isEmpty():
        starts = staged(frontier.join(subgraph_nodes, "node")).groupBy("piece")
        candidates = starts.cogroup(subgraphs.groupBy("piece")).applyInPandas(
            _search_subgraph, nearest.schema
        )
        shortest_path = F.min(struct("hops", "seed", "is_new")).alias("way")
        all_paths = nearest.withColumn("is_new", lit(False)).union(candidates)
        nearest = staged(
            all_paths.groupBy("node").agg(shortest_path).select("node", "way.*")
        )
    return nearest.drop("is_new")


def propagate_from_seeds(
    seeds: DataFrame,
    links: DataFrame,
    combine: Column,
    per: Sequence[str] = (),
    closed: DataFrame | None = None,
) -> DataFrame:
    """Propagate a value by multi-source breadth-first search, one hop per iteration, until no new node is reached.

    Only the frontier sends messages. Because edges are bidirectional, the only visited nodes it can reach are in the
    last two levels, so the cost of an iteration scales with the frontier rather than the full visited set.

    Args:
        seeds: ``node``, the ``per`` columns and one value column.
        links: ``src`` and ``dst``, with each edge in both directions.
        combine: The aggregate expression for values received from neighbors, aliased to the value column's name.
        per: Grouping columns that identify independent searches.
        closed: Nodes to exclude. They may be adjacent to the seeds, but not to any node reached later.

    Returns:
        The seeds and all reached nodes, with their value and their distance in ``hops``.
    """
    keys = ["node", *per]
    scratch_path = new_scratch_path(seeds.sparkSession, "layers")
    frontier, frontier_size = staged_with_count(seeds, f"{scratch_path}/hops=0")
    prev_frontier = (frontier.limit(0) if closed is None else closed).select(*keys)
    hops = 0
    while frontier_size:
        hops += 1
        messages = (
            frontier.withColumnRenamed("node", "src")
            .join(links, "src")
            .withColumnRenamed("dst", "node")
        )
        next_frontier = (
            messages.groupBy(*keys)
            .agg(combine)
            .join(frontier.select(*keys).union(prev_frontier), keys, "left_anti")
        )
        prev_frontier = frontier.select(*keys)
        frontier, frontier_size = staged_with_count(
            next_frontier, f"{scratch_path}/hops={hops}"
        )
    return seeds.sparkSession.read.schema(
        f"{frontier.schema.toDDL()}, hops int"
    ).parquet(scratch_path)


def union_find(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Map each node from 0 to ``n_nodes - 1`` to the lowest node in its component using in-memory union-find."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _search_subgraph(starts: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    queue = sorted(zip(starts["hops"], starts["seed"], starts["node"]))
    adjacency = defaultdict(list)
    visited = {}
    for src, dst in zip(links["src"], links["dst"]) if queue else ():
        adjacency[src].append(dst)
    while queue:
        hops, seed, node = heapq.heappop(queue)
        if node not in visited:
            visited[node] = (node, hops, seed, True)
            for neighbor in adjacency[node]:
                heapq.heappush(queue, (hops + 1, seed, neighbor))
    return pd.DataFrame(visited.values(), columns=["node", "hops", "seed", "is_new"])


def _find_local_leaders(edges: DataFrame, edges_per_task: int, seed: int) -> DataFrame:
    """Return each ``node`` with its local ``leader``, once per subgraph that contains the node."""

    def find_partition_leaders(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        buffer: list[pd.DataFrame] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _find_subgraph_leaders(pd.concat(buffer), seed)
                buffer = []
        if buffer:
            yield _find_subgraph_leaders(pd.concat(buffer), seed)

    node_type = edges.schema["src"].dataType.simpleString()
    return edges.mapInPandas(
        find_partition_leaders, f"node {node_type}, leader {node_type}"
    )


def _find_subgraph_leaders(edges: pd.DataFrame, seed: int) -> pd.DataFrame:
    codes, nodes = pd.factorize(pd.concat([edges["src"], edges["dst"]]))
    random_ranks = np.random.default_rng(seed).permutation(len(nodes))
    root = union_find(*np.split(random_ranks[codes], 2), len(nodes))
    nodes_by_rank = nodes[np.argsort(random_ranks)]
    return pd.DataFrame({"node": nodes_by_rank, "leader": nodes_by_rank[root]})
