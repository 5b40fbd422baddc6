"""Find connected components of matches within candidate groups, without materialising each group's pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from roadcast.llm.batches import map_groups, find_run_boundaries
from roadcast.llm.tables import salted_join, find_rows_with_duplicate_keys, stage
from roadcast.operators.graph import connected_components

# Takes a batch of items and returns a function from (row index, candidate indices) to the indices that match that row.
Matcher = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

_EDGES_SCHEMA = pa.schema({"src": pa.int64(), "dst": pa.int64()})
_ROWS_PER_BATCH = 256


def link_within_groups(
    members: DataFrame, items: DataFrame, matcher: Matcher, capacity: int
) -> DataFrame:
    """Return the ``component`` of each linked ``node``, equivalent to an all-pairs comparison within each group.

    Each group is split into shards with a total weight of about ``capacity``, and each shard is compared with itself
    and the next. This covers all pairs for up to three shards, and connects a group of near duplicates of any size in
    linear time. If a larger group is still disconnected, members outside its largest component are compared with all
    other members.

    Args:
        members: ``group``, ``node`` and ``weight``. A node may belong to multiple groups.
        items: ``node`` and the columns that the matcher reads.
    """
    members = stage(
        find_rows_with_duplicate_keys(
            members, "group", ["node"], F.sum("weight").alias("load")
        )
    )
    n_shards = ceil(col("load") / capacity)
    adjacent_shards = array_distinct(
        array(_shard_id(n_shards), (_shard_id(n_shards) + 1) % n_shards)
    )
    tile_assignments = members.withColumn("shard", explode(adjacent_shards)).select(
        xxhash64("group", "shard").alias("tile"),
        "node",
        col("node").alias("label"),
        lit(True).alias("asks"),
    )
    edges = stage(_find_spanning_edges(tile_assignments, items, matcher))
    components = connected_components(edges)

    large_groups = members.filter(col("load") > 3 * capacity)
    if (
        large_groups.isEmpty()
        or (
            disconnected_groups := stage(
                _find_multi_component_groups(large_groups, components)
            )
        ).isEmpty()
    ):
        return components
    return connected_components(
        edges.union(
            _find_spanning_edges(
                _assign_unmerged_tiles(disconnected_groups, capacity), items, matcher
            )
        )
    )


def _shard_id(n_shards: Column) -> Column:
    return pmod(xxhash64("group", "node"), n_shards)


def _find_multi_component_groups(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of groups that span multiple components.

    Each row has its own component ``label`` and ``main``, the group's largest component by weight.
    """
    labelled_members = members.join(components, "node", "left").withColumn(
        "label", coalesce("component", "node")
    )
    component_weights = labelled_members.groupBy("group", "label").agg(
        F.sum("weight").alias("load")
    )
    group_stats = component_weights.groupBy("group").agg(
        F.max(struct("load", "label")).alias("main"), count("*").alias("n_parts")
    )
    return salted_join(
        labelled_members, group_stats.filter("n_parts > 1"), "group", ["node"]
    )


def _assign_unmerged_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Assign members to tiles that pair each shard of probe rows with each shard of the whole group.

    Probe rows, flagged by ``asks``, are the members outside the group's largest component.
    """
    n_probe_shards = ceil((col("load") - col("main.load")) / capacity)
    n_group_shards = ceil(col("load") / capacity)

    def replicate_to_tiles(
        df: DataFrame, n_tiles: Column, tile: tuple[Column, Column], is_probe: bool
    ) -> DataFrame:
        replicated = df.withColumn(
            "each", explode(sequence(lit(0).cast("long"), n_tiles - 1))
        )
        return replicated.select(
            xxhash64("group", *tile).alias("tile"),
            "node",
            "label",
            lit(is_probe).alias("asks"),
        )

    probes = replicate_to_tiles(
        members.filter("label != main.label"),
        n_group_shards,
        (_shard_id(n_probe_shards), col("each")),
        is_probe=True,
    )
    return probes.union(
        replicate_to_tiles(
            members,
            n_probe_shards,
            (col("each"), _shard_id(n_group_shards)),
            is_probe=False,
        )
    )


def _find_spanning_edges(
    tile_assignments: DataFrame, items: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return the edges of a spanning forest of the matches in each tile.

    Rows that are already connected are not compared, so a tile yields fewer edges than it has labels.
    """

    def compare_within_tiles(block: pa.RecordBatch) -> Iterator[list]:
        find_matches, edges = matcher(block), []
        all_labels = block["label"].to_numpy().copy()
        is_probe = block["asks"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(find_run_boundaries(block["tile"].to_numpy())):
            labels = all_labels[start:end]
            is_pending = np.ones(end - start, bool)
            for probe in np.flatnonzero(is_probe[start:end]).tolist():
                is_pending[probe] = False
                if len(
                    candidates := np.flatnonzero(is_pending & (labels != labels[probe]))
                ):
                    for label in set(
                        all_labels[
                            find_matches(start + probe, start + candidates)
                        ].tolist()
                    ):
                        edges.append((labels[probe], label))
                        labels[labels == label] = labels[probe]
        yield list(np.sort(np.array(edges, np.int64).reshape(-1, 2)).T)

    return map_groups(
        tile_assignments.join(items, "node"),
        "tile",
        compare_within_tiles,
        _EDGES_SCHEMA,
        _ROWS_PER_BATCH,
    ).distinct()
