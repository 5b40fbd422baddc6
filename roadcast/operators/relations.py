"""Operations on relations, which map each ``target_id`` to the ordered ``neighbors`` used as its model's inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    zeroifnull,
)

from roadcast.recipe import STANDARD, Recipe


def _self_reference_count() -> Column:
    return array_size(
        F.filter("neighbors", lambda neighbor: neighbor == col("target_id"))
    )


def select_targets(relations: DataFrame, target_ids: Sequence[str] | None) -> DataFrame:
    """Filter relations to the given targets; ``None`` selects all."""
    return (
        relations
        if target_ids is None
        else relations.filter(col("target_id").isin(list(target_ids)))
    )


def filter_servable_targets(relations: DataFrame) -> DataFrame:
    """Keep targets with a non-empty neighbor list, which is required to build a feature vector."""
    return relations.filter(array_size("neighbors") > 0)


def trainable(relations: DataFrame) -> DataFrame:
    """Keep targets that appear exactly once in their own neighbor list; that entry provides the training label."""
    return relations.filter(_self_reference_count() == 1)


def explode_neighbors(relations: DataFrame) -> DataFrame:
    """Explode ``neighbors`` to one row per entry, including nulls, with ``n_entries``, ``pos`` and ``monitor_id``."""
    with_size = relations.withColumn("n_entries", array_size("neighbors"))
    return with_size.select(
        "*", posexplode("neighbors").alias("pos", "monitor_id")
    ).drop("neighbors")


def build_feature_slots(relations: DataFrame, recipe: Recipe = STANDARD) -> DataFrame:
    """Map each ``slot`` in a target's feature vector to its ``monitor_id`` and ``lag_minutes``."""
    lag = explode(sequence(lit(recipe.lags), lit(1)))
    slot = (recipe.lags - col("lag_minutes")) * col("n_entries") + col("pos")
    lagged = explode_neighbors(relations).withColumn("lag_minutes", lag)
    return lagged.select("target_id", slot.alias("slot"), "monitor_id", "lag_minutes")


def get_target_monitor_pairs(relations: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``target_id`` and non-null ``monitor_id`` from the neighbor lists."""
    return relations.select(
        "target_id",
        explode(array_distinct(array_compact("neighbors"))).alias("monitor_id"),
    )


def get_all_monitors(relations: DataFrame) -> DataFrame:
    """Return every ``monitor_id`` that appears as a target or neighbor, with an ``is_target`` flag."""
    targets = relations.select(
        col("target_id").alias("monitor_id"), lit(True).alias("is_target")
    )
    neighbors = get_target_monitor_pairs(relations).select("monitor_id", lit(False))
    return (
        targets.union(neighbors)
        .groupBy("monitor_id")
        .agg(bool_or("is_target").alias("is_target"))
    )


def build_edges(relations: DataFrame) -> DataFrame:
    """Build distinct (``src``, ``dst``) edges between targets and neighbors, in both directions, without self-loops."""
    pairs = get_target_monitor_pairs(relations).filter(
        col("target_id") != col("monitor_id")
    )
    return pairs.selectExpr(
        "stack(2, target_id, monitor_id, monitor_id, target_id) AS (src, dst)"
    ).distinct()


def count_invalid_entries(relations: DataFrame, buckets: DataFrame) -> DataFrame:
    """Count the neighbor entries that would degrade each target's training data: null, duplicate or non-reporting."""
    reporting = buckets.select("monitor_id").distinct()
    non_reporting = (
        explode_neighbors(relations)
        .filter(col("monitor_id").isNotNull())
        .join(reporting, "monitor_id", "left_anti")
    )
    non_reporting_counts = non_reporting.groupBy("target_id").agg(
        count("*").cast("int").alias("n_silent")
    )

    non_null_neighbors = array_compact("neighbors")
    neighbor_lists = relations.withColumn("neighbors", coalesce("neighbors", array()))
    return neighbor_lists.join(non_reporting_counts, "target_id", "left").select(
        "target_id",
        array_size("neighbors").alias("n_neighbors"),
        _self_reference_count().alias("n_self"),
        (array_size("neighbors") - array_size(non_null_neighbors)).alias("n_null"),
        (
            array_size(non_null_neighbors)
            - array_size(array_distinct(non_null_neighbors))
        ).alias("n_repeats"),
        zeroifnull("n_silent").alias("n_silent"),
        (_self_reference_count() == 1).alias("trainable"),
    )
