"""Model training job."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from roadcast.functions import clock, scoring
from roadcast.operators import features, fitting
from roadcast.operators.relations import get_target_monitor_pairs, select_targets
from roadcast.operators.spans import Span
from roadcast.recipe import STANDARD, Recipe
from roadcast.sources.registry import ModelRegistry
from roadcast.sources.stores import MinuteSource
from roadcast.sources.tables import SnapshotTable

COUNT_COLUMNS = ["n_samples", "n_train", "n_test"]
# Above this speed limit, nearly all traffic would fall into the standard recipe's top class.
MOTORWAY_SPEED_LIMIT = 70
# This recipe has one fewer lag, so its lookback is one minute shorter to keep the same label window.
MOTORWAY_RECIPE = Recipe(
    n_classes=11, lags=2, lookback_minutes=59, train_fill=60.0, intercept=True
)


def label_span(as_of: datetime | None, recipe: Recipe = STANDARD) -> Span:
    """Return the time range of the samples used by a training run at ``as_of``."""
    return Span.ending(as_of, recipe.label_minutes - 1)


def load_samples(
    span: Span,
    source: MinuteSource,
    relations: DataFrame,
    recipe: Recipe = STANDARD,
    monitors: DataFrame | None = None,
) -> DataFrame:
    """Load the samples for ``span``, reading only that range and its lag minutes, filtered to ``monitors`` if given."""
    buckets = source.buckets(span.shifted(-recipe.lags, 0), wanted=monitors)
    return features.samples(buckets, relations, recipe).filter(span.holds("minute_ts"))


def load_latest_samples(
    source: MinuteSource, relations: DataFrame, recipe: Recipe = STANDARD
) -> DataFrame:
    """Load the samples for a training run at the latest minute."""
    return load_samples(
        label_span(source.latest_minute(), recipe), source, relations, recipe
    )


def load_latest_labels(
    source: MinuteSource, relations: DataFrame, recipe: Recipe = STANDARD
) -> DataFrame:
    """Load the same rows as ``load_latest_samples``, without the features."""
    return features.build_labels(
        source.buckets(label_span(source.latest_minute(), recipe)), relations, recipe
    )


def split_relations_by_recipe(
    relations: DataFrame, sites: DataFrame
) -> dict[Recipe, DataFrame]:
    """Split relations between the standard and motorway recipes by their target's speed limit."""
    motorway_targets = sites.filter(col("speed_limit") > MOTORWAY_SPEED_LIMIT).select(
        col("monitor_id").alias("target_id")
    )
    join_types = {STANDARD: "left_anti", MOTORWAY_RECIPE: "left_semi"}
    return {
        recipe: relations.join(motorway_targets, "target_id", how)
        for recipe, how in join_types.items()
    }


def train_models(
    source: MinuteSource,
    relations: DataFrame,
    registry: ModelRegistry,
    metrics_table: SnapshotTable,
    as_of: datetime | None = None,
    targets: Sequence[str] | None = None,
    recipe: Recipe = STANDARD,
) -> DataFrame:
    """Train and evaluate one classifier per target, write the metrics, and publish models that pass the accuracy gate.

    A target keeps its previous model if the new one is rejected or there is no data.

    Args:
        as_of: Last minute of training data, also used to timestamp versions. Defaults to the latest minute with data.
        targets: Target IDs to train. Defaults to all targets.

    Returns:
        The rows written to the metrics table: each target's sample counts, weights, accuracy, version and
        ``converged`` flag.
    """
    as_of = as_of or source.latest_minute()
    relations = select_targets(relations, targets)
    monitors = (
        None
        if targets is None
        else broadcast(get_target_monitor_pairs(relations).select("monitor_id"))
    )
    samples = load_samples(
        label_span(as_of, recipe), source, relations, recipe, monitors
    )
    fit_results = fitting.fit_and_test(samples, recipe, at_most=recipe.label_minutes)

    is_accepted = scoring.passes_gate(col("accuracy"), recipe.min_accuracy)
    version = when(is_accepted, scoring.model_version("target_id", "as_of"))
    metrics = metrics_table.replace(
        relations.join(fit_results, "target_id", "left")
        .fillna(0, COUNT_COLUMNS)
        .withColumns({"as_of": clock.timestamp_literal(as_of), "accepted": is_accepted})
        .select(
            "target_id",
            "as_of",
            *COUNT_COLUMNS,
            "weights",
            "accuracy",
            "accepted",
            version.alias("version"),
            "converged",
        )
    )

    # Use a content hash as the model ID so a rerun can detect models it has already saved.
    metadata_columns = {
        "trained_at": col("as_of"),
        "model_id": shiftrightunsigned(xxhash64("version", "weights"), 1),
    }
    models = metrics.join(relations, "target_id").withColumns(
        {**metadata_columns, "recipe": lit(recipe.saved())}
    )
    registry.publish(models, recipe)
    return metrics
