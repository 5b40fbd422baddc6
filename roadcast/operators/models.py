"""Select the model that serves each target.

Models have a ``model_id``, ``target_id``, ``trained_at``, ``accuracy`` and ``weights``. The latest accepted model is
served, even if an older one is more accurate. If it is unusable, there is no fallback to an older model.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    get,
    last,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from roadcast.functions import clock, scoring
from roadcast.operators.features import TARGET_HOUR_KEY
from roadcast.recipe import STANDARD, Recipe
from roadcast.runtime import checkpointed

KEY = ["target_id", "model_id"]
# Maps each recipe to the ``served_targets`` that use it.
ServedTargetsByRecipe = dict[Recipe, DataFrame]


def latest_model_value(value: Column | str) -> Column:
    """Aggregate to the value of the most recently trained model, breaking ties by highest ``model_id``."""
    return max_by(value, struct("trained_at", "model_id"))


def accepted(models: DataFrame, recipe: Recipe = STANDARD) -> DataFrame:
    """Return the models that pass the accuracy threshold, with a ``version`` column added."""
    accepted_models = models.filter(
        scoring.passes_gate(col("accuracy"), recipe.min_accuracy)
    )
    return accepted_models.withColumn("version", scoring.model_version())


def current(models: DataFrame, recipe: Recipe = STANDARD) -> DataFrame:
    """Return the latest accepted model for each target."""
    accepted_models = accepted(models, recipe)
    model = struct(
        *(column for column in accepted_models.columns if column != "target_id")
    )
    return (
        accepted_models.groupBy("target_id")
        .agg(latest_model_value(model).alias("model"))
        .select("target_id", "model.*")
    )


def split_intercepts(models: DataFrame, recipe: Recipe) -> DataFrame:
    """Move the last element of each ``weights`` block to ``intercepts`` (null if the recipe has no intercept)."""
    if not recipe.intercept:
        return models.withColumn("intercepts", lit(None).cast("array<double>"))
    block_length = array_size("weights") / (recipe.n_classes - 1)
    with_intercepts = models.withColumn(
        "intercepts", F.filter("weights", lambda _, i: (i + 1) % block_length == 0)
    )
    return with_intercepts.withColumn(
        "weights", F.filter("weights", lambda _, i: (i + 1) % block_length != 0)
    )


def served_targets(
    relations: DataFrame, current_models: DataFrame, recipe: Recipe = STANDARD
) -> DataFrame:
    """Join relations to each target's current ``model_id`` and ``weights``, setting unusable weights to null.

    If a model recorded the ``neighbors`` it was trained on, they override the configured list, so that editing the
    list cannot silently reorder the model's features.
    """
    trained_on = (
        col("neighbors") if "neighbors" in current_models.columns else lit(None)
    )
    models = current_models.select(
        "target_id", "model_id", "weights", trained_on.alias("trained_on")
    )
    targets = relations.join(models, "target_id", "left").withColumn(
        "neighbors", coalesce("trained_on", "neighbors")
    )
    weights = when(
        scoring.is_usable(col("weights"), col("neighbors"), recipe), col("weights")
    )
    return targets.select(
        "target_id", "neighbors", "model_id", weights.alias("weights")
    )


def group_targets_by_recipe(
    relations: DataFrame, current_models: DataFrame, default: Recipe = STANDARD
) -> ServedTargetsByRecipe:
    """Group targets by the ``recipe`` saved with their current model. Distinct recipes are few enough to collect.

    Targets without a saved recipe use the default. A model whose recipe cannot be deserialized is unusable.
    """
    if "recipe" not in current_models.columns:
        return {default: served_targets(relations, current_models, default)}
    serialized_by_recipe = defaultdict(list)
    for (serialized,) in current_models.select("recipe").dropna().distinct().collect():
        serialized_by_recipe[default.restored(serialized)].append(serialized)
    has_invalid_recipe = col("recipe").isin(serialized_by_recipe.pop(None, []))
    models = current_models.withColumn(
        "weights", when(has_invalid_recipe, None).otherwise(col("weights"))
    )

    targets_by_recipe = {}
    for recipe in serialized_by_recipe.keys() - {default}:
        recipe_models = models.filter(col("recipe").isin(serialized_by_recipe[recipe]))
        targets_by_recipe[recipe] = served_targets(
            relations.join(recipe_models, "target_id", "left_semi"),
            recipe_models,
            recipe,
        )
        relations = relations.join(recipe_models, "target_id", "left_anti")
    return {**targets_by_recipe, default: served_targets(relations, models, default)}


def filter_usable_targets(targets: DataFrame) -> DataFrame:
    """Filter the output of ``served_targets`` to targets with usable weights."""
    return targets.filter(col("weights").isNotNull())


def usable(
    models: DataFrame, relations: DataFrame, recipe: Recipe = STANDARD
) -> DataFrame:
    """Return the models that are compatible with their target's configured neighbor list."""
    configured = relations.select("target_id", col("neighbors").alias("configured"))
    is_compatible = scoring.is_usable(col("weights"), col("configured"), recipe)
    if "neighbors" in models.columns:
        is_compatible &= coalesce("neighbors", "configured") == col("configured")
    return models.join(configured, "target_id").filter(is_compatible).drop("configured")


def join_models_as_of(
    grids: DataFrame, models: DataFrame, relations: DataFrame, recipe: Recipe = STANDARD
) -> DataFrame:
    """As-of join grids to models on ``trained_at``, splitting each grid by the model active in each minute.

    Adds ``model_id`` (null before the first accepted model) and ``weights`` (null if unusable). Models are first
    deduplicated to one per minute and grouped by hour to avoid a many-to-many join of a target's models and minutes.
    """
    grids = checkpointed(grids)
    prior_hours_window = (
        Window.partitionBy("target_id")
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_model_id = last(
        element_at("takeovers", -1)["model_id"], ignorenulls=True
    ).over(prior_hours_window)
    initial_activation = struct(
        lit(0).alias("minute"), prior_model_id.alias("model_id")
    )
    timeline = (
        grids.select(*TARGET_HOUR_KEY)
        .join(
            _hourly_model_activations(accepted(models, recipe)), TARGET_HOUR_KEY, "full"
        )
        .select(
            *TARGET_HOUR_KEY,
            concat(array(initial_activation), coalesce("takeovers", array())).alias(
                "terms"
            ),
        )
    )

    start = col("term.minute")
    end = coalesce(get("terms", col("n") + 1)["minute"], lit(clock.MINUTES_PER_HOUR))
    active_minutes = F.filter(
        "minutes", lambda minute: (minute >= start) & (minute < end)
    )
    return (
        grids.join(timeline, TARGET_HOUR_KEY)
        .select("*", posexplode("terms").alias("n", "term"))
        .withColumns({"minutes": active_minutes, "model_id": col("term.model_id")})
        .drop("terms", "term", "n")
        .join(usable(models, relations, recipe).select(*KEY, "weights"), KEY, "left")
    )


def _hourly_model_activations(accepted_models: DataFrame) -> DataFrame:
    """Collect the models that become active per target and hour, each with the first full minute it serves."""
    first_minute = clock.period_start(
        col("trained_at") + expr("INTERVAL '59.999999' SECOND"), clock.MINUTE
    )
    latest_per_minute = accepted_models.groupBy(
        "target_id", first_minute.alias("first_minute")
    ).agg(latest_model_value("model_id").alias("model_id"))
    activation = struct(
        clock.minute_of_hour("first_minute").alias("minute"), "model_id"
    )
    return latest_per_minute.groupBy(
        "target_id", clock.period_start("first_minute", clock.HOUR).alias("hour_start")
    ).agg(sort_array(collect_list(activation)).alias("takeovers"))
