"""Column expressions for model scoring, the accuracy gate, versioning and the train/test split.

A model is a flat ``weights`` array with one block per class, starting at class 1, and one weight per feature in each
block. Class 0 is the reference class: it has no weights and scores 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    exp,
    expr,
    forall,
    isnan,
    lit,
    md5,
    transform,
    when,
)

from roadcast.functions import clock
from roadcast.recipe import STANDARD, Recipe

TYPICAL_NEIGHBOR_COUNT = 5


def feature_count(n_neighbors: Column | int, recipe: Recipe = STANDARD) -> Column | int:
    """Return the feature vector length for a target with ``n_neighbors`` monitors."""
    return n_neighbors * recipe.lags + int(recipe.intercept)


def class_scores(
    features: str = "features", weights: str = "weights", recipe: Recipe = STANDARD
) -> Column:
    """Compute each class's score as the dot product of features and weights, summed in feature order.

    Higher-order functions are interpreted, so the sums are unrolled for the typical neighbor count. This enables Spark
    code generation, which scores ten times as fast with bit-identical results.
    """
    typical_size = feature_count(TYPICAL_NEIGHBOR_COUNT, recipe)
    size_sql = f"size({features})"
    unrolled_sql = ", ".join(
        " + ".join(
            f"{features}[{i}] * {weights}[{block * typical_size + i}]"
            for i in range(typical_size)
        )
        for block in range(recipe.n_classes - 1)
    )
    products_sql = f"zip_with({features}, slice({weights}, (k - 1) * {size_sql} + 1, {size_sql}), (x, w) -> x * w)"
    fallback_sql = f"""transform(
        sequence(0, {recipe.n_classes - 1}), k -> if(k = 0, 0D, aggregate({products_sql}, 0D, (total, p) -> total + p)))"""
    return expr(
        f"if({size_sql} = {typical_size}, array(0D, {unrolled_sql}), {fallback_sql})"
    )


def argmax_class(scores: Column, recipe: Recipe = STANDARD) -> Column:
    """Return the index of the highest score, breaking ties by lowest class."""
    tie_breakers = lit([-k for k in range(recipe.n_classes)]).alias("minus_class")
    return -array_max(arrays_zip(scores, tie_breakers))["minus_class"]


def softmax(scores: str) -> Column:
    """Convert a column of scores to class probabilities with a numerically stable softmax."""
    max_score = array_max(scores)
    return aggregate(
        scores,
        lit(0.0),
        lambda acc, score: acc + exp(score - max_score),
        lambda exp_sum: transform(
            scores, lambda score: exp(score - max_score) / exp_sum
        ),
    )


def predicted_class(
    features: str = "features", weights: str = "weights", recipe: Recipe = STANDARD
) -> Column:
    """Return the predicted class, or null if the weights are null."""
    return when(
        col(weights).isNotNull(),
        argmax_class(class_scores(features, weights, recipe), recipe),
    )


def is_usable(weights: Column, neighbors: Column, recipe: Recipe = STANDARD) -> Column:
    """Check that the weights are finite and have the expected length for a non-empty neighbor list; never null."""
    n_neighbors = array_size(neighbors)
    has_valid_shape = (n_neighbors > 0) & (
        array_size(weights)
        == (recipe.n_classes - 1) * feature_count(n_neighbors, recipe)
    )
    # Spark orders NaN above infinity, so one comparison rules out both.
    all_finite = forall(weights, lambda weight: F.abs(weight) < float("inf"))
    return coalesce(has_valid_shape & all_finite, lit(False))


def passes_gate(
    accuracy: Column, threshold: Column | float = STANDARD.min_accuracy
) -> Column:
    """Check that accuracy is strictly above the threshold; false for null and NaN."""
    return accuracy.isNotNull() & ~isnan(accuracy) & (accuracy > threshold)


def model_version(
    target_id: Column | str = "target_id", trained_at: Column | str = "trained_at"
) -> Column:
    """Format the model version as ``<target>_<yyyyMMddHHmmss>``."""
    return concat(target_id, lit("_"), clock.second_digits(trained_at))


def assign_train_test_split(recipe: Recipe = STANDARD) -> Column:
    """Assign each sample to ``train`` or ``test`` based on ``target_id`` and ``minute_ts``.

    The split uses an MD5 hash of the seed, target and minute, so it is stable across retries, repartitioning and new
    data, and can be reproduced outside Spark.
    """
    hash_key = concat_ws(
        "|",
        lit(recipe.seed),
        "target_id",
        clock.period_number("minute_ts", clock.MINUTE),
    )
    hash_bucket = conv(md5(hash_key).substr(1, 8), 16, 10).cast("bigint") % 100
    return when(hash_bucket < recipe.train_percent, "train").otherwise("test")
