"""Train speed models: many small per-target models in parallel, or one large pooled model.

Per-target training is parallelized across models, and a model's samples are sharded only if they exceed the per-task
limit. Pooled training is parallelized across rows. Non-convergence is reported without failing the other fits.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    array_size,
    avg,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roadcast.functions import clock, scoring
from roadcast.operators.arrays import as_matrix, build_group_row, sum_arrays
from roadcast.operators.softmax import (
    MAX_STEPS,
    OptimizerState,
    newton_step,
    compute_derivative_sums,
    fit,
    minimise,
    predict,
)
from roadcast.recipe import STANDARD, Recipe
from roadcast.runtime import checkpointed, repartition_for_parallelism, staged

FIT_RESULT_SCHEMA = (
    "n_train bigint, weights array<double>, log_loss double, converged boolean"
)
TEST_RESULT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["n_samples", "n_train", "n_test"], pa.int64()),
        "n_classes": pa.int32(),
        "accuracy": pa.float64(),
        "weights": pa.list_(pa.float64()),
        "converged": pa.bool_(),
    }
).insert(0, pa.field("target_id", pa.string()))
HYPERPARAM_COLUMNS = ["lookback_hours", "lags", "with_intercept"]
TUNING_RESULT_SCHEMA = pa.schema(
    {
        "target_id": pa.string(),
        **dict(zip(HYPERPARAM_COLUMNS, [pa.int32(), pa.int32(), pa.bool_()])),
        **dict.fromkeys(["n_train", "n_validation"], pa.int64()),
        **dict.fromkeys(["train_loss", "accuracy"], pa.float64()),
    }
)
SAMPLES_PER_TASK = 200_000

Hyperparams = tuple[int, int, bool]


def fit_classifiers(
    samples: DataFrame,
    keys: Sequence[str],
    recipe: Recipe = STANDARD,
    at_most: int | None = None,
    samples_per_task: int = SAMPLES_PER_TASK,
) -> DataFrame:
    """Fit a multinomial logistic regression per group, returning ``keys`` and the ``FIT_RESULT_SCHEMA`` columns.

    Args:
        samples: The key columns, ``minute_ts``, ``label`` and ``features``.
        at_most: A known upper bound on samples per group, such as the number of minutes in a time window. If omitted,
            group sizes are counted first, which requires a second scan of ``samples``.
    """
    samples = samples.select(*keys, "minute_ts", "label", "features")
    if at_most is not None and at_most <= samples_per_task:
        return _fit_in_tasks(samples, keys, recipe.n_classes)

    n_shards = ceil(count("*") / samples_per_task).alias("n_shards")
    group_sizes = samples.groupBy(*keys).agg(
        n_shards, F.max(array_size("features")).alias("n_slots")
    )
    large_groups = checkpointed(group_sizes.where(col("n_shards") > 1))
    if large_groups.isEmpty():
        return _fit_in_tasks(samples, keys, recipe.n_classes)
    small_group_models = _fit_in_tasks(
        samples.join(large_groups, list(keys), "left_anti"), keys, recipe.n_classes
    )
    return small_group_models.unionByName(
        _fit_in_shards(samples, large_groups, keys, recipe.n_classes)
    )


def fit_and_test(
    samples: DataFrame, recipe: Recipe = STANDARD, at_most: int | None = None
) -> DataFrame:
    """Fit a model on each target's training split and evaluate it on the test split.

    Returns:
        One row per target with samples: ``n_samples``, ``n_train``, ``n_test``, ``n_classes``, ``accuracy`` (null if
        either split is empty), and ``weights`` and ``converged`` (null if there are no training samples).
    """
    samples = samples.select("target_id", "minute_ts", "label", "features", "side")
    if at_most is not None and at_most <= SAMPLES_PER_TASK:
        by_target = repartition_for_parallelism(samples, "target_id").groupBy(
            "target_id"
        )
        return by_target.applyInArrow(
            lambda group: _fit_and_test_target(group, recipe.n_classes),
            from_arrow_schema(TEST_RESULT_SCHEMA),
        )

    samples = checkpointed(samples)
    is_train = col("side") == "train"
    is_test = col("side") == "test"
    fitted = fit_classifiers(samples.where(is_train), ["target_id"], recipe, at_most)
    models = checkpointed(fitted.select("target_id", "weights", "converged"))

    is_correct = when(
        is_test, scoring.predicted_class(recipe=recipe) == col("label")
    ).cast("double")
    scored = samples.join(models, "target_id", "left").select(
        "target_id", "side", "label", is_correct.alias("hit")
    )
    metrics = scored.groupBy("target_id").agg(
        count("*").alias("n_samples"),
        count_if(is_train).alias("n_train"),
        count_if(is_test).alias("n_test"),
        array_size(collect_set("label")).alias("n_classes"),
        avg("hit").alias("accuracy"),
    )
    return metrics.join(models, "target_id", "left")


def evaluate_hyperparams(
    samples: DataFrame,
    param_grid: Sequence[Hyperparams],
    recipe: Recipe = STANDARD,
    at_most: int | None = None,
) -> DataFrame:
    """Fit and validate a model for each target and combination of ``HYPERPARAM_COLUMNS`` in ``param_grid``.

    If ``at_most`` guarantees that a target's samples fit in one task, they are shuffled once and reused for every
    combination.

    Args:
        samples: Samples with an ``age`` column in minutes. Rows with a negative age form the validation set. Each
            combination is trained on ages from 0 (inclusive) to its lookback (exclusive).

    Returns:
        The ``TUNING_RESULT_SCHEMA`` columns for each target with validation samples. Loss and accuracy are null if no
        model was fitted.
    """
    samples = samples.select("target_id", "minute_ts", "age", "label", "features")
    if at_most is not None and at_most <= SAMPLES_PER_TASK:
        by_target = repartition_for_parallelism(samples, "target_id").groupBy(
            "target_id"
        )
        lags, n_classes = recipe.lags, recipe.n_classes
        return by_target.applyInArrow(
            lambda group: _evaluate_target_hyperparams(
                group, param_grid, lags, n_classes
            ),
            from_arrow_schema(TUNING_RESULT_SCHEMA),
        )

    trials = _expand_by_hyperparams(checkpointed(samples), param_grid, recipe)
    keys = ["target_id", *HYPERPARAM_COLUMNS]
    train_samples = trials.where(
        col("age").between(0, col("lookback_hours") * clock.MINUTES_PER_HOUR - 1)
    )
    models = fit_classifiers(train_samples, keys, recipe, at_most)

    is_correct = (scoring.predicted_class(recipe=recipe) == col("label")).cast("double")
    validation_groups = (
        trials.where(col("age") < 0).join(models, keys, "left").groupBy(*keys)
    )
    return validation_groups.agg(
        zeroifnull(F.max("n_train")).alias("n_train"),
        count("*").alias("n_validation"),
        F.max("log_loss").alias("train_loss"),
        avg(is_correct).alias("accuracy"),
    )


def fit_pooled(
    samples: DataFrame, n_classes: int = STANDARD.n_classes
) -> list[float] | None:
    """Fit a single classifier on all samples and return its weights, or None if the input is empty.

    Each class's block of weights ends with its intercept. Every Newton step scans the samples once, so checkpoint
    them first if they are expensive to compute.
    """
    if (first_row := samples.select(array_size("features")).first()) is None:
        return None

    def aggregate_derivatives(
        weights: np.ndarray, best_loss: float | None
    ) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                x = np.column_stack(
                    [as_matrix(pa.table(batch), "features"), np.ones(len(batch))]
                )
                total = total + compute_derivative_sums(
                    x, batch["label"].to_numpy(), weights
                )
            if np.ndim(total):
                yield pa.record_batch({"sums": [total]})

        partial_sums = samples.select("label", "features").mapInArrow(
            sum_partition, "sums array<double>"
        )
        return np.array(sum_arrays(partial_sums, [], "sums").first()[0])

    result = minimise(aggregate_derivatives, (n_classes - 1) * (first_row[0] + 1))
    if not result.converged:
        warnings.warn(
            f"the pooled fit did not converge; its log-loss is {result.log_loss:.4f}",
            stacklevel=2,
        )
    return result.weights.tolist()


def fit_ridge_regressions(samples: DataFrame, penalty: float) -> DataFrame:
    """Fit a ridge regression of ``speed`` on ``features`` for each target.

    Cross-product matrices are computed per target and day, then summed per target to solve the normal equations.

    Returns:
        One row per target with ``n_train``, ``weights`` and an unpenalized ``intercept``.
    """

    def compute_cross_products(day_samples: pa.Table) -> pa.Table:
        augmented = np.column_stack(
            [
                np.ones(len(day_samples)),
                as_matrix(day_samples, "features"),
                day_samples["speed"].to_numpy(),
            ]
        )
        return build_group_row(
            day_samples, ["target_id"], products=(augmented.T @ augmented).ravel()
        )

    def solve_ridge(group: pa.Table) -> pa.Table:
        products = as_matrix(group, "products")
        products = products.reshape(math.isqrt(products.size), -1)
        normal_matrix = products[:-1, :-1] + np.diag(
            [0.0] + [penalty] * (len(products) - 2)
        )
        # With extreme speed outliers, the penalty is lost to rounding and the matrix can become singular.
        scale = np.sqrt(normal_matrix.diagonal())
        scaled_coefs, *_ = np.linalg.lstsq(
            normal_matrix / np.outer(scale, scale),
            products[:-1, -1] / scale,
            rcond=None,
        )
        intercept, *weights = scaled_coefs / scale
        return build_group_row(
            group,
            ["target_id"],
            n_train=int(products[0, 0]),
            intercept=intercept,
            weights=weights,
        )

    by_day = samples.select(
        "target_id", clock.utc_date("minute_ts").alias("day"), "features", "speed"
    )
    daily_products = by_day.groupBy("target_id", "day").applyInArrow(
        compute_cross_products, "target_id string, products array<double>"
    )
    totals = sum_arrays(daily_products, ["target_id"], "products").groupBy("target_id")
    return totals.applyInArrow(
        solve_ridge,
        "target_id string, n_train bigint, intercept double, weights array<double>",
    )


def _fit_group(group: pa.Table, keys: Sequence[str], n_classes: int) -> dict:
    # Sort to fix the floating-point summation order, so results are bitwise reproducible.
    group = group.sort_by("minute_ts")
    result = fit(as_matrix(group, "features"), group["label"].to_numpy(), n_classes)
    if not result.converged:
        warnings.warn(
            f"the fit of {group.select(keys)[:1].to_pylist()} did not converge",
            stacklevel=1,
        )
    return dict(
        n_train=len(group),
        weights=result.weights,
        log_loss=result.log_loss,
        converged=result.converged,
    )


def _fit_and_test_target(group: pa.Table, n_classes: int) -> pa.Table:
    train, test = (
        group.filter(pc.equal(group["side"], split)) for split in ("train", "test")
    )
    row = _fit_group(train, ["target_id"], n_classes) if len(train) else {"n_train": 0}
    if len(train) and len(test):
        row["accuracy"] = np.mean(
            predict(as_matrix(test, "features"), row["weights"])
            == test["label"].to_numpy()
        )
    counts = {
        "n_samples": len(group),
        "n_test": len(test),
        "n_classes": len(group["label"].unique()),
    }
    return pa.Table.from_pylist(
        [{"target_id": group["target_id"][0].as_py(), **counts, **row}],
        TEST_RESULT_SCHEMA,
    )


def _evaluate_target_hyperparams(
    group: pa.Table, param_grid: Sequence[Hyperparams], max_lags: int, n_classes: int
) -> pa.Table:
    group = group.sort_by("minute_ts")
    features = as_matrix(group, "features")
    labels = group["label"].to_numpy()
    ages = group["age"].to_numpy()
    is_validation, rows = ages < 0, []
    for params in param_grid if is_validation.any() else ():
        lookback_hours, lags, with_intercept = params
        key = {
            "target_id": group["target_id"][0].as_py(),
            **dict(zip(HYPERPARAM_COLUMNS, params)),
        }
        recent_features = features[:, -(features.shape[1] // max_lags * lags) :]
        x = (
            np.column_stack([recent_features, np.ones(len(group))])
            if with_intercept
            else recent_features
        )
        is_train = ~is_validation & (ages < lookback_hours * clock.MINUTES_PER_HOUR)
        row = {**key, "n_train": is_train.sum(), "n_validation": is_validation.sum()}
        if is_train.any():
            result = fit(x[is_train], labels[is_train], n_classes)
            if not result.converged:
                warnings.warn(f"the fit of {key} did not converge", stacklevel=1)
            is_correct = (
                predict(x[is_validation], result.weights) == labels[is_validation]
            )
            row.update(train_loss=result.log_loss, accuracy=is_correct.mean())
        rows.append(row)
    return pa.Table.from_pylist(rows, TUNING_RESULT_SCHEMA)


def _expand_by_hyperparams(
    samples: DataFrame, param_grid: Sequence[Hyperparams], recipe: Recipe
) -> DataFrame:
    """Replicate each sample per hyperparameter combination, with the features that combination uses."""
    grid = array(
        *(
            struct(
                *(
                    lit(value).alias(name)
                    for name, value in zip(HYPERPARAM_COLUMNS, params)
                )
            )
            for params in param_grid
        )
    )
    n_features = (array_size("features") / recipe.lags).cast("int") * col("lags")
    recent_features = F.slice("features", -n_features, n_features)
    trial_features = when(
        col("with_intercept"), array_append(recent_features, 1.0)
    ).otherwise(recent_features)
    return samples.select("*", inline(grid)).withColumn("features", trial_features)


def _fit_in_tasks(samples: DataFrame, keys: Sequence[str], n_classes: int) -> DataFrame:
    def fit_group(group: pa.Table) -> pa.Table:
        return build_group_row(group, keys, **_fit_group(group, keys, n_classes))

    groups = repartition_for_parallelism(samples, *keys).groupBy(*keys)
    return groups.applyInArrow(
        fit_group, _schema_with_keys(samples, keys, FIT_RESULT_SCHEMA)
    )


def _fit_in_shards(
    samples: DataFrame, large_groups: DataFrame, keys: Sequence[str], n_classes: int
) -> DataFrame:
    """Fit all large groups together, with one Spark job per Newton step. Shards are summed in deterministic order."""
    keys = list(keys)
    shard = pmod(xxhash64("minute_ts"), col("n_shards")).alias("shard")
    sharded = samples.join(large_groups, keys).select(
        *keys, shard, "minute_ts", "label", "features"
    )
    sharded = repartition_for_parallelism(sharded, *keys, "shard").persist()

    zeros = array_repeat(lit(0.0), col("n_slots") * (n_classes - 1))
    active_states = staged(
        large_groups.withColumns(
            {"weights": zeros, "step": zeros, "log_loss": lit(math.inf)}
        )
    )
    converged_states = []
    try:
        for _ in range(MAX_STEPS):
            updated_states = staged(_run_newton_step(active_states, sharded, keys))
            converged_states.append(updated_states.where("converged"))
            active_states = updated_states.where(~col("converged"))
            if active_states.isEmpty():
                break
    finally:
        sharded.unpersist()
    return reduce(DataFrame.union, converged_states, active_states).select(
        *keys, "n_train", "weights", "log_loss", "converged"
    )


def _run_newton_step(
    states: DataFrame, sharded: DataFrame, keys: list[str]
) -> DataFrame:
    def compute_shard_sums(shard: pa.Table, candidate: pa.Table) -> pa.Table:
        if not len(shard) or not len(candidate):
            return shard.select([*keys, "shard"])[:0].append_column(
                "sums", pa.array([], pa.list_(pa.float64()))
            )
        shard = shard.sort_by("minute_ts")
        sums = compute_derivative_sums(
            as_matrix(shard, "features"),
            shard["label"].to_numpy(),
            as_matrix(candidate, "trial")[0],
        )
        return build_group_row(shard, [*keys, "shard"], sums=sums)

    def update_state(row: pa.Table) -> pa.Table:
        weights, step, sums = (
            as_matrix(row, column)[0] for column in ("weights", "step", "sums")
        )
        sums = sums.reshape(row["n_summed"][0].as_py(), -1).sum(axis=0)
        state = newton_step(
            OptimizerState(weights, step, row["log_loss"][0].as_py()), sums
        )
        return build_group_row(
            row, [*keys, "n_shards"], n_train=int(sums[0]), **state._asdict()
        )

    shard_ids = explode(sequence(lit(0), col("n_shards") - 1)).alias("shard")
    candidates = states.select(
        *keys, zip_with("weights", "step", lambda w, s: w + s).alias("trial"), shard_ids
    )
    cogrouped = sharded.groupBy(*keys, "shard").cogroup(
        candidates.groupBy(*keys, "shard")
    )
    shard_sums = cogrouped.applyInArrow(
        compute_shard_sums,
        _schema_with_keys(sharded, [*keys, "shard"], "sums array<double>"),
    )
    ordered_sums = flatten(sort_array(collect_list(struct("shard", "sums")))["sums"])
    sums = shard_sums.groupBy(*keys).agg(
        ordered_sums.alias("sums"), count("*").alias("n_summed")
    )
    state_ddl = f"{FIT_RESULT_SCHEMA}, n_shards bigint, step array<double>"
    return (
        states.join(sums, keys)
        .groupBy(*keys)
        .applyInArrow(update_state, _schema_with_keys(sharded, keys, state_ddl))
    )


def _schema_with_keys(df: DataFrame, keys: Sequence[str], columns_ddl: str) -> str:
    return ", ".join(
        [
            *(f"{key} {df.schema[key].dataType.simpleString()}" for key in keys),
            columns_ddl,
        ]
    )
