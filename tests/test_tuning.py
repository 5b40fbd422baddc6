"""Hyperparameter search must cost no more than the fits themselves and must match the results of separate fits."""

import contextlib
import io
from itertools import product

import numpy as np
import pytest

from roadcast.operators import fitting, softmax
from roadcast.plans.training.queries import tune_training_settings
from tests.compare import assert_tables_equal
from tests.made_up import at, make_df


def test_samples_are_not_exploded_per_trial_or_joined_to_models(spark, odd_tables):
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        tune_training_settings(spark, odd_tables).explain()
    post_fit_plan, pre_fit_plan = plan.getvalue().split("FlatMapGroupsInArrow")
    assert "Join" not in post_fit_plan
    assert "Generate inline" not in pre_fit_plan


def test_batched_grid_search_matches_separate_fits(spark):
    rng = np.random.default_rng(1)
    targets = {
        "usual": (15, range(-30, 180)),
        "long list": (60, range(-5, 25)),
        "silent last hour": (3, [-2, -1, *range(60, 90)]),
        "no training": (15, range(-3, 0)),
        "no validation": (15, range(40)),
    }
    rows = [
        (target, at(-age), age, int(rng.integers(7)), rng.uniform(0, 70, n_features))
        for target, (n_features, ages) in targets.items()
        for age in ages
    ]
    samples = make_df(
        spark,
        rows,
        "target_id string, minute_ts timestamp, age bigint, label int, features array<double>",
    )
    param_grid = list(product((1, 3), (1, 2, 3), (False, True)))
    separate_results = fitting.evaluate_hyperparams(samples, param_grid).toArrow()
    assert len(separate_results) == 4 * len(param_grid)
    assert_tables_equal(
        fitting.evaluate_hyperparams(samples, param_grid, at_most=210), separate_results
    )


@pytest.mark.parametrize("n_samples", [20, 60, 180, 700])
def test_skipping_unused_derivatives_gives_identical_results(n_samples):
    rng = np.random.default_rng(n_samples)
    x = rng.uniform(0, 70, (n_samples, 15))
    labels = np.clip((x[:, 0] + rng.normal(0, 8, n_samples)) // 10, 0, 6).astype(int)
    expected = softmax.minimise(
        lambda weights, loss_threshold: softmax.compute_derivative_sums(
            x, labels, weights
        ),
        6 * 15,
    )
    result = softmax.fit(x, labels, 7)
    assert result.weights.tolist() == expected.weights.tolist()
    assert result.log_loss == expected.log_loss
