"""Check the sample counts, reported metrics and losses of fitted models, which have no exact expected weights."""

import numpy as np
import pytest

from roadcast.plans.forecasting.queries import (
    forecast_by_saved_recipe,
    messages_to_forecasts,
)
from roadcast.plans.steps.queries import fit_per_target
from roadcast.plans.streams.queries import stream_continuous_retraining
from roadcast.plans.training import queries
from roadcast.sources.registry import ModelRegistry
from tests import brute_force as plain
from tests.brute_force import MINUTE
from tests.compare import (
    assert_rows_equal,
    run_sql_definition,
    collect_dicts,
    collect_tuples,
    run_sql,
)

# Maximum mean gap between the fitted log-loss and the optimal log-loss.
LOSS_TOLERANCE = 0.03


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    return {
        row["target_id"]: row
        for row in collect_dicts(queries.train_speed_models(spark, data_dir))
    }


def test_training_reports_correct_metrics_for_every_target(data_dir, trained):
    samples = plain.samples(data_dir).query("age <= 57")
    as_of = plain.buckets(data_dir).minute_ts.max()
    assert trained.keys() == plain.relations(data_dir).keys()
    loss_gaps = []
    for target, row in trained.items():
        target_df = samples[samples.target_id == target]
        train = target_df[target_df.side == "train"]
        test = target_df[target_df.side == "test"]
        assert row["as_of"] == as_of
        assert (row["n_samples"], row["n_train"], row["n_test"]) == (
            len(target_df),
            len(train),
            len(test),
        )
        assert (row["weights"] is None) == train.empty
        if train.empty or test.empty:
            assert (row["accuracy"], row["accepted"], row["version"]) == (
                None,
                False,
                None,
            )
            continue
        assert row["accuracy"] == pytest.approx(
            plain.accuracy(plain.design_matrix(test), test.label, row["weights"])
        )
        assert row["accepted"] == (row["accuracy"] > 0.7)
        assert row["version"] == (
            f"{target}_{as_of:%Y%m%d%H%M%S}" if row["accepted"] else None
        )
        x = plain.design_matrix(train)
        loss_gaps.append(
            plain.log_loss(x, train.label, row["weights"])
            - plain.min_log_loss(x, train.label)
        )
    assert np.mean(loss_gaps) < LOSS_TOLERANCE


def test_fitted_weights_are_deterministic(spark, data_dir, trained):
    refit_weights = {
        row["target_id"]: row["weights"]
        for row in collect_dicts(fit_per_target(spark, data_dir))
    }
    assert refit_weights == {
        target: row["weights"] for target, row in trained.items() if row["n_train"]
    }


def test_retraining_updates_registry_only_for_accepted_models(spark, data_dir, trained):
    old_versions = {
        target: version
        for target, version, _ in collect_tuples(
            run_sql_definition("registry_upsert", data_dir)
        )
    }
    expected = []
    for target, row in trained.items():
        old_version = old_versions.get(target)
        outcome = "updated" if row["accepted"] else "kept" if old_version else "none"
        expected.append(
            (
                target,
                old_version,
                row["n_samples"],
                row["accuracy"],
                outcome,
                row["version"] or old_version,
            )
        )
    assert_rows_equal(queries.retrain_and_update_registry(spark, data_dir), expected)


def test_full_history_models(spark, data_dir):
    samples_by_target = dict(list(plain.samples(data_dir).groupby("target_id")))
    rows = collect_dicts(queries.fit_full_history_models(spark, data_dir))
    assert sorted(row["target_id"] for row in rows) == sorted(samples_by_target)
    loss_gaps = []
    for row in rows:
        target_df = samples_by_target[row["target_id"]]
        x = plain.design_matrix(target_df)
        assert (row["n_samples"], row["n_classes"], len(row["weights"])) == (
            len(x),
            target_df.label.nunique(),
            6 * len(x.T),
        )
        assert row["log_loss"] == pytest.approx(
            plain.log_loss(x, target_df.label, row["weights"]), abs=1e-9
        )
        assert row["train_accuracy"] == pytest.approx(
            plain.accuracy(x, target_df.label, row["weights"])
        )
        loss_gaps.append(row["log_loss"] - plain.min_log_loss(x, target_df.label))
    assert np.mean(loss_gaps) < LOSS_TOLERANCE


def test_eleven_class_models(spark, data_dir):
    samples = plain.samples(data_dir).assign(
        label=lambda df: np.minimum(df.speed // 10, 10).astype(int)
    )
    rows = collect_dicts(queries.train_eleven_levels(spark, data_dir))
    assert sorted(row["target_id"] for row in rows) == sorted(
        samples.target_id.unique()
    )
    loss_gaps = []
    for row in rows:
        target_df = samples[samples.target_id == row["target_id"]]
        train = target_df[target_df.side == "train"]
        test = target_df[target_df.side == "test"]
        assert (row["n_samples"], row["n_levels"], row["n_test"]) == (
            len(target_df),
            target_df.label.nunique(),
            len(test),
        )
        weights = np.column_stack(
            [np.reshape(row["weights"], (10, -1)), row["intercepts"]]
        )
        assert row["accuracy"] == pytest.approx(
            plain.accuracy(plain.design_matrix(test, True), test.label, weights)
        )
        x = plain.design_matrix(train, True)
        loss_gaps.append(
            plain.log_loss(x, train.label, weights)
            - plain.min_log_loss(x, train.label, 11)
        )
    assert np.mean(loss_gaps) < LOSS_TOLERANCE


def test_shared_model(spark, data_dir):
    relations = plain.relations(data_dir)
    centered_targets = [
        target
        for target, related_ids in relations.items()
        if len(related_ids) == 5 and related_ids[2] == target
    ]
    samples = plain.samples(data_dir)[lambda df: df.target_id.isin(centered_targets)]
    result = queries.train_shared_model(spark, data_dir).toArrow().to_pandas()
    scored = result.merge(samples)
    assert len(result) == len(scored) == len(samples)

    probabilities = np.stack(scored.probabilities.to_list())
    is_train = (scored.side == "train").to_numpy()
    assert np.allclose(probabilities.sum(axis=1), 1)
    assert (probabilities.argmax(axis=1) == scored.prediction).all()
    loss = -np.log(probabilities[is_train, scored.label[is_train]]).mean()
    assert (
        abs(
            loss
            - plain.min_log_loss(
                plain.design_matrix(scored[is_train], True), scored.label[is_train]
            )
        )
        < LOSS_TOLERANCE
    )


def test_hourly_backtest_trains_only_on_previous_hour(spark, data_dir):
    samples = plain.samples(data_dir)
    hourly_samples = dict(
        list(samples.groupby(["target_id", samples.minute_ts.dt.floor("h")]))
    )
    result = queries.hourly_retraining_backtest(spark, data_dir).toArrow().to_pandas()
    forecasts = dict(
        list(result.groupby(["target_id", result.minute_ts.dt.floor("h")]))
    )
    assert forecasts.keys() == {
        (target, hour)
        for target, hour in hourly_samples
        if (target, hour - 60 * MINUTE) in hourly_samples
    }
    loss_gaps, n_reference_correct = [], 0
    for (target, hour), forecast_df in forecasts.items():
        train = hourly_samples[target, hour - 60 * MINUTE]
        test = hourly_samples[target, hour]
        assert sorted(zip(forecast_df.minute_ts, forecast_df.label)) == sorted(
            zip(test.minute_ts, test.label)
        )
        assert (forecast_df.n_train == len(train)).all()
        reference_weights = plain.fit(plain.design_matrix(train), train.label)
        loss_gaps.append(
            forecast_df.train_loss.iloc[0]
            - plain.log_loss(plain.design_matrix(train), train.label, reference_weights)
        )
        n_reference_correct += len(test) * plain.accuracy(
            plain.design_matrix(test), test.label, reference_weights
        )
    assert abs(np.mean(loss_gaps)) < LOSS_TOLERANCE
    assert result.prediction.between(0, 6).all()
    assert (result.prediction == result.label).mean() > 2 / 7
    assert (result.prediction == result.label).mean() == pytest.approx(
        n_reference_correct / len(result), abs=0.08
    )


def test_hyperparameter_tuning(spark, data_dir):
    samples = plain.samples(data_dir)
    result = queries.tune_training_settings(spark, data_dir).toArrow().to_pandas()
    assert set(result.target_id) == set(samples.query("age < 30").target_id)
    loss_gaps = []
    for target, trials in result.groupby("target_id"):
        target_df = samples[samples.target_id == target]
        trials = trials.sort_values(["lookback_hours", "lags", "with_intercept"])
        assert len(trials) == 12
        assert (trials.n_validation == (target_df.age < 30).sum()).all()
        assert list(trials.index[trials.chosen]) == list(
            trials.accuracy.dropna().nlargest(1).index
        )
        for trial in trials.itertuples():
            train = target_df[target_df.age.between(30, 29 + 60 * trial.lookback_hours)]
            assert trial.n_train == len(train)
            assert np.isnan(trial.train_loss) == np.isnan(trial.accuracy) == train.empty
            if len(train):
                feature_offset = (3 - trial.lags) * len(
                    plain.relations(data_dir)[target]
                )
                x = plain.design_matrix(train, trial.with_intercept)[:, feature_offset:]
                loss_gaps.append(trial.train_loss - plain.min_log_loss(x, train.label))
    assert abs(np.mean(loss_gaps)) < LOSS_TOLERANCE


def test_speed_regression_equals_least_squares(spark, data_dir):
    expected = []
    for target, target_df in plain.samples(data_dir).groupby("target_id"):
        x, is_train = (
            plain.design_matrix(target_df, True),
            (target_df.age > 57).to_numpy(),
        )
        x[x == -1] = 60
        if is_train.any():
            penalty_rows = 10 * np.eye(len(x.T))[:-1]
            y_augmented = np.concatenate(
                [target_df.speed[is_train], np.zeros(len(penalty_rows))]
            )
            predictions = (
                x
                @ np.linalg.lstsq(np.vstack([x[is_train], penalty_rows]), y_augmented)[
                    0
                ]
            )
            test_rows = zip(
                target_df.minute_ts[~is_train],
                target_df.speed[~is_train],
                predictions[~is_train].tolist(),
            )
            expected += [
                (target, minute, int(is_train.sum()), speed, prediction)
                for minute, speed, prediction in test_rows
            ]
    assert_rows_equal(
        queries.forecast_speed_regression(spark, data_dir), expected, tolerance=1e-8
    )


def test_messages_to_forecasts(spark, data_dir):
    totals = collect_tuples(run_sql_definition("bucket_sum_count", data_dir))
    speeds = {
        (monitor_id, minute): speed_sum / count
        for monitor_id, minute, speed_sum, count in totals
    }
    as_of = max(minute for _, minute in speeds)
    relations = plain.relations(data_dir)
    rows = collect_dicts(messages_to_forecasts(spark, data_dir))
    assert sorted(row["target_id"] for row in rows) == sorted(relations)
    assert any(row["weights"] for row in rows)
    for row in rows:
        target = row["target_id"]
        n_observed = sum((target, as_of - age * MINUTE) in speeds for age in range(58))
        assert row["n_samples"] == (
            n_observed if relations[target].count(target) == 1 else 0
        )
        assert row["forecast_ts"] == as_of + MINUTE
        if (row["accuracy"] or 0) > 0.7:
            prediction = plain.predict(
                plain.vector(speeds, relations[target], as_of + MINUTE), row["weights"]
            )
            assert (row["prediction"], row["free_flowing"]) == (
                prediction,
                prediction > 3,
            )
        else:
            assert (row["weights"], row["prediction"], row["free_flowing"]) == (
                None,
                None,
                None,
            )


def test_continuous_retraining_scores_each_minute_with_latest_prior_model(
    spark, tmp_path, data_dir
):
    spark.conf.set("spark.roadcast.output.dir", str(tmp_path))
    try:
        result = stream_continuous_retraining(spark, data_dir)
    finally:
        spark.conf.unset("spark.roadcast.output.dir")
    saved_models = collect_dicts(
        ModelRegistry(spark, f"{next(tmp_path.iterdir())}/registry").models.read()
    )
    saved_models = {
        (model["target_id"], model["trained_at"]): model for model in saved_models
    }

    totals = collect_tuples(run_sql_definition("bucket_sum_count", data_dir))
    relations = plain.relations(data_dir)
    speeds = {
        (monitor_id, minute): speed_sum / count
        for monitor_id, minute, speed_sum, count in totals
    }
    hour_ends = {minute.replace(minute=0) - MINUTE for _, minute in speeds}
    assert saved_models and {trained_at for _, trained_at in saved_models} <= hour_ends

    expected = []
    for target, related_ids in relations.items():
        forecast_minutes = {
            minute + lag * MINUTE
            for monitor_id, minute in speeds
            if monitor_id in related_ids
            for lag in (1, 2, 3)
        }
        for minute in forecast_minutes:
            if prior_train_times := [
                end
                for end in hour_ends
                if end < minute and (target, end) in saved_models
            ]:
                model = saved_models[target, max(prior_train_times)]
                prediction = plain.predict(
                    plain.vector(speeds, related_ids, minute), model["weights"]
                )
                expected.append(
                    (
                        target,
                        minute,
                        f"{target}_{max(prior_train_times):%Y%m%d%H%M%S}",
                        prediction,
                        prediction > 3,
                    )
                )
    assert all(model["accuracy"] > 0.7 for model in saved_models.values())
    assert_rows_equal(result.drop("accuracy", "n_missing"), expected)


def test_training_and_inference_use_per_target_model_config(spark, data_dir):
    speed_limits = dict(
        collect_tuples(
            run_sql("SELECT monitor_id, speed_limit FROM monitor_sites", data_dir)
        )
    )
    samples = plain.samples(data_dir).query("age <= 57")
    relations = plain.relations(data_dir)
    speeds = plain.speeds(data_dir)
    rows = collect_dicts(forecast_by_saved_recipe(spark, data_dir))
    loss_gaps = []
    assert sorted(row["target_id"] for row in rows) == sorted(
        samples.target_id.unique()
    )
    assert {row["n_classes"] for row in rows} == {7, 11}
    for row in rows:
        target = row["target_id"]
        minute = plain.buckets(data_dir).minute_ts.max() + MINUTE
        target_df = samples[samples.target_id == target]
        is_high_speed = (speed_limits.get(target) or 0) > 70
        x = np.vstack(
            [
                plain.design_matrix(target_df),
                plain.vector(speeds, relations[target], minute),
            ]
        )
        labels = target_df.label.to_numpy()
        weights = row["weights"]
        is_train = (target_df.side == "train").to_numpy()
        if is_high_speed:
            x = np.column_stack(
                [np.where(x == -1, 60, x)[:, len(relations[target]) :], np.ones(len(x))]
            )
            labels = np.minimum(target_df.speed // 10, 10).astype(int).to_numpy()
            weights = weights and np.column_stack(
                [np.reshape(weights, (10, -1)), row["intercepts"]]
            )
        assert (row["n_classes"], row["lags"]) == ((11, 2) if is_high_speed else (7, 3))
        assert (row["n_train"], row["forecast_ts"]) == (is_train.sum(), minute)
        if 0 < is_train.sum() < len(target_df):
            train_data = x[:-1][is_train], labels[is_train]
            loss_gaps.append(
                plain.log_loss(*train_data, weights)
                - plain.min_log_loss(*train_data, row["n_classes"])
            )
            assert row["accuracy"] == pytest.approx(
                plain.accuracy(x[:-1][~is_train], labels[~is_train], weights)
            )
        assert row["prediction"] == (
            plain.predict(x[-1], weights) if (row["accuracy"] or 0) > 0.7 else None
        )
    assert np.mean(loss_gaps) < LOSS_TOLERANCE
