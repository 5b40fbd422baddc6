"""Operator tests on small inputs, focusing on code paths normally reached only by large or skewed data."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Window
from pyspark.sql.functions import col, collect_list, desc, row_number, sort_array

from roadcast import Recipe
from roadcast.operators import (
    features,
    fitting,
    forecasts,
    graph,
    messages,
    models,
    profiles,
    ranking,
    series,
    softmax,
)
from roadcast.runtime import staged
from tests import brute_force as plain
from tests.compare import assert_rows_equal, collect_dicts, collect_tuples
from tests.made_up import at, make_buckets_df, make_df

SAMPLE_SCHEMA = (
    "target_id string, minute_ts timestamp, label int, features array<double>"
)


@pytest.fixture(scope="module")
def gappy(spark):
    speeds = [("3", -2, 95), ("3", -1, 63), ("3", 0, 46.5), ("3", 1, 70), ("7", -1, 50)]
    return make_buckets_df(spark, speeds + [("5", -2, 45), ("5", 0, 7), ("5", 1, 45.5)])


@pytest.fixture(scope="module")
def road(spark):
    return make_df(
        spark, [("5", ["3", "4", "5", "6", "7"]), ("15", ["15"])], "monitor_relations"
    )


def make_noisy_samples(target_id, n_samples, n_features=6):
    rng = np.random.default_rng(n_samples)
    x = rng.uniform(0, 70, size=(n_samples, n_features))
    labels = np.clip(
        (x[:, 0] - x[:, 1] + rng.normal(35, 15, n_samples)) // 10, 0, 6
    ).astype(int)
    return [(target_id, at(n), int(labels[n]), x[n]) for n in range(n_samples)]


def test_feature_vectors_are_ordered_oldest_first_and_mark_missing_values(gappy, road):
    missing = [-1] * 5
    first = [95, -1, 45, -1, -1]
    second = [63, -1, -1, -1, 50]
    third = [46.5, -1, 7, -1, -1]
    assert_rows_equal(
        features.samples(gappy, road).select(
            "minute_ts", "label", "n_missing", "features"
        ),
        [
            (at(-2), 4, 15, missing * 3),
            (at(0), 0, 11, missing + first + second),
            (at(1), 4, 9, first + second + third),
        ],
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {"lags": 1, "intercept": True}, {"lags": 70, "lookback_minutes": 120}],
)
def test_training_and_serving_vectors_match_with_same_fill_value(gappy, road, settings):
    recipe = Recipe(train_fill=60.0, **settings)
    training_df = features.samples(gappy, road, recipe).selectExpr(
        "target_id", "minute_ts AS forecast_ts", "features"
    )
    serving_df = forecasts.serving_vectors(
        forecasts.build_request_masks(training_df), gappy, road, recipe
    )
    assert_rows_equal(serving_df.drop("n_missing"), collect_tuples(training_df))
    assert {len(row["features"]) for row in collect_dicts(serving_df)} == {
        5 * recipe.lags + recipe.intercept
    }


def test_model_is_served_with_its_training_neighbors(spark, road):
    weights = [0.5] * 36
    ddl = "target_id string, model_id bigint, weights array<double>, neighbors array<string>"
    models_df = make_df(spark, [("5", 1, weights, ["7", "5"])], ddl)
    assert_rows_equal(
        models.served_targets(road, models_df),
        [("5", ["7", "5"], 1, weights), ("15", ["15"], None, None)],
    )


def test_state_runs_merge_across_day_boundaries_but_not_state_changes(spark):
    speeds = [("a", minute, 20) for minute in range(-5, 2 * 1440 + 5)]
    speeds += [
        ("b", -1, 20),
        ("b", 0, 20),
        ("b", 700, 80),
        ("b", 1439, 20),
        ("b", 5000, 20),
    ]
    runs_df = series.find_state_runs(
        make_buckets_df(spark, speeds), col("mean_speed"), across_gaps=True
    )
    assert_rows_equal(
        runs_df.select(
            "monitor_id", "first_minute", "last_minute", "next_minute", "n_buckets"
        ),
        [
            ("a", at(-5), at(2884), None, 2890),
            ("b", at(-1), at(0), at(700), 2),
            ("b", at(700), at(700), at(1439), 1),
            ("b", at(1439), at(5000), None, 2),
        ],
    )


def test_range_partitioned_rank_matches_row_number(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id % 40) AS team", "hash(id) % 5 AS points", "id"
    )
    order_by = [desc("points"), "id"]
    expected_df = df.withColumn(
        "place", row_number().over(Window.partitionBy("team").orderBy(*order_by))
    )
    assert_rows_equal(
        ranking.add_group_rank(df, "team", order_by), collect_tuples(expected_df)
    )


def test_connected_components_on_graph_exceeding_task_edge_limit(spark):
    rng = random.Random(5)
    nodes = [f"{rng.getrandbits(48):x}" for _ in range(6000)]
    chain_edges = list(zip(nodes[:2000], nodes[1:2000]))
    hub_edges = [(nodes[2000], leaf) for leaf in nodes[2001:4000]]
    random_edges = [
        (rng.choice(nodes[4000:]), rng.choice(nodes[4000:])) for _ in range(1200)
    ]
    edges = (
        chain_edges + hub_edges + random_edges + chain_edges[:10] + [("alone", "alone")]
    )

    components_df = graph.connected_components(
        make_df(spark, edges, "src string, dst string"), edges_per_task=400
    )
    groups_df = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert_rows_equal(
        groups_df,
        [
            (sorted(component),)
            for component in plain.connected_components(plain.build_adjacency(edges))
        ],
    )


@pytest.mark.parametrize(
    ("edges_per_task", "most_passes"), [(graph.EDGES_PER_TASK, 2), (1500, 5)]
)
def test_nearest_seed_search_on_long_chain_converges_in_few_passes(
    spark, monkeypatch, edges_per_task, most_passes
):
    staged_columns = []
    monkeypatch.setattr(
        graph, "staged", lambda df: staged_columns.append(df.columns) or staged(df)
    )
    nodes = [f"{i:04d}" for i in range(2001)]
    edges = [*zip(nodes, nodes[1:]), ("x", "y")]
    edges_df = make_df(
        spark, edges + [edge[::-1] for edge in edges], "src string, dst string"
    )
    nearest_df = graph.find_nearest_seeds(
        make_df(spark, [("0000",), ("0100",)], "node string"), edges_df, edges_per_task
    )
    assert_rows_equal(
        nearest_df,
        [
            (node, *min((i, "0000"), (abs(i - 100), "0100")))
            for i, node in enumerate(nodes)
        ],
    )
    assert staged_columns.count(["node", "hops", "seed", "is_new"]) - 1 <= most_passes


def test_constant_speed_monitors_have_null_correlations(spark, shuffled_joins):
    rng = random.Random(2)
    frozen_ids = [f"frozen {i}" for i in range(20)]
    speeds = [
        (monitor_id, minute, (101 + i) / 3)
        for i, monitor_id in enumerate(frozen_ids)
        for minute in range(400)
    ]
    buckets_df = make_buckets_df(
        spark, speeds + [("live", minute, rng.uniform(0, 90)) for minute in range(400)]
    )
    relations_df = make_df(
        spark,
        [
            (monitor_id, [monitor_id, "live", frozen_ids[0]])
            for monitor_id in frozen_ids
        ],
        "monitor_relations",
    )
    assert_rows_equal(
        profiles.compute_feature_correlations(buckets_df, relations_df)
        .select("correlation")
        .distinct(),
        [(None,)],
    )
    assert profiles.select_top_predictors(buckets_df, relations_df).isEmpty()


def test_truncated_nested_payloads_are_malformed(spark):
    payloads = [
        '{"monitor_id":"0001","speed":{"a":[1]}}',
        '{"monitor_id":"1","speed":"5","malformed":{"a":["b"]}}',
    ]
    truncated = [
        payload[:length] for payload in payloads for length in range(len(payload))
    ]
    validated_df = messages.validate_messages(
        make_df(spark, [(text,) for text in payloads + truncated], "payload string")
    )
    assert_rows_equal(
        validated_df.select("payload", "reason"),
        zip(payloads + truncated, ["bad_speed", None] + ["malformed"] * len(truncated)),
    )


@pytest.mark.parametrize(("label", "slot"), [(6, 0), (6, 1), (2, 3)])
def test_extreme_outlier_does_not_stop_fit_early(spark, label, slot):
    rows = make_noisy_samples("a", 300)
    outlier = np.full(6, 50.0)
    outlier[slot] = 2147483847 / 5
    rows.append(("a", at(300), label, outlier))
    x = np.array([[*row[3], 1.0] for row in rows])
    labels = [row[2] for row in rows]
    # Clip the outlier to a value the reference solver can handle; larger values barely change the minimum loss.
    min_loss = plain.min_log_loss(np.minimum(x, 3000), labels)
    assert (
        plain.log_loss(
            x, labels, fitting.fit_pooled(make_df(spark, rows, SAMPLE_SCHEMA))
        )
        < min_loss + 0.05
    )
    assert softmax.fit(x, np.array(labels), 7).converged


def test_fit_reports_non_convergence_at_max_steps(monkeypatch):
    monkeypatch.setattr(softmax, "MAX_STEPS", 2)
    _, _, labels, x = map(np.array, zip(*make_noisy_samples("a", 300)))
    assert not softmax.fit(x, labels, 7).converged


def test_sharded_fit_matches_unsharded_fit(spark):
    rows = (
        make_noisy_samples("hot", 900)
        + make_noisy_samples("warm", 400, 3)
        + make_noisy_samples("cold", 150)
    )
    samples_df = make_df(spark, rows, SAMPLE_SCHEMA)
    unsharded_df = fitting.fit_classifiers(samples_df, ["target_id"])
    assert_rows_equal(
        fitting.fit_classifiers(samples_df, ["target_id"], samples_per_task=200),
        collect_tuples(unsharded_df),
        tolerance=1e-7,
    )
    first_df, second_df = (
        fitting.fit_classifiers(
            samples_df.repartition(n), ["target_id"], samples_per_task=200
        )
        for n in (2, 7)
    )
    assert_rows_equal(first_df, collect_tuples(second_df), tolerance=0)


def test_log_loss_matches_mllib(spark):
    samples_df = make_df(spark, make_noisy_samples("a", 600), SAMPLE_SCHEMA)
    estimator = LogisticRegression(
        family="multinomial", fitIntercept=False, regParam=0.0
    )
    mllib_loss = estimator.fit(
        samples_df.withColumn("features", array_to_vector("features"))
    ).summary.objectiveHistory[-1]
    assert fitting.fit_classifiers(
        samples_df, ["target_id"]
    ).first().log_loss == pytest.approx(mllib_loss, abs=2e-3)


def test_classifiers_fit_degenerate_samples_with_finite_weights(spark):
    cases = {
        "one sample": [(4, [50.0, 40.0, 30.0])],
        "one class": [(0, [speed, 3.0, 5.0]) for speed in range(9)],
        "only gaps": [(6, [-1.0] * 3)] * 5,
        "repeated and zero slots": [
            (label, [label - 2.5, label - 2.5, 0.0]) for label in (1, 4, 1, 4)
        ],
        "absurd speed": [
            (6, [2**31, 60, 1]),
            (0, [5, 1, 60]),
            (6, [70, 60, 1]),
            (0, [4, 2, 50]),
        ],
    }
    rows = [
        (name, at(n), *sample)
        for name, samples in cases.items()
        for n, sample in enumerate(samples)
    ]
    for model in collect_dicts(
        fitting.fit_classifiers(make_df(spark, rows, SAMPLE_SCHEMA), ["target_id"])
    ):
        assert np.isfinite(model["weights"]).all()
        assert model["log_loss"] < 0.01
        assert all(
            plain.predict(vector, model["weights"]) == label
            for label, vector in cases[model["target_id"]]
        )


def test_ridge_regression_handles_extreme_outlier_in_collinear_features(spark):
    rows = [("a", at(n), [60.0, 60.0, float(n)], 2.0 * n) for n in range(200)]
    rows.append(("a", at(200), [1e12, 1e12, 5.0], 10.0))
    samples_df = make_df(
        spark,
        rows,
        "target_id string, minute_ts timestamp, features array<double>, speed double",
    )
    model = fitting.fit_ridge_regressions(samples_df, penalty=100.0).first()
    assert model.intercept + np.dot(model.weights, [60.0, 60.0, 30.0]) == pytest.approx(
        60.0, abs=0.1
    )


def test_pooled_fit_handles_single_class_and_empty_input(spark):
    samples_df = make_df(
        spark, [("a", at(n), 5, [50.0 + n, 60.0]) for n in range(5)], SAMPLE_SCHEMA
    )
    weights = fitting.fit_pooled(samples_df)
    assert np.isfinite(weights).all()
    assert plain.predict([52.0, 60.0, 1.0], weights) == 5
    assert fitting.fit_pooled(samples_df.limit(0)) is None


def test_model_generalizes_to_held_out_minutes(spark):
    rng = random.Random(1)

    def generate_speed(minute, position):
        return (
            rng.randrange(1, 9)
            if (minute - position) // 5 % 2
            else rng.randrange(41, 49)
        )

    speeds = [
        (str(position), minute, generate_speed(minute, position))
        for position in range(3)
        for minute in range(600)
    ]
    relations_df = make_df(spark, [("1", ["0", "1", "2"])], "monitor_relations")
    recipe = Recipe(intercept=True)
    result = fitting.fit_and_test(
        features.samples(make_buckets_df(spark, speeds), relations_df, recipe), recipe
    ).first()
    assert result.n_train + result.n_test == 600
    assert result.accuracy > 0.95
