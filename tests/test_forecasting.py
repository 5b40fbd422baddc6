"""Test input pruning in the forecast jobs and their handling of boundary dates and missing or invalid models."""

import contextlib
import io
import re
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import unix_seconds

from roadcast import Recipe
from roadcast.jobs import forecast, train
from roadcast.plans.forecasting import queries
from roadcast.plans.streams.queries import stream_answer_requests
from roadcast.sources.registry import ModelRegistry, SavedModels
from roadcast.sources.stores import ForecastStore, MinuteLog, MinuteStore
from roadcast.sources.tables import SnapshotTable
from tests.compare import assert_rows_equal
from tests.made_up import at, cell, make_df, write_tables

# Predicts class 4 if the latest speed exceeds half the oldest (true when all speeds are imputed), otherwise class 0.
WEIGHTS = [0.0] * 9 + [-1.0, 0.0, 2.0] + [0.0] * 6
SERVING_TABLES = {
    "monitor_relations": [("a", ["a"])],
    "trained_models": [(1, "a", at(0), 0.9, WEIGHTS)],
}


class MinuteSourceSpy:
    """A minute source wrapper that records every DataFrame it returns."""

    def __init__(self, source):
        self.source, self.reads = source, []

    def buckets(self, *time_ranges, wanted=None):
        self.reads.append(self.source.buckets(*time_ranges, wanted=wanted))
        return self.reads[-1]


@pytest.fixture
def outputs(spark, tmp_path):
    return ForecastStore(spark, f"{tmp_path}/forecasts"), SnapshotTable(
        spark, f"{tmp_path}/aside"
    )


@pytest.fixture
def served(spark):
    return [make_df(spark, rows, name) for name, rows in SERVING_TABLES.items()]


def test_forecasts_min_and_max_timestamps(spark, tmp_path):
    time_strings = ["0001-01-01 00:00", "9999-12-31 23:59"]
    data_dir = write_tables(
        tmp_path,
        **SERVING_TABLES,
        forecast_requests=[(n, "a", text) for n, text in enumerate(time_strings)],
    )
    expected = [
        (datetime.fromisoformat(text).replace(tzinfo=timezone.utc), 4)
        for text in time_strings
    ]
    for query in (queries.forecast_congestion, stream_answer_requests):
        assert_rows_equal(
            query(spark, data_dir).select("forecast_ts", "prediction"), expected
        )
    merged_df = queries.merge_forecast_store(spark, data_dir)
    assert_rows_equal(
        merged_df.select("store_key", "store_value"),
        [(text, "4.0") for text in time_strings],
    )


def test_forecasts_minute_after_max_timestamp(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **SERVING_TABLES,
        minute_store=[(1, None, "99991231_a", "2359", "10_1")],
    )
    forecasts_df = queries.forecast_next_minute(spark, data_dir)
    assert_rows_equal(
        forecasts_df.select(unix_seconds("forecast_ts"), "n_missing", "prediction"),
        [(253_402_300_800, 2, 0)],
    )


def test_prunes_partitions_between_requests_a_year_apart(
    spark, tmp_path, outputs, served
):
    minutes_per_year = 365 * 1440
    store = MinuteStore(spark, f"{tmp_path}/minutes")
    rows = [
        (monitor_id, at(minute), 10, 1)
        for monitor_id in "ab"
        for minute in (-1, 5000, 200_000, minutes_per_year + 29)
    ]
    store.upsert(make_df(spark, rows, store.schema))
    requests_df = make_df(
        spark,
        [(n, "a", f"{at(n):%Y-%m-%d %H:%M}") for n in (0, minutes_per_year + 30)],
        "forecast_requests",
    )
    spy = MinuteSourceSpy(store)
    assert_rows_equal(
        forecast.process_forecast_requests(requests_df, spy, *served, *outputs).select(
            "prediction"
        ),
        [(0,), (0,)],
    )
    (buckets_df,) = spy.reads
    assert sum(store.path in file for file in buckets_df.inputFiles()) == 2
    assert_rows_equal(
        buckets_df.select("monitor_id", "minute_ts"),
        [("a", at(-1)), ("a", at(minutes_per_year + 29))],
    )


def test_target_filter_is_applied_before_first_shuffle(
    spark, tmp_path, outputs, served, shuffled_joins
):
    log_df = make_df(
        spark,
        [(n, None, *cell(monitor_id, 0, "10_1")) for n, monitor_id in enumerate("ab")],
        "minute_store",
    )
    spy = MinuteSourceSpy(MinuteLog(log_df))
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    forecast.forecast_minute(spy, *served, outputs[0], at(1), ["a"])
    train.train_models(spy, served[0], registry, outputs[1], at(0), ["a"])
    for buckets_df in spy.reads:
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            buckets_df.explain()
        pre_shuffle_plan = plan.getvalue().rpartition(
            "Exchange hashpartitioning(monitor_id"
        )[2]
        assert re.search("BroadcastHashJoin .* LeftSemi", pre_shuffle_plan)
        assert_rows_equal(buckets_df.select("monitor_id"), [("a",)])


def test_missing_model_does_not_overwrite_stored_prediction(spark, outputs, served):
    store = outputs[0]
    minute_log = MinuteLog(make_df(spark, [], "minute_store"))
    store.upsert(make_df(spark, [("a", at(1), 0, 9, 2, False)], store.schema))
    forecasts_df = forecast.forecast_minute(
        minute_log, served[0], served[1].limit(0), store, at(1)
    )
    assert_rows_equal(forecasts_df.select("prediction"), [(None,)])
    assert_rows_equal(store.read().select("prediction"), [(2,)])


def test_recipe_mismatch_is_reported_without_blocking_other_models(
    spark, tmp_path, outputs
):
    single_lag_recipe = Recipe(lags=1, n_classes=3, intercept=True).saved()
    cases = {
        "plain": (WEIGHTS, None),
        "short": ([0.0, 0.0, 0.0, 1.0], single_lag_recipe),
        "long": (WEIGHTS, single_lag_recipe),
    }
    cases["garbled"] = (WEIGHTS, "{")
    rows = [
        (target, None, 1, at(0), 0.9, weights, [target], recipe)
        for target, (weights, recipe) in cases.items()
    ]
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    registry.publish(make_df(spark, rows, SavedModels.schema))
    forecasts_df = forecast.forecast_from_registry(
        registry, MinuteLog(make_df(spark, [], "minute_store")), *outputs, at(1)
    )
    assert_rows_equal(
        forecasts_df.select("target_id", "prediction"), [("plain", 4), ("short", 2)]
    )
    assert_rows_equal(outputs[1].read().select("target_id"), [("long",), ("garbled",)])
