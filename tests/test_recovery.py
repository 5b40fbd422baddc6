"""Tests that the main jobs produce the same results when stages are recomputed."""

import pytest

from roadcast.plans.forecasting.queries import forecast_congestion
from roadcast.plans.streams.queries import ingest_minute_buckets
from roadcast.plans.training.queries import train_speed_models
from tests.losses import assert_recovers_from_shuffle_loss, lose_shuffle_output


def test_shuffle_loss_triggers_stage_recomputation(spark):
    n_calls = spark.sparkContext.accumulator(0)
    shuffled_rdd = spark.sparkContext.parallelize([1], 1).map(n_calls.add).distinct()
    shuffled_rdd.count()
    shuffled_rdd.count()
    assert n_calls.value == 1
    lose_shuffle_output(spark)
    shuffled_rdd.count()
    assert n_calls.value == 2


@pytest.mark.parametrize(
    "query", [ingest_minute_buckets, train_speed_models, forecast_congestion]
)
def test_jobs_recover_from_shuffle_loss(spark, sample_tables, query):
    assert_recovers_from_shuffle_loss(spark, query, sample_tables)
