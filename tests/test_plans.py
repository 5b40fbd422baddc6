"""Tests for the physical plan properties required to run at scale."""

import contextlib
import io
import re
from types import SimpleNamespace

import pytest

from roadcast.plans.catalog import get_named_queries
from roadcast.runtime import get_shared_folder

QUERIES = get_named_queries()
# Queries that do not truncate lineage, so a single plan shows all of their work.
SINGLE_PLAN_QUERIES = """
    active_monitor_counts baseline_comparison class_transitions confusion_matrix congestion_episodes corridor_speeds
    feature_statistics fill_mismatch_report frozen_monitors gate_threshold_sweep message_field_census model_coverage
    model_drift monitor_outages neighbor_day_series network_congestion score_samples serving_vectors speed_rollups
    training_samples validate_relations verify_stored_forecasts worst_monitors_per_hour
""".split()


@pytest.fixture
def plan_of(spark, odd_tables):
    """Yield a function that returns a query's plan as if its inputs were too large to broadcast."""

    def explain(query_name, mode="simple"):
        with contextlib.redirect_stdout(io.StringIO()) as output:
            QUERIES[query_name](spark, odd_tables).explain(mode=mode)
        return output.getvalue()

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_payload_is_parsed_once_without_shuffle(plan_of):
    plan = plan_of("decode_messages")
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan


def test_bucketing_prunes_columns_and_partially_aggregates_before_single_shuffle(
    plan_of,
):
    plan = plan_of("bucket_sum_count")
    assert "ReadSchema: struct<arrived_at:timestamp,payload:string>" in plan
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan.split("Exchange")[1]


def test_last_hour_filter_is_pushed_down_to_scan(plan_of):
    plan = plan_of("training_samples", "formatted")
    assert "GreaterThanOrEqual(store_key,20240301)" in plan
    assert "LessThan(store_key,20240302)" in plan
    assert "GreaterThanOrEqual(store_field,0009)" in plan


def test_scoring_scans_minute_store_once_and_builds_each_grid_once(plan_of):
    plan = plan_of("score_samples")
    assert plan.count("FileScan parquet [write_id") == 1
    assert plan_of("score_samples", "formatted").count("flatten(") == 1


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit.*Partial", plan_of("worst_monitors_per_hour"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
